"""Prepare the corrected panel for publication by auditing it against its sources or deduplicating its cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count_if, size

from panelkit.errors import OutputError
from panelkit.layouts import ONE_RUN_BUILD
from panelkit.operators.allocation import SplitMode, SplitRule, is_reported_by_sex
from panelkit.operators.audit import AUDIT_CHECKS, Tolerance, build_audited_panel
from panelkit.operators.changes import CHANGED, CHANGES, LEFT, diff_rows
from panelkit.operators.cleaning import (
    apply_aliases,
    cell_rows,
    filter_by_sex,
    filter_overall_rows,
)
from panelkit.operators.copies import deduplicate_by_mode
from panelkit.operators.grid import complete_grid, sort_by_grid_order, in_years
from panelkit.operators.hot_keys import skew_aware_lookup
from panelkit.operators.panels import build_gapless_panel
from panelkit.operators.reshape import unpivot
from panelkit.operators.stored_sums import materialize_cell_sums, materialize_sums
from panelkit.session import run_in_parallel
from panelkit.sources.inputs import (
    Inputs,
    conform_to_schema,
    read_aliases,
    read_targets,
)
from panelkit.sources.outputs import JobOutput
from panelkit.sources.releases import (
    Release,
    current_release,
    find_release,
    numbered_release,
    publish_release,
)
from panelkit.sources.statistics import read_sources
from panelkit.sources.versioned import VersionedFolder
from panelkit.vocabulary import (
    BOTH,
    CUBES,
    KNOWN_SEXES,
    PANEL_KEY,
    PANEL_YEARS,
    POPULATION,
    POPULATION_UNIT,
    STATE_YEAR,
    VITAL_EVENTS,
)
from panelkit.workspace import materialize, materialize_with_metrics

RELEASES = "panel_releases"

_SPLIT_RULE = SplitRule(SplitMode.FILL)
_MEASURES = ("population", "live_births", "deaths")


def audited_panel_release(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    release: str | None = None,
    quarantine: str | None = None,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
    allowance_percent: float = 1.0,
    least_allowance: float = 1.0,
    min_released_share: float = 0.0,
    max_revised_share: float | None = None,
) -> DataFrame:
    """Audit the corrected panel against the cubes' own totals, and release only the state-years that pass.

    A state-year is quarantined if a sex has no population, births or deaths are missing or negative, or the sum of
    both sexes differs from a headline total by more than ``allowance_percent`` of it and more than ``least_allowance``.

    Failing rows are written with their ``faults`` to a new version in ``quarantine``. The rest become the current CSV
    release in ``release``, unless they make up less than ``min_released_share`` of the panel. The previous release
    stays current until that last step; see :mod:`panelkit.sources.releases`. Returns every row with its audit result.

    With ``max_revised_share``, the :func:`release_changes` are written first, and the job fails if more than that
    share of the current release's rows would be changed or removed.
    """
    out = JobOutput(spark, "audited_panel_release", output)
    tolerance = Tolerance(allowance_percent, least_allowance)
    release = release or out.path(RELEASES)
    is_valid = size("faults") == 0
    panel, counts = materialize_with_metrics(
        _load_and_audit_panel(spark, inputs, states, years, tolerance),
        released_rows=count_if(is_valid),
        held_rows=count_if(~is_valid),
        **{check: count_if(array_contains("faults", check)) for check in AUDIT_CHECKS},
    )

    quarantine_folder = VersionedFolder(spark, quarantine or out.path("held_back"))
    quarantine_folder.commit(panel.filter(~is_valid).drop("list_order"), "audit")
    metadata = {
        **counts,
        "allowance": vars(tolerance),
        "quarantine": quarantine_folder.versions[-1],
    }
    if counts["released_rows"] < min_released_share * (
        counts["released_rows"] + counts["held_rows"]
    ):
        raise OutputError(
            f"too few rows passed the audit to replace the current release: {metadata}"
        )
    if max_revised_share is not None and (current := find_release(spark, release)):
        _, metadata["changes"] = _write_changes(out, current, panel)
        if (
            metadata["changes"][CHANGED] + metadata["changes"][LEFT]
            > max_revised_share * current.manifest["rows"]
        ):
            raise OutputError(
                f"too many rows of release {current.number} would change or leave: {metadata}"
            )
    valid_rows = sort_by_grid_order(panel.filter(is_valid).drop("faults"))
    out.report(
        release=publish_release(valid_rows, release, **metadata).folder, **metadata
    )
    return panel.select(*PANEL_KEY, *_MEASURES, "faults", is_valid.alias("is_released"))


def release_changes(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    release: str | None = None,
    since: int | None = None,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
    allowance_percent: float = 1.0,
    least_allowance: float = 1.0,
) -> DataFrame:
    """List the rows that releasing these inputs would add, remove or change, without publishing anything.

    The panel is audited as in :func:`audited_panel_release` and compared with the current release in ``release``,
    or with release number ``since``. That release's files must still match its manifest. A removed row lists its
    failed checks in ``faults``, which is null if its state or year is no longer requested.
    """
    out = JobOutput(spark, "release_changes", output)
    release = release or out.path(RELEASES)
    baseline = (
        current_release(spark, release)
        if since is None
        else numbered_release(spark, release, since)
    )
    panel = _load_and_audit_panel(
        spark, inputs, states, years, Tolerance(allowance_percent, least_allowance)
    )
    changes, counts = _write_changes(out, baseline, panel)
    out.report(compared_with=baseline.folder, **counts)
    return changes


def deduplicated_panel(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
    use_aliases: bool = True,
) -> DataFrame:
    """Build the corrected panel from deduplicated cells, so resubmitted data is not double-counted.

    Rows are duplicates if they share a cell after label cleaning and aliasing; districts stay distinct and are summed.
    Each cell keeps its most frequent value, with ties going to the largest. Cells that contribute to the panel and
    have conflicting duplicates are written to ``conflicting_cells``, along with the ``kept_value``.
    """
    out = JobOutput(spark, "deduplicated_panel", output)
    targets = read_targets(spark, inputs, states)
    rows = filter_by_sex(
        filter_overall_rows(read_sources(spark, inputs, CUBES, ONE_RUN_BUILD, years)),
        KNOWN_SEXES,
    )
    cells = cell_rows(rows).filter(
        in_years(years) & ((col("sex") != BOTH) | (col("source") != POPULATION))
    )
    if use_aliases:
        cells = apply_aliases(cells, read_aliases(spark, inputs), spread=True)
    deduped = materialize(
        deduplicate_by_mode(
            skew_aware_lookup(cells, targets.select("state"), ["state"], "left_semi")
        )
    )
    grid = materialize(
        complete_grid(targets, years, materialize_cell_sums(deduped, CUBES))
    )
    panel = materialize(build_gapless_panel(grid, _SPLIT_RULE, POPULATION_UNIT))
    row_count, conflict_count, duplicate_count = run_in_parallel(
        spark,
        [
            lambda: out.csv(sort_by_grid_order(panel), out.job, bom=True),
            lambda: out.table(_conflicts(deduped, grid), "conflicting_cells").count(),
            lambda: deduped.agg(F.sum(col("copies") - 1)).first()[0] or 0,
        ],
    )
    out.report(
        rows=row_count, surplus_copies=duplicate_count, conflicting_cells=conflict_count
    )
    return panel.drop("list_order")


def _load_and_audit_panel(
    spark: SparkSession,
    inputs: Inputs | str,
    states: Sequence[str] | None,
    years: Sequence[int],
    tolerance: Tolerance,
) -> DataFrame:
    rows = read_sources(spark, inputs, CUBES, ONE_RUN_BUILD, years)
    sums = materialize_sums(
        filter_overall_rows(rows), CUBES, read_aliases(spark, inputs)
    )
    grid = complete_grid(read_targets(spark, inputs, states), years, sums)
    return build_audited_panel(grid, _SPLIT_RULE, tolerance, POPULATION_UNIT)


def _write_changes(
    out: JobOutput, baseline: Release, panel: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Write the diff between a release and an audited panel, and count its rows by change type."""
    column_types = dict(panel.select(*PANEL_KEY, *_MEASURES).dtypes)
    # CSV writes empty strings and nulls identically. State is never null, so restore the empty string.
    released = conform_to_schema(
        baseline.read_verified(out.spark), column_types, "released"
    ).fillna({"state": ""})
    changes = out.table(
        diff_rows(released, panel, PANEL_KEY, _MEASURES, "faults"), "release_changes"
    )
    return changes, dict.fromkeys(CHANGES, 0) | dict(
        changes.groupBy("change").count().collect()
    )


def _conflicts(deduped: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the cells with conflicting values, excluding both-sexes totals superseded by counts by sex."""

    def build_split_flag(source: str) -> dict[str, Column]:
        return {"is_split": ~is_reported_by_sex(source)}

    split_keys = unpivot(
        grid, STATE_YEAR, "source", VITAL_EVENTS, build_split_flag
    ).filter("is_split")
    conflicts = skew_aware_lookup(
        deduped.filter(col("values") > 1), split_keys, ["source", *STATE_YEAR]
    )
    panel_conflicts = conflicts.filter((col("sex") != BOTH) | col("is_split"))
    return panel_conflicts.select(
        *deduped.drop("value", "integer").columns, col("value").alias("kept_value")
    )
