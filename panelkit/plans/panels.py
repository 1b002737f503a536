"""Jobs that build panels keyed by state, year and sex from the raw sources in one run."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelkit.layouts import ONE_RUN_BUILD, STUDENT_BUILD
from panelkit.operators.allocation import SplitMode, SplitRule
from panelkit.operators.cleaning import filter_overall_rows
from panelkit.operators.grid import (
    GRID_KEY,
    complete_grid,
    grid_order,
    sort_by_grid_order,
    filter_to_grid,
)
from panelkit.operators.panels import (
    build_gapless_panel,
    build_observed_panel,
    one_run_split_rule,
)
from panelkit.operators.quality import (
    summarize_completeness,
    first_rows,
    filter_zero_or_null,
    state_year_totals,
)
from panelkit.operators.stored_sums import materialize_sums
from panelkit.session import run_in_parallel
from panelkit.sources.inputs import Inputs, read_aliases, read_targets
from panelkit.sources.outputs import JobOutput
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import (
    CUBES,
    FALLBACK_SEX_RATIO,
    MINIMUM_PANEL_ROWS,
    PANEL_KEY,
    PANEL_YEARS,
    POPULATION_UNIT,
    SEXES,
    SOURCES,
    STATE_YEAR,
)
from panelkit.workspace import materialize

log = logging.getLogger(__name__)


def student_panel(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Build the panel of population, births, deaths and students for the keys present in the population source.

    All measures are plain sums. Gaps aren't filled and both-sexes rows aren't split.
    """
    targets = read_targets(spark, inputs, states)
    sums = materialize_sums(
        read_sources(spark, inputs, SOURCES, STUDENT_BUILD, years), SOURCES, sexes=SEXES
    )
    job_output = JobOutput(spark, "student_panel", output)
    return publish_observed_panel(
        job_output, filter_to_grid(sums, targets, years), targets, years
    )


def publish_observed_panel(
    job_output: JobOutput, sums: DataFrame, targets: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Build the four-source panel for the target state-years, export it in key order and report its completeness."""
    panel = materialize(build_observed_panel(sums))
    summary, sample, _ = run_in_parallel(
        job_output.spark,
        [
            summarize_completeness(panel, targets, years).first,
            lambda: first_rows(panel, PANEL_KEY, 10),
            lambda: job_output.csv(panel.orderBy(*PANEL_KEY), job_output.job, bom=True),
        ],
    )
    job_output.report(**summary.asDict(), first_rows=sample)
    return panel


def complete_panel(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
    split: bool = True,
    fallback_ratio: float = FALLBACK_SEX_RATIO,
) -> DataFrame:
    """Build the gapless panel of population, births and deaths, with its diagnostics table.

    All measures are plain sums. With ``split``, both-sexes births and deaths are allocated by
    population, or by ``fallback_ratio`` males per 100 females, and added to those reported by sex.
    See :func:`corrected_panel` for a panel without double counting.
    """
    job_output = JobOutput(spark, "complete_panel", output)
    targets = read_targets(spark, inputs, states)
    panel = materialize(
        _build_one_run_panel(
            spark, inputs, targets, years, one_run_split_rule(split, fallback_ratio)
        )
    )
    summary, missing_population_sample, *_ = run_in_parallel(
        spark,
        [
            summarize_completeness(panel, targets, years).first,
            lambda: first_rows(
                filter_zero_or_null(panel, "population").select(*GRID_KEY, "sex"),
                grid_order(),
                20,
            ),
            lambda: job_output.csv(sort_by_grid_order(panel), job_output.job, bom=True),
            lambda: job_output.csv(
                state_year_totals(panel).orderBy(*STATE_YEAR), "panel_diagnostics"
            ),
        ],
    )
    if summary.below_minimum:
        log.warning(
            "the panel has only %d rows, fewer than %d",
            summary.actual_rows,
            MINIMUM_PANEL_ROWS,
        )
    job_output.report(
        **summary.asDict(), first_without_population=missing_population_sample
    )
    return panel.drop("list_order")


def complete_panel_unsplit(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Build the gapless panel from only the births and deaths that are reported by sex."""
    panel = _build_one_run_panel(
        spark,
        inputs,
        read_targets(spark, inputs, states),
        years,
        one_run_split_rule(split=False),
    )
    return publish_gapless_panel(
        JobOutput(spark, "complete_panel_unsplit", output), materialize(panel)
    )


def panel_diagnostics(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Export the complete panel's totals per state and year, without the panel itself."""
    panel = _build_one_run_panel(
        spark, inputs, read_targets(spark, inputs, states), years, one_run_split_rule()
    )
    totals = materialize(state_year_totals(panel))
    job_output = JobOutput(spark, "panel_diagnostics", output)
    job_output.report(rows=job_output.csv(totals.orderBy(*STATE_YEAR), job_output.job))
    return totals


def corrected_panel(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
    count_subtotals: bool = False,
    use_aliases: bool = True,
    split_mode: SplitMode = SplitMode.FILL,
    population_unit: float = POPULATION_UNIT,
) -> DataFrame:
    """Build the gapless panel with double counting removed, state aliases resolved and rates correctly scaled.

    Each correction has an option so its effect can be isolated: ``count_subtotals`` includes subtotal rows
    in the sums, ``split_mode`` controls how both-sexes totals are allocated, and ``population_unit`` is
    the number of persons per unit of population.
    """
    rows = read_sources(spark, inputs, CUBES, ONE_RUN_BUILD, years)
    aliases = read_aliases(spark, inputs) if use_aliases else None
    sums = materialize_sums(
        rows if count_subtotals else filter_overall_rows(rows), CUBES, aliases
    )
    grid = complete_grid(read_targets(spark, inputs, states), years, sums)
    panel = build_gapless_panel(grid, SplitRule(split_mode), population_unit)
    return publish_gapless_panel(
        JobOutput(spark, "corrected_panel", output), materialize(panel)
    )


def publish_gapless_panel(job_output: JobOutput, panel: DataFrame) -> DataFrame:
    """Export a materialized gapless panel in grid order and report its row count."""
    job_output.report(
        rows=job_output.csv(sort_by_grid_order(panel), job_output.job, bom=True)
    )
    return panel.drop("list_order")


def _build_one_run_panel(
    spark: SparkSession,
    inputs: Inputs | str,
    targets: DataFrame,
    years: Sequence[int],
    rule: SplitRule,
) -> DataFrame:
    sums = materialize_sums(
        read_sources(spark, inputs, CUBES, ONE_RUN_BUILD, years), CUBES
    )
    return build_gapless_panel(complete_grid(targets, years, sums), rule)
