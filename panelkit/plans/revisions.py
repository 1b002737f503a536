"""Apply the revision feed to stored counts and rates, and maintain the revision history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, isnull, struct, when

from panelkit.functions.exact import zero_if_null
from panelkit.functions.rates import build_vital_rate_columns
from panelkit.operators.cleaning import filter_overall_rows
from panelkit.operators.point_in_time import (
    HISTORY_COLUMNS,
    build_validity_periods,
    sums_as_of,
)
from panelkit.operators.reshape import unpivot, union_all
from panelkit.operators.revisions import (
    REVISED_KEY,
    filter_newer_revisions,
    sum_overall_cells,
    compute_revised_headlines,
    build_baseline_cells,
    get_usable_revisions,
    versions,
)
from panelkit.operators.tally import (
    pivot_by_state_year,
    headline,
    compute_headlines,
    select_headlines,
    aggregate_long,
)
from panelkit.sources.dense_tables import count_scan_tasks
from panelkit.sources.inputs import (
    Inputs,
    as_inputs,
    conform_to_schema,
    read_with_declared_schema,
    read_table,
)
from panelkit.sources.outputs import JobOutput
from panelkit.sources.statistics import read_sources
from panelkit.sources.versioned import KeyedTable
from panelkit.vocabulary import CUBES, PANEL_KEY, POPULATION, STATE_YEAR, VITAL_EVENTS
from panelkit.workspace import materialize

YEAR_ENDS = tuple(datetime(year, 12, 31) for year in (2022, 2023, 2024))


def revision_upsert(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Merge revisions into the stored birth and death counts: update, insert and delete cells.

    The first run against ``output`` loads the baseline cells from the cubes. Merges are idempotent and
    order-independent for any subset of the feed. Withdrawn cells are kept as tombstones so that a
    late-arriving older revision can't restore them.
    """
    revisions = _read_usable_revisions(spark, inputs)
    table = KeyedTable(
        spark,
        JobOutput(spark, "revision_upsert", output).path("vital_cells"),
        REVISED_KEY,
    )
    if not table.exists():
        table.upsert(build_baseline_cells(read_sources(spark, inputs, VITAL_EVENTS)))
    table.upsert(filter_newer_revisions(revisions, table.read()))
    return (
        table.read()
        .filter("NOT withdrawn")
        .select(*REVISED_KEY, "amount", "revision_id")
    )


def revised_rates_refresh(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the published vital rates, upserting only the state-years whose counts changed.

    The first run against ``output`` loads the unrevised rates as a baseline. Each run expects the full feed to date.
    ``is_changed`` indicates whether births or deaths differ from what was first published.
    """
    revisions = _read_usable_revisions(spark, inputs)
    rows = read_sources(spark, inputs, CUBES)
    table = KeyedTable(
        spark,
        JobOutput(spark, "revised_rates_refresh", output).path("revised_rates"),
        STATE_YEAR,
    )
    if not table.exists():
        baseline_totals = compute_headlines(rows, CUBES).filter(
            "population IS NOT NULL"
        )
        table.upsert(
            _compute_rates(
                baseline_totals.withColumn("first_published", _event_counts_array())
            )
        )
    event_rows = rows.filter(col("source").isin(*VITAL_EVENTS))
    published_totals = table.read().select(
        *STATE_YEAR,
        "population",
        "first_published",
        array("live_births", "deaths").alias("published")
    )
    refreshed_totals = published_totals.join(
        compute_revised_headlines(sum_overall_cells(event_rows), revisions),
        list(STATE_YEAR),
    )
    table.upsert(
        _compute_rates(
            refreshed_totals.filter(_event_counts_array() != col("published"))
        )
    )
    return table.read().drop("first_published")


def revision_history(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Write every version of each revised count with its end-exclusive validity period (SCD Type 2)."""
    history = versions(_read_usable_revisions(spark, inputs)).withColumnRenamed(
        "source", "dataset"
    )
    return JobOutput(spark, "revision_history", output).table(
        history, "revision_history"
    )


def vital_rates_as_of(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    history: str | None = None,
    times: Sequence[datetime] = YEAR_ENDS
) -> DataFrame:
    """Compute point-in-time vital rates as of each of ``times``, to audit or reproduce a past report.

    A revision is effective from its issue time, inclusive. ``history`` is the table written by :func:`revision_history`;
    if omitted, it is first built from the feed in the shared directory. The cubes are read once for all timestamps, and
    neither the history nor any published table is modified.
    """
    history_df = (
        revision_history(spark, inputs)
        if history is None
        else read_table(spark, history)
    )
    event_rows, population_rows = (
        read_sources(spark, inputs, sources) for sources in (VITAL_EVENTS, [POPULATION])
    )
    event_periods = build_validity_periods(
        sum_overall_cells(event_rows),
        conform_to_schema(history_df, HISTORY_COLUMNS, "history"),
    )
    periods = union_all(
        [event_periods, aggregate_long(filter_overall_rows(population_rows))]
    )
    # Decimal sums need many times their shuffle size in memory, so fix the partition count to prevent AQE coalescing.
    num_partitions = count_scan_tasks(union_all([event_rows, population_rows]))
    sums = sums_as_of(
        periods.repartition(num_partitions, *STATE_YEAR, "district"),
        ["source", *PANEL_KEY],
        times,
    )
    keys = ["as_of", *STATE_YEAR]
    snapshots = pivot_by_state_year(
        sums.repartition(num_partitions, *STATE_YEAR), CUBES, keys
    )
    snapshots_with_population = snapshots.filter(headline(POPULATION).isNotNull())
    return snapshots_with_population.select(
        *keys, *build_vital_rate_columns(*map(headline, CUBES))
    ).drop("natural_increase")


def revision_impact(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Preview how the revisions would change each year's births and deaths, without modifying any table.

    ``net_change`` sums the signed changes in headline totals; ``gross_change`` sums their absolute values.
    """
    cells = materialize(sum_overall_cells(read_sources(spark, inputs, VITAL_EVENTS)))
    revised_totals = compute_revised_headlines(
        cells, _read_usable_revisions(spark, inputs)
    )
    revised_totals = revised_totals.select(
        *STATE_YEAR, struct(*VITAL_EVENTS).alias("revised")
    )
    comparison = select_headlines(
        pivot_by_state_year(cells, VITAL_EVENTS), VITAL_EVENTS
    ).join(revised_totals, list(STATE_YEAR), "full")

    def build_comparison_columns(source: str) -> dict[str, Column]:
        return {
            "before": col(source),
            "after": when(isnull("revised"), col(source)).otherwise(
                col("revised")[source]
            ),
        }

    before, after = col("before"), col("after")
    change = zero_if_null(after) - zero_if_null(before)
    return (
        unpivot(comparison, ["year"], "source", VITAL_EVENTS, build_comparison_columns)
        .dropna(how="all", subset=["before", "after"])
        .groupBy("source", "year")
        .agg(
            count_if(~before.eqNullSafe(after)).alias("states_changed"),
            F.sum(zero_if_null(before)).cast("double").alias("first_published"),
            F.sum(change).cast("double").alias("net_change"),
            F.sum(F.abs(change)).cast("double").alias("gross_change"),
        )
    )


def _event_counts_array() -> Column:
    """Combine births and deaths into one array column, since array comparison is null-safe for elements."""
    return array(*VITAL_EVENTS).cast("array<double>")


def _compute_rates(totals: DataFrame) -> DataFrame:
    is_changed = _event_counts_array() != col("first_published")
    rates = totals.select(
        *STATE_YEAR,
        *build_vital_rate_columns(*map(col, CUBES)),
        is_changed.alias("is_changed"),
        "first_published"
    )
    return rates.drop("natural_increase")


def _read_usable_revisions(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    inputs = as_inputs(inputs)
    return get_usable_revisions(
        read_with_declared_schema(spark, inputs, "revisions"),
        inputs.date_formats,
        inputs.spellings,
    )
