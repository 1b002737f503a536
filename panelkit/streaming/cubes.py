"""Streaming jobs that incrementally update population, births and natural increase from cube rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from panelkit.errors import InputError
from panelkit.functions.exact import exact_sum, zero_if_null, to_amount
from panelkit.layouts import PUBLISHED
from panelkit.operators.allocation import (
    SplitMode,
    allocated,
    is_reported_by_sex,
    split_totals,
)
from panelkit.operators.cleaning import (
    clean_labels,
    filter_by_sex,
    filter_overall_rows,
    with_spellings,
)
from panelkit.operators.grid import complete_grid, unpivot_by_sex, filter_to_grid
from panelkit.operators.reshape import union_all
from panelkit.operators.roles import normalize_cube
from panelkit.operators.tally import pivot_by_state_year, compute_figures, headline
from panelkit.sources.inputs import Inputs, as_inputs, read_targets
from panelkit.sources.outputs import JobOutput
from panelkit.sources.statistics import resolve_layout, read_sources
from panelkit.streaming.runner import upsert_streaming_aggregate, stream_table
from panelkit.vocabulary import (
    BIRTHS,
    DEATHS,
    KNOWN_SEXES,
    PANEL_KEY,
    PANEL_YEARS,
    POPULATION,
    SEXES,
    STATE_YEAR,
    VITAL_EVENTS,
)
from panelkit.workspace import materialize


def stream_clean_population(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
    files_per_batch: int | None = None,
    every: int | None = None,
) -> DataFrame:
    """Incrementally update the population table, initialized as a zero-filled grid of fixed states and years."""
    targets = read_targets(spark, inputs, states)
    grid = complete_grid(targets, years)
    initial_df = unpivot_by_sex(
        grid,
        lambda _: {"population": lit(0.0), "row_count": lit(0).cast("long")},
        keep=STATE_YEAR,
    )
    totals_df = (
        filter_to_grid(
            _clean_key_columns(
                _stream_rows(spark, inputs, [POPULATION], files_per_batch), SEXES
            ),
            targets,
            years,
        )
        .groupBy(*PANEL_KEY)
        .agg(
            zero_if_null(exact_sum(col("value"))).cast("double").alias("population"),
            count("*").alias("row_count"),
        )
    )
    return upsert_streaming_aggregate(
        JobOutput(spark, "stream_clean_population", output),
        totals_df,
        PANEL_KEY,
        start_with=initial_df,
        every=every,
    )


def stream_birth_allocation(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: int | None = None,
) -> DataFrame:
    """Incrementally update births by sex, splitting a both-sexes total only until counts by sex arrive.

    The split is recomputed whenever the running total changes, so rounding is independent of batch boundaries.
    """
    population_df = materialize(
        compute_figures(read_sources(spark, inputs, [POPULATION]), [POPULATION])
    )

    def build_birth_columns(sex: str) -> dict[str, Column]:
        return {
            "live_births": allocated(BIRTHS, sex, SplitMode.FILL).cast("double"),
            "is_estimate": ~is_reported_by_sex(BIRTHS),
        }

    def allocate_births(batch_df: DataFrame) -> DataFrame:
        joined_df = batch_df.join(population_df, list(STATE_YEAR), "left")
        return unpivot_by_sex(
            split_totals(joined_df, [BIRTHS]), build_birth_columns, keep=STATE_YEAR
        )

    totals_df = _aggregate_running_totals(
        _stream_rows(spark, inputs, [BIRTHS], files_per_batch), [BIRTHS]
    )
    return upsert_streaming_aggregate(
        JobOutput(spark, "stream_birth_allocation", output),
        totals_df,
        PANEL_KEY,
        finish=allocate_births,
        every=every,
    )


def stream_natural_increase(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: int | None = None,
) -> DataFrame:
    """Combine the birth and death streams into a running natural increase per state and year.

    The streams are unioned and aggregated, which needs less state than a stream-stream join and never waits for a match.
    """
    totals_df = _aggregate_running_totals(
        _stream_rows(spark, inputs, VITAL_EVENTS, files_per_batch), VITAL_EVENTS
    )
    births = headline(BIRTHS)
    deaths = headline(DEATHS)
    increase_df = totals_df.select(
        *STATE_YEAR,
        births.cast("double").alias("live_births"),
        deaths.cast("double").alias("deaths"),
        (births - deaths).cast("double").alias("natural_increase"),
    )
    return upsert_streaming_aggregate(
        JobOutput(spark, "stream_natural_increase", output),
        increase_df,
        STATE_YEAR,
        every=every,
    )


def _stream_rows(
    spark: SparkSession,
    inputs: Inputs | str,
    cubes: Sequence[str],
    files_per_batch: int | None,
) -> DataFrame:
    inputs = as_inputs(inputs)
    if inputs.year_columns or inputs.count_columns:
        raise InputError(
            "a stream has declared columns, so its year and count columns can't be named"
        )
    streams = (
        normalize_cube(
            stream_table(spark, inputs, cube, files_per_batch),
            cube,
            resolve_layout(inputs, cube, PUBLISHED),
        )
        for cube in cubes
    )
    return with_spellings(union_all(streams), inputs.spellings)


def _clean_key_columns(df: DataFrame, sexes: Sequence[str]) -> DataFrame:
    """Clean key labels row by row, because the streaming query supports only one aggregation."""
    return clean_labels(filter_by_sex(df, sexes), PANEL_KEY).dropna(
        subset=list(STATE_YEAR)
    )


def _aggregate_running_totals(df: DataFrame, sources: Sequence[str]) -> DataFrame:
    cleaned_df = _clean_key_columns(filter_overall_rows(df), KNOWN_SEXES)
    return pivot_by_state_year(
        cleaned_df.withColumn("amount", to_amount(col("value"))), sources
    )
