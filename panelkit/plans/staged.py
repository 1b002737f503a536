"""Staged builds that persist a cleaned stage, so downstream steps read it instead of the raw cubes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when

from panelkit.functions.exact import AMOUNT_TYPE, zero_if_null
from panelkit.layouts import STAGED_BUILD
from panelkit.operators.allocation import SplitRule
from panelkit.operators.cleaning import clean_labels, is_overall
from panelkit.operators.full_sums import partial_sums, total
from panelkit.operators.grid import complete_grid
from panelkit.operators.panels import (
    to_published_panel,
    fill_population,
    build_gapless_panel,
    build_population_panel,
    to_population_table,
)
from panelkit.operators.stored_sums import materialize_sums
from panelkit.plans.panels import publish_gapless_panel
from panelkit.sources.inputs import Inputs, read_targets
from panelkit.sources.outputs import JobOutput, replace_partitions
from panelkit.sources.stages import read_stage, run_stage
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import (
    FALLBACK_SEX_RATIO,
    PANEL_KEY,
    PANEL_YEARS,
    POPULATION,
    SOURCES,
    VITAL_EVENTS,
)
from panelkit.workspace import materialize

STAGE_NAME = "clean_population_stage"
STAGE_COLUMNS = {
    "state": "string",
    "year": "int",
    "sex": "string",
    "population": AMOUNT_TYPE,
}


def clean_population(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    stage: str | None = None,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
    fill_zero: bool = True,
) -> DataFrame:
    """Stage one: aggregate the population cube into a gapless state, year and sex table, then persist and export it.

    A key with no source rows gets a population of 0, or null if ``fill_zero`` is false.
    """
    out = JobOutput(spark, "clean_population", output)
    population = _stage_population(
        spark, inputs, stage or out.path(STAGE_NAME), states, years, fill_zero
    )
    return publish_gapless_panel(out, to_published_panel(population))


def merge_vital_events(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    stage: str | None = None,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
    fallback_ratio: float = FALLBACK_SEX_RATIO,
) -> DataFrame:
    """Stage two: join births and deaths to the staged population and publish the gapless panel.

    ``stage`` is the stage or export written by :func:`clean_population`, by default in the same ``output``.
    Both-sexes totals are allocated in proportion to the staged population and added to the counts by sex.
    Counts are read from each table's first numeric column, regardless of its name.
    """
    out = JobOutput(spark, "staged_panel", output)
    population = read_stage(
        spark,
        stage or out.path(STAGE_NAME),
        STAGE_COLUMNS,
        optional={"in_full": "double"},
    )
    events = materialize_sums(
        read_sources(spark, inputs, VITAL_EVENTS, STAGED_BUILD, years), VITAL_EVENTS
    )
    grid = complete_grid(
        read_targets(spark, inputs, states),
        years,
        to_population_table(population),
        events,
    )
    return publish_gapless_panel(
        out,
        materialize(
            build_gapless_panel(grid, SplitRule(fallback_ratio=fallback_ratio))
        ),
    )


def staged_panel(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    stage: str | None = None,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
    fallback_ratio: float = FALLBACK_SEX_RATIO,
) -> DataFrame:
    """Run both stages in order. Stage one is skipped if it has completed and its inputs are unchanged."""
    out = JobOutput(spark, "staged_panel", output)
    stage = stage or out.path(STAGE_NAME)
    _stage_population(spark, inputs, stage, states, years, fill_zero=True)
    return merge_vital_events(
        spark,
        inputs,
        out.folder,
        stage=stage,
        states=states,
        years=years,
        fallback_ratio=fallback_ratio,
    )


def staged_source_sums(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    only_years: Sequence[int] | None = None,
) -> DataFrame:
    """Clean and aggregate all four sources into one long-format table, partitioned by source and year.

    Each state, year and sex has a ``row_count``, the sum of all rows (``total``) and the sum of the overall rows
    (``figure``). With ``only_years``, only those years' partitions are overwritten. Files become visible only
    when the write commits, so rerunning after a failure leaves no partial or duplicate rows.

    Values may have any magnitude and precision: each sum is the double nearest to the exact result.
    """
    source_rows = read_sources(spark, inputs, SOURCES, years=only_years).withColumn(
        "is_overall", is_overall()
    )
    sums_by_raw_label = partial_sums(
        source_rows, ["source", *PANEL_KEY, "date", "is_overall"]
    )
    terms = (
        clean_labels(sums_by_raw_label, PANEL_KEY)
        .dropna(subset=list(PANEL_KEY))
        .groupBy("source", *PANEL_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            collect_list("term").alias("total"),
            collect_list(when(col("is_overall"), col("term"))).alias("figure"),
        )
    )
    sums = terms.withColumns(
        {"total": zero_if_null(total(col("total"))), "figure": total(col("figure"))}
    )
    path = JobOutput(spark, "staged_source_sums", output).path("source_sums")
    return replace_partitions(
        sums,
        path,
        ["source", "year"],
        {} if only_years is None else {"year": only_years},
    )


def _stage_population(
    spark: SparkSession,
    inputs: Inputs | str,
    path: str,
    states: Sequence[str] | None,
    years: Sequence[int],
    fill_zero: bool,
) -> DataFrame:
    def build() -> DataFrame:
        sums = materialize_sums(
            read_sources(spark, inputs, [POPULATION], STAGED_BUILD, years), [POPULATION]
        )
        grid = complete_grid(read_targets(spark, inputs, states), years, sums)
        return build_population_panel(fill_population(grid) if fill_zero else grid)

    return run_stage(
        spark,
        inputs,
        path,
        build,
        made_from=[POPULATION, "targets"] if states is None else [POPULATION],
        settings={
            "states": states and list(states),
            "years": sorted(set(years)),
            "fill_zero": fill_zero,
        },
    )
