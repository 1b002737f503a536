"""Publish cube detail as a star schema for dashboards and as tables with small counts suppressed."""

from bisect import bisect_left
from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from panelkit.operators.facts import additive_facts
from panelkit.operators.suppression import TABLE_KEY, suppress, table_columns
from panelkit.session import run_in_parallel
from panelkit.sources.inputs import Inputs
from panelkit.sources.outputs import JobOutput
from panelkit.sources.star_store import DIMENSIONS, StarStore
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import CELL_KEY, CUBES, VITAL_EVENTS
from panelkit.workspace import materialize_with_metrics

ALL_YEARS = range(1, 10_000)


def dashboard_star_schema(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    store: str | None = None,
    years: Sequence[int] | None = None,
    batch_end_years: Sequence[int] = (2004,),
) -> DataFrame:
    """Load the cubes into a fact table with area and segment dimensions, and export all three for a BI tool.

    The facts are the finest-grain cells plus an ``Unallocated`` residual per state and year, so they sum to the
    headline total. Dashboard aggregates therefore neither double count subtotals nor omit counts that lack detail.

    Facts for ``years`` (default: all) are overwritten in ``store``; other years and all dimension keys are preserved.
    Years load in batches, one up to each of ``batch_end_years`` and one for the rest, so a failure rolls back only
    the current batch. Returns all stored facts with their dimension labels.
    """
    job_output = JobOutput(spark, "dashboard_star_schema", output)
    star_store = StarStore(spark, store or job_output.path("star_store"))
    facts = additive_facts(read_sources(spark, inputs, CUBES, years=years))
    for _, batch_years in groupby(
        sorted(years or ALL_YEARS), partial(bisect_left, sorted(batch_end_years))
    ):
        star_store.load(facts, list(batch_years))
    tables = {name: star_store.dimension(name) for name in DIMENSIONS} | {
        "fact": star_store.facts()
    }
    row_counts = run_in_parallel(
        spark,
        [
            partial(job_output.csv, table, name, bom=True)
            for name, table in tables.items()
        ],
    )
    job_output.report(rows=dict(zip(tables, row_counts)))
    return star_store.labelled_facts().select(
        "source", *CELL_KEY, "area_key", "segment_key", "amount"
    )


def small_count_suppression(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    threshold: float = 10,
) -> DataFrame:
    """Publish births and deaths by sex and ethnic group, suppressing counts above 0 and below ``threshold``.

    Each state, year and source forms a table whose totals are recomputed from its detail. Secondary suppression masks
    the fewest additional cells, preferring the smallest, needed to prevent deriving small counts from the totals.
    The export nulls primary and secondary suppressions alike. The returned DataFrame distinguishes them and includes
    their amounts, so it must not be published.
    """
    cells, metrics = materialize_with_metrics(
        suppress(table_columns(read_sources(spark, inputs, VITAL_EVENTS)), threshold),
        small_entries=count_if("is_small"),
        hidden_entries=count_if("is_hidden"),
    )
    keys = [*TABLE_KEY, "sex", "ethnicity"]
    masked_cells = cells.select(
        *keys, when(~col("is_hidden"), col("amount")).alias("amount")
    )
    job_output = JobOutput(spark, "small_count_suppression", output)
    job_output.report(
        rows=job_output.csv(masked_cells.orderBy(*keys), job_output.job, bom=True),
        **metrics,
    )
    return cells
