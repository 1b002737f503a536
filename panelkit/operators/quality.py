"""Data quality metrics for panel completeness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, row_number, when

from panelkit.functions.exact import exact_sum, is_wide, zero_if_null
from panelkit.operators.grid import grid_order
from panelkit.operators.reshape import union_all
from panelkit.vocabulary import MINIMUM_PANEL_ROWS, SEXES, STATE_YEAR


def state_year_totals(panel: DataFrame) -> DataFrame:
    """Aggregate a panel's population, births, deaths and row count by state and year."""
    population = col("population")
    # Sum tiny populations as doubles: a fixed-scale amount would lose precision, and adding two doubles is order-independent.
    is_tiny = bool_or(is_wide(population)) & (F.max(F.abs(population)) < 0.1)
    return panel.groupBy(*STATE_YEAR).agg(
        when(is_tiny, F.sum(population))
        .otherwise(exact_sum(population).cast("double"))
        .alias("pop_total"),
        F.sum("live_births").alias("births_total"),
        F.sum("deaths").alias("deaths_total"),
        F.count("sex").alias("rows"),
    )


def summarize_completeness(
    panel: DataFrame,
    targets: DataFrame,
    years: Sequence[int],
    min_rows: int = MINIMUM_PANEL_ROWS,
) -> DataFrame:
    """Return a one-row summary of a panel's expected and actual row counts and its zero-value counts."""
    expected_counts = targets.select(lit(len(set(years)) * len(SEXES)).alias("entries"))
    actual_rows = F.count("sex")
    return union_all([panel, expected_counts]).agg(
        zero_if_null(F.sum("entries")).alias("expected_rows"),
        actual_rows.alias("actual_rows"),
        (actual_rows < min_rows).alias("below_minimum"),
        count_if(col("population") == 0).alias("zero_population_rows"),
        count_if(col("live_births") == 0).alias("zero_birth_rows"),
        count_if(col("deaths") == 0).alias("zero_death_rows"),
    )


def filter_zero_or_null(panel: DataFrame, measure: str) -> DataFrame:
    """Return the rows where ``measure`` is 0 or null."""
    return panel.filter(zero_if_null(col(measure)) == 0)


def first_rows_in_grid_order(panel: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows in grid order, with a 1-based row number in ``place``."""
    top_rows = panel.orderBy(grid_order()).limit(count)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(grid_order())))


def first_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> list[dict]:
    """Collect the first ``count`` rows, sorted by ``order``, as dicts for a job report."""
    return [row.asDict() for row in df.orderBy(*order).limit(count).collect()]
