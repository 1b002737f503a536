"""Annual time series by state. Each series has one row per calendar year, so window partitions stay small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    row_number,
    struct,
    try_divide,
    when,
)

from panelkit.functions.rates import rate
from panelkit.operators.reshape import unpivot
from panelkit.vocabulary import POPULATION, STATE_YEAR, VITAL_EVENTS

# Minimum number of years required to estimate a state's typical rate or trend.
MINIMUM_SERIES_YEARS = 5


def full_years(headlines: DataFrame) -> DataFrame:
    """Filter to state-years with non-null births and deaths and a positive population."""
    return headlines.filter(
        "population > 0 AND births IS NOT NULL AND deaths IS NOT NULL"
    )


def crude_rates(headlines: DataFrame) -> DataFrame:
    """Compute ``rate`` as ``events`` per 1000 ``population`` for each source, state and year where it is defined."""
    events = unpivot(
        headlines.filter("population > 0"),
        [*STATE_YEAR, POPULATION],
        "source",
        VITAL_EVENTS,
        lambda source: {"events": col(source)},
    )
    return events.filter("events IS NOT NULL").withColumn(
        "rate", rate(col("events"), col(POPULATION))
    )


def interpolate(series: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Fill nulls in ``measure`` from the nearest observed years and record the ``method`` used.

    Gaps between observations are linearly ``interpolated``. Leading and trailing gaps take the nearest value
    (``carried``). Existing values are marked ``observed``; a series with no observations is marked ``none``.
    """
    value, year = col(measure), col("year")
    observation = when(value.isNotNull(), struct(year, value.alias("value")))
    running_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_neighbours = series.withColumns(
        {
            "before": last(observation, ignorenulls=True).over(
                running_window.orderBy(year)
            ),
            "after": last(observation, ignorenulls=True).over(
                running_window.orderBy(year.desc())
            ),
        }
    )
    before, after = col("before"), col("after")
    interpolated = before.value + (after.value - before.value) * try_divide(
        year - before.year, after.year - before.year
    )
    method = (
        when(value.isNotNull(), "observed")
        .when(before.isNotNull() & after.isNotNull(), "interpolated")
        .when(before.isNotNull() | after.isNotNull(), "carried")
        .otherwise("none")
    )
    filled = coalesce(value, interpolated, before.value, after.value)
    return with_neighbours.withColumns({"method": method, measure: filled}).drop(
        "before", "after"
    )


def year_runs(years: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each series' distinct years into consecutive runs with ``first_year``, ``last_year`` and a ``years`` count."""
    run_id = col("year") - row_number().over(Window.partitionBy(*keys).orderBy("year"))
    return (
        years.withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("years"),
        )
        .drop("run")
    )
