"""Trends in population and vital rates over time and across states, all computed from headline totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    desc,
    inline,
    lit,
    median,
    percentile_approx,
    regr_slope,
    row_number,
    when,
)

from panelkit.functions.exact import ratio_sort_key
from panelkit.functions.rates import safe_rate, rate
from panelkit.operators.series import MINIMUM_SERIES_YEARS, crude_rates, full_years
from panelkit.operators.tally import compute_headlines
from panelkit.sources.inputs import Inputs
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import CUBES, POPULATION_UNIT, STATE_YEAR

# Prevents rounding noise in a constant series from being flagged as an outlier.
OUTLIER_TOLERANCE = 0.000001

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def growth_components(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Decompose each state's population change to the next year into natural increase and implied net migration."""
    next_year_window = Window.partitionBy("state").orderBy("year").rangeBetween(1, 1)
    change = col("change")
    natural_increase = col("births") - col("deaths")
    return (
        _read_headlines(spark, inputs)
        .withColumn(
            "change", F.max("population").over(next_year_window) - col("population")
        )
        .filter(change.isNotNull())
        .select(
            *STATE_YEAR,
            (change * POPULATION_UNIT).cast("double").alias("population_change"),
            safe_rate(change, col("population"), 100).alias("growth_percent"),
            natural_increase.cast("double").alias("natural_increase"),
            (change * POPULATION_UNIT - natural_increase)
            .cast("double")
            .alias("net_migration"),
        )
    )


def rolling_vital_rates(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute each state's rolling rates over five calendar years and its cumulative natural increase."""
    cumulative_window = Window.partitionBy("state").orderBy("year")
    rolling_window = cumulative_window.rangeBetween(-4, Window.currentRow)
    population = F.sum("population").over(rolling_window)
    return full_years(_read_headlines(spark, inputs)).select(
        *STATE_YEAR,
        F.count("*").over(rolling_window).cast("int").alias("years_used"),
        rate(F.sum("births").over(rolling_window), population).alias("birth_rate_5y"),
        rate(F.sum("deaths").over(rolling_window), population).alias("death_rate_5y"),
        F.sum(col("births") - col("deaths"))
        .over(cumulative_window)
        .cast("double")
        .alias("cumulative_increase"),
    )


def top_states_by_rate(
    spark: SparkSession, inputs: Inputs | str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` states by birth rate and by death rate for each year.

    Ties are broken by larger population, then by state name. Spark keeps only each task's top rows
    before the shuffle, so no single task has to process all of a year's states.
    """
    exact_rate = ratio_sort_key(col("events"), col("population"))
    rank_window = Window.partitionBy("source", "year").orderBy(
        exact_rate.desc(), desc("population"), "state"
    )
    return (
        crude_rates(_read_headlines(spark, inputs))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select(
            "source", "year", "place", "state", col("population").cast("double"), "rate"
        )
    )


def rate_outliers(
    spark: SparkSession, inputs: Inputs | str, *, deviations: float = 5.0
) -> DataFrame:
    """Flag years where a state's rate is more than ``deviations`` median absolute deviations from its median."""
    series_window = Window.partitionBy("source", "state")
    abs_deviation = F.abs(col("rate") - col("median_rate"))
    direction = when(col("rate") > col("median_rate"), "high").otherwise("low")
    return (
        crude_rates(_read_headlines(spark, inputs))
        .withColumns(
            {
                "years": F.count("*").over(series_window),
                "median_rate": median("rate").over(series_window),
            }
        )
        .filter(col("years") >= MINIMUM_SERIES_YEARS)
        .withColumn("deviation", median(abs_deviation).over(series_window))
        .filter(abs_deviation > col("deviation") * deviations + OUTLIER_TOLERANCE)
        .select(
            "source", *STATE_YEAR, "rate", "median_rate", direction.alias("direction")
        )
    )


def approx_rate_quantiles(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate quantiles of birth and death rates across states for each year, using mergeable sketches."""
    quantiles = percentile_approx(
        "rate", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        crude_rates(_read_headlines(spark, inputs))
        .groupBy("source", "year")
        .agg(
            F.count("*").alias("states"),
            quantiles.alias("rate"),
            lit(list(percentiles)).alias("percentile"),
        )
        .select("source", "year", "states", inline(arrays_zip("percentile", "rate")))
        .select("source", "year", "percentile", "states", "rate")
    )


def rate_trend_forecast(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Fit a least-squares line to each state's birth and death rate series and forecast one year ahead."""
    slope = regr_slope("rate", "year")
    next_year = F.max("year") + 1
    return (
        crude_rates(_read_headlines(spark, inputs))
        .groupBy("source", "state")
        .agg(
            F.count("*").cast("int").alias("years_used"),
            slope.alias("slope"),
            next_year.alias("forecast_year"),
            (avg("rate") + slope * (next_year - avg("year"))).alias("forecast_rate"),
        )
        .filter(col("years_used") >= MINIMUM_SERIES_YEARS)
    )


def _read_headlines(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    return compute_headlines(read_sources(spark, inputs, CUBES), CUBES)
