"""Rates and other measures derived from population, births and deaths."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from panelkit.vocabulary import POPULATION_UNIT


def rate(count: Column, denominator: Column, multiplier: float = 1.0) -> Column:
    """Return ``count / denominator * multiplier`` as a double, or null if ``denominator`` is 0."""
    return try_divide(count.cast("double"), denominator.cast("double")) * multiplier


def nearest_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the double nearest to a ratio of amounts. Divides in millionths so equal ratios give equal doubles."""
    return rate(numerator * 1_000_000, denominator * 1_000_000)


def safe_rate(count: Column, denominator: Column, multiplier: float = 1.0) -> Column:
    """Like :func:`rate`, but return null unless ``denominator`` is positive."""
    return when(denominator > 0, rate(count, denominator, multiplier))


def build_vital_rate_columns(
    population: Column,
    births: Column,
    deaths: Column,
    population_unit: float = POPULATION_UNIT,
    natural_increase: Column | None = None,
) -> list[Column]:
    """Build the rates table columns: the input amounts, birth and death rates per 1000 persons, and natural increase.

    Subtracting doubles is inexact, so pass a precomputed ``natural_increase`` when the inputs aren't decimal amounts.
    """
    multiplier = 1000 / population_unit
    return [
        population.cast("double").alias("population"),
        births.cast("double").alias("live_births"),
        deaths.cast("double").alias("deaths"),
        safe_rate(births, population, multiplier).alias("birth_rate"),
        safe_rate(deaths, population, multiplier).alias("death_rate"),
        (births - deaths if natural_increase is None else natural_increase)
        .cast("double")
        .alias("natural_increase"),
    ]
