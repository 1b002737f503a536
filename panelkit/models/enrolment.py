"""Forecast each state's primary school enrolment by sex from historical enrolment and births.

A state has up to four time series: students and births for each sex. A log-linear trend is fitted to each, after years
far from a median-based trend are dropped as outliers (typos or duplicates). The state's growth rate is the
precision-weighted mean of the slopes, so births dominate when the enrolment history is short or noisy.
Each student series is extrapolated at that rate from its own mean year and mean log size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lag,
    lit,
    log,
    max_by,
    median,
    percentile_approx,
    regr_slope,
    regr_sxx,
    regr_syy,
    sequence,
    tanh,
    when,
)

from panelkit.functions.exact import truncate_to_long
from panelkit.operators.grid import unpivot_by_sex
from panelkit.operators.reshape import unpivot
from panelkit.operators.tally import amount, compute_figures
from panelkit.sources.inputs import Inputs
from panelkit.sources.outputs import JobOutput
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import BIRTHS, NATION, PANEL_KEY, STATE_YEAR, STUDENTS
from panelkit.workspace import materialize, materialize_with_metrics

# Priors, as standard deviations on the log scale: annual noise, a state's annual growth rate,
# and the difference between its birth and enrolment growth rates.
USUAL_NOISE = 0.02
USUAL_GROWTH = 0.03
BIRTHS_DRIFT = 0.002

# A year is an outlier if it is more than this many median absolute deviations from the median-based trend.
OUTLIER_THRESHOLD = 6

# Soft cap on the log change from a series' mean, so that a bad date centuries ago still gives a finite forecast.
_MAX_CHANGE = 10.0

# Round forecasts to this many decimal places so that summation order doesn't change results between runs.
_DECIMAL_PLACES = 2

_SOURCES = (STUDENTS, BIRTHS)
_SERIES_KEY = ("state", "source", "sex")


def enrolment_forecast(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    cut_off: int = 2016,
    years_ahead: int = 5,
    nation: str = NATION,
) -> DataFrame:
    """Forecast enrolment by state and sex for the years after ``cut_off``, using only data through that year.

    Each row also has the actual enrolment, if reported, and the last observed value as a naive ``baseline``.
    The report includes the median relative error of the forecast and the baseline on those holdout years.
    """
    if years_ahead < 1:
        raise ValueError("a forecast needs at least one year")
    panel = compute_figures(read_sources(spark, inputs, _SOURCES), _SOURCES).filter(
        col("state") != nation
    )
    panel = materialize(
        unpivot_by_sex(
            panel,
            lambda sex: {name: amount(name, sex) for name in _SOURCES},
            keep=STATE_YEAR,
        )
    )
    history = unpivot(
        panel.filter(col("year") <= cut_off),
        PANEL_KEY,
        "source",
        _SOURCES,
        lambda s: {"size": col(s)},
    )
    trends = _with_growth(
        _fit_linear_trends(
            _remove_outliers(history.filter("size > 0").repartition("state"))
        )
    )

    log_change = (
        tanh(col("growth") * (col("year") - col("middle_year")) / _MAX_CHANGE)
        * _MAX_CHANGE
    )
    forecast = (
        trends.filter(col("source") == STUDENTS)
        .withColumn(
            "year", explode(sequence(lit(cut_off + 1), lit(cut_off + years_ahead)))
        )
        .join(panel.filter(col("year") > cut_off), list(PANEL_KEY), "left")
        .select(
            *PANEL_KEY,
            truncate_to_long(col(STUDENTS)).alias(STUDENTS),
            truncate_to_long(col("latest")).alias("baseline"),
            F.round(exp(col("middle") + log_change), _DECIMAL_PLACES).alias(
                "predicted_students"
            ),
        )
    )
    forecast, metrics = materialize_with_metrics(
        forecast,
        held_back_rows=count_if(col(STUDENTS) > 0),
        model_error=_median_relative_error("predicted_students"),
        baseline_error=_median_relative_error("baseline"),
    )
    JobOutput(spark, "enrolment_forecast", output).report(cut_off=cut_off, **metrics)
    return forecast


def _remove_outliers(history: DataFrame) -> DataFrame:
    """Drop years far from a median-based trend (at most half), adding ``log_size`` and the series' ``latest`` size."""
    series_window = Window.partitionBy(*_SERIES_KEY)
    year = col("year")
    log_size = col("log_size")
    ordered_window = series_window.orderBy("year")
    annual_growth = (log_size - lag(log_size).over(ordered_window)) / (
        year - lag(year).over(ordered_window)
    )
    median_growth = coalesce(
        median("step").over(Window.partitionBy("state", "source")), lit(0.0)
    )
    return (
        history.withColumns(
            {
                "log_size": log("size"),
                "latest": max_by("size", "year").over(series_window),
            }
        )
        .withColumn("step", annual_growth)
        .withColumn("level", log_size - median_growth * year)
        .withColumn(
            "distance", F.abs(col("level") - median("level").over(series_window))
        )
        .withColumn(
            "usual_distance",
            greatest(median("distance").over(series_window), lit(USUAL_NOISE / 2)),
        )
        .filter(col("distance") <= OUTLIER_THRESHOLD * col("usual_distance"))
    )


def _fit_linear_trends(history: DataFrame) -> DataFrame:
    """Compute each series' means, least-squares ``slope`` and the slope's ``precision`` (0 for a single year)."""
    sxx = regr_sxx("log_size", "year")
    slope = coalesce(regr_slope("log_size", "year"), lit(0.0))
    residual_sum_squares = regr_syy("log_size", "year") - slope * slope * sxx
    noise_variance = (residual_sum_squares + USUAL_NOISE**2) / greatest(
        count("*") - 1, lit(1)
    )
    drift_variance = when(col("source") == BIRTHS, BIRTHS_DRIFT**2).otherwise(0.0)
    return history.groupBy(*_SERIES_KEY).agg(
        F.max("latest").alias("latest"),
        avg("year").alias("middle_year"),
        avg("log_size").alias("middle"),
        slope.alias("slope"),
        (sxx / (noise_variance + drift_variance * sxx)).alias("precision"),
    )


def _with_growth(trends: DataFrame) -> DataFrame:
    state_window = Window.partitionBy("state")
    precision = col("precision")
    total_precision = F.sum(precision).over(state_window) + USUAL_GROWTH**-2
    return trends.withColumn(
        "growth", F.sum(precision * col("slope")).over(state_window) / total_precision
    )


def _median_relative_error(prediction_col: str) -> Column:
    actual = col(STUDENTS)
    return percentile_approx(
        when(actual > 0, F.abs(col(prediction_col) - actual) / actual), 0.5
    )
