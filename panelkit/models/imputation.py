"""Impute yearly deaths per state, so that a missing report gets a plausible estimate instead of zero.

The log death rate is modelled in two parts. A global regression on age structure and year is fitted across
all states, and is the only estimate for a state that never reports. A per-state correction then adds the
median residual of that state's nearby years, which is robust to data entry errors and duplicates.
"""

from math import log

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    least,
    lit,
    median,
    percentile,
    percentile_approx,
    tanh,
    when,
)

from panelkit.functions.rates import safe_rate
from panelkit.operators.ages import AGE_GROUPS, figures_with_ages
from panelkit.operators.tally import headline
from panelkit.sources.inputs import Inputs
from panelkit.sources.outputs import JobOutput
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import DEATHS, POPULATION, STATE_YEAR
from panelkit.workspace import materialize_with_metrics

HOLDOUT_MODULUS = 5
WINDOW_YEARS = 4
FEATURES = ("year", "children_share", "seniors_share")

# The year trend saturates on this time scale, so that predictions stay finite for outlier dates centuries away.
TREND_YEARS = 100

# Fallback deaths per 1000 persons, used when there is no training data.
DEFAULT_DEATH_RATE = 7.0

# Fitted values are rounded to this many places, so that reruns are reproducible regardless of summation order.
_DECIMAL_PLACES = 6


def death_count_imputation(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    misprint_factor: float | None = None,
) -> DataFrame:
    """Predict deaths for every state and year that has a population.

    Deaths in every fifth year are held out from training. The report gives the median relative error on this
    holdout set, for the model and for a flat-rate baseline. If ``misprint_factor`` is set, a population more than
    that factor above or below its rolling median is treated as an outlier and replaced by the median.
    """
    features_df, metrics = materialize_with_metrics(
        _build_features(
            read_sources(spark, inputs, [POPULATION, DEATHS]), misprint_factor
        ),
        examples=count("log_rate"),
        flat_rate=safe_rate(
            F.sum("known_deaths"),
            F.sum(when(isnotnull("known_deaths"), col("population"))),
        ),
        **{name: avg(name) for name in FEATURES},
    )
    years, *shares = (
        coalesce(col(name) - round(metrics[name] or 0, _DECIMAL_PLACES), lit(0.0))
        for name in FEATURES
    )
    centred_features = [tanh(years / TREND_YEARS) * TREND_YEARS, *shares]
    global_log_rate = (
        _fit_log_rate(features_df, centred_features)
        if metrics["examples"]
        else lit(log(DEFAULT_DEATH_RATE))
    )
    residual = col("log_rate") - global_log_rate
    state_offset = coalesce(
        _rolling_median(residual),
        median(residual).over(Window.partitionBy("state")),
        lit(0.0),
    )
    predictions_df, holdout_metrics = materialize_with_metrics(
        features_df.withColumn(
            "predicted_deaths", col("exposure") * exp(global_log_rate + state_offset)
        ),
        held_out_rows=count_if(_is_scored()),
        model_error=_median_relative_error(col("predicted_deaths")),
        baseline_error=_median_relative_error(
            col("population") * lit(metrics["flat_rate"])
        ),
    )
    JobOutput(spark, "death_count_imputation", output).report(**holdout_metrics)
    return predictions_df.select(
        *STATE_YEAR, "deaths", "is_held_out", "predicted_deaths"
    )


def _build_features(df: DataFrame, misprint_factor: float | None) -> DataFrame:
    """Build one feature row per populated state-year. Held-out deaths appear only in ``deaths``, to avoid leakage."""
    group_totals = {group: headline(group) for group in AGE_GROUPS}
    all_ages_total = when(
        least(*group_totals.values()) >= 0, sum(group_totals.values())
    )
    population = col("population")
    is_held_out = col("year") % HOLDOUT_MODULUS == 0
    median_population = col("usual_population")
    is_plausible = (
        F.abs(F.log(population / median_population)) <= log(misprint_factor)
        if misprint_factor
        else lit(True)
    )
    return (
        figures_with_ages(df, [POPULATION, DEATHS])
        .select(
            *STATE_YEAR,
            *(
                headline(source).cast("double").alias(source)
                for source in (POPULATION, DEATHS)
            ),
            *(
                safe_rate(group_totals[group], all_ages_total).alias(f"{group}_share")
                for group in ("children", "seniors")
            ),
            is_held_out.alias("is_held_out"),
        )
        .filter(population > 0)
        .withColumn("known_deaths", when(~is_held_out, col("deaths")))
        .withColumn("usual_population", _rolling_median(population))
        .withColumn(
            "exposure", when(is_plausible, population).otherwise(median_population)
        )
        .withColumn("log_rate", F.log(col("known_deaths") / col("exposure")))
    )


def _fit_log_rate(df: DataFrame, features: list[Column]) -> Column:
    """Fit a linear regression to the log rate and return its prediction as a column expression."""
    training_df = df.filter("log_rate IS NOT NULL").select(
        "log_rate", array_to_vector(array(*features)).alias("features")
    )
    model = LinearRegression(labelCol="log_rate", solver="normal", regParam=0.01).fit(
        training_df
    )
    terms = (
        feature * round(float(weight), _DECIMAL_PLACES)
        for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, _DECIMAL_PLACES)))


def _rolling_median(value: Column) -> Column:
    window = (
        Window.partitionBy("state")
        .orderBy("year")
        .rangeBetween(-WINDOW_YEARS, WINDOW_YEARS)
    )
    return percentile(value, 0.5).over(window)


def _is_scored() -> Column:
    return col("is_held_out") & (col("deaths") > 0)


def _median_relative_error(prediction: Column) -> Column:
    return percentile_approx(
        when(_is_scored(), F.abs(prediction - col("deaths")) / col("deaths")), 0.5
    )
