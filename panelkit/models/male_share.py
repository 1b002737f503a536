"""Model the male share of births and deaths, as a better basis for splitting totals than population alone."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, when

from panelkit.functions.rates import nearest_ratio
from panelkit.operators.tally import EVENTS, amount, compute_figures, unpivot_by_event
from panelkit.sources.inputs import Inputs
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import (
    CUBES,
    FEMALE,
    MALE,
    POPULATION,
    STATE_YEAR,
    VITAL_EVENTS,
)
from panelkit.workspace import materialize_with_metrics


def male_share_model(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Predict the male share of births and of deaths from the male share of the population.

    For each source, a logistic regression is fitted to the state-years that report both sexes, weighted
    by their counts. This requires at least two distinct population shares; otherwise the prediction is null.
    """
    shares_df = unpivot_by_event(
        compute_figures(read_sources(spark, inputs, CUBES), CUBES)
    ).select(
        "source",
        *STATE_YEAR,
        _male_share(POPULATION).alias("population_share"),
        _male_share(EVENTS).alias("label"),
        (amount(EVENTS, MALE) + amount(EVENTS, FEMALE)).cast("double").alias("weight"),
    )
    is_training = col("label").isNotNull()

    def has_distinct_shares(source: str) -> Column:
        share = when(is_training & (col("source") == source), col("population_share"))
        return F.min(share) < F.max(share)

    shares_df, is_trainable = materialize_with_metrics(
        shares_df.filter("population_share IS NOT NULL"),
        **{source: has_distinct_shares(source) for source in VITAL_EVENTS},
    )
    predicted = lit(None).cast("double")
    for source in filter(is_trainable.get, VITAL_EVENTS):
        is_source = col("source") == source
        predicted = when(
            is_source, _fit_share_curve(shares_df.filter(is_source & is_training))
        ).otherwise(predicted)
    return shares_df.select(
        "source",
        *STATE_YEAR,
        "population_share",
        is_training.alias("is_training"),
        predicted.alias("predicted_share"),
    )


def _male_share(source: str) -> Column:
    """Return the male share of a source, or null unless the amounts for both sexes are positive."""
    males = amount(source, MALE)
    females = amount(source, FEMALE)
    return when((males > 0) & (females > 0), nearest_ratio(males, males + females))


def _fit_share_curve(training_df: DataFrame) -> Column:
    """Fit a maximum-likelihood logistic curve and return it as an expression over ``population_share``."""
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", tol=1e-8, maxIter=100
    )
    model = regression.fit(
        training_df.select(
            "label",
            "weight",
            array_to_vector(array("population_share")).alias("features"),
        )
    )
    log_odds = col("population_share") * float(model.coefficients[0]) + model.intercept
    return 1 / (1 + exp(-log_odds))
