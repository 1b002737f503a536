"""Cluster states into demographic types by their median birth and death rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    median,
    stddev_pop,
    when,
)

from panelkit.errors import InputError
from panelkit.functions.rates import nearest_ratio
from panelkit.operators.series import MINIMUM_SERIES_YEARS, full_years
from panelkit.operators.tally import compute_headlines
from panelkit.sources.inputs import Inputs
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import CUBES
from panelkit.workspace import materialize_with_metrics

RATES = ("birth_rate", "death_rate")
POINTS_PER_TASK = 500_000

# An initialization can leave a cluster empty, most often near an outlier state; if so, retry with the next seed.
SEEDS = range(1, 21)

Centroid = tuple[float, ...]


def state_profile_clusters(
    spark: SparkSession, inputs: Inputs | str, *, clusters: int = 5
) -> DataFrame:
    """Cluster the states with at least five full years by their median birth and death rates.

    Runs k-means on rates scaled by their standard deviations. Clusters are numbered from 0 by ascending
    birth rate, and assignments don't depend on how the input is ordered or partitioned.
    """
    population = col("population")
    profiles = (
        full_years(compute_headlines(read_sources(spark, inputs, CUBES), CUBES))
        .groupBy("state")
        .agg(
            median(nearest_ratio(col("births"), population)).alias("birth_rate"),
            median(nearest_ratio(col("deaths"), population)).alias("death_rate"),
            count("*").alias("years"),
        )
        .filter(col("years") >= MINIMUM_SERIES_YEARS)
        .drop("years")
    )
    stddevs = {
        name: when(F.min(name) < F.max(name), stddev_pop(name)) for name in RATES
    }
    profiles, metrics = materialize_with_metrics(profiles, states=count("*"), **stddevs)
    # Round the standard deviations because their last digits depend on summation order.
    scaled_rates = [
        col(name) / float(f"{metrics[name]:.8g}") if metrics[name] else lit(0.0)
        for name in RATES
    ]
    centroids = _fit_centroids(
        profiles.select(array(*scaled_rates).alias("point")),
        metrics["states"],
        clusters,
    )
    return profiles.withColumn(
        "cluster", _nearest_centroid_index(scaled_rates, centroids)
    )


def _fit_centroids(points: DataFrame, n_points: int, n_clusters: int) -> list[Centroid]:
    """Fit k-means and return the centroids in ascending order, with no empty clusters."""
    # k-means initialization samples by row position, so partitioning and order must depend only on the data.
    weighted_df = (
        points.repartition(n_points // POINTS_PER_TASK + 1, "point")
        .groupBy("point")
        .count()
    )
    weighted_df, counts = materialize_with_metrics(
        weighted_df.sortWithinPartitions("point"), distinct=count("*")
    )
    if counts["distinct"] <= n_clusters:
        return sorted(tuple(row.point) for row in weighted_df.collect())
    training_df = weighted_df.select(
        array_to_vector(col("point")).alias("features"), "count"
    )
    for seed in SEEDS:
        k_means = KMeans(
            k=n_clusters,
            weightCol="count",
            seed=seed,
            initSteps=1 + seed,
            tol=1e-6,
            maxIter=300,
        )
        model = k_means.fit(training_df)
        if sum(map(bool, model.summary.clusterSizes)) == n_clusters:
            return sorted(
                tuple(map(float, centroid)) for centroid in model.clusterCenters()
            )
    raise InputError(
        f"none of {len(SEEDS)} starts found {n_clusters} types among the states; ask for fewer"
    )


def _nearest_centroid_index(
    features: list[Column], centroids: list[Centroid]
) -> Column:
    distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    ).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
