"""Reports on state and sex label spellings, and on name mismatches that exclude a state from the panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, when

from panelkit.functions.exact import zero_if_null
from panelkit.operators.chains import resolve_alias_chains
from panelkit.operators.hot_keys import with_group_aggregates
from panelkit.operators.reshape import union_all
from panelkit.operators.spelling import find_nearest_names
from panelkit.operators.tally import aggregate_long
from panelkit.sources.inputs import Inputs, read_aliases, read_targets
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import KNOWN_SEXES, POPULATION, ROW_COUNT_NAMES, SOURCES
from panelkit.workspace import materialize


def state_label_map(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """List every state spelling with its normalized form and row count, and flag the most frequent one per state."""
    rows = read_sources(spark, inputs, SOURCES).withColumn("spelling", col("state"))
    by_source = aggregate_long(rows, ["state"], flags=["spelling"])
    spellings = materialize(
        by_source.groupBy("spelling", "state").agg(
            F.sum("row_count").alias("row_count")
        )
    )
    sort_key = struct((-col("row_count")).alias("rarity"), "spelling")
    return with_group_aggregates(
        spellings, ["state"], "spelling", {"usual": (F.min, sort_key)}
    ).select(
        "spelling",
        "state",
        "row_count",
        (col("usual.spelling") == col("spelling")).alias("is_usual"),
    )


def sex_label_map(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """List each source's sex labels with their normalized form, and flag unrecognized ones that no panel can use."""
    rows = read_sources(spark, inputs, SOURCES).withColumn("spelling", col("sex"))
    return aggregate_long(rows, ["sex"], flags=["spelling"]).select(
        "source",
        "spelling",
        "sex",
        col("sex").isin(*KNOWN_SEXES).alias("is_known"),
        "row_count",
        col("amount").cast("double").alias("total"),
    )


def state_coverage(
    spark: SparkSession, inputs: Inputs | str, *, states: Sequence[str] | None = None
) -> DataFrame:
    """Compare the target states with those in the data, to catch spelling mismatches that leave a state all zeros."""
    count_columns = [ROW_COUNT_NAMES[source] for source in SOURCES]
    status = (
        when(~col("is_target"), "not_targeted")
        .when(greatest(*count_columns) == 0, "no_data")
        .when(least(*count_columns) > 0, "complete")
        .otherwise("incomplete")
    )
    return _state_names(spark, inputs, SOURCES, states).select(
        "state", *count_columns, status.alias("status")
    )


def alias_suggestions(
    spark: SparkSession, inputs: Inputs | str, *, states: Sequence[str] | None = None
) -> DataFrame:
    """Suggest a spelling from the data for each target state that matches no population row.

    The suggestion is the nearest non-target name within an edit distance of two. Ties are broken
    by highest row count, then by name.
    """
    names = materialize(_state_names(spark, inputs, [POPULATION], states))
    unmatched = names.filter("population_rows = 0").select(col("state").alias("name"))
    candidates = (
        names.filter("NOT is_target")
        .select("state", "population_rows")
        .toDF("candidate", "weight")
    )
    return unmatched.join(
        find_nearest_names(unmatched, candidates), "name", "left"
    ).toDF("state", "suggestion", "distance")


def alias_chain_resolution(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Resolve chains of state aliases to their final name, and flag cycles."""
    return resolve_alias_chains(read_aliases(spark, inputs))


def _state_names(
    spark: SparkSession,
    inputs: Inputs | str,
    sources: Sequence[str],
    states: Sequence[str] | None,
) -> DataFrame:
    """Return every state in the target list or in ``sources``, with ``is_target`` and each source's row count."""
    targets = read_targets(spark, inputs, states).select(
        "state", lit(True).alias("is_target")
    )
    counts = [
        zero_if_null(F.sum(when(col("source") == source, col("row_count")))).alias(
            ROW_COUNT_NAMES[source]
        )
        for source in sources
    ]
    all_states = union_all(
        [aggregate_long(read_sources(spark, inputs, sources), ["state"]), targets]
    )
    return all_states.groupBy("state").agg(
        (count("is_target") > 0).alias("is_target"), *counts
    )
