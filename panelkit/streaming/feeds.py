"""Streaming jobs for the revision feed and file deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    sha2,
    spark_partition_id,
    struct,
    to_date,
)

from panelkit.operators.delivered_files import parse_files
from panelkit.operators.hot_keys import MAX_SALTS
from panelkit.operators.revisions import (
    EVENT_CELL_KEY,
    PRECEDENCE_COLUMNS,
    clean_revisions,
)
from panelkit.sources.inputs import Inputs, as_inputs
from panelkit.sources.outputs import JobOutput
from panelkit.streaming.runner import upsert_streaming_aggregate, stream_table


def stream_latest_revisions(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: int | None = None,
) -> DataFrame:
    """Track each cell's latest revision and revision count, handling late and duplicate messages."""
    keys = ["dataset", *EVENT_CELL_KEY]
    latest_df = (
        _stream_revisions(spark, inputs, files_per_batch)
        .filter("is_usable")
        .withColumnRenamed("source", "dataset")
        .transform(_deduplicate_revisions)
        .groupBy(*keys)
        .agg(
            F.max(struct(*PRECEDENCE_COLUMNS, "withdrawn", "amount")).alias("latest"),
            count("*").alias("revisions"),
        )
        .select(
            *keys,
            "latest.revision_id",
            "latest.issued_at",
            "latest.withdrawn",
            "latest.amount",
            "revisions",
        )
    )
    return upsert_streaming_aggregate(
        JobOutput(spark, "stream_latest_revisions", output),
        latest_df,
        keys,
        every=every,
    )


def stream_revision_activity(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: int | None = None,
) -> DataFrame:
    """Count revisions, withdrawals and unusable messages per dataset and issue day, deduplicated by revision ID."""
    activity_df = (
        _stream_revisions(spark, inputs, files_per_batch)
        .select(
            "revision_id",
            col("source").alias("dataset"),
            to_date("issued_at").alias("issue_day"),
            "withdrawn",
            "is_usable",
        )
        .transform(_deduplicate_revisions)
        .groupBy("dataset", "issue_day")
        .agg(
            count("*").alias("revisions"),
            count_if("withdrawn").alias("withdrawals"),
            count_if(~col("is_usable")).alias("unusable"),
        )
    )
    return upsert_streaming_aggregate(
        JobOutput(spark, "stream_revision_activity", output),
        activity_df,
        ["dataset", "issue_day"],
        every=every,
    )


def stream_delivery_register(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: int | None = None,
) -> DataFrame:
    """Register and validate incoming files, detecting duplicates resent under a different ID or name.

    Byte-identical files within a dataset are registered under the earliest delivery. They are matched
    by SHA-256 checksum, so file content is never shuffled or kept in streaming state.
    """
    keys = ["dataset", "checksum"]
    deliveries_df = stream_table(spark, inputs, "deliveries", files_per_batch)
    register_df = (
        parse_files(deliveries_df.withColumn("checksum", sha2("content", 256)))
        .select(
            *keys,
            struct("received_at", "file_id").alias("arrival"),
            array_size("records").cast("long").alias("records"),
        )
        .groupBy(*keys)
        .agg(
            F.min("arrival").alias("first"),
            count("*").alias("copies"),
            F.max("records").alias("records"),
        )
        .withColumn("is_sound", isnotnull("records"))
        .select(
            "first.file_id",
            "dataset",
            "first.received_at",
            "copies",
            "is_sound",
            "records",
            "checksum",
        )
    )
    return upsert_streaming_aggregate(
        JobOutput(spark, "stream_delivery_register", output),
        register_df,
        keys,
        every=every,
    ).drop("checksum")


def _stream_revisions(
    spark: SparkSession, inputs: Inputs | str, files_per_batch: int | None
) -> DataFrame:
    inputs = as_inputs(inputs)
    raw_df = stream_table(spark, inputs, "revisions", files_per_batch)
    return clean_revisions(raw_df, inputs.date_formats, inputs.spellings)


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate by revision ID, keeping the first occurrence.

    Streaming deduplication happens only after the shuffle, so a heavily resent message would create a
    hot key and overload one task. Deduplicating on a salted key first limits that skew.
    """
    salted_df = revisions.withColumn("salt", spark_partition_id() % MAX_SALTS)
    return (
        salted_df.dropDuplicates(["revision_id", "salt"])
        .drop("salt")
        .dropDuplicates(["revision_id"])
    )
