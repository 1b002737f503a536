"""Read inputs as streams and upsert streaming aggregates into keyed tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelkit.errors import InputError
from panelkit.sources import files
from panelkit.sources.inputs import (
    CATALOG_PREFIX,
    Inputs,
    conform_to_schema,
    is_csv,
    is_path,
    locate_input,
)
from panelkit.sources.outputs import JobOutput
from panelkit.sources.schemas import SCHEMAS, get_schema_ddl
from panelkit.sources.versioned import KeyedTable


def stream_table(
    spark: SparkSession,
    inputs: Inputs | str,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the input ``name`` as a stream with its declared schema.

    The input can be Parquet, a catalog table, or a streaming DataFrame from any other source.
    """
    location = locate_input(spark, inputs, name)
    if isinstance(location, DataFrame):
        return conform_to_schema(location, SCHEMAS[name], name)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_path(location):
        return conform_to_schema(
            reader.table(location.removeprefix(CATALOG_PREFIX)), SCHEMAS[name], name
        )
    if is_csv(spark, location):
        raise InputError(f"the {name} stream must be Parquet, but {location} is CSV")
    if files.is_file(spark, location):
        # The file stream source requires a directory or glob, so convert a single file path to a glob.
        folder, separator, file_name = location.rpartition("/")
        location = f"{folder}{separator}{{{file_name}}}"
    return reader.schema(get_schema_ddl(name)).parquet(location)


def upsert_streaming_aggregate(
    job_output: JobOutput,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    *,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    start_with: DataFrame | None = None,
    every: int | None = None,
) -> DataFrame:
    """Apply ``finish`` to each micro-batch's updated groups, upsert them into the job's table and return the table.

    The checkpoint stores offsets and running totals. Upserts write each group's new value rather than
    a delta, so replaying a batch after a restart is idempotent.
    """
    table = KeyedTable(job_output.spark, job_output.path(job_output.job), keys)
    if start_with is not None and not table.exists():
        table.upsert(start_with)
    run_batches(
        job_output, aggregate_df, lambda batch_df: table.upsert(finish(batch_df)), every
    )
    if not table.exists():
        table.upsert(finish(job_output.spark.createDataFrame([], aggregate_df.schema)))
    return table.read()


def run_batches(
    job_output: JobOutput,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: int | None,
) -> None:
    """Call ``process_batch`` with the new or updated rows of each micro-batch.

    ``every`` is the trigger interval in seconds; without it, the query processes all available data and stops.
    An unfinished batch is replayed after a restart, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": f"{every} seconds"} if every else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", job_output.path(f"{job_output.job}_checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
