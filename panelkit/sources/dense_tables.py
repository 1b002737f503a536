"""Highly compressed Parquet tables, such as the cubes, where repeated labels shrink a row to two or three bytes.

Spark sizes tasks by bytes, so a default split of such a table has tens of millions of rows. Sorting or aggregating
that many rows exceeds a task's memory.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.sources import files
from panelkit.workspace import make_unique_path

# About a million cube rows. Row groups are never split.
SPLIT_BYTES = 2 << 20


def read_dense(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table in splits of at most :data:`SPLIT_BYTES` without changing the session's configuration.

    Split size is determined by the session that created the scan, so large tables are read in a separate session.
    """
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    if files.exists(spark, path) and files.total_bytes(spark, path) <= SPLIT_BYTES:
        return df
    scan_session = spark.newSession()
    split_conf = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 8,
    }
    for key, value in (
        dict(spark.conf.getAll.items() - scan_session.conf.getAll.items()) | split_conf
    ).items():
        if scan_session.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    view_name = f"dense_{uuid.uuid4().hex}"
    scan_session.read.schema(df.schema).parquet(path).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def store_dense(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory. A checkpoint would store every row's labels in full."""
    path = make_unique_path(df.sparkSession, name)
    df.write.parquet(path)
    return read_dense(df.sparkSession, path, df.schema)


def count_scan_tasks(rows: DataFrame) -> int:
    """Return the number of scan tasks for ``rows`` or the default parallelism, whichever is greater.

    Using this as the shuffle partition count keeps the rows per task as low as in the scan.
    """
    return max(
        rows.select().rdd.getNumPartitions(),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
