"""Inspect paths and read or write small text files on any file system Spark can access. Nothing here deletes data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from panelkit.errors import OutputError


def _resolve(spark: SparkSession, path: str):
    # Look up the class by its full name: chained attribute access would cost one JVM call per dot.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute form of ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory, recursively."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_listed_files(scan_df: DataFrame) -> int:
    """Count the input files Spark has listed for a scan, including empty files."""
    return len(scan_df._jdf.inputFiles())


def listed(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file listed for a scan, formatted as in Spark's ``binaryFile`` source."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    unescaped = url_decode(replace("value", lit("+"), lit("%2B")))
    return DataFrame(dataset.toDF(), spark).select(
        regexp_replace(unescaped, "^([^/]*:)///", "$1/").alias("path")
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory written by this run to its final path, which must not already exist."""
    file_system, source = _resolve(spark, path)
    _, target = _resolve(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OutputError(f"{path} can't be renamed to {new_path}")
