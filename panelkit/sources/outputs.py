"""Write a job's tables, CSV exports and report."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count

from panelkit.errors import OutputError
from panelkit.functions.csv_text import BYTE_ORDER_MARK, UTF_8
from panelkit.sources import files
from panelkit.workspace import make_unique_path, materialize

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

# Most readers can't split a CSV file with quoted line breaks, so file size must stay bounded as the table grows.
ROWS_PER_CSV_FILE = 2_000_000

# Glob matching the data files, partition directories and marker files that Spark writes.
_SPARK_OUTPUT = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that emits a ``_SUCCESS`` marker, even if markers are disabled on the cluster."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that may overwrite only this library's own previous output at ``path``.

    Ownership is recorded in a hidden marker file, created next to the directory before the first write.
    """
    spark = df.sparkSession
    parent, slash, name = path.rstrip("/").rpartition("/")
    ownership_marker = f"{parent}{slash}.{name}.panelkit"
    if not files.exists(spark, path):
        files.write_text_file(spark, ownership_marker, "")
    elif not files.exists(spark, ownership_marker) or not _contains_only_spark_output(
        spark, path
    ):
        raise OutputError(
            f"{path} holds something other than an earlier result; choose another output"
        )
    return create_writer(df).mode("overwrite")


def _contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    return files.count_matches(spark, f"{path}/*") == files.count_matches(
        spark, f"{path}/{_SPARK_OUTPUT}"
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    create_overwrite_writer(df, path).parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    filters: Mapping[str, Sequence[int | str]],
) -> DataFrame:
    """Overwrite the partitions of a Parquet table that match ``filters``, or the whole table if there are no filters.

    Returns the whole table. Partition values must be plain words or numbers, and few enough to collect to the driver.
    """
    for column, values in filters.items():
        df = df.filter(col(column).isin(list(values)))
    output_df = materialize(df) if filters else df
    writer = create_overwrite_writer(
        output_df.hint("rebalance", *partition_by), path
    ).partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic" if filters else "static").parquet(
        path
    )
    if filters:
        _clear_stale_partitions(output_df, path, partition_by, filters)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _clear_stale_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    filters: Mapping[str, Sequence[int | str]],
) -> None:
    """Truncate the selected partitions that received no new rows, since a dynamic overwrite leaves them untouched."""
    written_partitions = tuple(
        _partition_folder(row.asDict())
        for row in df.select(*partition_by).distinct().collect()
    )
    globs = {
        name: "{" + ",".join(map(str, filters[name])) + "}" if name in filters else "*"
        for name in partition_by
    }
    for partition_path in files.matches(
        df.sparkSession, path + _partition_folder(globs)
    ):
        if not partition_path.endswith(written_partitions):
            df.drop(*partition_by).limit(0).write.parquet(
                partition_path, mode="overwrite"
            )


def _partition_folder(partition_spec: Mapping[str, object]) -> str:
    return "".join(f"/{name}={value}" for name, value in partition_spec.items())


def write_csv(
    df: DataFrame,
    path: str,
    *,
    bom: bool = False,
    encoding: str = UTF_8,
    gzipped: bool = False,
) -> int:
    """Overwrite a directory of CSV files, each with a header and nulls as empty fields, and return the row count.

    Reading the files in name order preserves the row order of ``df``. With ``bom``, every file starts with a
    byte order mark, without which spreadsheets misread accented characters. ``gzipped`` files end in ``.csv.gz``.
    """
    if bom:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    observation = Observation()
    df = df.observe(observation, count("*").alias("rows"))
    compression_options = (
        {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"} if gzipped else {}
    )
    create_overwrite_writer(df, path).options(
        maxRecordsPerFile=ROWS_PER_CSV_FILE, **compression_options
    ).csv(
        path,
        header=True,
        encoding=encoding,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


class JobOutput:
    """A job's output directory, with one subdirectory per result and a JSON report.

    If ``folder`` is omitted, a unique path under the session's shared directory is used.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = folder or make_unique_path(spark, job)

    def path(self, name: str) -> str:
        """Return the output path of the result ``name``."""
        return f"{self.folder}/{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        return write_table(df, self.path(name))

    def csv(self, df: DataFrame, name: str, *, bom: bool = False) -> int:
        """Export ``df`` as UTF-8 CSV and return its row count."""
        return write_csv(df, self.path(name), bom=bom)

    def report(self, **metrics) -> None:
        """Log the run's metrics and write them to ``<job>.json`` for a scheduler to read."""
        text = json.dumps(
            {"job": self.job, "output": self.folder, **metrics},
            ensure_ascii=False,
            default=str,
        )
        log.info(text)
        files.write_text_file(self.spark, self.path(f"{self.job}.json"), text + "\n")
