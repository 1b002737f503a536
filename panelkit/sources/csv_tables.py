"""Read large CSV tables that have a header row.

For many small files with differing layouts, see :mod:`panelkit.sources.deliveries`.
"""

import csv
from itertools import accumulate
from operator import xor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, lit, raise_error, size, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from panelkit.errors import InputError
from panelkit.functions.csv_text import has_valid_quoting, null_if_missing, split_fields
from panelkit.layouts import UNTYPED
from panelkit.operators.reshape import with_columns_evaluated_once
from panelkit.sources.csv_records import (
    FileScanResult,
    read_lines,
    read_records,
    scan_files,
)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, directory or glob as string columns, converting missing-value tokens to null.

    Each file is decoded as UTF-8 if it is entirely valid UTF-8, and as Latin-1 otherwise. Column names are preserved
    exactly, even if they differ only in case. The job fails, naming the file, on a mismatched header, an unclosed
    or misplaced quote, or a record with more fields than the header.
    """
    scan_result = scan_files(spark, path)
    header = _common_header(spark, scan_result)
    record = col("record")
    fields = col("fields")
    is_header = col("is_header")
    records_df = with_columns_evaluated_once(
        read_records(spark, scan_result, len(header)),
        fields=when(has_valid_quoting(record), split_fields(record)),
    )
    error_message = (
        when(fields.isNull(), "a quote is out of place in ")
        .when(
            is_header & (fields != lit(header)), "there are different headers, as in "
        )
        .when(size(fields) > len(header), "a record is longer than the header of ")
    )
    is_data = when(error_message.isNull(), ~is_header).otherwise(
        raise_error(concat(error_message, "file"))
    )
    columns = (
        null_if_missing(get(fields, index)).alias(
            f"field_{index}", metadata={UNTYPED: True}
        )
        for index in range(len(header))
    )
    return records_df.filter(is_data).select(*columns).toDF(*header)


def read_export(
    spark: SparkSession, path: str, schema: StructType, *, verbatim: bool = False
) -> DataFrame:
    """Read a directory written by :func:`panelkit.sources.outputs.write_csv`, casting to the original ``schema``.

    The files are well-formed and bounded in size, so Spark's built-in reader can read each without splitting it.
    Missing-value tokens such as ``NA`` are read as null. With ``verbatim``, only empty fields are.
    """
    positional_names = [f"field_{index}" for index in range(len(schema))]
    # Spark warns for every file whose header differs from these names, but rejects names that differ only in case.
    names = (
        schema.names
        if len(set(map(str.lower, schema.names))) == len(schema)
        else positional_names
    )
    string_schema = StructType([StructField(name, StringType()) for name in names])
    df = spark.read.csv(
        path, string_schema, header=True, multiLine=True, escape='"'
    ).toDF(*positional_names)
    columns = (
        map(col, df.columns)
        if verbatim
        else (null_if_missing(df[name]) for name in df.columns)
    )
    return df.select(
        *(column.cast(field.dataType) for column, field in zip(columns, schema))
    ).toDF(*schema.names)


def _common_header(spark: SparkSession, scan_result: FileScanResult) -> list[str]:
    """Return one file's header as the expected header for all files.

    One file with a different checksum, if any, is validated eagerly; the rest are validated as they are read.
    """
    file_info = struct("checksum", "encoding", "file")
    first, last = (
        scan_result.splits.filter("header_id IS NOT NULL")
        .agg(F.min(file_info), F.max(file_info))
        .first()
    )
    if first is None:
        raise InputError(f"{scan_result.path} has no header")
    header = _read_header(spark, first.file, first.encoding)
    if (
        last.checksum != first.checksum
        and (other_header := _read_header(spark, last.file, last.encoding)) != header
    ):
        raise InputError(
            f"{first.file} and {last.file} have different headers: {header} and {other_header}"
        )
    return header


def _read_header(spark: SparkSession, file: str, encoding: str) -> list[str]:
    """Read a file's column names verbatim. The header may span multiple lines."""
    lines_df = read_lines(spark, _escape_glob_path(file)).select(
        col("line").cast("binary"), "toggles"
    )
    line_limit = 16
    while True:
        head = lines_df.head(line_limit)
        lines = [row.line.decode(encoding) + "\n" for row in head]
        in_quotes = accumulate((row.toggles for row in head), xor)
        if len(head) < line_limit or any(
            line.strip("\r\n") and not is_open
            for line, is_open in zip(lines, in_quotes)
        ):
            try:
                return next(filter(None, csv.reader(lines)))
            except csv.Error as error:
                raise InputError(
                    f"the header of {file} can't be read: {error}"
                ) from error
        line_limit *= 8


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so Spark treats it as a literal path."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in unquote(uri))
