"""Read records from CSV files of any size, split by split, even when quoted fields contain line breaks.

A line with an odd number of quotes (a toggle) opens or closes a multiline field. An initial scan counts the toggles
in each split to determine whether the split starts or ends inside a record. Only the lines of records that cross
a split boundary are shuffled; all other lines are concatenated within their partition.

The same scan validates that these toggles can alternately open and close a field, so two stray quotes fail the
job before the lines between them are buffered.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    decode,
    expr,
    is_valid_utf8,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from panelkit.errors import InputError
from panelkit.functions.csv_text import (
    LATIN_1,
    MAX_RECORD_BYTES,
    UTF_8,
    has_valid_quoting,
)
from panelkit.workspace import materialize_with_metrics

# Broadcast split metadata (about 100 bytes each) for at most this many splits. A million 128 MB splits is 128 TB.
MAX_BROADCAST_SPLITS = 1_000_000

_CHECKSUM_RANGE = 2**32

_ERROR_MESSAGES = {
    "is_unclosed": "a quote is never closed",
    "is_misplaced": "a quote is out of place",
    "is_endless": "a quoted field is too long for a task",
}

# Unless this is set, Spark's split boundaries depend on the current number of executors.
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


class FileScanResult(NamedTuple):
    """Metadata from a scan of the files at ``path``. ``splits`` has one row per non-empty split."""

    path: str
    splits: DataFrame
    n_splits: int
    has_line_breaks: bool
    has_crossing_records: bool


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each undecoded ``line`` with its ``file``, split ``offset`` and a ``line_id`` increasing within a split."""
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return spark.read.text(path, lineSep="\n").select(
        line.alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
        col("_metadata.file_block_length").alias("length"),
        monotonically_increasing_id().alias("line_id"),
        (line.contains('"') & (quote_count % 2 == 1)).alias("toggles"),
    )


def scan_files(spark: SparkSession, path: str) -> FileScanResult:
    """Detect each file's encoding, its header line, and the records that cross split boundaries.

    Raises ``InputError`` on an unclosed quote, or on a cross-split record that is badly quoted or far too long.
    Later scans must produce the same splits, so this pins the session's minimum number of file partitions.
    """
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    line_id = col("line_id")
    toggles = col("toggles")
    is_non_empty = ~col("line").isin("", "\r")
    # The minimum of this value encodes the first line's checksum. Unlike a string, a number aggregates without a sort.
    packed_checksum = line_id % 2**31 * _CHECKSUM_RANGE + crc32("line")
    can_open = toggles & has_valid_quoting(concat("line", lit('"')))
    can_close = toggles & has_valid_quoting(concat(lit('"'), "line", lit("\n")))
    split_stats = (
        read_lines(spark, path)
        .groupBy("file", "offset", "length")
        .agg(
            bool_and(is_valid_utf8("line")).alias("is_utf8"),
            F.min(line_id).alias("first_id"),
            F.max(line_id).alias("last_id"),
            count_if(toggles).alias("toggles"),
            F.min(when(toggles, line_id)).alias("first_toggle"),
            F.max(when(toggles, line_id)).alias("last_toggle"),
            F.min(when(can_close, line_id)).alias("first_closing"),
            F.max(when(can_open, line_id)).alias("last_opening"),
            F.min(when(is_non_empty, line_id)).alias("first_filled"),
            (F.min(when(is_non_empty, packed_checksum)) % _CHECKSUM_RANGE).alias(
                "checksum"
            ),
        )
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_toggles = coalesce(F.sum(toggles).over(preceding_window), lit(0))
    starts_in_quotes = prior_toggles % 2 == 1
    ends_in_quotes = (prior_toggles + toggles) % 2 == 1
    bad_close = expr("NOT first_closing <=> first_toggle")
    bad_open = expr("NOT last_opening <=> last_toggle")
    prior_toggle_split_end = F.max(
        when(toggles > 0, col("offset") + col("length"))
    ).over(preceding_window)
    splits = split_stats.withColumns(
        {
            "encoding": when(bool_and("is_utf8").over(file_window), UTF_8).otherwise(
                LATIN_1
            ),
            "is_unclosed": F.sum(toggles).over(file_window) % 2 == 1,
            "is_misplaced": (starts_in_quotes & bad_close)
            | (ends_in_quotes & bad_open),
            "is_endless": starts_in_quotes
            & (col("offset") - prior_toggle_split_end > MAX_RECORD_BYTES),
            "header_id": when(
                count("first_filled").over(preceding_window) == 0, col("first_filled")
            ),
            "head_end": when(
                starts_in_quotes, coalesce("first_toggle", lit(2**63 - 1))
            ),
            "tail_start": when(ends_in_quotes, col("last_toggle")),
            # A cross-split record is keyed by its file and the cumulative toggle count at its opening line.
            "head_record": xxhash64("file", prior_toggles),
            "tail_record": xxhash64("file", prior_toggles + toggles),
        }
    )
    splits, metrics = materialize_with_metrics(
        splits,
        n_splits=count("*"),
        toggles=F.sum(toggles),
        crossings=count("head_end"),
        **{check: F.min(when(col(check), col("file"))) for check in _ERROR_MESSAGES},
    )
    for check, error_message in _ERROR_MESSAGES.items():
        if metrics[check]:
            raise InputError(f"{error_message} in {metrics[check]}")
    return FileScanResult(
        path,
        splits,
        metrics["n_splits"],
        bool(metrics["toggles"]),
        bool(metrics["crossings"]),
    )


def read_records(
    spark: SparkSession, survey: FileScanResult, n_fields: int = 0
) -> DataFrame:
    """Read each non-empty, decoded ``record`` with its ``file`` and an ``is_header`` flag.

    Paths are longer than most records, so ``file`` may be null for unquoted data records of up to ``n_fields`` fields.
    """
    split_key = xxhash64("file", "offset", "length").alias("split")
    meta = survey.splits.select(
        split_key,
        "encoding",
        "first_id",
        "last_id",
        "header_id",
        "head_end",
        "tail_start",
        "head_record",
        "tail_record",
    )
    lines = read_lines(spark, survey.path).select("*", split_key)
    if survey.n_splits <= MAX_BROADCAST_SPLITS:
        lines = lines.join(broadcast(meta), "split", "left")
    else:
        lines = (
            lines.join(meta.hint("merge"), "split", "left")
            .repartition("split")
            .sortWithinPartitions("line_id")
        )

    line, line_id = col("line"), col("line_id")
    decoded = when(col("encoding") == UTF_8, line).otherwise(
        decode(line.cast("binary"), LATIN_1)
    )
    mismatch_error = raise_error(
        concat(lit("the files or their splits changed between two scans, at "), "file")
    )
    decoded = when(line_id.between(col("first_id"), col("last_id")), decoded).otherwise(
        mismatch_error
    )
    cross_split_key = when(line_id <= col("head_end"), col("head_record"))
    cross_split_key = cross_split_key.when(
        line_id >= col("tail_start"), col("tail_record")
    )
    lines = lines.withColumns(
        {"line": decoded, "is_header": line_id.eqNullSafe(col("header_id"))}
    )

    records = lines.select("line", "file", "is_header")
    if survey.has_line_breaks:
        has_extra_fields = octet_length(
            substring_index(line, ",", n_fields)
        ) < octet_length(line)
        file = when(
            col("is_header") | line.contains('"') | has_extra_fields, col("file")
        )
        records = _join_lines_within_partitions(
            lines.filter(cross_split_key.isNull()).withColumn("file", file)
        )
    if survey.has_crossing_records:
        records = records.union(
            _join_lines_across_partitions(
                lines.filter(cross_split_key.isNotNull()), cross_split_key
            )
        )
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return records.filter(~line.isin("", "\r")).select(
        line_without_cr.alias("record"), "file", "is_header"
    )


def _join_lines_within_partitions(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records. Each partition must contain only complete records, with their lines in order."""
    max_bytes = MAX_RECORD_BYTES
    error_message = _ERROR_MESSAGES["is_endless"]

    def assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            if pending and pending[0]["line"].nbytes > max_bytes:
                raise ValueError(f"{error_message} in {pending[0]['file'][0]}")
            batch = pa.concat_batches([*pending, batch]) if pending else batch
            in_quotes = np.logical_xor.accumulate(
                batch["toggles"].to_numpy(zero_copy_only=False)
            )
            offsets = np.concatenate([[0], np.flatnonzero(~in_quotes) + 1]).astype(
                np.int32
            )
            pending = [batch.slice(offsets[-1])] if offsets[-1] < len(batch) else []
            record_lines = pa.ListArray.from_arrays(offsets, batch["line"])
            records = pc.binary_join(record_lines, pa.scalar("\n", batch["line"].type))
            yield batch.select(["file", "is_header"]).take(offsets[:-1]).add_column(
                0, "line", records
            )

    projected = lines.select("line", "file", "is_header", "toggles")
    return projected.mapInArrow(
        assemble_records, "line string, file string, is_header boolean"
    )


def _join_lines_across_partitions(lines: DataFrame, record_key: Column) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("offset", "line_id", "line")))
    records = lines.groupBy("file", record_key).agg(
        array_join(sorted_lines["line"], "\n").alias("line"),
        F.max("is_header").alias("is_header"),
    )
    return records.select("line", "file", "is_header")
