"""Process Arrow batches in bounded slices so that task memory doesn't grow with the batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    By default a batch of documents takes tens of megabytes, stored both off-heap and in the Python worker.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose ``sizes`` sum to at most ``limit``. An oversized item gets its own range."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
                )
            ),
        )
        yield start, stop
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to arrays of whole texts, about ``slice_bytes`` at a time."""
    use_small_batches(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in split_ranges_by_size(byte_lengths(texts), slice_bytes):
                yield func(texts[start:stop])

    return arrow_udf(process_batches, from_arrow_type(return_type))


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    keep_cols: Sequence[str],
    added_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform``, which yields ``keep_cols`` followed by the ``added_ddl`` columns."""
    use_small_batches(df.sparkSession)
    schema = StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(added_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: iter_batches(transform(iter_rows(batches)), arrow_schema),
        schema,
    )


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield a partition's rows as tuples, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def iter_batches(
    rows: Iterable[tuple], schema: pa.Schema, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Group tuples into record batches of at most ``max_rows`` rows and about :data:`SLICE_BYTES` of text."""

    def build_batch(batch_rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(column, field.type)
            for column, field in zip(zip(*batch_rows), schema)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += _count_characters(row)
        if len(buffer) == max_rows or size >= SLICE_BYTES:
            yield build_batch(buffer)
            buffer, size = [], 0
    if buffer:
        yield build_batch(buffer)


def _count_characters(values: Sequence) -> int:
    """Return the total length of the strings in ``values``, including those nested in lists of tuples."""
    size = 0
    for value in values:
        if isinstance(value, str):
            size += len(value)
        elif isinstance(value, list) and value and isinstance(value[0], tuple):
            size += sum(map(_count_characters, value))
    return size


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. The inverse of :func:`utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
