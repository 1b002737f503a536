"""Partition documents into shards of nearly equal byte size using histogram sort.

Every document gets a pseudo-random key. Spark computes exact row and byte counts between candidate boundaries, and
ranges that contain a shard boundary are refined until each boundary is within tolerance. These passes read only a
materialized table of (key, size) pairs. The documents themselves are shuffled once, in splits much smaller than a
shard, and numbered using the counts. Only built-in Spark functions are used.
"""

from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from panelkit.llm.frames import (
    literal_array,
    search_sorted,
    get_shuffle_partitions,
    text_or_empty,
    unique_column_name,
)
from panelkit.workspace import materialize

# A key is a hash of the document's group followed by a hash of its id, so a group's members sort contiguously.
_GROUP_BITS, _MEMBER_BITS = 40, 22

# Number of subranges a range is split into in each refinement pass.
_PROBES_PER_RANGE = 32


class _KeyRange(NamedTuple):
    """A histogram bucket covering keys ``low`` to ``high`` inclusive. Both keys occur in the data."""

    low: int
    high: int
    rows: int
    size: int


class _ShardSplit(NamedTuple):
    """The part of a shard handled by one task, from key ``low`` up to the next split."""

    low: int
    shard: int
    first_slot: int


def text_size(text: str = "text") -> Column:
    """Return a text's UTF-8 byte length plus one for its separator. Null is treated as empty."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    doc_id: str = "doc_id",
    size: Column | None = None,
    group: Column | None = None,
    tolerance: float = 0.001,
    group_tolerance: float = 0.02,
) -> DataFrame:
    """Add ``shard``, from 0 to ``n_shards`` - 1, and ``slot``, a contiguous zero-based index within the shard.

    Shards are balanced on ``size``, by default :func:`text_size`. Each boundary deviates from its target by at most
    ``tolerance`` times the shard size, or by half of the document or group that straddles it. Rows with the same
    ``group``, by default their text, share a shard unless that would move a boundary by more than ``group_tolerance``.

    The result doesn't depend on the order or partitioning of the input. A null id is hashed like any other.
    Rows with the same id and group get adjacent slots in one shard. With too few rows some shards stay empty,
    and empty input returns no rows. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = _sort_key(text_or_empty("text") if group is None else group, col(doc_id))
    size = text_size() if size is None else coalesce(size.cast("long"), lit(0))
    n_tasks = get_shuffle_partitions(docs)
    sizes = materialize(docs.select(key.alias("key"), size.alias("size")))
    histogram = _build_refined_histogram(
        sizes, n_shards, n_tasks, tolerance, group_tolerance
    )
    splits = _coalesce_ranges(
        histogram, _find_shard_boundaries(histogram, n_shards, group_tolerance), n_tasks
    )

    split_col = unique_column_name(docs, "piece")
    shard = get(literal_array([split.shard for split in splits], "int"), split_col)
    first_slot = get(
        literal_array([split.first_slot for split in splits], "long"), split_col
    )
    row_offset = (
        row_number().over(Window.partitionBy(split_col).orderBy(key, doc_id)) - 1
    )
    return (
        docs.withColumn(
            split_col, search_sorted(key, [split.low for split in splits[1:]], "long")
        )
        .repartitionById(len(splits), split_col)
        .withColumns({"shard": shard, "slot": first_slot + row_offset})
        .drop(split_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard. ``path`` must not already exist."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key(group: Column, member: Column) -> Column:
    group_prefix = shiftleft(
        shiftrightunsigned(xxhash64(group), 64 - _GROUP_BITS), _MEMBER_BITS
    )
    return group_prefix.bitwiseOR(
        shiftrightunsigned(xxhash64(member), 64 - _MEMBER_BITS)
    )


def _same_group(key: int, other_key: int) -> bool:
    return key >> _MEMBER_BITS == other_key >> _MEMBER_BITS


def _generate_probes(low: int, high: int, n_probes: int) -> set[int]:
    """Return evenly spaced boundaries between ``low`` and ``high``, group-aligned unless both are in one group."""
    shift = 0 if _same_group(low, high) else _MEMBER_BITS
    start = low >> shift
    width = (high >> shift) - (low >> shift)
    return {
        (start + 1 + width * index // n_probes) << shift for index in range(n_probes)
    }


def _compute_range_histogram(sizes: DataFrame, probes: set[int]) -> list[_KeyRange]:
    """Return the sorted, non-empty ranges between probes. Tasks emit, and the driver collects, one row per range."""
    range_stats = sizes.groupBy(
        search_sorted(col("key"), sorted(probes), "long").alias("rank")
    ).agg(F.min("key"), F.max("key"), count("*"), F.sum("size"))
    return sorted(_KeyRange(*row[1:]) for row in range_stats.collect())


def _build_refined_histogram(
    sizes: DataFrame,
    n_shards: int,
    n_tasks: int,
    tolerance: float,
    group_tolerance: float,
) -> list[_KeyRange]:
    """Refine the histogram until every shard boundary is within tolerance and no range exceeds the target task size."""
    probes = _generate_probes(
        0, (1 << _GROUP_BITS + _MEMBER_BITS) - 1, max(4 * n_shards, 4 * n_tasks, 1024)
    )
    while True:
        histogram = _compute_range_histogram(sizes, probes)
        offsets = [0, *accumulate(bucket.size for bucket in histogram)]
        shard_size, task_size, task_rows = offsets[
            -1
        ] / n_shards, *_compute_target_task_size(histogram, n_tasks)
        to_refine = {
            bucket
            for bucket in histogram
            if bucket.size > task_size or bucket.rows > task_rows
        }
        for shard in range(1, n_shards if shard_size else 0):
            target = shard * shard_size
            upper_index = bisect_left(offsets, target)
            boundary_bucket = histogram[upper_index - 1]
            max_error = (
                group_tolerance
                if _same_group(boundary_bucket.low, boundary_bucket.high)
                else tolerance
            )
            if (
                min(target - offsets[upper_index - 1], offsets[upper_index] - target)
                > max_error * shard_size
            ):
                to_refine.add(boundary_bucket)
        new_probes = [
            _generate_probes(bucket.low, bucket.high, _PROBES_PER_RANGE)
            for bucket in to_refine
            if bucket.low < bucket.high
        ]
        if not new_probes:
            return histogram
        probes = {bucket.low for bucket in histogram}.union(*new_probes)


def _compute_target_task_size(
    histogram: list[_KeyRange], n_tasks: int
) -> tuple[float, float]:
    """Return the target bytes and rows per task."""
    return (
        sum(bucket.size for bucket in histogram) / n_tasks,
        sum(bucket.rows for bucket in histogram) / n_tasks,
    )


def _find_shard_boundaries(
    histogram: list[_KeyRange], n_shards: int, group_tolerance: float
) -> list[int]:
    """Return the starting range index of each shard except the first."""
    offsets = [0, *accumulate(bucket.size for bucket in histogram)]
    shard_size = offsets[-1] / n_shards
    all_boundaries = range(len(offsets))
    inner_boundaries = (
        index
        for index in all_boundaries[1:-1]
        if not _same_group(histogram[index - 1].high, histogram[index].low)
    )
    group_boundaries = [0, *inner_boundaries, len(histogram)]

    def find_nearest(candidates: list[int] | range, target: float) -> int:
        upper_index = bisect_left(candidates, target, key=offsets.__getitem__)
        return min(
            candidates[max(upper_index - 1, 0) : upper_index + 1],
            key=lambda index: abs(offsets[index] - target),
        )

    def choose_boundary(target: float) -> int:
        group_boundary = find_nearest(group_boundaries, target)
        return (
            group_boundary
            if abs(offsets[group_boundary] - target) <= group_tolerance * shard_size
            else find_nearest(all_boundaries, target)
        )

    return sorted(choose_boundary(shard * shard_size) for shard in range(1, n_shards))


def _coalesce_ranges(
    histogram: list[_KeyRange], boundaries: list[int], n_tasks: int
) -> list[_ShardSplit]:
    """Merge adjacent ranges within each shard, up to the target task size."""
    task_size, task_rows = _compute_target_task_size(histogram, n_tasks)
    splits: list[_ShardSplit] = []
    split_size = slot = 0
    for index, bucket in enumerate(histogram):
        shard = bisect_left(boundaries, index + 1)
        is_new_shard = not splits or shard != splits[-1].shard
        if is_new_shard:
            slot = 0
        if (
            is_new_shard
            or split_size + bucket.size > task_size
            or slot + bucket.rows - splits[-1].first_slot > task_rows
        ):
            splits.append(_ShardSplit(bucket.low, shard, slot))
            split_size = 0
        split_size += bucket.size
        slot += bucket.rows
    return splits or [_ShardSplit(0, 0, 0)]
