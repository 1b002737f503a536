"""Skew-aware window and join operators.

Spark sends all rows of a window partition or join key to a single task. These operators produce the
same results while distributing a large group across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from panelkit.operators.reshape import union_all
from panelkit.sources.dense_tables import store_dense
from panelkit.workspace import materialize, materialize_with_metrics

# Maximum number of salt buckets per group.
MAX_SALTS = 4096

# Maximum number of join keys to salt, which bounds the broadcast size. Every other key is joined
# unsalted and accounts for less than 1 / MAX_HOT_KEYS of the result.
MAX_HOT_KEYS = 10_000

# Broadcast threshold for lookup tables, in bytes of JSON-serialized rows.
MAX_LOOKUP_BYTES = 32 << 20


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, so Spark does not coalesce them by input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def skew_aware_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    even: bool = False,
) -> DataFrame:
    """Join a ``lookup`` table with one row per key to a DataFrame whose keys may be heavily skewed.

    The lookup table is materialized to measure its size, and is broadcast if small enough. Otherwise ``df`` is
    salted, and each lookup row is replicated only to the salts that occur for its key. Set ``even`` to skip
    salting when rows are evenly distributed across keys.
    """
    lookup, metrics = materialize_with_metrics(
        lookup, size=F.sum(octet_length(to_json(struct(*lookup.columns))))
    )
    if (metrics["size"] or 0) <= MAX_LOOKUP_BYTES:
        return df.join(broadcast(lookup), list(keys), how)
    if even:
        return df.join(lookup.hint("shuffle_hash"), list(keys), how)
    salted = store_dense(
        df.withColumn("salt", spark_partition_id() % MAX_SALTS), "salted"
    )
    replicated_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
) -> DataFrame:
    """Add group-level aggregates to each row, equivalent to aggregating over an unordered window.

    ``aggregates`` maps each output column name to an aggregate function and its argument. Aggregation runs
    in two stages, within and then across salts, so the function must be re-aggregable, like ``sum``, ``min``
    or ``max``. ``salt_by`` is a column that varies within a group. Keys must not be null.
    """
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), lit(MAX_SALTS)))
    group_window = Window.partitionBy(*keys)
    per_salt = (
        salted.groupBy(*keys, "salt")
        .agg(
            *(
                agg_func(argument).alias(name)
                for name, (agg_func, argument) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    return salted.join(per_salt, [*keys, "salt"]).drop("salt")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group in ascending ``order``, equivalent to ``row_number``.

    The ``lag`` and ``lead`` values of any ``neighbours`` columns are added as the structs ``previous``
    and ``next``. If ``keys`` is empty, the whole table is one group. Keys must not be null, and
    ``order`` must be unique within each group.

    The table is range-partitioned by keys and order, and windows run within each partition. Only the
    first and last group of a partition can cross a boundary, so at most two rows of boundary context
    are exchanged per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "range_no", spark_partition_id()
        )
    )
    local_window = Window.partitionBy("range_no", *keys).orderBy(*order)
    columns = {name: row_number().over(local_window) + coalesce("rows_before", lit(0))}
    if neighbours:
        columns["previous"] = coalesce(
            lag(struct(*neighbours)).over(local_window), "previous"
        )
        columns["next"] = coalesce(lead(struct(*neighbours)).over(local_window), "next")
    boundary_context = _compute_boundary_context(partitioned, keys, order, neighbours)
    return (
        partitioned.join(broadcast(boundary_context), ["range_no", *keys], "left")
        .withColumns(columns)
        .drop("range_no", "rows_before")
    )


def _compute_boundary_context(
    partitioned: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    """Compute row offsets and cross-partition lag/lead values for the first and last group of each partition."""
    if keys:
        group_key = struct(*keys)
        boundary_keys = partitioned.groupBy("range_no").agg(
            array(F.min(group_key), F.max(group_key)).alias("ends")
        )
        partitioned = partitioned.join(
            broadcast(boundary_keys.select("range_no", inline("ends"))),
            ["range_no", *keys],
            "left_semi",
        )
    group_window = Window.partitionBy(*keys).orderBy("range_no")
    aggregates = [count("*").alias("rows")]
    context_cols = [
        (F.sum("rows").over(group_window) - col("rows")).alias("rows_before")
    ]
    if neighbours:
        values = struct(*neighbours)
        sort_key = struct(*order)
        aggregates += [
            min_by(values, sort_key).alias("head"),
            max_by(values, sort_key).alias("tail"),
        ]
        context_cols += [
            lag("tail").over(group_window).alias("previous"),
            lead("head").over(group_window).alias("next"),
        ]
    return (
        partitioned.groupBy("range_no", *keys)
        .agg(*aggregates)
        .select("range_no", *keys, *context_cols)
    )


def left_join_all(
    base: DataFrame,
    others: Sequence[DataFrame],
    keys: Sequence[str],
    rows_per_task: int = 250_000,
) -> DataFrame:
    """Left-join ``others`` to ``base``, allowing many-to-many joins that fan out on duplicate keys.

    For a key that produces more than ``rows_per_task`` rows, the largest side is split across salt
    buckets and the other sides are replicated to each bucket. Every input is read twice and salted by
    row position, so inputs should be materialized.
    """
    keys = list(keys)
    sides = [table.dropna(subset=keys) for table in (base, *others)]
    hot_keys, metrics = materialize_with_metrics(
        _hot_keys(sides, keys, rows_per_task), keys=count("*")
    )
    if metrics["keys"]:
        joined = _salted_left_joins(sides, keys, broadcast(hot_keys))
    else:
        joined = reduce(lambda left, right: left.join(right, keys, "left"), sides)
    # Rows with a null join key bypass the join: they never match and would all be shuffled to one task.
    return union_all([joined, base.filter(reduce(or_, map(isnull, keys)))])


def _salted_left_joins(
    sides: Sequence[DataFrame], keys: list[str], hot_keys: DataFrame
) -> DataFrame:
    def add_salt(side: int) -> DataFrame:
        salts = (
            when(col("dealt_side") == side, array(pmod(xxhash64("row_id"), "salts")))
            .when(col("dealt_side") != side, sequence(lit(0), col("salts") - 1))
            .otherwise(array(lit(0)))
        )
        with_row_id = sides[side].withColumn("row_id", monotonically_increasing_id())
        return (
            with_row_id.join(hot_keys, keys, "left")
            .withColumn("salt", explode(salts))
            .drop("row_id", "salts")
        )

    joined = spread(add_salt(0), *keys, "salt")
    for side in range(1, len(sides)):
        right = add_salt(side).drop("dealt_side").withColumn("is_match", lit(True))
        # An empty salt bucket on the split side must not produce a spurious unmatched row.
        is_valid = col("is_match") | ~col("dealt_side").eqNullSafe(side)
        joined = (
            joined.join(right, [*keys, "salt"], "left")
            .filter(is_valid)
            .drop("is_match")
        )
    return joined.drop("salt", "dealt_side")


def _hot_keys(
    sides: Sequence[DataFrame], keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Find the join keys that would overload a task, with the side to split and the number of salts for each."""
    tagged = union_all(
        table.select(*keys, lit(side).alias("side")) for side, table in enumerate(sides)
    )
    row_counts_agg = array(
        *(count_if(col("side") == side) for side in range(len(sides)))
    )
    row_counts = col("sizes")
    join_cardinality = reduce(
        mul, (greatest(row_counts[side], lit(1.0)) for side in range(len(sides)))
    )
    return (
        tagged.groupBy(*keys)
        .agg(row_counts_agg.alias("sizes"))
        .filter(join_cardinality > rows_per_task)
        .orderBy(join_cardinality.desc(), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            (array_position(row_counts, array_max(row_counts)) - 1).alias("dealt_side"),
            ceil(
                least(
                    join_cardinality / rows_per_task,
                    array_max(row_counts),
                    lit(MAX_SALTS),
                )
            ).alias("salts"),
        )
    )
