"""DataFrame and column helpers shared by the corpus operators. None of them run Python on the executors."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    inline,
    lit,
    when,
)

from panelkit.workspace import make_unique_path, materialize_with_metrics

# Maximum number of ids to broadcast (about 64 MB as a hash table).
MAX_BROADCAST_IDS = 2_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(name: str) -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def record(**fields: Column) -> Column:
    """Build a struct column from the named expressions."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of ``struct`` as columns, replacing existing columns with the same names.

    The struct is evaluated once per row: Catalyst inlines expressions into downstream filters and lambdas,
    but not across a generator.
    """
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.fieldNames()
    return (
        struct_df.drop(*field_names).select("*", inline(array(temp_col))).drop(temp_col)
    )


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def search_sorted(key: Column, boundaries: Sequence, key_type: str) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``key``, using binary search."""
    boundary_array = literal_array(boundaries, key_type)
    strides = literal_array(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance(rank: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, rank + stride - 1) <= key, rank + stride
        ).otherwise(rank)

    return aggregate(strides, lit(0), advance)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back. Unlike a checkpoint, this compresses text."""
    path = make_unique_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_ids(ids: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count ``ids``. Add a broadcast hint if it is small enough; otherwise joins shuffle it."""
    ids_df, metrics = materialize_with_metrics(ids, rows=count("*"))
    return (
        broadcast(ids_df) if metrics["rows"] <= MAX_BROADCAST_IDS else ids_df
    ), metrics["rows"]
