"""DataFrame reshaping helpers that don't require a shuffle."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    dimension: str,
    members: Iterable[str],
    columns: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Unpivot each row into one row per member of ``dimension``, with ``id_columns`` and ``columns(member)``."""
    structs = [
        struct(
            lit(member).alias(dimension),
            *(value.alias(name) for name, value in columns(member).items()),
        )
        for member in members
    ]
    return df.select(*id_columns, inline(array(*structs)))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row, at this point in the plan.

    Catalyst inlines a column's expression into every downstream filter on it and pushes that filter down,
    even below an aggregation meant to reduce the work. A generator blocks this predicate pushdown.
    """
    quoted_names = ", ".join(f"`{name}`" for name in columns)
    return df.withColumns(columns).selectExpr(
        f"* EXCEPT ({quoted_names})", f"inline(array(struct({quoted_names})))"
    )
