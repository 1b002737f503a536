"""Compute a row-level diff between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, struct, when

ENTERED, LEFT, CHANGED = CHANGES = ("entered", "left", "changed")


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    reasons_col: str | None = None,
) -> DataFrame:
    """Return one row per inserted, deleted or updated key, with the ``old_`` and ``new_`` value of each measure.

    Keys must be unique and non-null in each table. Measures are compared with exact, null-safe equality;
    ``changed_measures`` lists those that differ. ``reasons_col`` is an array column of ``new_df`` that is passed
    through; rows where it is non-empty are treated as absent from ``new_df``. Both tables are shuffled once, by key.
    """

    def pack_measures(df: DataFrame, name: str, *extra_cols: str) -> DataFrame:
        return df.select(*keys, struct(*measures).alias(name), *extra_cols)

    old = col("old")
    new = col("new")
    passthrough_cols = [reasons_col] if reasons_col else []
    joined_df = pack_measures(old_df, "old").join(
        pack_measures(new_df, "new", *passthrough_cols), list(keys), "full"
    )
    if reasons_col:
        joined_df = joined_df.withColumn("new", when(size(reasons_col) == 0, new))
    change_type = (
        when(old.isNull(), ENTERED).when(new.isNull(), LEFT).otherwise(CHANGED)
    )
    changed_measures = (
        when((change_type == CHANGED) & ~old[name].eqNullSafe(new[name]), name)
        for name in measures
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        *keys,
        change_type.alias("change"),
        array_compact(array(*changed_measures)).alias("changed_measures"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in measures
            for side in ("old", "new")
        ),
        *passthrough_cols,
    )
