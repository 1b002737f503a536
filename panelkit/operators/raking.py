"""Iterative proportional fitting (raking) of many two-way tables at once.

Each table's interior cells are scaled alternately so that its rows, then its columns, sum to their margins.
Nearly all tables have only a few dozen cells and are fitted in vectorized Arrow batches after a single
shuffle. Tables too large for that fall back to a join-based implementation with the same result.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    struct,
    when,
)

from panelkit.operators.hot_keys import with_group_aggregates
from panelkit.vocabulary import OVERALL
from panelkit.workspace import materialize

NUM_ITERATIONS = 10
MAX_LOCAL_TABLE_SIZE = 10_000


def rake(
    sums: DataFrame,
    keys: Sequence[str],
    dimensions: tuple[str, str],
    sweeps: int = NUM_ITERATIONS,
    largest_local_table: int = MAX_LOCAL_TABLE_SIZE,
) -> DataFrame:
    """Add a ``fitted`` value to the interior cells of each table in ``sums``.

    ``sums`` has a positive ``value`` per combination of ``keys`` and the two ``dimensions``. Rows labelled
    overall in one dimension are the margins of the other and are not returned. Each of the ``sweeps``
    iterations fits the first dimension and then the second. Labels without a margin are not scaled.
    """
    sums = materialize(sums)
    oversized_keys = materialize(
        sums.groupBy(*keys).count().filter(col("count") > largest_local_table)
    )
    if oversized_keys.isEmpty():
        return _rake_in_batches(sums, keys, dimensions, sweeps)
    batch_fitted = _rake_in_batches(
        sums.join(oversized_keys, list(keys), "left_anti"), keys, dimensions, sweeps
    )
    return batch_fitted.unionByName(
        _rake_by_joins(
            sums.join(oversized_keys, list(keys), "left_semi"), keys, dimensions, sweeps
        )
    )


def _rake_in_batches(
    sums: DataFrame, keys: Sequence[str], dimensions: tuple[str, str], sweeps: int
) -> DataFrame:
    @arrow_udf("array<double>")
    def fit(tables: pa.Array) -> pa.Array:
        cells = tables.flatten()
        sizes = tables.value_lengths().to_numpy()
        table_ids = np.repeat(np.arange(len(tables)), sizes)
        values = cells.field("value").to_numpy()
        labels = [cells.field(name).dictionary_encode() for name in dimensions]
        # Each group ID identifies one row or one column of one table.
        group_ids = [
            np.unique(
                table_ids * len(cells) + label.indices.to_numpy(), return_inverse=True
            )[1]
            for label in labels
        ]
        is_total = [
            label.indices.to_numpy() == label.dictionary.index(OVERALL).as_py()
            for label in labels
        ]
        margins = [
            np.bincount(ids, values * is_margin)
            for ids, is_margin in zip(group_ids, reversed(is_total))
        ]
        fitted = np.where(is_total[0] | is_total[1], 0.0, values)
        for _ in range(sweeps):
            for ids, margin in zip(group_ids, margins):
                current_sums = np.bincount(ids, fitted)
                fitted *= np.divide(
                    margin,
                    current_sums,
                    out=np.ones_like(margin),
                    where=(margin > 0) & (current_sums > 0),
                )[ids]
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), fitted)

    tables = sums.groupBy(*keys).agg(
        collect_list(struct(*dimensions, "value")).alias("cell")
    )
    cells = tables.withColumn("fitted", fit("cell")).select(
        *keys, inline(arrays_zip("cell", "fitted"))
    )
    return _drop_margins(cells.select(*keys, "cell.*", "fitted"), dimensions)


def _rake_by_joins(
    sums: DataFrame, keys: Sequence[str], dimensions: tuple[str, str], sweeps: int
) -> DataFrame:
    dimension_pairs = [dimensions, dimensions[::-1]]
    for dimension, other_dimension in dimension_pairs:
        margin = when(col(other_dimension) == OVERALL, col("value"))
        sums = with_group_aggregates(
            sums,
            [*keys, dimension],
            other_dimension,
            {f"{dimension}_margin": (F.max, margin)},
        )
    cells = materialize(
        _drop_margins(sums, dimensions).withColumn("fitted", col("value"))
    )
    for dimension, other_dimension in dimension_pairs * sweeps:
        cells = with_group_aggregates(
            cells, [*keys, dimension], other_dimension, {"current": (F.sum, "fitted")}
        )
        scale_factor = coalesce(col(f"{dimension}_margin") / col("current"), lit(1.0))
        cells = materialize(
            cells.withColumn("fitted", col("fitted") * scale_factor).drop("current")
        )
    return cells.select(*keys, *dimensions, "value", "fitted")


def _drop_margins(cells: DataFrame, dimensions: tuple[str, str]) -> DataFrame:
    return cells.filter(~array_contains(array(*dimensions), OVERALL))
