"""Suppress small counts in tables by sex and ethnicity, with minimal complementary suppression.

Model the table as a bipartite graph: its rows (male, female, both) and columns are nodes, and each suppressed cell is
an edge between its row and its column. The totals leave suppressed values undetermined only along cycles, so a cell
is protected if and only if it lies on a cycle. A column therefore suppresses zero, two or all three of its cells, and
any suppressed cells link their rows. With only three rows, it is enough to track which links occur once and which
more than once. That is the state of a dynamic program that finds the optimum in time linear in the number of columns.
"""

import sys
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    get,
    getbit,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from panelkit.functions.exact import AMOUNT_TYPE, to_amount
from panelkit.operators.cleaning import filter_by_sex, filter_detail_rows
from panelkit.operators.tally import aggregate_long
from panelkit.vocabulary import KNOWN_SEXES, OVERALL, PANEL_KEY, SEXES, STATE_YEAR
from panelkit.workspace import materialize

# Pickle this module by value so the executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_KEY = ("source", *STATE_YEAR)

# Sets of rows are bitmasks, in KNOWN_SEXES order. These are the sets that a column can link.
_LINK_MASKS = (0b011, 0b101, 0b110, 0b111)
_ROW_INDICES = range(len(KNOWN_SEXES))


def table_columns(rows: DataFrame) -> DataFrame:
    """Aggregate male, female and both-sexes ``amounts`` for each table, per ``ethnicity`` and overall."""
    detail = filter_detail_rows(
        filter_by_sex(rows.filter("value IS NOT NULL"), SEXES), "ethnicity"
    )
    sums = aggregate_long(detail, [*PANEL_KEY, "ethnicity"])
    sums = sums.withColumn("ethnicity", explode(array("ethnicity", lit(OVERALL))))
    by_sex = (F.sum(when(col("sex") == sex, col("amount"))) for sex in SEXES)
    amounts = array(*by_sex, F.sum("amount")).cast(f"array<{AMOUNT_TYPE}>")
    return sums.groupBy(*TABLE_KEY, "ethnicity").agg(amounts.alias("amounts"))


def suppress(columns: DataFrame, threshold: float) -> DataFrame:
    """Return one row per cell of :func:`table_columns`, with its ``amount``, ``is_small`` and ``is_hidden``.

    An amount above 0 and below ``threshold`` is small. Only tables with a small amount are passed to the Python UDF.
    """

    def is_small(amount: Column) -> Column:
        return (amount > 0) & (amount < to_amount(lit(float(threshold))))

    def choose_hidden_batch(tables: pa.Array, small_rows: pa.Array) -> pa.Array:
        return pa.array(
            map(choose_hidden, tables.to_pylist(), small_rows.to_pylist()),
            pa.list_(pa.int32()),
        )

    small_mask = sum(
        when(is_small(col("amounts")[row]), 1 << row).otherwise(0)
        for row in _ROW_INDICES
    )
    sorted_columns = sort_array(
        collect_list(struct("ethnicity", "amounts", small_mask.alias("small")))
    )
    tables = materialize(
        columns.groupBy(*TABLE_KEY).agg(sorted_columns.alias("columns"))
    )
    has_small = array_max("columns.small") > 0
    suppression_udf = arrow_udf(choose_hidden_batch, "array<int>")
    sensitive_tables = tables.filter(has_small).withColumn(
        "hidden", suppression_udf("columns.amounts", "columns.small")
    )
    masked_tables = sensitive_tables.union(
        tables.filter(~has_small).withColumn("hidden", col("columns.small"))
    )

    masked_columns = masked_tables.select(
        *TABLE_KEY, inline(arrays_zip("columns", "hidden"))
    ).select(*TABLE_KEY, "columns.*", "hidden")
    cells = masked_columns.select(
        *TABLE_KEY, "ethnicity", "hidden", posexplode("amounts").alias("row", "amount")
    )
    return cells.filter("amount IS NOT NULL").select(
        *TABLE_KEY,
        get(lit(list(KNOWN_SEXES)), "row").alias("sex"),
        "ethnicity",
        col("amount").cast("double").alias("amount"),
        is_small(col("amount")).alias("is_small"),
        (getbit("hidden", "row") == 1).alias("is_hidden"),
    )


def choose_hidden(
    columns: Sequence[Sequence[Decimal | None]], small_rows: Sequence[int]
) -> list[int]:
    """Return a bitmask of rows to suppress per column, minimizing the cell count, then the sum of absolute amounts."""
    best: dict[tuple, tuple] = {(): (0, 0, None)}
    for amounts, small_mask in zip(columns, small_rows):
        next_best: dict[tuple, tuple] = {}
        for mask, n_hidden, weight in _suppression_candidates(amounts, small_mask):
            for links, (total_hidden, total_weight, path) in best.items():
                next_links = (
                    tuple(sorted([*links, mask]))
                    if mask and links.count(mask) < 2
                    else links
                )
                cost = total_hidden + n_hidden, total_weight + weight
                if next_links not in next_best or cost < next_best[next_links][:2]:
                    next_best[next_links] = *cost, (mask, path)
        best = next_best
    *_, path = next(
        best[links]
        for links in sorted(best, key=lambda links: best[links][:2])
        if _is_safe(links)
    )
    hidden_masks = []
    while path:
        mask, path = path
        hidden_masks.append(mask)
    return hidden_masks[::-1]


def _suppression_candidates(
    amounts: Sequence[Decimal | None], small_mask: int
) -> list[tuple[int, int, int]]:
    """List a column's valid suppression masks, each with its cell count and sum of absolute amounts scaled by 10**17."""
    weights = {
        row: abs(int(Fraction(amount) * 10**17))
        for row, amount in enumerate(amounts)
        if amount is not None
    }
    candidates = []
    for mask in (0, *_LINK_MASKS):
        hidden_weights = [weights.get(row) for row in _ROW_INDICES if mask >> row & 1]
        if mask & small_mask == small_mask and None not in hidden_weights:
            candidates.append((mask, len(hidden_weights), sum(hidden_weights)))
    return candidates


def _is_safe(links: Sequence[int]) -> bool:
    """Check that each row of each link can reach another of its rows through the other links, forming a cycle."""
    for index, link in enumerate(links):
        other_links = [*links[:index], *links[index + 1 :]]
        for start in (1 << row for row in _ROW_INDICES if link >> row & 1):
            reachable = start
            for other_link in other_links * 2:
                reachable |= other_link if reachable & other_link else 0
            if reachable & link == start:
                return False
    return True
