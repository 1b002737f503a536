"""Point-in-time (as-of) queries over revised counts, based on the validity period of each version."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, size, when

from panelkit.functions.exact import AMOUNT_TYPE, to_amount
from panelkit.operators.reshape import union_all
from panelkit.vocabulary import OVERALL, PANEL_KEY

# Read schema for a stored revision history.
HISTORY_COLUMNS = {
    "dataset": "string",
    "state": "string",
    "district": "string",
    "year": "int",
    "sex": "string",
    "ethnicity": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "amount": "double",
}

_OVERALL_CELL_KEY = ("source", *PANEL_KEY, "district")


def build_validity_periods(cells: DataFrame, history: DataFrame) -> DataFrame:
    """Return every version of each overall cell's ``amount``, with ``valid_from`` and ``valid_to`` (null if unbounded).

    ``cells`` contains partial sums of the cubes as originally delivered, which are valid until the cell's first
    revision. A withdrawn cell has no amount until its next revision.
    """
    versions = history.filter(col("ethnicity") == OVERALL).withColumnRenamed(
        "dataset", "source"
    )
    first_revisions = versions.groupBy(*_OVERALL_CELL_KEY).agg(
        F.min("valid_from").alias("valid_to")
    )
    revisions = versions.filter("amount IS NOT NULL").withColumn(
        "amount", to_amount(col("amount"))
    )
    periods = union_all(
        [cells.join(first_revisions, list(_OVERALL_CELL_KEY), "left"), revisions]
    )
    return periods.select(*_OVERALL_CELL_KEY, "valid_from", "valid_to", "amount")


def sums_as_of(
    periods: DataFrame, keys: Sequence[str], timestamps: Sequence[datetime]
) -> DataFrame:
    """Return partial sums of ``amount`` by ``keys`` for the periods valid at each ``as_of`` in ``timestamps``.

    Periods are half-open: ``[valid_from, valid_to)``. Each is mapped to the index range of the timestamps it covers,
    and identical ranges are aggregated before being exploded. Extra timestamps therefore fan out sums, never cells.
    """
    if not timestamps or any(ts.tzinfo for ts in timestamps):
        raise ValueError("at least one time is needed, and none may have a time zone")
    literals = ", ".join(
        f"TIMESTAMP_NTZ '{ts.isoformat()}'" for ts in sorted(set(timestamps))
    )
    sorted_timestamps = expr(f"array({literals})")

    def count_before(bound_col: str, default: int) -> Column:
        return when(isnull(bound_col), default).otherwise(
            size(F.filter(sorted_timestamps, lambda ts: ts < col(bound_col)))
        )

    index_ranges = periods.withColumns(
        {
            "first": count_before("valid_from", 0),
            "stop": count_before("valid_to", len(timestamps)),
        }
    )
    sums = (
        index_ranges.filter("first < stop")
        .groupBy(*keys, "first", "stop")
        .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))
    )
    covered_timestamps = F.slice(
        sorted_timestamps, col("first") + 1, col("stop") - col("first")
    )
    return sums.select(explode(covered_timestamps).alias("as_of"), *keys, "amount")
