"""Compute exact column statistics for multiple tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from panelkit.functions.exact import zero_if_null
from panelkit.operators.reshape import union_all
from panelkit.operators.roles import Header


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row, null, distinct and zero counts and the maximum string length for each ``source`` and column.

    NaN and infinite values count as nulls. Statistics are derived from pre-aggregated value counts, so a
    value that dominates a column is reduced to one row before the shuffle.
    """
    headers = {source: Header(table) for source, table in tables.items()}
    columns = [
        (source, header, position)
        for source, header in headers.items()
        for position in header.places
    ]
    column_ids = {
        (source, position): column_id
        for column_id, (source, _, position) in enumerate(columns)
    }
    unpivoted = union_all(
        _unpivot_fields(
            header, [column_ids[source, position] for position in header.places]
        )
        for source, header in headers.items()
    )
    frequency = col("count")
    is_null = col("text").isNull() & col("integer").isNull() & col("real").isNull()
    statistics = (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("column_id")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(is_null, frequency)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(when((col("integer") == 0) | (col("real") == 0), frequency)).alias(
                "zero_count"
            ),
            F.max(length("text")).alias("max_length"),
        )
    )
    metadata_arrays = zip(
        *(
            (source, header.names[position], header.is_a(position, NumericType))
            for source, header, position in columns
        )
    )
    column_metadata = (
        unpivoted.sparkSession.range(len(columns), numPartitions=1)
        .select(
            "id",
            *(lit(list(values))[col("id").cast("int")] for values in metadata_arrays),
        )
        .toDF("column_id", "source", "column_name", "is_number")
    )
    return column_metadata.join(statistics, "column_id", "left").select(
        "source",
        "column_name",
        *(
            zero_if_null(col(name)).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(col("is_number"), zero_if_null(col("zero_count"))).alias("zero_count"),
        "max_length",
    )


def _unpivot_fields(header: Header, column_ids: list[int]) -> DataFrame:
    """Unpivot a table to one row per field, with the value in ``text``, ``integer`` or ``real`` according to its type."""

    def to_field_struct(position: int) -> Column:
        text = header.text(None)
        integer = lit(None).cast("long")
        real = lit(None).cast("double")
        if header.is_a(position, IntegralType):
            integer = header.column(position).cast("long")
        elif header.is_a(position, NumericType):
            real = header.number(position)
        else:
            text = header.text(position)
        return struct(
            lit(column_ids[position]).alias("column_id"),
            text.alias("text"),
            integer.alias("integer"),
            real.alias("real"),
        )

    return header.table.select(inline(array(*map(to_field_struct, header.places))))
