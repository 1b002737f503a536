"""Convert cubes into an additive fact table that can be aggregated on any dimension without double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from panelkit.functions.exact import (
    AMOUNT_TYPE,
    AmountParts,
    check_overflow,
    from_parts,
    parts_to_double,
    zero_if_null,
    to_parts,
    to_wide_decimal,
)
from panelkit.functions.text import equals_normalized
from panelkit.operators.cleaning import repartition_cell_rows, is_overall, filter_by_sex
from panelkit.operators.reshape import with_columns_evaluated_once
from panelkit.sources.dense_tables import store_dense
from panelkit.vocabulary import (
    BOTH,
    CELL_KEY,
    KNOWN_SEXES,
    OVERALL,
    POPULATION,
    STATE_YEAR,
)

# Sex, age and ethnicity label for the residual between a reported total and its detail rows.
UNALLOCATED = "Unallocated"


def additive_facts(df: DataFrame) -> DataFrame:
    """Return the ``amount`` of each finest-grain cell, plus rows that reconcile each state-year to its reported total.

    A balancing row is negative if the detail exceeds the reported total, and is omitted if the two match or no total
    was reported. Subtotals are excluded. The aggregates are materialized, so the result is cheap to reuse.
    """
    has_age = (col("source") != POPULATION) | ~equals_normalized(col("age"), OVERALL)
    is_detail = (
        isnotnull("value") & has_age & ~equals_normalized(col("ethnicity"), OVERALL)
    )
    is_total = col("ethnicity") == OVERALL
    is_both_sexes = col("sex") == BOTH
    cells = repartition_cell_rows(
        filter_by_sex(df.filter(is_detail | is_overall()), KNOWN_SEXES)
    ).filter(is_total | ~is_both_sexes)
    cells = with_columns_evaluated_once(
        cells, wide=to_wide_decimal(col("value"), col("integer"))
    )
    part_sums = (
        F.sum(part).alias(name)
        for name, part in to_parts(col("value"), col("wide"))._asdict().items()
    )
    cell_sums = store_dense(
        cells.groupBy("source", *CELL_KEY).agg(*part_sums), "cell_sums"
    )

    # Group cells of a billion or more separately so that each gets its own overflow check.
    large_cell_key = when(col("billions") != 0, to_json(struct(*CELL_KEY)))
    grouped = cell_sums.groupBy(
        "source",
        *STATE_YEAR,
        is_both_sexes.alias("is_both"),
        is_total.alias("is_figure"),
        large_cell_key,
    )
    totals = grouped.agg(
        check_overflow(from_parts(AmountParts(*map(F.sum, AmountParts._fields)))).alias(
            "amount"
        )
    )
    both_sexes_total, reported_total, detail_total = (
        expr(f"sum(amount) FILTER (WHERE {predicate})").cast(AMOUNT_TYPE)
        for predicate in ("is_both", "is_figure", "NOT is_figure")
    )
    residuals = totals.groupBy("source", *STATE_YEAR).agg(
        (coalesce(both_sexes_total, reported_total) - zero_if_null(detail_total)).alias(
            "amount"
        )
    )
    labels = dict.fromkeys(["sex", "age", "ethnicity"], lit(UNALLOCATED)) | {
        "district": lit("")
    }
    residuals = residuals.filter("amount != 0").withColumns(
        labels | {"amount": col("amount").cast("double")}
    )
    amount = parts_to_double(AmountParts(*map(col, AmountParts._fields))).alias(
        "amount"
    )
    return (
        cell_sums.filter(~is_total)
        .select("source", *CELL_KEY, amount)
        .unionByName(store_dense(residuals, "balances"))
    )
