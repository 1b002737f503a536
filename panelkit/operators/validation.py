"""Row-level validation and subtotal reconciliation for raw cubes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    rint,
    split,
    struct,
    when,
)

from panelkit.functions.exact import AmountParts, check_overflow, from_parts
from panelkit.functions.labels import clean_sex
from panelkit.functions.parsing import parse_iso_year
from panelkit.functions.text import is_blank
from panelkit.layouts import Layout
from panelkit.operators.reshape import unpivot, with_columns_evaluated_once
from panelkit.operators.roles import Header, resolve_cube_columns
from panelkit.operators.tally import sum_row_counts, sum_parts, aggregate_by_sex
from panelkit.sources.dense_tables import count_scan_tasks
from panelkit.vocabulary import (
    BOTH,
    DETAIL_LABELS,
    FEMALE,
    KNOWN_SEXES,
    MALE,
    NO_FAULTS,
    OVERALL,
    POPULATION,
    STATE_YEAR,
    Spellings,
)

# Placeholder source name that lets all cubes share one set of columns.
_ANY_LABEL = "any"


def validation_rules(spellings: Spellings) -> dict[str, Column]:
    """Map each row-level error code to the condition that triggers it, in reporting order."""
    date = col("date")
    year = col("year")
    value = col("value")
    return {
        "no_state": is_blank(col("state")),
        "no_date": date.isNull() & year.isNull(),
        "bad_date": date.isNotNull() & coalesce(year, parse_iso_year(date)).isNull(),
        "bad_sex": col("sex").isNull()
        | ~clean_sex(col("sex"), spellings).isin(*KNOWN_SEXES),
        "no_age": is_blank(col("age")),
        "no_ethnicity": is_blank(col("ethnicity")),
        "no_value": value.isNull(),
        "negative": value < 0,
        "fraction": (col("source") != POPULATION) & (value != rint(value)),
    }


def with_validation_errors(
    cube: DataFrame, source: str, layout: Layout, spellings: Spellings
) -> DataFrame:
    """Add a ``faults`` column holding each row's hyphen-separated error codes, or :data:`NO_FAULTS`."""
    header = Header(cube)
    columns, _ = resolve_cube_columns(header, source, layout)
    # Concatenating into a string stays within codegen; removing nulls from an array would not.
    errors = concat_ws(
        "-",
        *(
            when(condition, code)
            for code, condition in validation_rules(spellings).items()
        ),
    )
    validated = with_columns_evaluated_once(
        header.table.select("*", *columns), faults=errors
    )
    errors_or_default = when(col("faults") == "", NO_FAULTS).otherwise(col("faults"))
    return validated.select(*header.table.columns, errors_or_default).toDF(
        *header.names, "faults"
    )


def get_invalid_rows(validated: DataFrame, source: str, layout: Layout) -> DataFrame:
    """Return the rows flagged by :func:`with_validation_errors`, with raw labels and ``faults`` as an array."""
    header = Header(validated.filter(col("faults") != NO_FAULTS))
    columns, _ = resolve_cube_columns(header, source, layout)
    return header.table.select("*", *columns).select(
        "source",
        "state",
        "district",
        "date",
        "sex",
        header.text(header.named("age")).alias("age"),
        "ethnicity",
        col("value").alias("amount"),
        split(header.text(header.named("faults")), "-").alias("faults"),
    )


def reconcile_subtotals(rows: DataFrame, tolerance: Column | None = None) -> DataFrame:
    """Return each subtotal's ``total``, the ``members_sum`` it should equal, and their ``row_count``.

    The result has one row per ``dimension`` and combination of the other dimensions. Either
    sum is null if the group has no rows contributing to it.

    With a ``tolerance``, in whole billionths per row, groups guaranteed to be within it may be filtered out.
    This skips decimal arithmetic for most groups.
    """
    males, females, both = map(col, KNOWN_SEXES)
    across_sexes = struct(
        both.members.alias("total"),
        coalesce(males.members + females.members, males.members, females.members).alias(
            "members"
        ),
        (males.rows + females.rows + both.rows).alias("rows"),
    )
    groups = _groups_by_sex(rows, tolerance)
    groups = groups.withColumn(
        BOTH, when(col("dimension") == "sex", across_sexes).otherwise(both)
    )

    def build_value_columns(sex: str) -> dict[str, Column]:
        group = col(sex)
        labels = {name: col(name) for name in DETAIL_LABELS}
        return labels | {
            "total": group.total,
            "members_sum": group.members,
            "row_count": group.rows,
        }

    return unpivot(
        groups,
        ["source", "dimension", *STATE_YEAR],
        "sex",
        KNOWN_SEXES,
        build_value_columns,
    )


def _groups_by_sex(rows: DataFrame, tolerance: Column | None) -> DataFrame:
    """Aggregate each dimension's groups into a struct of ``total``, ``members`` and ``rows`` for each sex.

    Pivoting sex into columns leaves a third as many rows to regroup. A state-year is small once aggregated over
    districts, so it is shuffled once and grouped by all three dimensions within its partition.
    """
    non_null_rows = (
        rows.filter("value IS NOT NULL")
        .withColumnRenamed("source", "cube")
        .withColumn("source", lit(_ANY_LABEL))
    )
    cells = aggregate_by_sex(
        non_null_rows, [_ANY_LABEL], [*STATE_YEAR, *DETAIL_LABELS], flags=["cube"]
    )
    n_tasks = count_scan_tasks(rows)
    cells = cells.repartition(n_tasks, *STATE_YEAR)
    dimension = col("dimension")
    dimension_label = coalesce(
        *(when(dimension == name, col(name)) for name in DETAIL_LABELS)
    )
    group_labels = (
        when(dimension == name, OVERALL).otherwise(col(name)).alias(name)
        for name in DETAIL_LABELS
    )

    aggregates = {
        f"{side}_{sex}_{part}": aggregate
        for side, condition in (("total", "is_total"), ("members", "NOT is_total"))
        for sex in KNOWN_SEXES
        for part, aggregate in sum_parts(_ANY_LABEL, sex, condition)._asdict().items()
    } | {f"rows_{sex}": sum_row_counts(_ANY_LABEL, sex) for sex in KNOWN_SEXES}
    groups = (
        cells.withColumn("dimension", explode(lit(["sex", *DETAIL_LABELS])))
        .filter((col("cube") == POPULATION) | (dimension != "age"))
        .withColumn("is_total", dimension_label.eqNullSafe(OVERALL))
        .groupBy(col("cube").alias("source"), "dimension", *STATE_YEAR, *group_labels)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    if tolerance is not None:
        # The no-op coalesce splits codegen, keeping the large decimal code out of the method that runs for every group.
        groups = groups.filter(_may_differ(tolerance)).coalesce(n_tasks)

    def build_amounts_struct(sex: str) -> Column:
        sides = (
            check_overflow(from_parts(_parts(side, sex))).alias(side)
            for side in ("total", "members")
        )
        return struct(*sides, col(f"rows_{sex}").alias("rows")).alias(sex)

    return groups.select(
        "source",
        "dimension",
        *STATE_YEAR,
        *DETAIL_LABELS,
        *map(build_amounts_struct, KNOWN_SEXES),
    )


def _parts(side: str, sex: str) -> AmountParts:
    return AmountParts(*(col(f"{side}_{sex}_{part}") for part in AmountParts._fields))


def _may_differ(tolerance: Column) -> Column:
    """Build an integer-only prefilter that is false only if a group's sums cannot differ beyond the tolerance."""

    def to_billionths(side: str, sex: str) -> Column:
        """Return the sum in billionths, or null if it doesn't safely fit in a long."""
        sums = _parts(side, sex)
        fits_in_long = (
            sums.billions.isNull()
            & (F.abs(sums.units) < 10**9)
            & (F.abs(sums.billionths) < 10**18)
        )
        return when(sums.units.isNull(), 0).when(
            fits_in_long, sums.units * 10**9 + sums.billionths
        )

    def may_exceed_tolerance(difference: Column, row_count: Column) -> Column:
        return coalesce(F.abs(difference) > row_count * tolerance, lit(True))

    males, females, both = (to_billionths("members", sex) for sex in KNOWN_SEXES)
    row_counts = {sex: col(f"rows_{sex}") for sex in KNOWN_SEXES}
    by_sex = (
        may_exceed_tolerance(
            to_billionths("total", sex) - to_billionths("members", sex), row_counts[sex]
        )
        for sex in KNOWN_SEXES
    )
    has_both_sides = (row_counts[BOTH] > 0) & (
        row_counts[MALE] + row_counts[FEMALE] > 0
    )
    across_sexes = has_both_sides & may_exceed_tolerance(
        both - males - females, sum(row_counts.values())
    )
    return when(col("dimension") == "sex", across_sexes).otherwise(reduce(or_, by_sex))
