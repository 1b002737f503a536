"""Aggregate source rows by their normalized labels.

A cube contains both subtotals and detail rows, so there are two ways to aggregate it:

* a *plain sum* includes every row, and so counts each person several times;
* a *figure* includes only rows with a non-null value that are totals over age and ethnicity.

The *headline* of a state and year is its both-sexes figure, falling back to the sum of the per-sex figures.

Rows are always pre-aggregated by their raw labels, then normalized, then aggregated again. Normalization
therefore runs once per spelling instead of once per row, and skewed states are reduced before the
first shuffle. Most jobs work on a *state-year table*: one row per state and year, with an
:func:`amount` for each source and sex. This wide format combines all sources without a join.

With ``for_grid``, the overflow check is deferred to :mod:`panelkit.operators.grid`, which first filters to the
target states and years. This way, bad data outside a panel can't fail the job.
"""

from collections.abc import Sequence
from functools import cache
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    when,
)

from panelkit.functions.exact import (
    AMOUNT_TYPE,
    AmountParts,
    check_overflow,
    from_parts,
    zero_if_null,
    to_parts,
    unchecked_sum,
    to_wide_decimal,
)
from panelkit.operators.cleaning import (
    apply_aliases,
    clean_labels,
    filter_overall_rows,
    sex_if_known,
    get_spellings,
)
from panelkit.operators.reshape import unpivot
from panelkit.vocabulary import (
    BOTH,
    FEMALE,
    KNOWN_SEXES,
    MALE,
    PANEL_KEY,
    POPULATION,
    STATE_YEAR,
    VITAL_EVENTS,
)

# Generic source name for births or deaths in a table that has a row for each.
EVENTS = "events"


def aggregate_long(
    rows: DataFrame,
    labels: Sequence[str] = PANEL_KEY,
    *,
    flags: Sequence[str] = (),
    keep_unreadable: bool = False,
    for_grid: bool = False,
) -> DataFrame:
    """Return partial sums in long format: ``source``, normalized ``labels``, ``flags``, ``row_count`` and ``amount``.

    Several spellings can normalize to the same key, so callers must re-aggregate. An all-null group sums to 0.
    Rows with a null label are dropped unless ``keep_unreadable`` is set.
    """
    sums = rows.groupBy("source", *_spellings(labels), *flags).agg(
        count("*").alias("row_count"),
        _sum_of_values("integer" in rows.columns).alias("amount"),
    )
    cleaned = clean_labels(sums, labels).drop("date")
    filtered = cleaned if keep_unreadable else cleaned.dropna(subset=list(labels))
    return filtered if for_grid else check_amounts(filtered)


def check_amounts(table: DataFrame) -> DataFrame:
    """Apply :func:`~panelkit.functions.exact.check_overflow` to every amount column that is used downstream."""
    return table.withColumns(
        {
            name: _checked_column(name)
            for name, dtype in table.dtypes
            if dtype == AMOUNT_TYPE
        }
    )


def aggregate_by_sex(
    rows: DataFrame,
    sources: Sequence[str],
    labels: Sequence[str] = STATE_YEAR,
    *,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Return partial sums in wide format: normalized ``labels``, ``flags``, and columns for each source and known sex.

    Callers re-aggregate with :func:`summed` and :func:`sum_row_counts`. Rows with a null label or sex are dropped.
    """
    rows_with_sex = rows.filter("sex IS NOT NULL").withColumns(
        {
            "sex": sex_if_known(get_spellings(rows)),
            "wide": _wide_value("integer" in rows.columns),
        }
    )
    derived_columns, aggregates = _sums_by_sex(tuple(sources))
    partial_sums = (
        rows_with_sex.select("*", *derived_columns)
        .groupBy(*_spellings(labels), *flags, "wide_of")
        .agg(*aggregates)
    )
    return clean_labels(partial_sums, labels).dropna(subset=list(labels)).drop("date")


@cache
def _sums_by_sex(
    sources: tuple[str, ...],
) -> tuple[tuple[Column, ...], tuple[Column, ...]]:
    """Build the derived columns and aggregate expressions used by :func:`aggregate_by_sex`."""
    billions, units, billionths, rest = to_parts(col("value"), col("wide"))
    terms = {
        "units": zero_if_null(units),
        "billionths": zero_if_null(billionths),
        "rows": lit(1),
    }
    # Every aggregate filter is evaluated on every row, so encode source and sex as a single integer first.
    slot = index_in(sources, col("source")) * len(KNOWN_SEXES) + index_in(
        KNOWN_SEXES, col("sex")
    )
    sums = [
        expr(
            f"sum({term}) FILTER (WHERE slot = {slot_index}) AS {amount_name(source, sex)}_{term}"
        )
        for slot_index, (source, sex) in enumerate(product(sources, KNOWN_SEXES))
        for term in terms
    ]
    # Wide decimals are rare, so they get separate rows instead of two more columns for each source and sex.
    wide_key = when(isnotnull("wide"), concat_ws("_", "source", lower("sex")))
    derived_columns = tuple(
        term.alias(name)
        for name, term in (terms | {"slot": slot, "wide_of": wide_key}).items()
    )
    return derived_columns, (
        *sums,
        F.sum(billions).alias("billions"),
        F.sum(rest).alias("rest"),
    )


@cache
def summed(source: str, sex: str, where: str = "true") -> Column:
    """Sum :func:`aggregate_by_sex` amounts for one source and sex: null if there are no rows, 0 if all values are null.

    The result is not checked for overflow.
    """
    return from_parts(sum_parts(source, sex, where))


def sum_parts(source: str, sex: str, where: str = "true") -> AmountParts:
    """Build the per-part aggregates that :func:`summed` combines."""
    name = amount_name(source, sex)
    narrow_sums = {
        part: f"sum({name}_{part}) FILTER (WHERE {where})"
        for part in ("units", "billionths")
    }
    wide_sums = {
        part: f"sum({part}) FILTER (WHERE wide_of = '{name}' AND {where})"
        for part in ("billions", "rest")
    }
    return AmountParts(
        **{part: expr(sql) for part, sql in (narrow_sums | wide_sums).items()}
    )


def sum_row_counts(source: str, sex: str) -> Column:
    """Sum :func:`aggregate_by_sex` row counts for one source and sex."""
    return zero_if_null(F.sum(f"{amount_name(source, sex)}_rows"))


def compute_plain_sums(
    rows: DataFrame,
    sources: Sequence[str],
    aliases: DataFrame | None = None,
    labels: Sequence[str] = STATE_YEAR,
    *,
    for_grid: bool = False,
) -> DataFrame:
    """Compute the plain sums of source rows as a state-year table, or its equivalent for other ``labels``."""
    partial_sums = aggregate_by_sex(rows, sources, labels)
    if aliases is not None:
        partial_sums = apply_aliases(partial_sums, aliases)
    amounts = (
        summed(*pair).alias(amount_name(*pair))
        for pair in product(sources, KNOWN_SEXES)
    )
    table = partial_sums.groupBy(*labels).agg(*amounts)
    return table if for_grid else check_amounts(table)


def compute_figures(
    rows: DataFrame,
    sources: Sequence[str],
    aliases: DataFrame | None = None,
    *,
    for_grid: bool = False,
) -> DataFrame:
    """Compute the figures of source rows as a state-year table."""
    return compute_plain_sums(
        filter_overall_rows(rows), sources, aliases, for_grid=for_grid
    )


def compute_headlines(
    rows: DataFrame, sources: Sequence[str], aliases: DataFrame | None = None
) -> DataFrame:
    """Return ``state``, ``year`` and a nullable headline column named after each source."""
    return select_headlines(compute_figures(rows, sources, aliases), sources)


def select_headlines(table: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Select the :func:`compute_headlines` columns from a state-year table."""
    return table.select(
        *STATE_YEAR, *(headline(source).alias(source) for source in sources)
    )


def pivot_by_state_year(
    amounts: DataFrame, sources: Sequence[str], labels: Sequence[str] = STATE_YEAR
) -> DataFrame:
    """Pivot rows with a ``source``, an ``amount`` and a normalized state, year and sex into a state-year table."""
    sums = [
        expr(f"sum(amount) FILTER (WHERE source = '{source}' AND sex = '{sex}')")
        .cast(AMOUNT_TYPE)
        .alias(amount_name(source, sex))
        for source, sex in product(sources, KNOWN_SEXES)
    ]
    return amounts.groupBy(*labels).agg(*sums)


def amount_name(source: str, sex: str) -> str:
    """Return the column name for a source and sex in a state-year table."""
    return f"{source}_{sex.lower()}"


@cache
def amount(source: str, sex: str) -> Column:
    """Return the amount column for a source and sex in a state-year table; null where there are no source rows."""
    return col(amount_name(source, sex))


def headline(source: str) -> Column:
    """Return a source's both-sexes amount in a state-year table, falling back to the sum of the per-sex amounts."""
    male = amount(source, MALE)
    female = amount(source, FEMALE)
    return coalesce(
        amount(source, BOTH), (male + female).cast(AMOUNT_TYPE), male, female
    )


def unpivot_by_event(table: DataFrame) -> DataFrame:
    """Unpivot each row of a state-year table of the three cubes into a births row and a deaths row.

    ``source`` identifies the event, whose amount columns are prefixed with :data:`EVENTS`. Population columns are kept.
    """
    id_columns = [*STATE_YEAR, *(amount_name(POPULATION, sex) for sex in KNOWN_SEXES)]

    def build_value_columns(source: str) -> dict[str, Column]:
        return {amount_name(EVENTS, sex): amount(source, sex) for sex in KNOWN_SEXES}

    return unpivot(table, id_columns, "source", VITAL_EVENTS, build_value_columns)


def relabel_source(rows: DataFrame, condition: Column, suffix: str) -> DataFrame:
    """Relabel rows matching ``condition`` as ``<source>_<suffix>`` so they are aggregated as a separate source."""
    return rows.withColumn(
        "source",
        when(condition, concat("source", lit(f"_{suffix}"))).otherwise(col("source")),
    )


def index_in(names: Sequence[str], name: Column) -> Column:
    """Return the zero-based index of ``name`` in ``names``, or null if it is not found."""
    return coalesce(
        *(when(name == candidate, index) for index, candidate in enumerate(names))
    )


@cache
def _sum_of_values(has_integers: bool) -> Column:
    return zero_if_null(
        unchecked_sum(col("value"), col("integer") if has_integers else None)
    )


@cache
def _wide_value(has_integers: bool) -> Column:
    return to_wide_decimal(col("value"), col("integer") if has_integers else None)


@cache
def _checked_column(name: str) -> Column:
    return check_overflow(col(name))


def _spellings(labels: Sequence[str]) -> list[str]:
    return [*labels, "date"] if "year" in labels else list(labels)
