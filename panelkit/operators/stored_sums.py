"""Materialize the state-year tables used for panels and rates, with exact sums for values of any magnitude.

Nearly all values are *standard*: below a billion, with at most six decimal places. The first pass sums only those, as
two longs, flags any *wide* values, and materializes the result. A second pass runs only if there are wide values, and
sums them by decimal exponent (:mod:`panelkit.operators.full_sums`). As a result, the typical query plan has no decimal
arithmetic before the final aggregation, and no value is rounded before it is summed.
"""

from collections.abc import Callable, Sequence
from functools import cache
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    size,
    struct,
    transform,
    when,
)

from panelkit.functions.exact import AMOUNT_TYPE, is_wide
from panelkit.operators.cleaning import (
    apply_aliases,
    clean_labels,
    filter_overall_rows,
    sex_if_known,
    get_spellings,
)
from panelkit.operators.full_sums import (
    STANDARD_SCALE,
    make_term,
    negate_terms,
    partial_sums,
    total,
    sum_terms,
)
from panelkit.operators.reshape import with_columns_evaluated_once
from panelkit.operators.tally import amount, amount_name, headline, index_in
from panelkit.vocabulary import (
    BIRTHS,
    BOTH,
    CUBES,
    DEATHS,
    KNOWN_SEXES,
    SEXES,
    STATE_YEAR,
)
from panelkit.workspace import materialize_with_metrics

_RAW_LABELS = (*STATE_YEAR, "date")
_VALUE_PART_EXPRS = {
    "units": "CAST(value AS long)",
    "millionths": f"CAST(rint(value * 1E{STANDARD_SCALE}) AS long) % {10**STANDARD_SCALE}",
}


class _Sums(NamedTuple):
    """A state-year ``table`` of standard value sums, with one column in ``names`` per (source, sex) slot.

    If ``has_wide`` is set, its ``entries`` column lists the wide terms by slot: at most one per exponent of a double.
    """

    table: DataFrame
    names: tuple[str, ...]
    has_wide: bool


def materialize_sums(
    source_rows: DataFrame,
    sources: Sequence[str],
    aliases: DataFrame | None = None,
    sexes: Sequence[str] = KNOWN_SEXES,
) -> DataFrame:
    """Materialize raw sums of source rows as a state-year table, for validation by :mod:`panelkit.operators.grid`.

    A sum that exceeds the amount scale keeps its sign and integer part; :func:`sum_as_double` returns it untruncated.
    """
    return _merge_wide_terms(
        _aggregate_source_rows(source_rows, sources, sexes, aliases)
    )


def materialize_cell_sums(cells: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Materialize sums like :func:`materialize_sums`, but leave the already cleaned labels unchanged."""
    return _merge_wide_terms(
        _aggregate_by_labels(cells, sources, KNOWN_SEXES, STATE_YEAR, lambda sums: sums)
    )


def materialize_headlines(
    source_rows: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Compute each cube's headline and the ``natural_increase`` per state and year, rounded to the nearest double."""
    table, names, has_wide = _aggregate_source_rows(
        filter_overall_rows(source_rows), CUBES, KNOWN_SEXES, aliases
    )
    if has_wide:
        with_terms = with_columns_evaluated_once(
            table, **{cube: _headline_terms(cube, names) for cube in CUBES}
        )
        term_arrays = array(*CUBES, concat(BIRTHS, negate_terms(col(DEATHS))))
        table = with_columns_evaluated_once(
            with_terms, totals=transform(term_arrays, total)
        )
        measures = [col("totals")[index] for index in range(len(CUBES) + 1)]
    else:
        measures = [*map(headline, CUBES), headline(BIRTHS) - headline(DEATHS)]
    headlines = table.select(
        *STATE_YEAR, *(measure.cast("double") for measure in measures)
    )
    return headlines.toDF(*STATE_YEAR, *CUBES, "natural_increase")


def untruncated_column_name(source: str, sex: str) -> str:
    """Return the column name for a truncated sum's full value as a double. Tables with no truncated sums may lack it."""
    return f"{amount_name(source, sex)}_in_full"


def sum_as_double(table: DataFrame, source: str, sex: str) -> Column:
    """Return a sum from a state-year table as the nearest double, or null if no rows contributed to it."""
    name = untruncated_column_name(source, sex)
    fallback = amount(source, sex).cast("double")
    return coalesce(name, fallback) if name in table.columns else fallback


def _aggregate_source_rows(
    source_rows: DataFrame,
    sources: Sequence[str],
    sexes: Sequence[str],
    aliases: DataFrame | None,
) -> _Sums:
    def clean_keys(raw_df: DataFrame) -> DataFrame:
        valid_df = clean_labels(raw_df, STATE_YEAR).dropna(subset=list(STATE_YEAR))
        return valid_df if aliases is None else apply_aliases(valid_df, aliases)

    with_normalized_sex = source_rows.filter("sex IS NOT NULL").withColumn(
        "sex", sex_if_known(get_spellings(source_rows))
    )
    return _aggregate_by_labels(
        with_normalized_sex, sources, sexes, _RAW_LABELS, clean_keys
    )


def _aggregate_by_labels(
    df: DataFrame,
    sources: Sequence[str],
    sexes: Sequence[str],
    labels: Sequence[str],
    clean_keys: Callable[[DataFrame], DataFrame],
) -> _Sums:
    """Pre-aggregate rows by ``labels``, apply ``clean_keys``, then aggregate by state and year."""
    names = tuple(amount_name(*pair) for pair in product(sources, sexes))
    with_slots = df.withColumn("is_wide", _is_wide()).select(
        *_slot_columns(tuple(sources), tuple(sexes))
    )
    partial_aggs, final_aggs = _standard_sum_exprs(names)
    sums = (
        clean_keys(with_slots.groupBy(*labels).agg(*partial_aggs))
        .groupBy(*STATE_YEAR)
        .agg(*final_aggs)
    )
    table, metrics = materialize_with_metrics(sums, wide=count_if("has_wide"))
    table = table.selectExpr(
        *STATE_YEAR, *(f"{_standard_amount_sql(name)} AS {name}" for name in names)
    )
    if not metrics["wide"]:
        return _Sums(table, names, has_wide=False)

    wide_sums = clean_keys(
        partial_sums(
            with_slots.filter("is_wide AND slot IS NOT NULL"), [*labels, "slot"]
        )
    )
    by_exponent = wide_sums.groupBy(*STATE_YEAR, "slot", "term.exponent").agg(
        F.sum("term.digits").alias("digits")
    )
    entry = struct("slot", make_term(col("digits"), col("exponent")).alias("term"))
    entries = by_exponent.groupBy(*STATE_YEAR).agg(collect_list(entry).alias("entries"))
    joined = table.join(entries, list(STATE_YEAR), "left").withColumn(
        "entries", coalesce("entries", array())
    )
    return _Sums(joined, names, has_wide=True)


@cache
def _is_wide() -> Column:
    return is_wide(col("value"))


@cache
def _slot_columns(
    sources: tuple[str, ...], sexes: tuple[str, ...]
) -> tuple[Column | str, ...]:
    """Build a projection of all columns, the (source, sex) ``slot`` index, and the parts of each standard value."""
    slot = index_in(sources, col("source")) * len(sexes) + index_in(sexes, col("sex"))
    parts = (
        expr(f"if(NOT is_wide, {part}, 0) AS {name}")
        for name, part in _VALUE_PART_EXPRS.items()
    )
    return "*", slot.alias("slot"), *parts


@cache
def _standard_sum_exprs(names: tuple[str, ...]) -> tuple[list[Column], list[Column]]:
    """Build the expressions for the partial aggregation by raw labels and the final aggregation by cleaned labels."""
    partial_aggs = ["bool_or(is_wide) AS has_wide"]
    final_aggs = ["bool_or(has_wide) AS has_wide"]
    for (slot, name), part in product(enumerate(names), _VALUE_PART_EXPRS):
        partial_aggs.append(
            f"sum({part}) FILTER (WHERE slot = {slot}) AS {name}_{part}"
        )
        final_aggs.append(f"sum({name}_{part}) AS {name}_{part}")
    return list(map(expr, partial_aggs)), list(map(expr, final_aggs))


def _standard_amount_sql(name: str) -> str:
    return f"CAST({name}_units + {name}_millionths * 1E-{STANDARD_SCALE}BD AS {AMOUNT_TYPE})"


def _wide_terms(slot: Column | int) -> Column:
    return F.filter("entries", lambda entry: entry["slot"] == slot)["term"]


def _slot_terms(standard_sum: Column, slot: Column | int) -> Column:
    """Return a slot's wide terms plus a term for its ``standard_sum``, or null if the slot has no rows."""
    standard_term = make_term(standard_sum * 10**STANDARD_SCALE, lit(-STANDARD_SCALE))
    return when(
        standard_sum.isNotNull(), array_append(_wide_terms(slot), standard_term)
    )


def _headline_terms(source: str, names: Sequence[str]) -> Column:
    both, *by_sex = (
        _slot_terms(amount(source, sex), names.index(amount_name(source, sex)))
        for sex in (BOTH, *SEXES)
    )
    return coalesce(both, concat(*by_sex), *by_sex)


def _merge_wide_terms(sums: _Sums) -> DataFrame:
    """Add the wide terms to the standard sums."""
    if not sums.has_wide:
        return sums.table

    def sum_slot(standard_sum: Column, slot: Column) -> Column:
        return when(
            size(_wide_terms(slot)) > 0, sum_terms(_slot_terms(standard_sum, slot))
        )

    totals = col("totals")
    return with_columns_evaluated_once(
        sums.table, totals=transform(array(*sums.names), sum_slot)
    ).select(
        *STATE_YEAR,
        *(
            coalesce(totals[slot]["amount"], name).alias(name)
            for slot, name in enumerate(sums.names)
        ),
        *(
            totals[slot]["in_full"].alias(f"{name}_in_full")
            for slot, name in enumerate(sums.names)
        ),
    )
