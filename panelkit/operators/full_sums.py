"""Arbitrary-precision summation of doubles.

An amount (:mod:`panelkit.functions.exact`) has a fixed scale because panels later divide and compare it. This module
instead represents a value by the digits and base-10 exponent of its string form. Digits are summed per exponent. All
ordinary values share one exponent, so only the rare wide values produce extra partial sums. These are combined with
arbitrary-precision addition at the end, and the exact result is rounded once, to the nearest double or to an amount.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    reverse,
    rint,
    signum,
    size,
    split_part,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from panelkit.functions.exact import (
    AMOUNT_TYPE,
    MAX_AMOUNT,
    AMOUNT_SCALE,
    OVERFLOW_ERROR_CODE,
    is_wide,
    let,
)
from panelkit.operators.reshape import with_columns_evaluated_once

STANDARD_SCALE = 6

# Arbitrary-precision addition uses nine-digit *limbs*. A 29-digit partial sum spans at most five at any exponent.
_LIMB_DIGITS, _LIMBS_PER_TERM = 9, 5
_LIMB_BASE = 10**_LIMB_DIGITS


def partial_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate source rows by ``keys`` and exponent into a ``row_count`` and a partial-sum ``term``.

    Rows with a null value produce a null term. Terms can be regrouped by other keys before :func:`total` sums them.
    """
    value = col("value")
    string_cols = (
        col(name).cast("string") for name in ("integer", "value") if name in df.columns
    )
    text = when(is_wide(value), coalesce(*string_cols))
    digits, exponent = _digits_and_exponent(col("text"))
    parsed = with_columns_evaluated_once(df, text=text).select(
        *keys,
        coalesce(digits, rint(value * 10**STANDARD_SCALE).cast("long")).alias("digits"),
        coalesce(exponent, lit(-STANDARD_SCALE)).alias("exponent"),
    )
    # Two long sums are much faster than one decimal sum, and fit a billion maximum-length values without overflow.
    summed = expr(
        f"sum(digits div {_LIMB_BASE}) * {_LIMB_BASE}BD + sum(digits % {_LIMB_BASE})"
    )
    term = when(summed.isNotNull(), make_term(summed, col("exponent")))
    return (
        parsed.groupBy(*keys, "exponent")
        .agg(count("*").alias("row_count"), term.alias("term"))
        .drop("exponent")
    )


def make_term(digits: Column, exponent: Column) -> Column:
    """Build a term struct representing ``digits * 10**exponent``, where ``digits`` is an integer."""
    return struct(
        digits.cast("decimal(29,0)").alias("digits"), exponent.alias("exponent")
    )


def negate_terms(terms: Column) -> Column:
    """Negate each term in an array."""
    return transform(terms, lambda term: make_term(-term["digits"], term["exponent"]))


def difference(left: Column, right: Column) -> Column:
    """Subtract the decimal string forms of two finite doubles and return the nearest double, or null if either is null."""
    operands = array(left, -right).cast("array<string>")
    terms = transform(operands, lambda text: make_term(*_digits_and_exponent(text)))
    return when(left.isNotNull() & right.isNotNull(), let(terms, total))


def total(terms: Column) -> Column:
    """Return the double nearest to the exact sum of an array of terms, or null if it is empty. Raise on overflow."""

    def check_finite(number: Column) -> Column:
        overflow_error = raise_error(
            f"[{OVERFLOW_ERROR_CODE}] a sum is beyond the largest double"
        )
        return when(F.abs(number) == float("inf"), overflow_error).otherwise(number)

    single_value = _as_double(terms[0]["digits"].cast("string"), terms[0]["exponent"])
    return let(
        when(size(terms) == 1, single_value).when(
            size(terms) > 1, _sum_arbitrary_precision(terms, _as_double)
        ),
        check_finite,
    )


def sum_terms(terms: Column) -> Column:
    """Sum one or more terms exactly into an ``amount``, plus an ``in_full`` double if decimal places were truncated.

    The amount is not checked for overflow. A truncated amount never ends in 0 or 5, so it cannot be mistaken for
    zero, an integer or a rounding tie.
    """

    def truncate_to_amount(digits: Column, exponent: Column) -> Column:
        excess_scale = greatest(-AMOUNT_SCALE - exponent, lit(0))
        nearest_double = _as_double(digits, exponent)
        unsigned = concat(repeat(lit("0"), excess_scale + 1), replace(digits, lit("-")))
        truncated_length = length(unsigned) - excess_scale
        is_truncated = F.right(unsigned, excess_scale).rlike("[1-9]")
        last_digit = substring(unsigned, truncated_length, 1)
        text = concat(
            regexp_extract(digits, "^-?", 0),
            F.left(unsigned, truncated_length - 1),
            when(is_truncated, translate(last_digit, "05", "16")).otherwise(last_digit),
            lit("E"),
            when(digits.rlike("[1-9]"), exponent + excess_scale)
            .otherwise(0)
            .cast("string"),
        )
        is_in_range = F.abs(nearest_double) < float(MAX_AMOUNT)
        return struct(
            when(is_in_range, text)
            .otherwise(str(MAX_AMOUNT))
            .cast(AMOUNT_TYPE)
            .alias("amount"),
            when(is_in_range & is_truncated, nearest_double).alias("in_full"),
        )

    return _sum_arbitrary_precision(terms, truncate_to_amount)


def _digits_and_exponent(text: Column) -> tuple[Column, Column]:
    """Parse a numeric string into an integer significand and a base-10 exponent."""
    scale = length(regexp_extract(text, r"\.(\d+)", 1))
    exponent = coalesce(split_part(text, lit("E"), lit(2)).try_cast("int"), lit(0))
    return (
        replace(substring_index(text, "E", 1), lit(".")).cast("long"),
        exponent - scale,
    )


def _sum_arbitrary_precision(
    terms: Column, finish: Callable[[Column, Column], Column]
) -> Column:
    """Sum the terms exactly and apply ``finish`` to the resulting signed digit string and exponent."""
    min_exponent = array_min(terms["exponent"])

    def limb_index(exponent: Column) -> Column:
        return ((exponent - min_exponent) / _LIMB_DIGITS).cast("int")

    def to_limbs(term: Column) -> Column:
        zeros = repeat(lit("0"), (term["exponent"] - min_exponent) % _LIMB_DIGITS)
        text = lpad(
            concat(F.abs(term["digits"]).cast("string"), zeros),
            _LIMB_DIGITS * _LIMBS_PER_TERM,
            "0",
        )
        limbs = reverse(regexp_extract_all(text, lit("." * _LIMB_DIGITS), 0)).cast(
            "array<long>"
        )
        signed_limbs = transform(
            limbs, lambda limb: limb * signum(term["digits"]).cast("long")
        )
        return concat(
            array_repeat(lit(0).cast("long"), limb_index(term["exponent"])),
            signed_limbs,
        )

    def add_term(acc: Column, term: Column) -> Column:
        return zip_with(
            acc, to_limbs(term), lambda left, right: coalesce(left + right, left, right)
        )

    def finalize_sum(limbs: Column) -> Column:
        """Propagate carries, using the negated limbs and a minus sign if the sum is negative, then apply ``finish``."""
        negated_limbs = transform(limbs, lambda limb: -limb)
        digits = coalesce(
            _propagate_carries(limbs),
            concat(lit("-"), _propagate_carries(negated_limbs)),
        )
        return let(digits, lambda text: finish(text, min_exponent))

    return aggregate(terms, array().cast("array<long>"), add_term, finalize_sum)


def _propagate_carries(limbs: Column) -> Column:
    """Convert signed limbs, least significant first, to a digit string. Return null if the number is negative."""

    def merge_limb(acc: Column, limb: Column) -> Column:
        remainder = pmod(acc["carry"] + limb, lit(_LIMB_BASE))
        carry = call_function("div", acc["carry"] + limb - remainder, lit(_LIMB_BASE))
        digits = concat(
            lpad(remainder.cast("string"), _LIMB_DIGITS, "0"), acc["digits"]
        )
        return struct(carry.alias("carry"), digits.alias("digits"))

    def finish(acc: Column) -> Column:
        return when(
            acc["carry"] >= 0, concat(acc["carry"].cast("string"), acc["digits"])
        )

    return aggregate(
        limbs,
        struct(lit(0), lit("")).cast("struct<carry long, digits string>"),
        merge_limb,
        finish,
    )


def _as_double(digits: Column, exponent: Column) -> Column:
    return concat(digits, lit("E"), exponent.cast("string")).cast("double")
