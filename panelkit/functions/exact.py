"""Exact decimal arithmetic on amounts.

Published values are decimals stored as doubles. Summing them as doubles would make zero checks, ties
and truncation depend on task completion order. Sums are therefore computed as *amounts* (fixed-point
decimals) and cast back to double only on output.

An amount has scale 17, enough for the printed form of any double of 0.1 or more, and can hold any 64-bit integer.
A sum beyond :data:`MAX_AMOUNT` is only flagged as overflowed. A job that uses it fails with :data:`OVERFLOW_ERROR_CODE`.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    concat,
    expr,
    floor,
    format_string,
    lit,
    raise_error,
    rint,
    signum,
    split,
    struct,
    substring_index,
    transform,
    when,
)

# One digit below Spark's maximum precision of 38, so adding two amounts doesn't reduce the scale.
AMOUNT_TYPE = "decimal(37,17)"
AMOUNT_SCALE = 17
MAX_AMOUNT = 25 * 10**18
OVERFLOW_ERROR_CODE = "AMOUNT_TOO_LARGE"

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_MILLION = 1_000_000
_BILLION = 1_000_000_000


class AmountParts(NamedTuple):
    """A value or sum split into nine-digit groups, which are much faster to aggregate than decimals.

    A *narrow* value (below a billion, with at most six decimal places) is split without decimal arithmetic and has
    null ``billions`` and ``rest``. ``billions`` is a double so that overflow can be represented as infinity.
    """

    billions: Column
    units: Column
    billionths: Column
    rest: Column


def to_amount(value: Column) -> Column:
    """Convert a number to the decimal matching its printed form. Fail the job on overflow."""
    return check_overflow(_to_unchecked_amount(value))


def check_overflow(amount: Column) -> Column:
    """Return the amount, or fail the job if it is flagged as overflowed, regardless of ANSI mode."""
    return when(
        amount >= _decimal_literal(MAX_AMOUNT),
        _raise_overflow(f"a sum is beyond {MAX_AMOUNT:.1e}"),
    ).otherwise(amount)


def truncate_to_long(amount: Column) -> Column:
    """Truncate an amount toward zero and cast it to long. Fail the job on overflow."""
    return when(
        F.abs(amount) >= _decimal_literal(2**63),
        _raise_overflow("a count is beyond 64 bits"),
    ).otherwise(amount.cast("long"))


def to_count(amount: Column) -> Column:
    """Convert an amount to a person count, truncating toward zero and treating null as 0."""
    return zero_if_null(truncate_to_long(amount))


def zero_if_null(amount: Column) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def is_wide(value: Column) -> Column:
    """Check whether a double is *wide*: at least a billion in magnitude, or with more than six decimal places."""
    return (F.abs(value) >= _BILLION) | (rint(value * _MILLION) / _MILLION != value)


def to_wide_decimal(value: Column, exact_long: Column | None = None) -> Column:
    """Convert a wide double to decimal, preferring the ``exact_long`` it approximates. Narrow values return null."""
    amount = (
        _to_unchecked_amount(value)
        if exact_long is None
        else coalesce(exact_long.cast(AMOUNT_TYPE), _to_unchecked_amount(value))
    )
    return when(is_wide(value), amount)


def to_parts(value: Column, wide_decimal: Column) -> AmountParts:
    """Split a double into :class:`AmountParts`, given its :func:`to_wide_decimal` result."""
    is_narrow = wide_decimal.isNull()
    billionths = rint(value * _MILLION).cast("long") % _MILLION * 1000
    return AmountParts(
        when(wide_decimal >= _decimal_literal(MAX_AMOUNT), float("inf")).otherwise(
            divide_with_remainder(wide_decimal, _decimal_literal(_BILLION))[0]
        ),
        when(is_narrow, value.cast("long")).otherwise(
            (wide_decimal % _decimal_literal(_BILLION)).cast("long")
        ),
        when(is_narrow, billionths).otherwise(
            (wide_decimal % _decimal_literal(1) * _decimal_literal(_BILLION)).cast(
                "long"
            )
        ),
        (
            wide_decimal % _decimal_literal("1E-9") * _decimal_literal(10**AMOUNT_SCALE)
        ).cast("long"),
    )


def from_parts(sums: AmountParts) -> Column:
    """Combine summed :func:`to_parts` columns into an amount, without applying :func:`check_overflow`."""
    narrow_sum = sums.units + sums.billionths * _decimal_literal("1E-9")
    billions = (sums.billions.cast("decimal(11,0)") * _decimal_literal(_BILLION)).cast(
        AMOUNT_TYPE
    )
    wide_sum = billions + (sums.rest * _decimal_literal(f"1E-{AMOUNT_SCALE}")).cast(
        AMOUNT_TYPE
    )
    return (
        when(sums.billions.isNull(), narrow_sum.cast(AMOUNT_TYPE))
        .when(
            F.abs(sums.billions) >= MAX_AMOUNT / _BILLION,
            _decimal_literal(MAX_AMOUNT).cast(AMOUNT_TYPE),
        )
        .otherwise(
            (narrow_sum.cast(AMOUNT_TYPE) + wide_sum.cast(AMOUNT_TYPE)).cast(
                AMOUNT_TYPE
            )
        )
    )


def parts_to_double(sums: AmountParts) -> Column:
    """Return the overflow-checked :func:`from_parts` amount as a double.

    Skips decimal arithmetic when the sum is an integer number of millionths that a double can represent exactly.
    """
    is_small = (
        sums.billions.isNull()
        & (F.abs(sums.units) < _BILLION)
        & (F.abs(sums.billionths) < 10**15)
    )
    millionths = sums.units * _MILLION + sums.billionths / 1000
    return when(is_small, millionths / _MILLION).otherwise(
        check_overflow(from_parts(sums)).cast("double")
    )


def unchecked_sum(value: Column, exact_long: Column | None = None) -> Column:
    """Like :func:`exact_sum`, but the caller applies :func:`check_overflow` to only the sums it uses."""
    return from_parts(
        AmountParts(*map(F.sum, to_parts(value, to_wide_decimal(value, exact_long))))
    )


def exact_sum(value: Column, exact_long: Column | None = None) -> Column:
    """Sum doubles exactly into an amount. Return null if all values are null."""
    return check_overflow(unchecked_sum(value, exact_long))


def array_total(numbers: Column) -> Column:
    """Sum an array of doubles into a double, skipping nulls.

    Values are added exactly where possible. Those that don't fit in an amount are accumulated separately as a double.
    """

    def add(acc: Column, number: Column) -> Column:
        amount = number.try_cast(AMOUNT_TYPE)
        exact_total = when(
            amount.cast("double") == number, (acc.exact + amount).try_cast(AMOUNT_TYPE)
        )
        fallback = acc.withField("carried", acc.carried + number)
        return when(exact_total.isNull(), fallback).otherwise(
            acc.withField("exact", exact_total)
        )

    initial = struct(lit(0), lit(0)).cast(
        f"struct<exact {AMOUNT_TYPE}, carried double>"
    )
    return aggregate(
        array_compact(numbers),
        initial,
        add,
        lambda acc: acc.exact.cast("double") + acc.carried,
    )


def divide_with_remainder(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    """Return the integer quotient of two decimals, truncated toward zero, and the exact remainder."""
    return call_function("div", dividend, divisor), dividend % divisor


def multiply_divide(factor: Column, part: Column, whole: Column) -> Column:
    """Compute ``factor * part / whole`` as a ``quotient`` and a ``remainder`` that sorts like the fractional part.

    ``factor`` is an integer, the others are amounts, and all must be non-negative. The product can overflow a
    decimal, so this uses long division, processing one digit of ``factor`` at a time.
    """

    def divide_step(acc: Column, digit: Column) -> Column:
        step_quotient, remainder = divide_with_remainder(
            acc.remainder * 10 + acc.part * digit.cast("decimal(1,0)"), acc.whole
        )
        return acc.withField("quotient", acc.quotient * 10 + step_quotient).withField(
            "remainder", remainder
        )

    zero = lit(0).cast(_INTEGER_DECIMAL_TYPE)
    initial = struct(zero, zero, _to_unscaled_value(part), _to_unscaled_value(whole))
    fields = ", ".join(
        f"{name} {_INTEGER_DECIMAL_TYPE}"
        for name in ("quotient", "remainder", "part", "whole")
    )
    return aggregate(
        split(factor.cast("string"), ""), initial.cast(f"struct<{fields}>"), divide_step
    )


def share_half_even(total: Column, part: Column, whole: Column) -> Column:
    """Compute the amount ``total * part / whole``, rounded half-even to an integer. Requires ``whole`` > 0.

    Uses doubles when floating-point error can't affect the rounding, and exact division otherwise.
    """

    def round_half_even(division: Column) -> Column:
        doubled = division.quotient * 2 + signum(division.remainder).cast("int")
        scaled_two = _decimal_literal(2 * 10**AMOUNT_SCALE)
        floored = ((doubled - doubled % scaled_two) / scaled_two).cast(
            _INTEGER_DECIMAL_TYPE
        )
        return floored + (
            doubled % scaled_two + floored % 2 > _decimal_literal(10**AMOUNT_SCALE)
        ).cast("int")

    def round_share(operands: Column) -> Column:
        estimate = operands.estimate
        is_far_from_tie = (
            0.5 - F.abs(estimate - rint(estimate)) > F.abs(estimate) * 1e-14
        )
        division = multiply_divide(
            _to_unscaled_value(F.abs(operands.total)),
            F.abs(operands.part),
            operands.whole,
        )
        exact_share = let(division, round_half_even) * signum(estimate).cast("int")
        return (
            when(is_far_from_tie, rint(estimate).cast("long").cast(AMOUNT_TYPE))
            .when(
                F.abs(estimate) >= float(MAX_AMOUNT),
                _raise_overflow(f"a share is beyond {MAX_AMOUNT:.1e}"),
            )
            .otherwise(exact_share.cast(AMOUNT_TYPE))
        )

    approx_share = (
        total.cast("double") * part.cast("double") / whole.cast("double")
    ).alias("estimate")
    return let(
        struct(
            approx_share, total.alias("total"), part.alias("part"), whole.alias("whole")
        ),
        round_share,
    )


def exceeds_percent(part: Column, whole: Column, percent: float) -> Column:
    """Check whether ``part`` exceeds ``percent`` (at most 100) of ``whole``. Both must be non-negative amounts.

    Uses doubles when floating-point error can't affect the comparison, and exact division otherwise.
    """
    estimate = part.cast("double")
    threshold = whole.cast("double") * (percent / 100)
    division = multiply_divide(
        _to_unscaled_value(whole),
        _decimal_literal(percent).cast(AMOUNT_TYPE),
        _decimal_literal(100).cast(AMOUNT_TYPE),
    )
    is_close = F.abs(estimate - threshold) <= threshold * 1e-14
    return when(is_close, _to_unscaled_value(part) > division.quotient).otherwise(
        estimate > threshold
    )


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders ratios of amounts as exact fractions. Requires ``denominator`` > 0.

    With doubles, 0.3 / 0.1 is less than 3 / 1. The key avoids this by using long division to 36 decimal places.
    """
    digit_groups = []
    for _ in range(3):
        quotient, remainder = divide_with_remainder(numerator, denominator)
        digit_groups.append(quotient)
        numerator = remainder * 10**18
    return array(*digit_groups)


def rescale_to_amount(number: Column, max_value: Column) -> Column:
    """Convert a double to an amount, scaled by the power of ten that gives ``max_value`` 18 integer digits.

    Ratios are preserved.
    """
    number_str, max_str = (
        format_string("%.17e", value) for value in (number, max_value)
    )
    exponent = substring_index(number_str, "e", -1).try_cast("int") - substring_index(
        max_str, "e", -1
    ).try_cast("int")
    rescaled = concat(
        substring_index(number_str, "e", 1),
        lit("e"),
        (exponent + AMOUNT_SCALE).cast("string"),
    )
    return when(number == 0, 0).otherwise(rescaled.try_cast(AMOUNT_TYPE))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _to_unchecked_amount(value: Column) -> Column:
    """Convert a double to an unchecked amount. Non-zero magnitudes below 1e-17 round up to 1e-17, never to zero."""
    return (
        when(F.abs(value) >= float(MAX_AMOUNT), _decimal_literal(MAX_AMOUNT))
        .when(
            F.abs(value) < 10.0**-AMOUNT_SCALE,
            signum(value).cast("decimal(1,0)") * _decimal_literal(f"1E-{AMOUNT_SCALE}"),
        )
        .otherwise(value.cast(AMOUNT_TYPE))
    )


def _to_unscaled_value(amount: Column) -> Column:
    """Return the unscaled integer value of a non-negative amount."""
    scale_factor = _decimal_literal(10**AMOUNT_SCALE)
    return floor(amount) * scale_factor + (
        amount % _decimal_literal(1) * scale_factor
    ).cast(_INTEGER_DECIMAL_TYPE)


@cache
def _decimal_literal(number: float | str) -> Column:
    return expr(f"{number}BD")


@cache
def _raise_overflow(reason: str) -> Column:
    return raise_error(f"[{OVERFLOW_ERROR_CODE}] {reason}")
