"""Parse years, numbers and age bands from strings. Invalid input returns null, even in ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    substring_index,
    try_to_date,
    when,
    year,
)

from panelkit.functions.text import strip_whitespace, strip_if_needed

FOUR_DIGITS = r"^[0-9]{4}\z"

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null.

    Spark's casts alone are too lenient: they accept ``12d`` as a number and ``2005`` as a date.
    """
    return when(strip_if_needed(text).rlike(rf"^{pattern}\z"), strip_if_needed(text))


def parse_iso_year(date: Column) -> Column:
    """Extract the year from a valid ``yyyy-MM-dd`` date string."""
    return year(_extract_full_match(date, _ISO_DATE).try_cast("date"))


def parse_year_with_formats(date: Column, formats: Sequence[str]) -> Column:
    """Extract the year from a date string using the first matching Spark date pattern in ``formats``."""
    return coalesce(
        *(year(try_to_date(strip_whitespace(date), pattern)) for pattern in formats),
        lit(None),
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def to_number(text: Column) -> Column:
    """Parse a finite double from digits with an optional sign, decimal point and exponent."""
    # Removing infinities from an array parses the text only once; a condition on the value would parse it again.
    parsed = array(_extract_full_match(text, _NUMBER).try_cast("double"))
    return get(array_remove(array_remove(parsed, float("inf")), float("-inf")), 0)


def is_readable(text: Column) -> Column:
    """Check whether the text is valid for a numeric column: a parseable number or null."""
    return text.isNull() | to_number(text).isNotNull()


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer from digits with an optional sign."""
    return _extract_full_match(text, _INTEGER).try_cast("long")


def to_year(number: Column) -> Column:
    """Cast a whole number from 1 to 9999 to an integer year: ``2005.0`` is valid, ``2005.5`` is not."""
    return when(number.between(1, 9999) & (number % 1 == 0), number.cast("int"))


def parse_age_band(label: Column) -> tuple[Column, Column]:
    """Parse the inclusive bounds of an age band such as ``15-64``. An open-ended band (``65+``) ends at infinity."""
    is_closed = label.rlike(r"^[0-9]{1,3}-[0-9]{1,3}\z")
    is_open = label.rlike(r"^[0-9]{1,3}\+\z")
    min_age = when(is_closed, substring_index(label, "-", 1)).when(
        is_open, substring_index(label, "+", 1)
    )
    max_age = when(is_closed, substring_index(label, "-", -1).cast("int")).when(
        is_open, float("inf")
    )
    return min_age.cast("int"), max_age
