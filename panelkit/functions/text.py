"""Whitespace trimming and case normalization for labels. All transformations preserve nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    initcap,
    lit,
    lower,
    regexp_replace,
    substring,
    when,
)

# Unicode White_Space characters; Spark's built-in trim only removes the ASCII space.
WHITE_SPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_if_needed(text: Column) -> Column:
    """Like :func:`strip_whitespace`, with a fast path for columns in which most values are already trimmed."""
    is_trimmed = starts_with_visible_ascii(text) & starts_with_visible_ascii(
        substring(text, -1, 1)
    )
    return when(is_trimmed, text).otherwise(strip_whitespace(text))


def folded(text: Column) -> Column:
    """Trim and lowercase the text to normalize it for label comparison."""
    return lower(strip_if_needed(text))


def equals_normalized(text: Column, label: str) -> Column:
    """Check whether the trimmed, lowercased text equals ``label``, normalizing only the rows that need it."""
    may_match = (
        text.startswith(label[0])
        | text.startswith(label[0].upper())
        | ~starts_with_visible_ascii(text)
    )
    return (text == label) | (may_match & (lower(strip_whitespace(text)) == label))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | (strip_if_needed(text) == "")


def title_case(text: Column) -> Column:
    """Capitalize each letter that doesn't follow another letter: ``not-stated`` becomes ``Not-Stated``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each run of letters.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def starts_with_visible_ascii(text: Column) -> Column:
    """Return true only if the text starts with a visible ASCII character, which rules out leading whitespace."""
    return text.between("!", "~")
