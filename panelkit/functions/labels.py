"""Normalization of state and sex labels."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    when,
)

from panelkit.functions.text import folded, strip_whitespace, title_case
from panelkit.vocabulary import BOTH, FEMALE, MALE, STATE_PREFIXES, Spellings

# Matches a name that is already normalized apart from surrounding whitespace and one leading default prefix.
# The capture group is the normalized name.
_WORD = r"[A-ZÀ-ÖØ-Þ]\p{Ll}*"
_ANY_PREFIX = "(?i:" + "|".join(map(re.escape, STATE_PREFIXES)) + ")"
_PREFIX_NEGATIVE_LOOKBEHIND = "".join(
    f"(?<!(?i:{re.escape(prefix)}))" for prefix in STATE_PREFIXES
)
_STATE_FAST_PATH_PATTERN = (
    rf"^\s*{_ANY_PREFIX}?+({_WORD}(?:[ '-]{_PREFIX_NEGATIVE_LOOKBEHIND}{_WORD})*+)\s*\z"
)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of ``substrings``."""
    return reduce(or_, map(text.contains, substrings), lit(False))


def normalize_name(name: Column, prefixes: Sequence[str]) -> Column:
    """Trim and lowercase a name, remove all occurrences of each prefix in order, and title-case the result."""
    return title_case(reduce(replace, map(lit, prefixes), folded(name)))


def clean_state(name: Column, spellings: Spellings = Spellings()) -> Column:
    """Normalize a state name with :func:`normalize_name`: ``WP dije-loda`` becomes ``Dije-Loda``.

    Most names already contain their normalized form, so a much faster regex extraction is tried first.
    """
    prefixes = tuple(_lowercase_all(spellings.state_prefixes))
    extracted = nullif(regexp_extract(name, _STATE_FAST_PATH_PATTERN, 1), lit(""))
    normalized = normalize_name(name, prefixes)
    return coalesce(extracted, normalized) if prefixes == STATE_PREFIXES else normalized


def parse_sex(label: Column, spellings: Spellings = Spellings()) -> Column:
    """Map a label to ``Male``, ``Female`` or ``Both``, or null if the spelling is unrecognized."""
    return coalesce(
        _match_sex_spelling(label, spellings),
        _match_sex_spelling(lower(strip_whitespace(label)), spellings),
    )


def clean_sex(label: Column, spellings: Spellings = Spellings()) -> Column:
    """Normalize a label with :func:`parse_sex`, falling back to the trimmed, title-cased label."""
    return coalesce(parse_sex(label, spellings), title_case(folded(label)))


def _match_sex_spelling(label: Column, spellings: Spellings) -> Column:
    return (
        when(label.isin(_lowercase_all(spellings.male_spellings)), MALE)
        .when(label.isin(_lowercase_all(spellings.female_spellings)), FEMALE)
        .when(contains_any(label, _lowercase_all(spellings.both_markers)), BOTH)
        .when(label.isin(_lowercase_all(spellings.both_spellings)), BOTH)
    )


def _lowercase_all(words: Iterable[str]) -> list[str]:
    return [word.lower() for word in words]
