"""Detect a table's year and count columns and normalize it to the common source row schema.

*Source rows* have the columns ``source``, ``state``, ``district``, ``date``, ``year``, ``sex``, ``age``,
``ethnicity`` and ``value``. Labels are not yet cleaned. A string date stays in ``date``, with a null ``year``,
so that it can be parsed once per distinct value later. A count that exceeds the precision of the double
``value`` is also stored in ``integer``.
"""

import logging
import re
from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    make_date,
    octet_length,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from panelkit.errors import InputError
from panelkit.functions.parsing import (
    FOUR_DIGITS,
    finite_or_null,
    is_readable,
    to_integer,
    to_number,
    to_year,
    parse_year_with_formats,
)
from panelkit.functions.text import starts_with_visible_ascii
from panelkit.layouts import (
    AS_TOLD,
    BY_CONTENT,
    BY_DATE,
    BY_NAME,
    BY_YEAR,
    STUDENT_ROLES,
    UNTYPED,
    Layout,
)
from panelkit.vocabulary import BOTH, OVERALL, STUDENTS

log = logging.getLogger(__name__)

_DATE_TYPES = (DateType, TimestampType, TimestampNTZType)

# A double represents every integer of up to this many digits exactly.
_DOUBLE_DIGITS = 15

# Number of rows sampled before a full scan, since a single value can decide some checks.
_SAMPLE_ROWS = 1000


class Header:
    """Positional access to a table's columns. Spark resolves names case-insensitively; the rules here must not."""

    def __init__(self, df: DataFrame):
        self.fields = df.schema.fields
        self.names = df.columns
        self.places = range(len(self.names))
        self.table = df.toDF(*(f"column_{index}" for index in self.places))
        self._answers: dict[tuple, bool | None] = {}
        self._has_glanced = False

    def column(self, index: int) -> Column:
        """Return the column at ``index``."""
        return col(f"column_{index}")

    def named(self, *candidates: str) -> int | None:
        """Return the column index of the first name in ``candidates`` that exists in the table."""
        return next(
            (self.names.index(name) for name in candidates if name in self.names), None
        )

    def matching(self, pattern: str) -> list[int]:
        """Return the indices of the columns whose lowercased name matches ``pattern``."""
        return [
            index
            for index in self.places
            if re.search(pattern, self.names[index].lower())
        ]

    def first_rows(self) -> DataFrame:
        """Return a sample from the start of the table, read by a single task."""
        return self.table.coalesce(1).limit(_SAMPLE_ROWS)

    def glance(self) -> None:
        """Cache the results that one sampled value can prove: a column has a four-digit value, or isn't numeric."""
        if not self._has_glanced:
            conclusive_results = {_has_four_digits: True, _is_numeric: False}
            checks = list(product(self.places, conclusive_results))
            results = (
                self.first_rows()
                .agg(*(predicate(self.text(index)) for index, predicate in checks))
                .first()
            )
            self._answers.update(
                (check, result)
                for check, result in zip(checks, results)
                if result is conclusive_results[check[1]]
            )
            self._has_glanced = True

    def year_candidates(self) -> Sequence[int]:
        """Return candidate year column indices, up to and including the first known to have a four-digit value."""
        self.glance()
        known_matches = (
            index
            for index in self.places
            if self._answers.get((index, _has_four_digits))
        )
        return self.places[: next(known_matches, len(self.places)) + 1]

    def look_at(self, *checks: tuple[int, Callable[[Column], Column]]) -> None:
        """Evaluate and cache new (column index, aggregate predicate) checks in one scan, reading columns as strings."""
        if checks:
            self.glance()
        if pending := [check for check in checks if check not in self._answers]:
            results = self.table.agg(
                *(predicate(self.text(index)) for index, predicate in pending)
            ).first()
            self._answers.update(zip(pending, results))

    def where_content(
        self, indices: Sequence[int], predicate: Callable[[Column], Column]
    ) -> list[int]:
        """Filter ``indices`` to the columns whose string values satisfy the aggregate ``predicate``."""
        self.look_at(*((index, predicate) for index in indices))
        return [index for index in indices if self._answers[index, predicate]]

    def is_a(self, index: int, *types: type) -> bool:
        """Return whether the column at ``index`` has one of the given Spark types."""
        return isinstance(self.fields[index].dataType, types)

    def text(self, index: int | None, default: str | None = None) -> Column:
        """Return the column at ``index`` as a string, or ``default`` if ``index`` is None."""
        return (lit(default) if index is None else self.column(index)).cast("string")

    def number(self, index: int) -> Column:
        """Return the column at ``index`` as a finite double; invalid values become null."""
        # Casting a float directly to double would turn 0.1 into 0.10000000149.
        if (
            self.is_a(index, NumericType)
            and self.fields[index].dataType.typeName() != "float"
        ):
            return finite_or_null(self.column(index).cast("double"))
        return to_number(self.text(index))

    def count(self, index: int | None) -> list[Column]:
        """Build ``value`` and ``integer`` from the column at ``index``; ``value`` is 0 if ``index`` is None."""
        if index is None:
            return [lit(0.0).alias("value"), lit(None).cast("long").alias("integer")]
        if self.is_a(index, StringType):
            integer = when(
                octet_length(self.column(index)) > _DOUBLE_DIGITS,
                to_integer(self.column(index)),
            )
        else:
            integer = (
                self.column(index) if self.is_a(index, IntegralType) else lit(None)
            )
        return [
            self.number(index).alias("value"),
            integer.cast("long").alias("integer"),
        ]


class YearColumn(NamedTuple):
    """The index of a table's year column and the rule that detected it."""

    rule: str
    place: int


def find_year_column(header: Header, rules: Sequence[str]) -> YearColumn | None:
    """Find the year column using the first matching rule in ``rules``."""
    finders = {
        BY_DATE: lambda: header.named("date"),
        BY_YEAR: lambda: header.named("year"),
        BY_NAME: lambda: min(header.matching("year"), default=None),
        BY_CONTENT: lambda: min(
            header.where_content(header.year_candidates(), _has_four_digits),
            default=None,
        ),
    }
    for rule in rules:
        if (index := finders[rule]()) is not None:
            return YearColumn(rule, index)
    return None


def find_count_column(header: Header, layout: Layout) -> int | None:
    """Find the count column's index by name, falling back to the first eligible numeric column."""
    name_match = header.named(*layout.count_names)
    if name_match is not None or not layout.count_by_type:
        return name_match
    excluded = header.matching(layout.never_count) if layout.never_count else []
    candidates = [index for index in header.places if index not in excluded]
    numeric = [index for index in candidates if header.is_a(index, NumericType)]
    untyped = [
        index for index in candidates if header.fields[index].metadata.get(UNTYPED)
    ]
    return min(numeric + header.where_content(untyped, _is_numeric), default=None)


def find_student_roles(header: Header, **overrides: str | None) -> dict[str, int]:
    """Find an enrolment table's year, sex, state and students column indices, using ``overrides`` where given."""
    roles = {
        role: header.named(name) for role, name in overrides.items() if name is not None
    }
    _require_columns(roles, header, STUDENTS)
    for role, pattern in STUDENT_ROLES.items():
        matches = [
            index
            for index in header.matching(pattern)
            if role not in roles and index not in roles.values()
        ]
        if len(matches) > 1:
            raise InputError(
                f"the students table has rival {role} columns: {[header.names[i] for i in matches]}"
            )
        if matches:
            roles[role] = matches[0]
    if "year" not in roles and (year_column := find_year_column(header, [BY_CONTENT])):
        roles = {
            role: index for role, index in roles.items() if index != year_column.place
        } | {"year": year_column.place}
    return roles


def infer_types(df: DataFrame) -> DataFrame:
    """Infer and apply types for the string columns of a CSV table, checking every row in one scan.

    A column becomes long if it has only integers, double if it has only numbers and nulls, and otherwise stays a string.
    The scan skips columns that the sample has already shown to be non-numeric.
    """
    header = Header(df)
    string_columns = [header.text(index) for index in header.places]
    # Ordered narrowest to widest; a column uses the widest parser that any of its values needs.
    parsers = [to_integer, to_number, lambda text: text]
    type_codes = list(
        header.first_rows()
        .agg(*(_infer_type_code(text, 0) for text in string_columns))
        .first()
    )
    if unresolved := [
        index for index in header.places if type_codes[index] < len(parsers) - 1
    ]:
        scanned_codes = header.table.agg(
            *(
                _infer_type_code(string_columns[index], type_codes[index])
                for index in unresolved
            )
        ).first()
        for index, type_code in zip(unresolved, scanned_codes):
            type_codes[index] = type_code
    typed_columns = (
        parsers[type_code](text) for type_code, text in zip(type_codes, string_columns)
    )
    return header.table.select(*typed_columns).toDF(*header.names)


def resolve_cube_columns(
    header: Header, source: str, layout: Layout
) -> tuple[list[Column], YearColumn]:
    """Return a cube's source row projection and its year column. Raise ``InputError`` if a required column is missing."""
    year_column = _find_cube_year_column(header, layout)
    count_index = find_count_column(header, layout)
    resolved = {name: header.named(name) for name in layout.needs} | {
        "year": year_column,
        "count": count_index,
    }
    _require_columns(resolved, header, source)
    log.info(
        "%s: year from %r, count from %r",
        source,
        header.names[year_column.place],
        header.names[count_index],
    )
    columns = [
        lit(source).alias("source"),
        header.text(header.named("state")).alias("state"),
        header.text(header.named("district")).alias("district"),
        *_period_columns(header, year_column, layout.date_formats),
        header.text(header.named("sex")).alias("sex"),
        header.text(header.named("age"), OVERALL).alias("age"),
        header.text(header.named("ethnicity"), OVERALL).alias("ethnicity"),
        *header.count(count_index),
    ]
    return columns, year_column


def normalize_cube(
    df: DataFrame, source: str, layout: Layout, years: Sequence[int] | None = None
) -> DataFrame:
    """Convert a population, birth or death cube to source rows. Missing dimensions default to overall.

    ``years`` is a best-effort scan filter; rows from other years may remain.
    """
    header = Header(df)
    columns, year_column = resolve_cube_columns(header, source, layout)
    return _prefilter_years(
        header, year_column, None if layout.date_formats else years
    ).select(*columns)


def normalize_enrolment(
    df: DataFrame,
    years: Sequence[int] | None = None,
    year_name: str | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Convert an enrolment table to source rows. Without a count column, counts are 0 and sex defaults to both."""
    header = Header(df)
    roles = find_student_roles(header, year=year_name, students=count_name)
    has_count = "students" in roles
    required_roles = ("state", "year", "sex") if has_count else ("state", "year")
    _require_columns(
        {role: roles.get(role) for role in required_roles}, header, STUDENTS
    )
    if not has_count:
        log.warning(
            "the students table has no count column among %s; counting 0", header.names
        )
    year_column = YearColumn(BY_YEAR, roles["year"])
    return _prefilter_years(header, year_column, years).select(
        lit(STUDENTS).alias("source"),
        header.text(roles["state"]).alias("state"),
        header.text(None).alias("district"),
        *_period_columns(header, year_column),
        header.text(roles.get("sex"), BOTH).alias("sex"),
        lit(OVERALL).alias("age"),
        lit(OVERALL).alias("ethnicity"),
        *header.count(roles.get("students")),
    )


def _find_cube_year_column(header: Header, layout: Layout) -> YearColumn | None:
    """Find a cube's year column. If both year and count must be detected from the data, they share one scan."""
    if layout.year_name is not None:
        return (
            YearColumn(AS_TOLD, header.named(layout.year_name))
            if layout.year_name in header.names
            else None
        )
    name_rules = [rule for rule in layout.year_rules if rule != BY_CONTENT]
    if (
        not find_year_column(header, name_rules)
        and header.named(*layout.count_names) is None
    ):
        header.look_at(
            *product(header.year_candidates(), [_has_four_digits]),
            *product(header.places, [_is_numeric]),
        )
    return find_year_column(header, layout.year_rules)


def _period_columns(
    header: Header, year_column: YearColumn, date_formats: Sequence[str] = ()
) -> tuple[Column, Column]:
    """Build the ``date`` and ``year`` columns of source rows."""
    column = header.column(year_column.place)
    raw_date = lit(None)
    if header.is_a(year_column.place, *_DATE_TYPES):
        year = F.year(column)
    elif year_column.rule == BY_DATE:
        raw_date = column
        year = parse_year_with_formats(header.text(year_column.place), date_formats)
    elif header.is_a(year_column.place, IntegralType):
        year = column
    elif year_column.rule == AS_TOLD:
        parsed_year = parse_year_with_formats(
            header.text(year_column.place), date_formats
        )
        raw_date = column
        year = coalesce(to_year(header.number(year_column.place)), parsed_year)
    else:
        year = to_year(header.number(year_column.place))
    return raw_date.cast("string").alias("date"), year.try_cast("int").alias("year")


def _prefilter_years(
    header: Header, year_column: YearColumn, years: Sequence[int] | None
) -> DataFrame:
    """Apply a filter that allows Parquet row group pruning while keeping all rows in ``years``."""
    if not years:
        return header.table
    column = header.column(year_column.place)
    min_year = min(years)
    max_year = max(years)
    if header.is_a(year_column.place, *_DATE_TYPES):
        start, end = (
            make_date(lit(year), lit(1), lit(1)) for year in (min_year, max_year + 1)
        )
        return header.table.filter((column >= start) & (column < end))
    if year_column.rule == BY_DATE and header.is_a(year_column.place, StringType):
        return header.table.filter(
            column.between(f"{min_year:04}-", f"{min(max_year, 9999):04}.")
            | ~starts_with_visible_ascii(column)
        )
    if header.is_a(year_column.place, IntegralType):
        return header.table.filter(column.between(min_year, max_year))
    return header.table


def _require_columns(resolved: dict[str, object], header: Header, source: str) -> None:
    missing = [role for role, index in resolved.items() if index is None]
    if missing:
        raise InputError(
            f"the {source} table has no {' and no '.join(missing)} column among {header.names}"
        )


def _infer_type_code(text: Column, min_code: int) -> Column:
    """Aggregate a column to its type code: 0 for integers, 1 for other numbers, and 2 for strings or no rows."""
    numeric_code = lit(1) if min_code else to_integer(text).isNull().cast("int")
    return coalesce(F.max(when(is_readable(text), numeric_code).otherwise(2)), lit(2))


def _has_four_digits(text: Column) -> Column:
    return bool_or((octet_length(text) == 4) & text.rlike(FOUR_DIGITS))


def _is_numeric(text: Column) -> Column:
    return bool_and(is_readable(text))
