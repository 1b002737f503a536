"""Rules that each build uses to detect the year and count columns of a source.

Column names vary between statistical offices. The builds were written at different times and use slightly
different rules; ``count_rule_conflicts`` lists the files on which they disagree.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from panelkit.vocabulary import BIRTHS, CUBES, DEATHS, POPULATION

# Column metadata marking a raw string column from a file whose type has yet to be inferred.
UNTYPED = "untyped"

# Year column detection rules: named "date"; named "year"; the first whose name contains "year";
# the first containing a four-digit value; a user-specified date or year column.
BY_DATE = "date"
BY_YEAR = "year"
BY_NAME = "name"
BY_CONTENT = "content"
AS_TOLD = "told"


@dataclass(frozen=True)
class Layout:
    """Column detection and parsing settings for one cube.

    The count column is the first of ``count_names`` present in the table. If none is and ``count_by_type`` is
    set, it is the first numeric column whose lowercased name doesn't match ``never_count``. ``needs`` lists
    the required columns, and ``date_formats`` the formats accepted in addition to ``yyyy-MM-dd``.
    If set, ``year_name`` overrides ``year_rules``.
    """

    year_rules: tuple[str, ...]
    count_names: tuple[str, ...]
    count_by_type: bool = True
    never_count: str | None = "year"
    needs: tuple[str, ...] = ("state", "sex")
    date_formats: tuple[str, ...] = ()
    year_name: str | None = None


Layouts = Mapping[str, Layout]

# The totals jobs expect the cubes in their exact published schema.
PUBLISHED: Layouts = {
    POPULATION: Layout(
        (BY_DATE,), ("population",), False, needs=("state", "sex", "age", "ethnicity")
    ),
    BIRTHS: Layout((BY_DATE,), ("abs",), False, needs=("state", "sex", "ethnicity")),
    DEATHS: Layout((BY_DATE,), ("abs",), False, needs=("state", "sex", "ethnicity")),
}

# The candidate count column names below are in English and Malay, in priority order.
STUDENT_BUILD: Layouts = {
    POPULATION: Layout(
        (BY_DATE, BY_YEAR, BY_NAME),
        ("population", "value", "pop", "jumlah", "jumlah_pop", "jumlah_population"),
        never_count="^year$",
    ),
    BIRTHS: Layout(
        (BY_DATE, BY_YEAR, BY_NAME),
        (
            "live_births",
            "Live Births",
            "abs",
            "value",
            "jumlah",
            "births",
            "jumlah_kelahiran",
            "kelahiran",
        ),
        never_count="^year$",
    ),
    DEATHS: Layout(
        (BY_DATE, BY_YEAR, BY_NAME),
        ("deaths", "Deaths", "abs", "value", "jumlah", "kematian", "death"),
        never_count="^year$",
    ),
}

ONE_RUN_BUILD: Layouts = {
    POPULATION: Layout(
        (BY_DATE, BY_YEAR, BY_NAME),
        ("population", "value", "pop", "jumlah", "jumlah_population", "jumlah_pop"),
    ),
    BIRTHS: Layout(
        (BY_DATE, BY_YEAR),
        (
            "live_births",
            "Live Births",
            "abs",
            "value",
            "jumlah",
            "kelahiran",
            "live births",
        ),
    ),
    DEATHS: Layout(
        (BY_DATE, BY_YEAR), ("deaths", "Deaths", "abs", "value", "jumlah", "kematian")
    ),
}

STAGED_BUILD: Layouts = {
    POPULATION: Layout(
        (BY_DATE, BY_YEAR, BY_CONTENT),
        ("population", "pop", "value", "jumlah", "jumlah_population", "jumlah_pop"),
    ),
    BIRTHS: Layout((BY_DATE, BY_YEAR), (), never_count=None),
    DEATHS: Layout((BY_DATE, BY_YEAR), (), never_count=None),
}

# Delivered files and report inputs use all year detection rules.
LOOSE: Layouts = {
    cube: replace(
        STUDENT_BUILD[cube],
        year_rules=(BY_DATE, BY_YEAR, BY_NAME, BY_CONTENT),
        never_count="year",
    )
    for cube in CUBES
}

# Each enrolment table column is assigned the first role whose pattern matches its lowercased name.
STUDENT_ROLES = {
    "year": "year",
    "sex": r"^(sex|gender)$(?!\s)",
    "state": "state",
    "students": "student|number|count|value",
}
