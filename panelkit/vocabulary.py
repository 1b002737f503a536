"""Labels, word lists and defaults shared by all jobs."""

from collections.abc import Sequence
from typing import NamedTuple

POPULATION = "population"
BIRTHS = "births"
DEATHS = "deaths"
STUDENTS = "students"
VITAL_EVENTS = (BIRTHS, DEATHS)
CUBES = (POPULATION, BIRTHS, DEATHS)
SOURCES = (POPULATION, BIRTHS, DEATHS, STUDENTS)

# Measure column name for each source in published tables.
MEASURE_NAMES = {
    POPULATION: "population",
    BIRTHS: "live_births",
    DEATHS: "deaths",
    STUDENTS: "students",
}

# Row count column name for each source in reports.
ROW_COUNT_NAMES = {
    POPULATION: "population_rows",
    BIRTHS: "birth_rows",
    DEATHS: "death_rows",
    STUDENTS: "student_rows",
}

MALE, FEMALE, BOTH = "Male", "Female", "Both"
SEXES = (MALE, FEMALE)
KNOWN_SEXES = (MALE, FEMALE, BOTH)

# Label for a subtotal over all ages or all ethnic groups.
OVERALL = "overall"

# Value reported for a row with no validation errors.
NO_FAULTS = "none"

# The "state" under which the enrolment table reports its national totals.
NATION = "Federation"

STATE_YEAR = ("state", "year")
PANEL_KEY = ("state", "year", "sex")
DETAIL_LABELS = ("age", "ethnicity")
CELL_KEY = ("state", "district", "year", "sex", "age", "ethnicity")

PANEL_YEARS = range(2000, 2020)

# Population is published in thousands of persons.
POPULATION_UNIT = 1000

# Males per 100 females, used to split a total when no population share is available.
FALLBACK_SEX_RATIO = 105.0

# A panel with fewer rows than this triggers a warning.
MINIMUM_PANEL_ROWS = 300

# Administrative prefixes stripped from state names, in this order.
STATE_PREFIXES = ("wilayah ", "wp ", "w.p. ", "w.p ", "pulau ")

# English and Malay sex labels, and the substrings that identify a both-sexes total.
MALE_SPELLINGS = ("male", "m", "lelaki", "l")
FEMALE_SPELLINGS = ("female", "f", "perempuan", "p")
BOTH_MARKERS = ("both", "total")


class Spellings(NamedTuple):
    """Case-insensitive word lists for normalizing labels. Spellings match whole labels; markers match substrings."""

    state_prefixes: Sequence[str] = STATE_PREFIXES
    male_spellings: Sequence[str] = MALE_SPELLINGS
    female_spellings: Sequence[str] = FEMALE_SPELLINGS
    both_markers: Sequence[str] = BOTH_MARKERS
    both_spellings: Sequence[str] = ()


# Strings that spreadsheets and statistics packages write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
