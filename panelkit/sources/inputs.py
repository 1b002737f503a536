"""Locate and read a job's inputs from Parquet, CSV with a header row, or catalog tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from panelkit.errors import InputError
from panelkit.sources import files
from panelkit.sources.csv_tables import read_csv
from panelkit.sources.dense_tables import read_dense
from panelkit.sources.schemas import SCHEMAS, get_schema_ddl
from panelkit.vocabulary import CUBES, NO_FAULTS, Spellings

Location = str | DataFrame

CATALOG_PREFIX = "table:"

# Default table name of each input within the data directory.
TABLE_NAMES = {
    "population": "population_cube",
    "births": "birth_cube",
    "deaths": "death_cube",
    "students": "student_counts",
    "targets": "target_states",
    "aliases": "state_aliases",
    "revisions": "vital_revisions",
    "deliveries": "csv_deliveries",
}

# Roles that columns of delivered files can be mapped to. A year column holds numbers; a date column holds dates.
NAMED_ROLES = ("state", "district", "sex", "age", "ethnicity", "year", "date", "count")

_CSV_SUFFIXES = (".csv", ".CSV", ".csv.gz", ".csv.bz2")


@dataclass(frozen=True)
class Inputs:
    """Input locations and parsing options for a job.

    Each input is a path to Parquet or CSV with a header row, a catalog table given as ``table:name``, or a DataFrame.
    Unspecified inputs are looked up in ``folder`` by their default table names. Every job also accepts a
    plain path in place of ``Inputs(folder)``.

    ``date_formats`` lists additional Spark patterns, such as ``dd/MM/yyyy``, for parsing dates in cubes and
    revisions; ``yyyy-MM-dd`` is always accepted. ``year_columns`` and ``count_columns`` specify a source table's
    columns explicitly, as in ``{"births": "abs"}``, overriding column detection. ``spellings`` holds
    the state prefixes and sex labels.

    Delivered cube files vary in schema, so a column override applies only to files that have that column.
    ``file_columns`` lists more candidate names for any of :data:`NAMED_ROLES`, as in
    ``{"sex": ["jantina", "gender"]}``; earlier names take precedence.
    """

    folder: str | None = None
    population: Location | None = None
    births: Location | None = None
    deaths: Location | None = None
    students: Location | None = None
    targets: Location | None = None
    aliases: Location | None = None
    revisions: Location | None = None
    deliveries: Location | None = None
    date_formats: Sequence[str] = ()
    year_columns: Mapping[str, str] = field(default_factory=dict)
    count_columns: Mapping[str, str] = field(default_factory=dict)
    spellings: Spellings = Spellings()
    file_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_roles := sorted(set(self.file_columns) - set(NAMED_ROLES)):
            raise InputError(
                f"columns can be named for {', '.join(NAMED_ROLES)}, but not for {unknown_roles}"
            )

    def column_names(self, role: str, dataset: str) -> list[str]:
        """Return the column names configured for ``role`` in a delivered file, in priority order."""
        overrides = {
            "date": self.year_columns,
            "year": self.year_columns,
            "count": self.count_columns,
        }.get(role, {})
        return [
            *filter(None, [overrides.get(dataset)]),
            *self.file_columns.get(role, ()),
        ]


def as_inputs(inputs: Inputs | str) -> Inputs:
    """Convert a job's input argument to :class:`Inputs`."""
    return inputs if isinstance(inputs, Inputs) else Inputs(str(inputs))


def is_path(location: Location) -> bool:
    """Return whether ``location`` is a file system path rather than a catalog table or a DataFrame."""
    return isinstance(location, str) and not location.startswith(CATALOG_PREFIX)


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file, a CSV glob or a directory containing CSV files."""
    suffixes = ",".join(_CSV_SUFFIXES)
    return (
        path.endswith(_CSV_SUFFIXES)
        or files.count_matches(spark, f"{path}/*{{{suffixes}}}") > 0
    )


def locate_input(spark: SparkSession, inputs: Inputs | str, name: str) -> Location:
    """Return the location of the input ``name``. Raises ``InputError`` if it is not found."""
    candidates = _candidates(as_inputs(inputs), name)
    if not candidates:
        raise InputError(f"no {name} input and no data folder were given")
    for candidate in candidates:
        if _is_present(spark, candidate):
            return candidate
    raise InputError(f"the {name} input is missing: {' or '.join(candidates)}")


def has_input(spark: SparkSession, inputs: Inputs | str, name: str) -> bool:
    """Return whether :func:`locate_input` would find the input ``name``."""
    return any(
        _is_present(spark, candidate)
        for candidate in _candidates(as_inputs(inputs), name)
    )


def read_table(
    spark: SparkSession, location: Location, *, dense: bool = False
) -> DataFrame:
    """Read the table at ``location``. A ``dense`` Parquet table, such as a cube, is read in small splits."""
    if isinstance(location, DataFrame):
        return location
    if not is_path(location):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if is_csv(spark, location):
        return read_csv(spark, location)
    return read_dense(spark, location) if dense else spark.read.parquet(location)


def read_input(spark: SparkSession, inputs: Inputs | str, name: str) -> DataFrame:
    """Read the input ``name`` with its stored schema."""
    return read_table(spark, locate_input(spark, inputs, name), dense=name in CUBES)


def read_with_declared_schema(
    spark: SparkSession, inputs: Inputs | str, name: str
) -> DataFrame:
    """Read the input ``name`` and conform it to its declared schema."""
    return conform_to_schema(read_input(spark, inputs, name), SCHEMAS[name], name)


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select ``columns`` and cast them to the given types. Raises ``InputError`` if any are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(
            f"the {table_name} table lacks the columns {missing}; it has {df.columns}"
        )
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def read_targets(
    spark: SparkSession, inputs: Inputs | str, states: Sequence[str] | None = None
) -> DataFrame:
    """Return the panels' target states (``state``, ``list_order``) from ``states`` if given, else the input table."""
    if states is None:
        return read_with_declared_schema(spark, inputs, "targets")
    return spark.createDataFrame(
        [(state, index) for index, state in enumerate(dict.fromkeys(states))],
        get_schema_ddl("targets"),
    )


def read_aliases(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Read the analyst-defined mapping from each ``alias_name`` in the data to its canonical ``state``."""
    return read_with_declared_schema(spark, inputs, "aliases")


def _candidates(inputs: Inputs, name: str) -> list[Location]:
    if (explicit_location := getattr(inputs, name)) is not None:
        return [explicit_location]
    suffixes = (
        ()
        if inputs.folder is None
        else (".parquet", ".csv", f"/faults={NO_FAULTS}", "")
    )
    return [f"{inputs.folder}/{TABLE_NAMES[name]}{suffix}" for suffix in suffixes]


def _is_present(spark: SparkSession, location: Location) -> bool:
    if is_path(location):
        return files.count_matches(spark, location) > 0
    return isinstance(location, DataFrame) or spark.catalog.tableExists(
        location.removeprefix(CATALOG_PREFIX)
    )
