"""Helpers for comparing results and reading job output."""

import csv
import json
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.inputs import TABLE_NAMES
from panelkit.sql import load_statement

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(
    folder: str, name: str, outer_query: str = "SELECT * FROM result"
) -> duckdb.DuckDBPyConnection:
    """Run ``outer_query`` on a data folder in DuckDB, with the SQL statement ``name`` as the ``result`` CTE."""
    connection = duckdb.connect()
    for table in TABLE_NAMES.values():
        path = Path(folder, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(f"WITH result AS ({load_statement(name)}) {outer_query}")


def assert_matches_sql(actual_df: DataFrame, folder: str, name: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the result of the SQL statement ``name``."""
    expected = run_sql(folder, name)
    assert actual_df.dtypes == [
        (column, SPARK_TYPES[str(dtype)]) for column, dtype, *_ in expected.description
    ]
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_same, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def _sorted(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (i, float(f"{value:.9g}"))
            for i, value in enumerate(row)
            if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_same(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def csv_parts(folder: Path) -> list[Path]:
    """Return the part files of a CSV export, sorted by name."""
    return sorted(folder.glob("part-*.csv"))


def read_csv_export(folder: Path) -> list[dict[str, str]]:
    """Read the records of a CSV export in file order, without using Spark."""
    records = []
    for part in csv_parts(folder):
        with part.open(encoding="utf-8-sig", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_report(output_folder: Path, job_name: str) -> dict:
    return json.loads((output_folder / f"{job_name}.json").read_text(encoding="utf-8"))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
