"""Tests for cell recovery and renamed-state linkage against reference and hand-computed results, on synthetic data."""

import random
from collections import defaultdict
from itertools import count, product

import pytest

from panelkit import Inputs, jobs
from panelkit.sources.inputs import read_aliases
from panelkit.vocabulary import KNOWN_SEXES
from tests.made_up_tables import events, people, write_tables
from tests.support import assert_same_rows, run_sql

# Each dimension's index in the cell key and its total label. If several solve a cell, the last takes precedence.
DIMENSIONS = {"age": (1, "overall"), "ethnicity": (2, "overall"), "sex": (0, "Both")}


def reference_recovery(values_by_cell: dict[tuple, set]) -> list[tuple]:
    """Return one cube's missing cells and any solutions, given the valid values per reported (sex, age, ethnicity)."""
    labels = [
        KNOWN_SEXES,
        *({cell[axis] for cell in values_by_cell} | {"overall"} for axis in (1, 2)),
    ]
    known = {
        cell: min(values) for cell, values in values_by_cell.items() if len(values) == 1
    }
    missing = {
        cell: (None, None, None) for cell in product(*labels) if cell not in known
    }
    for iteration in count(1):
        solved = {}
        for cell, (dimension, (axis, total_label)) in product(
            set(missing) - set(known), DIMENSIONS.items()
        ):
            siblings = [
                (*cell[:axis], label, *cell[axis + 1 :])
                for label in labels[axis]
                if label != cell[axis]
            ]
            if siblings and all(sibling in known for sibling in siblings):
                residual = sum(
                    known[sibling] * (1 if sibling[axis] == total_label else -1)
                    for sibling in siblings
                )
                if (
                    amount := -residual if cell[axis] == total_label else residual
                ) >= 0:
                    solved[cell], missing[cell] = amount, (
                        float(amount),
                        iteration,
                        dimension,
                    )
        if not solved:
            return [(*cell, *solution) for cell, solution in missing.items()]
        known |= solved


def test_recovery_matches_reference_implementation(spark, data_folder):
    cubes = defaultdict(lambda: defaultdict(set))
    for *key, sex, age, ethnicity, value in run_sql(
        data_folder, "cell_rows"
    ).fetchall():
        if sex in KNOWN_SEXES:
            cubes[tuple(key)][sex, age, ethnicity].update(
                [value] if value is not None and value >= 0 else []
            )
    expected = [
        (*key, *cell)
        for key, values in cubes.items()
        for cell in reference_recovery(values)
    ]
    assert_same_rows(jobs.missing_cell_recovery(spark, data_folder), expected)


def test_recovers_cells_iteratively_and_writes_repaired_cube(spark, tmp_path):
    reported = {"overall": {"m": [5, 5], "both": [12]}, "a": {"m": [-2], "f": [3, 4]}}
    reported["b"] = {"m": [4], "f": [1], "both": [5]}
    births = [
        events(n, sex=sex, ethnicity=group)
        for group in reported
        for sex, counts in reported[group].items()
        for n in counts
    ]
    folder = write_tables(
        tmp_path, births=births, deaths=[events(9, sex="m"), events(8)]
    )
    assert_same_rows(
        jobs.missing_cell_recovery(spark, folder, str(tmp_path)).drop(
            "state", "district", "year", "age"
        ),
        [
            ("births", "Female", "overall", 7.0, 1, "sex"),
            ("births", "Male", "a", 1.0, 1, "ethnicity"),
            ("births", "Both", "a", 7.0, 1, "ethnicity"),
            ("births", "Female", "a", 6.0, 2, "sex"),
            ("deaths", "Female", "overall", None, None, None),
        ],
    )
    status_counts = (
        spark.read.parquet(str(tmp_path / "repaired_cubes")).groupBy("status").count()
    )
    assert_same_rows(status_counts, [("reported", 7), ("recovered", 4), ("unknown", 1)])


def make_ethnicity_rows(state: str, year: int, **amounts: float) -> list[tuple]:
    return [
        people(amount, year, state=state, ethnicity=group)
        for group, amount in amounts.items()
    ]


def test_links_only_states_that_are_mutual_nearest_neighbours(spark, tmp_path):
    population = [
        *make_ethnicity_rows("Edge", 2001, a=0.2, b=1.9),
        *make_ethnicity_rows("Rim", 2003, b=1.9),
        *make_ethnicity_rows("Far", 2001, c=2.100001),
        *make_ethnicity_rows("Off", 2002, c=1.9),
        *make_ethnicity_rows("Twin B", 2010, a=50),
        *make_ethnicity_rows("Twin A", 2010, a=50),
        *make_ethnicity_rows("Heir", 2011, a=50),
        *make_ethnicity_rows("Second", 2011, a=51),
        *make_ethnicity_rows("Late", 2014, a=50),
    ]
    links = jobs.renamed_state_linkage(
        spark, write_tables(tmp_path, population=population), str(tmp_path)
    )
    assert_same_rows(
        links, [("Edge", "Rim", 2001, 2003, 0.05), ("Twin A", "Heir", 2010, 2011, 0.0)]
    )
    proposed_aliases = read_aliases(
        spark, Inputs(aliases=str(tmp_path / "proposed_aliases"))
    )
    assert_same_rows(proposed_aliases, [("Edge", "Rim"), ("Twin A", "Heir")])
