"""Tests for the star schema and small-count suppression, using synthetic data."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, product

import numpy as np

from panelkit import jobs
from panelkit.operators.suppression import choose_hidden
from panelkit.sources.star_store import DIMENSIONS, StarStore
from panelkit.vocabulary import KNOWN_SEXES
from tests.interruptions import stop_while_writing
from tests.made_up_tables import events, write_tables
from tests.support import assert_matches_sql, assert_same_rows, read_csv_export, run_sql


def test_facts_match_sql_and_dimension_keys_are_unique(spark, data_folder, tmp_path):
    facts = jobs.dashboard_star_schema(spark, data_folder, str(tmp_path))
    assert_matches_sql(
        facts.drop("area_key", "segment_key"), data_folder, "additive_facts"
    )
    for name, label_columns in DIMENSIONS.items():
        members = facts.select(f"{name}_key", *label_columns).distinct().collect()
        assert (
            len(members)
            == len({row[0] for row in members})
            == len({row[1:] for row in members})
        )
        assert len(read_csv_export(tmp_path / name)) == len(members)
    assert len(read_csv_export(tmp_path / "fact")) == facts.count()


def test_load_atomically_overwrites_selected_years_and_preserves_keys(spark, tmp_path):
    def run_load(name: str, births, years):
        folder = write_tables(tmp_path / name, births=births)
        return jobs.dashboard_star_schema(
            spark, folder, store=str(tmp_path / "store"), years=years
        )

    segment = {"sex": "m", "ethnicity": "averin"}
    births = [
        events(7, year, state="Cora", **segment) for year in (2000, 2001, 2002)
    ] + [events(10, state="Cora")]
    initial_rows = run_load("first", births, [2000, 2001, 2002]).collect()
    new_births = [
        events(8, 2001, state="Cora", **segment),
        events(5, 2001, **segment),
        events(99, 2000),
    ]
    with stop_while_writing("load"):
        run_load("later", new_births, [2001, 2002])
    assert_same_rows(
        StarStore(spark, str(tmp_path / "store"))
        .labelled_facts()
        .select(*initial_rows[0].asDict()),
        initial_rows,
    )
    assert_same_rows(
        run_load("later", new_births, [2001, 2002]).select(
            "state", "year", "sex", "area_key", "segment_key", "amount"
        ),
        [
            ("Cora", 2000, "Male", 1, 1, 7.0),
            ("Cora", 2000, "Unallocated", 1, 2, 3.0),
            ("Cora", 2001, "Male", 1, 1, 8.0),
            ("Alta", 2001, "Male", 2, 1, 5.0),
        ],
    )


def discloses_small_cell(suppressed: list[tuple], small_cells: set[tuple]) -> bool:
    """Return whether any small (sex, ethnicity) cell can be derived from the table's row and column totals."""
    if not suppressed:
        return False
    sexes, groups = map(set, zip(*suppressed))
    constraints = [
        [(sex == row) * (-1 if group == "overall" else 1) for sex, group in suppressed]
        for row in sexes
    ]
    constraints += [
        [(group == column) * (-1 if sex == "Both" else 1) for sex, group in suppressed]
        for column in groups
    ]
    rank = np.linalg.matrix_rank(constraints)
    return any(
        np.linalg.matrix_rank([*constraints, [cell == target for cell in suppressed]])
        == rank
        for target in small_cells
    )


def min_suppression_cost(table: dict, small_cells: set[tuple]) -> tuple:
    for n_secondary in range(len(table) + 1):
        candidates = (
            [*small_cells, *secondary]
            for secondary in combinations(set(table) - small_cells, n_secondary)
        )
        if costs := [
            sum(abs(table[cell]) for cell in suppressed)
            for suppressed in candidates
            if not discloses_small_cell(suppressed, small_cells)
        ]:
            return len(small_cells) + n_secondary, min(costs)


def test_suppression_prevents_disclosure_at_minimum_cost():
    rng = random.Random(1)
    for _ in range(150):
        table = defaultdict(Decimal)
        for sex, group in rng.sample(
            list(product(KNOWN_SEXES[:2], "abcd")), rng.randint(1, 8)
        ):
            value = rng.choice([0, -30, 2, 4, 7, *range(10, 40, 2)])
            for cell in (
                (sex, group),
                (sex, "overall"),
                ("Both", group),
                ("Both", "overall"),
            ):
                table[cell] += value
        small_cells, groups = {
            cell for cell, value in table.items() if 0 < value < 10
        }, sorted({key[1] for key in table})
        masks = choose_hidden(
            [[table.get((sex, group)) for sex in KNOWN_SEXES] for group in groups],
            [
                sum(
                    ((sex, group) in small_cells) << row
                    for row, sex in enumerate(KNOWN_SEXES)
                )
                for group in groups
            ],
        )
        suppressed = [
            (sex, group)
            for sex, group in table
            if masks[groups.index(group)] >> KNOWN_SEXES.index(sex) & 1
        ]
        assert small_cells <= set(suppressed) and not discloses_small_cell(
            suppressed, small_cells
        )
        assert (
            len(suppressed),
            sum(abs(table[cell]) for cell in suppressed),
        ) == min_suppression_cost(table, small_cells)


def test_no_table_discloses_small_cells(spark, data_folder):
    cells = jobs.small_count_suppression(spark, data_folder).collect()
    margins_sql = """
        SELECT source, state, year, coalesce(sex, 'Both'), coalesce(ethnicity, 'overall'), sum(value)::DOUBLE,
            sum(value) > 0 AND sum(value) < 10
        FROM result
        WHERE source <> 'population' AND value IS NOT NULL AND sex IN ('Male', 'Female') AND ethnicity <> 'overall'
        GROUP BY source, state, year, CUBE (sex, ethnicity)
    """
    assert_same_rows(
        [row[:-1] for row in cells],
        run_sql(data_folder, "cell_rows", margins_sql).fetchall(),
    )
    tables = defaultdict(list)
    for row in cells:
        tables[row[:3]].append(row)
    for rows in tables.values():
        suppressed = [row[3:5] for row in rows if row.is_hidden]
        small_cells = {row[3:5] for row in rows if row.is_small}
        assert (
            small_cells <= set(suppressed)
            and bool(small_cells) == bool(suppressed)
            and not discloses_small_cell(suppressed, small_cells)
        )


def test_export_does_not_distinguish_primary_from_secondary_suppression(
    spark, tmp_path
):
    counts = {"a": (4, 50), "b": (20, 30), "c": (5, 300)}
    births = [
        events(n, sex=sex, ethnicity=group)
        for group, pair in counts.items()
        for sex, n in zip("mf", pair)
    ]
    jobs.small_count_suppression(
        spark, write_tables(tmp_path, births=births), str(tmp_path), threshold=5
    )
    export = read_csv_export(tmp_path / "small_count_suppression")
    assert len(export) == 12 and list(export[0]) == [
        "source",
        "state",
        "year",
        "sex",
        "ethnicity",
        "amount",
    ]
    suppressed = [(row["sex"], row["ethnicity"]) for row in export if not row["amount"]]
    assert suppressed == [
        ("Female", "a"),
        ("Female", "b"),
        ("Male", "a"),
        ("Male", "b"),
    ]
