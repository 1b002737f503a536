"""Tests for five-year age bands and age-adjusted mortality, using synthetic data."""

from itertools import product

import numpy as np
import pytest

from panelkit import jobs
from panelkit.models.least_squares import solve_non_negative
from panelkit.operators.age_profiles import GROUP_BANDS
from tests.made_up_tables import events, people, write_tables
from tests.support import assert_same_rows, read_report

CHILD_BANDS = GROUP_BANDS["0-14"]


def children(sizes, year, state="Alta", sex="m"):
    return [
        people(size, year, sex, state, age) for age, size in zip(CHILD_BANDS, sizes)
    ]


def test_splits_age_groups_into_bands_with_each_method(spark, tmp_path):
    population = [
        *children([1, 2, 3], 2000),
        people(99, 2000, "m", age="0-14"),
        *children([1, 0, 1], 2010) * 2,
        *children([5, -1, 5], 2005),
        *children([0, 0, 0], 2006),
        *(people(12, year, "m", age="0-14") for year in (2005, 2006)),
        people(20, 2005, "m", "Bora", "0-14"),
        people(3, 2005, "f", age="0-14"),
        people(10, 2005, "f", age="65+"),
        people(7, 2005, "f", age="20-24"),
    ]
    groups = [
        ("Alta", 2000, "Male", CHILD_BANDS, [1, 2, 3], "observed"),
        ("Alta", 2010, "Male", CHILD_BANDS, [2, 0, 2], "observed"),
        ("Alta", 2005, "Male", CHILD_BANDS, [2, 4, 6], "nearest"),
        ("Alta", 2006, "Male", CHILD_BANDS, [6, 0, 6], "nearest"),
        ("Bora", 2005, "Male", CHILD_BANDS, [6, 4, 10], "pooled"),
        ("Alta", 2005, "Female", CHILD_BANDS, [1, 1, 1], "even"),
        ("Alta", 2005, "Female", GROUP_BANDS["65+"], [2] * 5, "even"),
    ]
    expected = [
        (*key, age, float(n), method)
        for *key, ages, sizes, method in groups
        for age, n in zip(ages, sizes)
    ]
    assert_same_rows(
        jobs.five_year_age_panel(spark, write_tables(tmp_path, population=population)),
        expected,
    )


def brute_force_nnls(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit every feature subset and return the fitted values of the best fit with non-negative coefficients."""
    subsets = (features * mask for mask in product([0, 1], repeat=features.shape[1]))
    fits = ((subset, np.linalg.lstsq(subset, target)[0]) for subset in subsets)
    fitted = (
        subset @ coefficients
        for subset, coefficients in fits
        if coefficients.min() > -1e-12
    )
    return min(fitted, key=lambda values: ((values - target) ** 2).sum())


def test_nnls_solver_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        features = rng.integers(
            -1, 5, (rng.integers(1, 12), rng.integers(1, 6))
        ).astype(float)
        target = rng.normal(3, 3, len(features))
        solution = solve_non_negative(features.T @ np.column_stack([features, target]))
        assert min(solution) >= 0 and features @ solution == pytest.approx(
            brute_force_nnls(features, target), abs=1e-7
        )


def run_mortality_job(spark, folder, sizes, death_counts):
    population = [
        people(n, 2000 + i, age=age)
        for i, row in enumerate(sizes)
        for age, n in zip(GROUP_BANDS, row)
    ]
    deaths = [events(count, 2000 + i) for i, count in enumerate(death_counts)]
    df = jobs.age_adjusted_mortality(
        spark, write_tables(folder, population=population, deaths=deaths), str(folder)
    )
    return (
        sorted(df.collect()),
        read_report(folder, "age_adjusted_mortality")["death_rates"],
    )


def test_death_rates_are_non_negative_and_mortality_ratios_are_scale_invariant(
    spark, tmp_path
):
    sizes = np.array(
        [[30, 60, 10], [10, 60, 30], [50, 45, 5], [20, 170, 10], [5, 20, 25]], float
    )
    deaths = sizes @ [-2, 4, 50]
    population = sizes.sum(axis=1)
    excluded = [[0, 60, 10], [10, 60, 10]]
    rows, rates = run_mortality_job(
        spark, tmp_path / "a", [*sizes.tolist(), *excluded], [*deaths.tolist(), 5, -5]
    )
    assert rates["children"] == 0 and min(rates["working_age"], rates["seniors"]) > 0
    expected = (
        brute_force_nnls(sizes / population[:, None] ** 0.5, deaths / population**0.5)
        * population**0.5
    )
    assert [row.expected_deaths for row in rows] == pytest.approx(expected)
    assert [row.adjusted_rate for row in rows] == pytest.approx(
        deaths / expected * deaths.sum() / population.sum()
    )
    doubled_rows, _ = run_mortality_job(
        spark, tmp_path / "b", sizes.tolist(), (2 * deaths).tolist()
    )
    assert [row.mortality_ratio for row in doubled_rows] == pytest.approx(
        [row.mortality_ratio for row in rows]
    )


def test_mortality_ratio_is_null_when_deaths_are_zero(spark, tmp_path):
    assert run_mortality_job(spark, tmp_path, [[1, 2, 3]], [0])[0] == [
        ("Alta", 2000, 6.0, 0.0, 0.0, None, None)
    ]
