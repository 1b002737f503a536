"""Tests for jobs with no SQL equivalent, using brute-force references, invariants or held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from math import isfinite
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from panelkit import Inputs, jobs
from panelkit.operators.raking import rake
from tests.made_up_tables import write_tables
from tests.plain_reader import read_files
from tests.support import assert_same_rows, read_report, run_sql, settings


def reference_raking(rows: list[tuple], sweeps: int = 10) -> list[tuple]:
    """Run iterative proportional fitting cell by cell on rows of the form (*key, age, ethnicity, value)."""
    values = {
        (tuple(key), age, ethnicity): value for *key, age, ethnicity, value in rows
    }
    fitted = {
        cell: value for cell, value in values.items() if "overall" not in cell[1:]
    }
    for margin_key in [
        lambda cell: (*cell[:2], "overall"),
        lambda cell: (cell[0], "overall", cell[2]),
    ] * sweeps:
        margin_sums = defaultdict(float)
        for cell, value in fitted.items():
            margin_sums[margin_key(cell)] += value
        for cell in fitted:
            fitted[cell] *= (
                values.get(margin_key(cell), margin_sums[margin_key(cell)])
                / margin_sums[margin_key(cell)]
            )
    return [
        (*cell[0], *cell[1:], values[cell], value) for cell, value in fitted.items()
    ]


def test_raked_population(spark, data_folder):
    totals_sql = """SELECT state, year, sex, age, ethnicity, sum(value)::DOUBLE AS total FROM result
        WHERE source = 'population' AND sex IN ('Male', 'Female') GROUP BY ALL HAVING total > 0"""
    expected = reference_raking(
        run_sql(data_folder, "cell_rows", totals_sql).fetchall()
    )
    assert_same_rows(jobs.raked_population(spark, data_folder), expected)


def test_distributed_and_local_raking_match_reference(spark):
    rng = random.Random(2)
    labels = {"large": ["overall", *"abcdef"], "small": ["overall", *"ab"]}
    rows = [
        (key, age, ethnicity, rng.uniform(1, 9))
        for key in labels
        for age in labels[key]
        for ethnicity in labels[key]
        if rng.random() < 0.8
    ]
    df = spark.createDataFrame(
        rows, "key string, age string, ethnicity string, value double"
    )
    assert_same_rows(
        rake(df, ["key"], ("age", "ethnicity"), sweeps=2, largest_local_table=10),
        reference_raking(rows, sweeps=2),
    )


def test_distinct_keys_are_estimated_within_five_percent(spark, data_folder):
    exact_counts_sql = """SELECT source, year, count(*), count(DISTINCT state),
        count(DISTINCT (state, district, sex, age, ethnicity)) FROM result GROUP BY ALL"""
    expected = sorted(run_sql(data_folder, "cell_rows", exact_counts_sql).fetchall())
    for approx, exact in zip(
        sorted(jobs.approx_distinct_keys(spark, data_folder).collect()),
        expected,
        strict=True,
    ):
        assert approx[:3] == exact[:3]
        assert approx[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_folder):
    rates_cursor = run_sql(
        data_folder,
        "crude_rates",
        "SELECT source, year, list(rate ORDER BY rate) FROM result GROUP BY ALL",
    )
    rates = {(source, year): values for source, year, values in rates_cursor.fetchall()}
    actual = jobs.approx_rate_quantiles(spark, data_folder).collect()
    assert sorted(row[:3] for row in actual) == [
        (*key, pct) for key in sorted(rates) for pct in (5, 25, 50, 75, 95)
    ]
    for row in actual:
        values = rates[row.source, row.year]
        ranks = range(
            bisect_left(values, row.rate - 1e-9) + 1,
            bisect_right(values, row.rate + 1e-9) + 1,
        )
        assert row.states == len(values)
        assert (
            min(abs(rank - len(values) * row.percentile / 100) for rank in ranks)
            <= 0.01 * len(values) + 1
        )


def test_male_share_maximises_the_likelihood(spark, data_folder):
    counts_sql = """SELECT source, state, year, (max(amount) FILTER (sex = 'Male'))::DOUBLE AS m,
        (max(amount) FILTER (sex = 'Female'))::DOUBLE AS f FROM result GROUP BY ALL HAVING m > 0 AND f > 0"""
    counts = {
        row[:3]: row[3:]
        for row in run_sql(data_folder, "figures", counts_sql).fetchall()
    }
    actual = jobs.male_share_model(spark, data_folder).collect()
    expected = [
        (source, *key[1:], males / (males + females), (source, *key[1:]) in counts)
        for key, (males, females) in counts.items()
        for source in ("births", "deaths")
        if key[0] == "population"
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    # At the maximum, the likelihood's derivatives with respect to the intercept and slope are both zero.
    for source in {row.source for row in actual}:
        training_rows = [
            (*counts[row[:3]], row.population_share, row.predicted_share)
            for row in actual
            if row.is_training and row.source == source
        ]
        if not training_rows:
            assert {row.predicted_share for row in actual if row.source == source} == {
                None
            }
            continue
        males, females, share, predicted = np.array(training_rows).T
        for weight in (1, share):
            assert (weight * predicted * (males + females)).sum() == pytest.approx(
                (weight * males).sum(), rel=1e-9
            )


def test_male_share_requires_two_distinct_population_shares(spark, tmp_path):
    sizes = {
        ("Alta", "m"): 0.1,
        ("Alta", "f"): 0.2,
        ("Cora", "m"): 0.7,
        ("Cora", "f"): 1.4,
    }
    population = [
        (state, "2001-01-01", sex, "overall", "overall", size)
        for (state, sex), size in sizes.items()
    ]
    births = [(state, "2001-01-01", sex, "overall", 5.0) for state, sex in sizes]
    actual = jobs.male_share_model(
        spark, write_tables(tmp_path, population=population, births=births)
    ).collect()
    assert [row.predicted_share for row in actual] == [None] * 4


def test_predicts_deaths_for_every_year_with_positive_population(spark, data_folder):
    actual = jobs.death_count_imputation(spark, data_folder).collect()
    expected = run_sql(
        data_folder,
        "vital_years",
        "SELECT state, year, deaths::DOUBLE, year % 5 = 0 FROM result WHERE population > 0",
    )
    assert_same_rows([row[:4] for row in actual], expected.fetchall())
    assert all(
        isfinite(row.predicted_deaths) and row.predicted_deaths >= 0 for row in actual
    )


def test_death_imputation_outperforms_flat_rate_without_data_leakage(
    spark, sample_data, tmp_path
):
    folder = str(sample_data / "sf0.01")
    actual = jobs.death_count_imputation(spark, folder, str(tmp_path)).collect()
    eval_rows = [row for row in actual if row.is_held_out and (row.deaths or 0) > 0]
    model_error = median(
        abs(row.predicted_deaths / row.deaths - 1) for row in eval_rows
    )
    report = read_report(tmp_path, "death_count_imputation")
    assert report["held_out_rows"] == len(eval_rows) >= 100
    assert report["model_error"] == pytest.approx(model_error, rel=0.05)
    assert model_error <= 0.5 * report["baseline_error"]

    deaths_df = spark.read.parquet(f"{folder}/death_cube.parquet").repartition(5)
    masked_df = deaths_df.withColumn(
        "abs", when(col("date").rlike("[0-9]{3}[05]-"), 1.0).otherwise(col("abs"))
    )
    rerun_rows = jobs.death_count_imputation(
        spark, Inputs(folder, deaths=masked_df)
    ).collect()
    assert {row[:2]: row.predicted_deaths for row in rerun_rows} == {
        row[:2]: row.predicted_deaths for row in actual
    }


def test_states_are_assigned_to_nearest_centroid(spark, data_folder):
    query = """SELECT state, median(births::DOUBLE / population::DOUBLE), median(deaths::DOUBLE / population::DOUBLE)
        FROM result WHERE population > 0 AND births + deaths IS NOT NULL GROUP BY state HAVING count(*) >= 5"""
    actual = jobs.state_profile_clusters(spark, data_folder).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        run_sql(data_folder, "vital_years", query).fetchall(),
    )
    clusters = np.array([row.cluster for row in actual])
    assert set(clusters) == set(range(min(5, len({row[1:3] for row in actual}))))
    if len(actual) > 1:
        points = np.array([row[1:3] for row in actual])
        points /= points.std(axis=0)
        centroids = np.array(
            [
                points[clusters == cluster].mean(axis=0)
                for cluster in sorted(set(clusters))
            ]
        )
        nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        assert (nearest == clusters).mean() >= 0.98


def test_clusters_do_not_depend_on_partitioning(spark, sample_data):
    expected_df = jobs.state_profile_clusters(spark, str(sample_data / "sf0.01"))
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        assert_same_rows(
            jobs.state_profile_clusters(spark, str(sample_data / "sf0.01")), expected_df
        )


def test_no_empty_clusters_with_outlier_state_and_constant_rate(spark, tmp_path):
    births = {
        f"State {n}": count
        for n, count in enumerate([10.0] * 30 + [11.0, 12.0, 13.0, 1e4, 1e8])
    }
    keys = [
        (state, f"{year}-01-01", "both")
        for state in births
        for year in range(2000, 2005)
    ]
    folder = write_tables(
        tmp_path,
        population=[(*key, "overall", "overall", 3.0) for key in keys],
        births=[(*key, "overall", births[key[0]]) for key in keys],
        deaths=[(*key, "overall", 1.0) for key in keys],
    )
    actual = jobs.state_profile_clusters(spark, folder).collect()
    assert {row.cluster for row in actual} == set(range(5))
    assert len({(row.birth_rate, row.cluster) for row in actual}) == 6


def test_predicts_role_for_every_column_of_rejected_files(spark, data_folder):
    rejected = [
        file
        for file in read_files(data_folder)
        if file.is_sound and file.status != "accepted"
    ]
    actual = jobs.column_role_model(spark, data_folder).collect()
    expected = [
        (file.file_id, file.status, *column)
        for file in rejected
        for column in enumerate(file.header, start=1)
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    roles = [
        (row.file_id, row.proposed_role)
        for row in actual
        if row.proposed_role != "other"
    ]
    assert len(roles) == len(set(roles))
    assert all(0 <= row.confidence <= 1 for row in actual)


def test_predicts_column_roles_for_unseen_headers(spark, sample_data, tmp_path):
    # Synthetic file with German headers, which the name-based rules don't recognise.
    records = [
        f"{7 * year - 13500 + len(sex)},{sex},Bora Selm,{year}"
        for year in range(2001, 2008)
        for sex in ("male", "female")
    ]
    content = "\n".join(["anzahl,geschlecht,land,jahr", *records]).encode()
    known_df = spark.read.parquet(
        str(sample_data / "sf0.01" / "csv_deliveries.parquet")
    )
    unseen_df = spark.createDataFrame(
        [(-1, "births", "geburten.csv", datetime(2024, 1, 1), content)], known_df.schema
    )
    actual_df = jobs.column_role_model(
        spark, Inputs(deliveries=known_df.union(unseen_df)), str(tmp_path)
    )
    predictions = actual_df.where("file_id = -1").orderBy("column_no").collect()
    assert [row.proposed_role for row in predictions] == [
        "count",
        "sex",
        "state",
        "year",
    ]
    assert read_report(tmp_path, "column_role_model")["accuracy"] > 0.95


def test_projected_change_equals_births_minus_deaths_plus_migration(spark, data_folder):
    projection = jobs.cohort_population_projection(
        spark, data_folder, horizon=4
    ).toPandas()
    assert not projection.isna().any(axis=None)
    assert (projection[["population", "live_births", "deaths"]] >= 0).all(axis=None)
    assert (projection.groupby("state").size() == 4 * 2 * 3).all()
    for _, series in projection.groupby(["state", "sex"]):
        yearly_totals = series.groupby("year").sum(numeric_only=True)
        change = (
            yearly_totals.live_births
            - yearly_totals.deaths
            + yearly_totals.net_migration
        )
        assert np.allclose(np.diff(yearly_totals.population) * 1000, change[1:])


def test_every_populated_state_is_projected_into_the_same_years(spark, tmp_path):
    def make_rows(
        state, years, sexes=("male", "female"), ages=("0-14", "15-64", "65+")
    ):
        sizes = {"0-14": 2.0, "15-64": 7.0, "65+": 1.0, "overall": 10.0}
        return [
            (state, f"{y}-01-01", sex, age, "overall", sizes[age])
            for y in years
            for sex in sexes
            for age in ages
        ]

    all_years = range(2000, 2020)
    population = (
        make_rows("Whole", all_years)
        + make_rows("Stopped", range(2000, 2005))
        + make_rows("Whole", [9999])
    )
    population += make_rows("Males", all_years, sexes=["male"]) + make_rows(
        "Ageless", all_years, ages=["overall"]
    )
    actual_df = jobs.cohort_population_projection(
        spark, write_tables(tmp_path, population=population), horizon=2
    )
    totals_df = actual_df.groupBy(
        "state", "base_year", "is_base_filled", "is_rate_filled", "year"
    ).sum("population")
    bases = [
        ("Whole", 2019, False),
        ("Stopped", 2004, False),
        ("Males", 2019, True),
        ("Ageless", 2019, True),
    ]
    assert_same_rows(
        totals_df,
        [(*base, True, year, 20.0) for base in bases for year in (2020, 2021)],
    )


def test_projection_outperforms_naive_baseline_on_held_out_years(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    tables = {
        "population": "population_cube",
        "births": "birth_cube",
        "deaths": "death_cube",
    }
    training_dfs = {
        name: spark.read.parquet(f"{folder}/{table}.parquet").where(
            "trim(date) < '2014'"
        )
        for name, table in tables.items()
    }
    projection_df = jobs.cohort_population_projection(
        spark, Inputs(**training_dfs)
    ).where("year = 2019")
    observed = {
        row[:2]: float(row[2])
        for row in run_sql(folder, "vital_years").fetchall()
        if row[2] > 0
    }
    errors = [
        (
            abs(total / observed[state, 2019] - 1),
            abs(observed[state, base_year] / observed[state, 2019] - 1),
        )
        for state, base_year, total in projection_df.groupBy("state", "base_year")
        .sum("population")
        .collect()
        if (state, 2019) in observed and (state, base_year) in observed
    ]
    model_error, baseline_error = np.median(errors, axis=0)
    assert len(errors) > 50 and model_error < 0.5 * baseline_error
