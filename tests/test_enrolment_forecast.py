"""Tests that the enrolment forecast outperforms its baseline on held-out years. Small cases use synthetic data."""

from math import isfinite
from statistics import median

import pytest

from panelkit import Inputs, jobs
from panelkit.sources.inputs import read_input
from tests.made_up_tables import events, pupils, series, write_tables
from tests.support import assert_same_rows, read_report, run_sql


def test_returns_finite_forecasts_with_actuals_for_every_series(spark, data_folder):
    expected_sql = """
        SELECT state, year, sex, amount::BIGINT, baseline
        FROM (
            SELECT source, state, sex, max_by(amount, year)::BIGINT AS baseline, unnest(range(2017, 2022)) AS year
            FROM result
            WHERE source = 'students' AND state <> 'Federation' AND sex IN ('Male', 'Female')
                AND amount > 0 AND result.year <= 2016
            GROUP BY source, state, sex
        ) LEFT JOIN result USING (source, state, year, sex)
    """
    rows = jobs.enrolment_forecast(spark, data_folder).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        run_sql(data_folder, "figures", expected_sql).fetchall(),
    )
    assert all(
        isfinite(row.predicted_students) and row.predicted_students >= 0 for row in rows
    )


def test_forecast_halves_baseline_error_without_data_leakage(
    spark, sample_data, tmp_path
):
    folder = str(sample_data / "sf0.01")
    forecast_df = jobs.enrolment_forecast(spark, folder, str(tmp_path))
    eval_rows = forecast_df.filter("students > 0").collect()
    model_error, baseline_error = (
        median(abs(row[i] / row.students - 1) for row in eval_rows) for i in (-1, -2)
    )
    assert len(eval_rows) >= 500 and model_error <= baseline_error / 2
    assert read_report(tmp_path, "enrolment_forecast")["model_error"] == pytest.approx(
        model_error, rel=0.01
    )

    students_df = (
        read_input(spark, folder, "students").filter("year <= 2016").repartition(3)
    )
    births_df = read_input(spark, folder, "births").filter(
        "date NOT RLIKE '201[7-9]|202'"
    )
    train_only_forecast_df = jobs.enrolment_forecast(
        spark, Inputs(students=students_df, births=births_df)
    )
    assert sorted(train_only_forecast_df.drop("students").collect()) == sorted(
        forecast_df.drop("students").collect()
    )


def test_ignores_outlier_and_uses_birth_trend_for_short_series(spark, tmp_path):
    trend = [round(100_000 * 1.02**year) for year in range(12)]
    students = series(pupils, [*trend[:9], trend[9] * 10])
    students += [pupils(5000, 2009, state="Bora"), pupils(70, state="Cora")]
    folder = write_tables(
        tmp_path, students=students, births=series(events, trend, state="Bora", sex="m")
    )
    forecast_df = jobs.enrolment_forecast(
        spark, folder, cut_off=2009, years_ahead=2
    ).filter("year = 2011")
    expected = {"Alta": trend[11], "Bora": 5000 * 1.02**2, "Cora": 70}
    assert dict(
        forecast_df.select("state", "predicted_students").collect()
    ) == pytest.approx(expected, rel=0.001)
