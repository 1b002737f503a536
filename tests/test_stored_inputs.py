"""Tests for jobs that read revision history or population totals stored by earlier runs, using synthetic data."""

from datetime import datetime, timedelta

import pytest

from panelkit import InputError, Inputs, jobs
from panelkit.cli import main
from tests.interruptions import list_data_files
from tests.made_up_tables import events, people, revision, write_tables
from tests.support import (
    assert_same_rows,
    physical_plan,
    read_csv_export,
    read_report,
    run_sql,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day) for day in (1, 2, 3))
JUST_BEFORE = MONDAY - timedelta(microseconds=1)


def test_revision_is_effective_from_its_issue_timestamp(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data",
        population=[people(2.0)],
        births=[
            events(10),
            events(10),
            events(4, sex="m"),
            events(5, sex="f", district="North"),
        ],
        revisions=[
            revision(2, MONDAY, 30),
            revision(1, MONDAY, 99),
            revision(3, TUESDAY, None, withdrawn=True),
            revision(4, WEDNESDAY, 1, sex="f", district="South"),
            revision(5, MONDAY, 77, ethnicity="averin"),
        ],
    )
    jobs.revision_history(spark, folder, str(tmp_path / "kept"))
    files_before = list_data_files(tmp_path / "kept")
    history_path = str(tmp_path / "kept" / "revision_history")
    inputs = Inputs(folder, revisions="nowhere")
    as_of_times = [WEDNESDAY, MONDAY, JUST_BEFORE, TUESDAY, MONDAY]
    rates = jobs.vital_rates_as_of(
        spark, inputs, history=history_path, times=as_of_times
    )
    expected_births = {JUST_BEFORE: 20.0, MONDAY: 30.0, TUESDAY: 9.0, WEDNESDAY: 10.0}
    assert_same_rows(
        rates,
        [
            (as_of, "Alta", 2000, 2.0, n, None, n / 2, None)
            for as_of, n in expected_births.items()
        ],
    )
    assert list_data_files(tmp_path / "kept") == files_before

    args = f"vital_rates_as_of --data {folder} --history {history_path} --times 2024-01-02 --output {tmp_path} --show 0"
    assert main(args.split()) == 0
    assert (
        spark.read.parquet(str(tmp_path / "vital_rates_as_of")).first().live_births == 9
    )


def test_rates_after_last_revision_match_refreshed_rates(spark, awkward_folder):
    as_of_times = [MONDAY - timedelta(days) for days in range(365)]
    rates = jobs.vital_rates_as_of(spark, awkward_folder, times=as_of_times)
    assert (
        physical_plan(rates).count("abs:double")
        + physical_plan(rates).count("age:string")
        == 3
    )
    refreshed = run_sql(
        awkward_folder,
        "revised_rates_refresh",
        "SELECT * EXCLUDE (is_changed) FROM result",
    )
    assert_same_rows(
        rates.filter(f"as_of = '{MONDAY}'").drop("as_of"), refreshed.fetchall()
    )


@pytest.mark.parametrize(
    "place, missing_state",
    [("population_totals", None), ("population_stage", "NA"), ("", "NA")],
)
def test_stored_totals_determine_output_states_and_years(
    spark, tmp_path, place, missing_state
):
    special_char_state = ' Note, "a"\r\nb '
    population = [
        people(4.0, 1998),
        people(0.0, 2021),
        people(5.0, state=special_char_state),
        people(None, state="NA"),
    ]
    births = [
        events(8, 1998),
        events(12, 1998),
        events(1, 1997),
        events(2, 2021),
        events(10, state=special_char_state),
    ]
    folder = write_tables(
        tmp_path / "data",
        population=population,
        births=births,
        deaths=[events(3, 1998)],
    )
    jobs.population_totals(
        spark, folder, str(tmp_path / "first"), years=range(1998, 2022)
    )
    files_before = list_data_files(tmp_path / "first")

    inputs = Inputs(
        births=f"{folder}/birth_cube.parquet", deaths=f"{folder}/death_cube.parquet"
    )
    rates = jobs.rates_from_stored_totals(
        spark, inputs, str(tmp_path), totals=str(tmp_path / "first" / place)
    )
    expected = [
        ("Alta", 1998, 4.0, 8.0, 3.0, 2000.0, 750.0, 5.0),
        ("Alta", 1998, 4.0, 12.0, 3.0, 3000.0, 750.0, 9.0),
        ("Alta", 2021, 0.0, 2.0, None, None, None, None),
        (special_char_state, 2000, 5.0, 10.0, None, 2000.0, None, None),
        (missing_state, 2000, *[None] * 6),
    ]
    assert_same_rows(rates, expected)
    report = read_report(tmp_path, "rates_from_stored_totals")
    assert (report["rows"], report["columns"], len(report["first_rows"])) == (5, 8, 5)
    assert (
        len(read_csv_export(tmp_path / "rates_from_stored_totals")) == 5
        and list_data_files(tmp_path / "first") == files_before
    )


def test_missing_totals_or_columns_raise_input_error(spark, awkward_folder, tmp_path):
    with pytest.raises(InputError, match="no finished stage"):
        jobs.rates_from_stored_totals(spark, awkward_folder)
    (tmp_path / "totals.csv").write_text("state,year\nAlta,2000\n")
    with pytest.raises(InputError, match="lacks the columns"):
        jobs.rates_from_stored_totals(
            spark, awkward_folder, totals=str(tmp_path / "totals.csv")
        )
