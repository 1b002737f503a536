"""Tests that year lists, column overrides, spellings and date formats apply to every job type, using synthetic data."""

from dataclasses import replace
from datetime import datetime

import pytest

from panelkit import InputError, Inputs, Spellings, jobs
from panelkit.cli import main
from panelkit.settings import parse_settings
from tests.made_up_tables import write_tables
from tests.support import read_csv_export

NOON = datetime(2024, 1, 1, 12)
FRENCH = Spellings(["Région "], ["homme"], ["femme"], ["ensemble"])


@pytest.fixture(scope="module")
def decade(tmp_path_factory):
    dates = [f"{year}-01-01" for year in range(2000, 2011)]
    population = [
        ("Alta", date, sex, "overall", "overall", 1.0)
        for date in dates
        for sex in ("male", "both")
    ]
    return write_tables(
        tmp_path_factory.mktemp("decade"),
        population=population,
        targets=[("Alta", 1), ("Bora", 2)],
    )


@pytest.fixture(scope="module")
def in_french(tmp_path_factory):
    cell = ("région alta", "31/12/2001", "HOMME", "overall")
    folder = write_tables(
        tmp_path_factory.mktemp("french"),
        population=[(*cell, "overall", 2.0)],
        births=[(*cell, 5.0)],
        targets=[("Alta", 1)],
        revisions=[(1, NOON, "births", *cell, 7.0, None, False)],
        deliveries=[
            (
                1,
                "population",
                "a.csv",
                NOON,
                "state,date,sex,pop\nRégion Alta,31/12/2001,Femme,3".encode(),
            )
        ],
    )
    return Inputs(folder, date_formats=["dd/MM/yyyy"], spellings=FRENCH)


@pytest.mark.parametrize(
    "name",
    [
        "population_totals",
        "vital_rates",
        "student_panel",
        "complete_panel",
        "clean_population",
        "staged_panel",
    ],
)
def test_accepts_arbitrary_year_list(spark, decade, name):
    assert {
        row.year
        for row in getattr(jobs, name)(spark, decade, years=[2010, 2000]).collect()
    } == {2000, 2010}


def test_line_numbers_are_contiguous_for_arbitrary_years(spark, decade):
    lines = (
        jobs.ordered_population_export(spark, decade, years=[2010, 2000, 2010])
        .orderBy("line_no")
        .collect()
    )
    assert [(row.line_no, row.year) for row in lines] == list(
        enumerate([2000, 2000, 2010, 2010] * 2, 1)
    )


def test_cli_column_options_override_detection_rules(spark, decade, tmp_path):
    (tmp_path / "births.csv").write_text("state,year,sex,abs\nAlta,2001,boy,5\n")
    (tmp_path / "deaths.csv").write_text(
        "state,date,day,sex,n\nAlta,2024-01-01,2001-06-30,boy,2\n"
    )
    args = (
        f"staged_panel --data {decade} --births {tmp_path}/births.csv --deaths {tmp_path}/deaths.csv "
        f"--count-columns births=abs --year-columns deaths=day --male-spellings male boy "
        f"--years 2001,2005-2006 --output {tmp_path}/out --show 0"
    )
    assert main(args.split()) == 0
    panel = read_csv_export(tmp_path / "out" / "staged_panel")
    assert len(panel) == 12 and [
        panel[0][name] for name in ("year", "live_births", "deaths")
    ] == ["2001", "5", "2"]


def test_explicit_enrolment_columns_resolve_ambiguity_and_must_exist(
    spark, decade, tmp_path
):
    (tmp_path / "pupils.csv").write_text(
        "Year,Intake year,Sex,State,Country,Value\n2001,1995,m,Alta,x,9\n"
    )
    inputs = Inputs(
        decade, students=str(tmp_path / "pupils.csv"), year_columns={"students": "Year"}
    )
    panel = jobs.student_panel(
        spark, replace(inputs, count_columns={"students": "Value"}), years=[2001]
    )
    assert panel.first().students == 9
    with pytest.raises(InputError, match="no students column"):
        jobs.student_panel(spark, replace(inputs, count_columns={"students": "Pupils"}))


def test_streams_apply_spellings_and_date_formats(spark, in_french):
    assert jobs.stream_natural_increase(spark, in_french).first()[:3] == (
        "Alta",
        2001,
        5.0,
    )
    assert jobs.stream_latest_revisions(spark, in_french).first()[:5] == (
        "births",
        "Alta",
        "",
        2001,
        "Male",
    )
    with pytest.raises(InputError, match="declared columns"):
        jobs.stream_natural_increase(
            spark, replace(in_french, count_columns={"births": "n"})
        )


@pytest.mark.parametrize(
    "text",
    ["years = 2000", "yeras = [2000]", "[file_columns]\nsize = ['n']", "[spellings"],
)
def test_invalid_settings_raise_input_error(text):
    with pytest.raises(InputError):
        parse_settings(text).applied_to(Inputs())
