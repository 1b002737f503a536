"""End-to-end job tests on tiny, high-precision and huge synthetic values, with ANSI mode on and off."""

import random
from collections import Counter
from datetime import datetime
from fractions import Fraction

import pytest

from panelkit import Inputs, jobs
from panelkit.functions.exact import OVERFLOW_ERROR_CODE
from tests.made_up_tables import events, people, pupils, write_tables
from tests.support import settings

DAY, RECEIVED = "2000-01-01", datetime(2024, 1, 1)
ONLY_2000 = range(2000, 2001)


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    populations = [
        ("Alta", "m", 4e-7),
        ("Alta", "f", 1e-30),
        ("Huge", "m", 1e19),
        ("Huge", "m", 2048.0),
    ]
    populations += [
        ("Junk", "m", 1e300),
        ("Junk", "f", 9e18),
        ("Junk", "f", 9e18),
        ("Alta", "both", 1e300),
    ]
    lines = [b"state,sex,year,population", b"Alta,m,2000,4e-7", b"Alta,m,2000,4e-7"]
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        population=[
            (state, DAY, sex, "overall", "overall", value)
            for state, sex, value in populations
        ],
        births=[
            ("Alta", DAY, "m", "overall", 2.9999999),
            ("Huge", DAY, "m", "overall", 1e19),
        ],
        students=[(2000, "m", "Alta", 2**53 + 1), (2000, "m", "Federation", 2**53)],
        targets=[("Alta", 1)],
        deliveries=[
            (1, "population", "a.csv", RECEIVED, b"\n".join(lines)),
            (
                2,
                "population",
                "b.csv",
                RECEIVED,
                b"\n".join([lines[0], b"Junk,m,2000,1e19", b"Junk,f,2000,1e300"]),
            ),
        ],
    )


def get_male_value(df, column):
    return df.filter("sex = 'Male'").first()[column]


def test_count_just_below_integer_is_truncated(spark, folder):
    assert (
        get_male_value(
            jobs.complete_panel_unsplit(spark, folder, years=ONLY_2000), "live_births"
        )
        == 2
    )


def test_coverage_marks_tiny_and_huge_populations_as_present(spark, folder):
    coverage = jobs.grid_coverage(
        spark, folder, states=["Alta", "Junk"], years=ONLY_2000
    )
    assert [row.population_status for row in coverage.collect()] == ["present"] * 4


def test_file_totals_preserve_tiny_and_huge_values(spark, folder):
    assert dict(
        jobs.count_column_detection(spark, folder).select("file_id", "total").collect()
    ) == {1: 8e-7, 2: 1e300}


def test_student_counts_are_not_cast_to_double(spark, folder):
    row = jobs.national_student_check(spark, folder).first()
    assert (row.states_sum, row.difference) == (2**53 + 1, -1)


def test_floats_are_summed_using_their_decimal_representation(spark):
    cube = spark.createDataFrame(
        [("Alta", DAY, "m", 0.1)] * 3,
        "state string, date string, sex string, pop float",
    )
    assert (
        jobs.sex_weights(spark, Inputs(population=cube)).first().male_population == 0.3
    )


def test_overflow_raises_only_for_output_values(spark, folder):
    assert (
        get_male_value(
            jobs.clean_population(spark, folder, states=["Huge"], years=ONLY_2000),
            "population",
        )
        == 1e19 + 2048
    )
    with pytest.raises(Exception, match=OVERFLOW_ERROR_CODE):
        jobs.complete_panel_unsplit(spark, folder, states=["Huge"])
    with pytest.raises(Exception, match=OVERFLOW_ERROR_CODE):
        jobs.clean_population(spark, folder, states=["Junk"])


def test_source_sums_are_exact_for_doubles_of_any_magnitude(spark, tmp_path):
    rng = random.Random(1)
    groups = [
        [1e-30],
        [1e-30, -2e-30],
        [3e19, 5.0, -3e19],
        [1e308, 1e308, 1e-300, -1e308, -1e308],
        [None],
        [0.1, -0.1],
    ]
    for _ in range(200):
        exponent = rng.choice([-20, -8, 0, 9, rng.randint(-280, 250)])
        values = [
            float(f"{rng.randint(-999_999, 999_999)}e{exponent + rng.randint(0, 20)}")
            for _ in range(4)
        ]
        groups.append([*values, -max(values, key=abs), rng.choice([0.0, 2.5])])
    births = [
        events(value, year)
        for year, values in enumerate(groups, 1000)
        for value in values
    ]
    folder = write_tables(
        tmp_path, births=births, students=[pupils(2**62 + 1, 1), pupils(-(2**62), 1)]
    )
    string_rows = (
        spark.read.parquet(f"{folder}/birth_cube.parquet")
        .selectExpr("year(date)", "string(abs)")
        .collect()
    )
    expected = Counter({1: 1})
    for year, text in string_rows:
        expected[year] += Fraction(text or 0)
    actual = {row.year: row for row in jobs.staged_source_sums(spark, folder).collect()}
    assert {year: row.total for year, row in actual.items()} == {
        year: float(exact) for year, exact in expected.items()
    }
    assert [actual[year].figure for year in range(1000, 1006)] == [
        1e-30,
        -1e-30,
        5.0,
        1e-300,
        None,
        0.0,
    ]


def test_panels_are_exact_for_values_of_any_magnitude(spark, tmp_path):
    rng = random.Random(2)
    groups = [
        [1e-30],
        [1e-30, -2e-30],
        [3e19, 5.0, -3e19],
        [3.0, -1e-40],
        [1e300, -1e300],
        [1e-30, 1e-30, -2e-30],
    ]
    groups += [
        [-3.0, 1e-300],
        [0.012345678901234567] * 7,
        [None, 1e-18],
        [None],
        [2.5, 0.1],
    ]
    for _ in range(100):
        cancelling_term = float(f"{rng.randint(1, 999_999)}e{rng.randint(-280, 280)}")
        values = [
            float(f"{rng.randint(-999_999, 999_999)}e{rng.randint(-45, 10)}")
            for _ in range(3)
        ]
        groups.append(
            [cancelling_term, *values, -cancelling_term, rng.choice([0.0, 7.0])]
        )
    years = range(1000, 1000 + len(groups))
    cells = [
        (value, year, "m") for year, values in zip(years, groups) for value in values
    ]
    population, births = (
        [make_row(*cell) for cell in cells] for make_row in (people, events)
    )
    folder = write_tables(
        tmp_path, population=population, births=births, targets=[("Alta", 1)]
    )
    string_rows = (
        spark.read.parquet(f"{folder}/birth_cube.parquet")
        .selectExpr("year(date)", "string(abs)")
        .collect()
    )
    sums = Counter()
    for year, text in string_rows:
        sums[year] += Fraction(text or 0)
    panel = jobs.student_panel(spark, folder, years=years).collect()
    actual = {row.year: (row.population, row.live_births) for row in panel}
    assert actual == {year: (float(exact), int(exact)) for year, exact in sums.items()}
    assert [actual[year] for year in years[:4]] == [
        (1e-30, 0),
        (-1e-30, 0),
        (5.0, 5),
        (3.0, 2),
    ]


@pytest.mark.parametrize(
    "job", [jobs.complete_panel, jobs.staged_panel, jobs.corrected_panel]
)
def test_tiny_populations_are_preserved_and_used_as_allocation_weights(
    spark, tmp_path, job
):
    folder = write_tables(
        tmp_path,
        population=[
            people(1e-30, sex="m"),
            people(3e-30, sex="f"),
            people(0.0, 2001, "m"),
            people(1e-99, 2001, "f"),
        ],
        births=[events(3e19), events(100.0), events(-3e19), events(10.0, 2001)],
        targets=[("Alta", 1)],
    )
    panel = (
        job(spark, folder, years=[2000, 2001])
        .orderBy("year", "sex")
        .select("population", "live_births")
    )
    assert panel.collect() == [(3e-30, 75), (1e-30, 25), (1e-99, 10), (0.0, 0)]


def test_clean_population_and_diagnostics_preserve_tiny_populations(spark, tmp_path):
    folder = write_tables(
        tmp_path, population=[people(1e-30, sex="m")], targets=[("Alta", 1)]
    )
    assert (
        get_male_value(
            jobs.clean_population(spark, folder, years=ONLY_2000), "population"
        )
        == 1e-30
    )
    assert (
        jobs.panel_diagnostics(spark, folder, years=ONLY_2000).first().pop_total
        == 1e-30
    )


def test_deduplicated_cells_of_any_magnitude_sum_exactly(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        population=[
            *(people(value, sex="m") for value in (1e-30, 1e-30, 2e-30)),
            people(3e-30, sex="f"),
        ],
        births=[events(value, district=str(value)) for value in (3e19, 100.0, -3e19)]
        * 2,
        targets=[("Alta", 1)],
    )
    panel = jobs.deduplicated_panel(
        spark, folder, str(tmp_path / "out"), years=ONLY_2000
    )
    assert panel.orderBy("sex").select("population", "live_births").collect() == [
        (3e-30, 75),
        (1e-30, 25),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "out" / "conflicting_cells"))
        .first()
        .kept_value
        == 1e-30
    )


def test_corrected_rates_are_exact_for_values_of_any_magnitude(spark, tmp_path):
    rng, years = random.Random(3), range(1000, 1200)
    choices = [
        1e-30,
        3e-30,
        -2e-30,
        0.1,
        0.2,
        5.0,
        3e19,
        -3e19,
        1e100,
        -1e100,
        0.012345678901234567,
    ]
    keys = [(year, sex) for year in years for sex in ("m", "f", "both")]
    cubes = [
        {key: rng.choices(choices, k=rng.choice([0, 0, 1, 3])) for key in keys}
        for _ in range(3)
    ]
    population, births, deaths = (
        [make_row(value, *key) for key, values in cube.items() for value in values]
        for make_row, cube in zip((people, events, events), cubes)
    )

    def compute_total(cube: dict, year: int) -> Fraction | None:
        values = cube[year, "both"] or cube[year, "m"] + cube[year, "f"]
        return sum(map(Fraction, map(repr, values))) if values else None

    expected = {}
    for year in years:
        population_total, birth_total, death_total = metrics = [
            compute_total(cube, year) for cube in cubes
        ]
        metrics.append(
            None if None in (birth_total, death_total) else birth_total - death_total
        )
        if population_total is not None:
            expected[year] = tuple(
                None if metric is None else float(metric) for metric in metrics
            )
    folder = write_tables(tmp_path, population=population, births=births, deaths=deaths)
    rates = jobs.corrected_vital_rates(spark, folder)
    actual = rates.select(
        "year", "population", "live_births", "deaths", "natural_increase"
    ).collect()
    assert {row.year: row[1:] for row in actual} == expected


def test_natural_increase_of_single_totals_is_exact(spark, tmp_path):
    cases = [
        (3e-30, 1e-30, 2e-30),
        (0.3, 0.1, 0.2),
        (3e100, 1e100, 2e100),
        (3e19, 3e19, 0.0),
        (1e-30, 0.0, 1e-30),
    ]
    cases += [(1e-30, None, None), (None, 1.0, None)]
    births, deaths = (
        [events(case[index], year) for year, case in enumerate(cases, 2000)]
        for index in (0, 1)
    )
    population = [people(1.0, year) for year, _ in enumerate(cases, 2000)]
    rates = jobs.vital_rates(
        spark,
        write_tables(tmp_path, population=population, births=births, deaths=deaths),
    )
    assert (
        rates.orderBy("year")
        .select("live_births", "deaths", "natural_increase")
        .collect()
        == cases
    )
