"""Test report jobs on small synthetic datasets with hand-computed results, covering ties, gaps, and null vs. zero."""

from datetime import datetime

import pytest

from panelkit import jobs
from tests.made_up_tables import (
    ALL,
    events,
    people,
    pupils,
    revision,
    series,
    write_tables,
)
from tests.support import assert_same_rows

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables. The targets table defaults to a single state, Alta."""

    def run_job(job, years=None, **tables):
        input_dir = write_tables(tmp_path, **{"targets": [("Alta", 1)]} | tables)
        return job(spark, input_dir, **({"years": years} if years else {}))

    return run_job


def test_corrected_rates_apply_aliases_once_and_leave_missing_counts_null(run):
    result = run(
        jobs.corrected_vital_rates,
        population=[
            people(1.5, sex="m", state="old"),
            people(0.5, sex="f", state="OLD"),
            people(0, state="Alta"),
        ],
        births=[
            events(40, state="Old"),
            events(99, sex="m", state="Old"),
            events(3),
            events(7, state="Nobody"),
        ],
        deaths=[events(None, state="Old"), events(0)],
        aliases=[("Old", "Alta"), ("Alta", "New")],
    )
    assert_same_rows(
        result,
        [
            ("Alta", 2000, 2.0, 40.0, None, 20.0, None, None),
            ("New", 2000, 0.0, 3.0, 0.0, None, None, 3.0),
        ],
    )


def test_state_label_map_flags_most_frequent_spelling_and_breaks_ties_by_sort_order(
    run,
):
    result = run(
        jobs.state_label_map,
        population=[
            people(1, state=state)
            for state in ("alta", "alta", "WP Alta", "ALTA", None)
        ],
        students=[pupils(None, state="WP Alta")],
    )
    assert_same_rows(
        result,
        [
            ("alta", "Alta", 2, False),
            ("WP Alta", "Alta", 2, True),
            ("ALTA", "Alta", 1, False),
        ],
    )


def test_sex_label_map_recognizes_subtotal_but_not_overall(run):
    births = [
        events(1.5, sex=" P"),
        events(2, sex=" P"),
        events(None, sex="subtotal"),
        events(4, sex=ALL),
    ]
    assert_same_rows(
        run(jobs.sex_label_map, births=[*births, events(1, sex=None)]),
        [
            ("births", " P", "Female", True, 2, 3.5),
            ("births", "subtotal", "Both", True, 1, 0.0),
            ("births", ALL, "Overall", False, 1, 4.0),
        ],
    )


def test_quality_summary_counts_both_reported_and_filled_zeros(run):
    result = run(
        jobs.panel_quality_summary,
        population=[people(1, sex="m"), people(0, sex="f")],
        births=[events(10, 2001)],
        deaths=[events(0.5, sex="m"), events(1, sex="f")],
    )
    assert_same_rows(
        result,
        [
            ("student_panel", 40, 2, True, 1, 2, 1),
            ("complete_panel", 40, 40, True, 39, 38, 39),
        ],
    )


def test_dropped_rows_report_assigns_first_matching_reason(run):
    births = [
        events(1, "junk", None, None),
        events(2, "junk", None),
        events(3, 1990, None, "Bora"),
    ]
    births += [
        events(4, 1990, state="Bora"),
        events(5, 1990),
        events(6),
        events(7, sex="?"),
        events(None, sex="m"),
    ]
    outcomes = [
        "no_state",
        "no_year",
        "no_sex",
        "other_state",
        "other_year",
        "both_sexes",
        "other_sex",
    ]
    expected = [
        ("births", outcome, 1, float(total))
        for total, outcome in enumerate(outcomes, 1)
    ]
    assert_same_rows(
        run(jobs.dropped_rows_report, births=births),
        [*expected, ("births", "kept", 1, 0.0)],
    )


def test_state_coverage_counts_rows_regardless_of_values(run):
    result = run(
        jobs.state_coverage,
        population=[
            people(None, "junk"),
            people(1, state="bora"),
            people(1, state="Dora"),
            people(1, state=" dora"),
        ],
        births=[events(0)],
        deaths=[events(1, sex=None)],
        students=[pupils(1)],
        targets=[("Alta", 1), ("Bora", 2), ("Cora", 3)],
    )
    expected = [
        ("Alta", 1, 1, 1, 1, "complete"),
        ("Bora", 1, 0, 0, 0, "incomplete"),
        ("Cora", 0, 0, 0, 0, "no_data"),
    ]
    assert_same_rows(result, [*expected, ("Dora", 2, 0, 0, 0, "not_targeted")])


def test_year_gaps_treats_null_as_missing_and_zero_as_present(run):
    result = run(
        jobs.year_gaps,
        births=[
            events(0, 2001),
            events(None, 2002),
            events(1, 2004, "f"),
            events(1, 2019),
        ],
    )
    gaps = [
        ("births", "Alta", 2000, 2000, 1),
        ("births", "Alta", 2002, 2003, 2),
        ("births", "Alta", 2005, 2018, 14),
    ]
    assert_same_rows(
        result,
        gaps
        + [
            (name, "Alta", 2000, 2019, 20)
            for name in ("population", "deaths", "students")
        ],
    )


def test_merge_fanout_joins_on_raw_state_labels(run):
    result = run(
        jobs.merge_fanout,
        population=[people(1), people(None), people(1, 2001), people(1, 2002, "total")],
        births=[events(1)] * 3 + [events(1, 2001), events(1, 2002)],
        deaths=[events(1, state="alta"), events(1, 2001)],
    )
    assert_same_rows(result, [("Alta", 2000, 2, 3, 0, 6)])


def test_national_total_without_state_rows_is_a_mismatch(run):
    students = [
        pupils(4),
        pupils(4, state="ALTA"),
        pupils(2, state="Bora"),
        pupils(None, state="Cora"),
    ]
    students += [pupils(5, state="Federation")] * 2 + [
        pupils(0, 2001, state="federation"),
        pupils(3, 2002, "x"),
    ]
    assert_same_rows(
        run(jobs.national_student_check, students=students),
        [(2000, "Male", 10, 10, 2, 0, True), (2001, "Male", 0, None, 0, None, False)]
        + [(2002, "X", None, 3, 1, None, False)],
    )


def test_source_profile_treats_infinity_as_null_and_signed_zeros_as_equal(run):
    values = {
        "": 0.0,
        "Élan 🙂": -0.0,
        "élan": float("inf"),
        None: float("nan"),
        "élan ": 2.0,
    }
    result = run(
        jobs.source_profile,
        births=[events(value, state=state) for state, value in values.items()],
    )
    assert_same_rows(
        result.filter(
            "source = 'births' AND column_name IN ('state', 'abs', 'district')"
        ).drop("source"),
        [
            ("state", 5, 1, 4, None, 6),
            ("abs", 5, 2, 2, 2, None),
            ("district", 5, 5, 0, None, None),
        ],
    )


def test_ethnicity_panel_includes_groups_without_population(run):
    result = run(
        jobs.ethnicity_panel,
        population=[
            people(2, ethnicity="A"),
            people(1, ethnicity="a", age="0-14"),
            people(9),
        ],
        births=[
            events(10, sex="m", ethnicity="a "),
            events(20, sex="f", ethnicity="a", district="North"),
        ],
        deaths=[
            events(8, ethnicity="a"),
            events(99, sex="m", ethnicity="a"),
            events(1, ethnicity="b"),
        ],
    )
    assert_same_rows(
        result.drop("state", "year"),
        [
            ("a", 2.0, 30.0, 8.0, 15.0, 4.0, 22.0),
            ("b", None, None, 1.0, None, None, None),
        ],
    )


def test_growth_components_require_consecutive_years(run):
    result = run(
        jobs.growth_components,
        population=series(people, [0.1, 0.3, None, 0, 1]),
        births=series(events, [50, 1, 1, 1]),
        deaths=[events(20)],
    )
    assert_same_rows(
        result,
        [
            ("Alta", 2000, 200.0, 200.0, 30.0, 170.0),
            ("Alta", 2003, 1000.0, None, None, None),
        ],
    )


def test_rolling_window_includes_fewer_years_when_data_has_gaps(run):
    result = run(
        jobs.rolling_vital_rates,
        population=series(people, [1, 0, None, None, 3, 5]),
        births=series(events, [10, 99, 99, 99, 30, 10]),
        deaths=series(events, [4] * 6),
    )
    assert_same_rows(
        result.drop("state"),
        [
            (2000, 1, 10.0, 4.0, 6.0),
            (2004, 2, 10.0, 2.0, 32.0),
            (2005, 2, 5.0, 1.0, 38.0),
        ],
    )


def test_age_structure_counts_only_bands_fully_within_an_age_group(run):
    bands = {
        "0-4": 1,
        "5-14": 2,
        "10-19": 50,
        "15-64": 8,
        "60+": 50,
        "85+": 1,
        "9-5": 50,
        ALL: 50,
    }
    population = [people(value, age=age) for age, value in bands.items()] + [
        people(3, sex="f", age="15-64")
    ]
    assert_same_rows(
        run(jobs.age_structure, population=population).drop("state", "year"),
        [("Both", 3.0, 8.0, 1.0, 50.0), ("Female", None, 3.0, None, None)],
    )


def test_interpolation_uses_years_outside_the_panel_and_skips_zeros(run):
    population = series(people, [1, None, 0, 4], 1999, sex="m")
    males = [
        (2000, 2.0, "interpolated"),
        (2001, 3.0, "interpolated"),
        (2002, 4.0, "observed"),
        (2003, 4.0, "carried"),
    ]
    assert_same_rows(
        run(
            jobs.population_interpolation, range(2000, 2004), population=population
        ).drop("state"),
        [
            row
            for year, *filled in males
            for row in [(year, "Male", *filled), (year, "Female", None, "none")]
        ],
    )


def test_enrolment_ratio_requires_all_six_birth_cohorts(run):
    students = [
        pupils(30, 2012),
        pupils(30, 2013),
        pupils(5, 2012, "f"),
        pupils(1, 2012, state="Federation"),
    ]
    result = run(
        jobs.cohort_enrolment,
        students=students,
        births=[*series(events, [10] * 6, sex="m"), events(8)],
    )
    assert_same_rows(
        result.drop("state"),
        [
            (2012, "Male", 30, 6, 60.0, 0.5),
            (2013, "Male", 30, 5, 50.0, None),
            (2012, "Female", 5, 0, None, None),
        ],
    )


def test_revision_history_orders_versions_by_timestamp_then_id(run):
    feed = [
        revision(1, TUESDAY, 9, withdrawn=True),
        revision(7, MONDAY, 0.3),
        revision(5, MONDAY, 0.1),
    ]
    result = run(
        jobs.revision_history, revisions=[*feed, feed[1], revision(6, MONDAY, None)]
    )
    assert result.orderBy("version_no").select(
        "revision_id", *result.columns[-5:]
    ).collect() == [
        (5, 1, MONDAY, MONDAY, 0.1, None),
        (7, 2, MONDAY, TUESDAY, 0.3, 0.2),
        (1, 3, TUESDAY, None, None, None),
    ]


def test_trend_forecast_allows_missing_years_and_negative_predictions(run):
    result = run(
        jobs.rate_trend_forecast,
        population=series(people, [2] * 6),
        births=series(events, [20, 16, None, 8, 4, 0]),
        deaths=series(events, [1] * 4),
    )
    assert_same_rows(result, [("births", "Alta", 5, -2.0, 2006, -2.0)])


def test_grid_coverage_distinguishes_zero_blank_total_only_and_absent(run):
    result = run(
        jobs.grid_coverage,
        [2000],
        population=[people(value, sex="m") for value in (0.1, 0.2, -0.3)]
        + [people(1, sex="f", age="0-14")],
        births=[events(None, sex="m"), events(None)],
        students=[pupils(0, sex="f"), pupils(None, sex="f")],
    )
    assert_same_rows(
        result.drop("state", "year"),
        [
            ("Male", "zero", "blank", "absent", "absent"),
            ("Female", "present", "total_only", "absent", "zero"),
        ],
    )


def test_reconciliation_reports_fourfold_overcount_for_complete_cube(run):
    by_sex = {"m": 2, "f": 3, "both": 5}
    births = [
        events(value, sex=sex, ethnicity=group)
        for sex, value in by_sex.items()
        for group in (ALL, "a")
    ]
    result = run(
        jobs.overcount_reconciliation,
        population=[people(7)],
        births=births,
        deaths=[events(0)],
    )
    assert_same_rows(
        result.drop("state", "year"),
        [
            ("population", 7.0, 0.0, 0.0, False),
            ("births", 5.0, 20.0, 4.0, True),
            ("deaths", 0.0, 0.0, None, False),
        ],
    )


def test_panel_versions_differ_when_weights_are_zero_or_missing(run):
    result = run(
        jobs.panel_version_diff,
        population=series(people, [0, 1, 1], sex="m")
        + series(people, [0, None, 1], sex="f"),
        births=series(events, [10_000, 205, 7]),
    )
    assert_same_rows(
        result.drop("state", "measure"),
        [(2000, "Male", 5125, 5122, -3), (2000, "Female", 4875, 4878, 3)]
        + [(2001, "Male", 105, 205, 100), (2001, "Female", 100, 0, -100)],
    )


def test_duplicate_key_with_null_value_is_not_a_conflict(run):
    births = [
        events(1),
        events(None, state="ALTA", district=""),
        events(1, district="North"),
    ]
    births += [
        events(1, sex="m"),
        events(2, sex="lelaki"),
        events(None, 2001),
        events(None, 2001),
    ]
    assert_same_rows(
        run(jobs.repeated_cells, births=births).drop(
            "source", "state", "age", "ethnicity"
        ),
        [("", 2000, "Both", 2, 1.0, 1.0, False), ("", 2000, "Male", 2, 1.0, 2.0, True)]
        + [("", 2001, "Both", 2, None, None, False)],
    )


def test_population_subtotal_rounding_tolerance_is_inclusive(run):
    population = (
        series(people, [2.15, 2.2])
        + series(people, [1, 1], sex="m")
        + series(people, [1, 1], sex="f")
    )
    result = run(
        jobs.subtotal_mismatches,
        population=population,
        births=[events(5), events(4.5, ethnicity="a")],
    )
    assert_same_rows(
        result.drop("state", "age", "ethnicity"),
        [
            ("population", "sex", 2001, "Both", 2.2, 2.0),
            ("births", "ethnicity", 2000, "Both", 5.0, 4.5),
        ],
    )


def test_cube_rebuild_aggregates_each_detail_row_into_eight_cells(run):
    population = [
        people(value, sex=sex, age="0-14", ethnicity="a")
        for sex, value in (("m", 1.5), ("f", None))
    ]
    result = run(
        jobs.cube_rebuild,
        population=[*population, people(99), people(99, sex="m", age="0-14")],
    )
    sums = [("Male", 1.5, 1), ("Female", 0.0, 1), ("Both", 1.5, 2)]
    assert_same_rows(
        result.drop("state", "year"),
        [
            (sex, age, group, *total)
            for sex, *total in sums
            for age in ("0-14", ALL)
            for group in ("a", ALL)
        ],
    )


def test_rate_outliers_exceed_five_median_absolute_deviations(run):
    result = run(
        jobs.rate_outliers,
        population=series(people, [1] * 7),
        births=series(events, [10, 10, 9, 11, 15, 4, 16]),
        deaths=series(events, [1, 1, 1, 99]),
    )
    assert_same_rows(
        result.drop("state"),
        [("births", 2005, 4.0, 10.0, "low"), ("births", 2006, 16.0, 10.0, "high")],
    )


def test_sex_gap_indicators_require_positive_values(run):
    result = run(
        jobs.sex_gap_indicators,
        population=[people(2, sex="m"), people(4, sex="f"), people(1, 2001)],
        births=[events(0, sex="m"), events(5, sex="f")],
        deaths=[events(6, sex="m"), events(4, sex="f")],
        students=[pupils(8), pupils(2, sex="f")],
    )
    assert_same_rows(result, [("Alta", 2000, 50.0, None, 3.0, 0.25)])


def test_rollup_rates_are_ratios_of_sums(run):
    result = run(
        jobs.panel_rollup,
        population=series(people, [1, 3, 5]),
        births=series(events, [30, 30, 30]),
        deaths=series(events, [2, 6]),
    )
    first = (1, 1.0, 30.0, 2.0, 30.0, 2.0, 28.0)
    second = (1, 3.0, 30.0, 6.0, 10.0, 2.0, 24.0)
    total = (2, 4.0, 60.0, 8.0, 15.0, 2.0, 52.0)
    assert_same_rows(
        result,
        [
            ("state_year", "Alta", 2000, *first),
            ("state_year", "Alta", 2001, *second),
            ("state", "Alta", None, *total),
        ]
        + [
            ("year", None, 2000, *first),
            ("year", None, 2001, *second),
            ("all", None, None, *total),
        ],
    )


def test_top_states_breaks_rate_ties_by_larger_population_then_name(run):
    counts = {
        "Alta": (0.1, 0.3),
        "Bora": (0.01, 0.03),
        "Dora": (1, 3),
        "Cora": (1, 3),
        "Empty": (0, 5),
    }
    result = run(
        jobs.top_states_by_rate,
        population=[people(value, state=state) for state, (value, _) in counts.items()],
        births=[events(value, state=state) for state, (_, value) in counts.items()],
    )
    assert_same_rows(
        result.select("place", "state"), enumerate(["Cora", "Dora", "Alta", "Bora"], 1)
    )


def test_district_rates_use_raw_labels_and_exclude_state_level_rows(run):
    result = run(
        jobs.district_vital_rates,
        population=[people(1, sex=sex, district="North") for sex in "mf"]
        + [people(9), people(9, district="")],
        births=[events(30, sex="m", district="North")],
        deaths=[events(4, sex="m", district="north")],
    )
    assert_same_rows(
        result.drop("state", "year"),
        [
            ("North", 2.0, 30.0, None, 15.0, None, None),
            ("north", None, None, 4.0, None, None, None),
        ],
    )


def test_offsetting_revisions_cancel_in_net_change_only(run):
    feed = [
        revision(1, MONDAY, 99),
        revision(2, TUESDAY, 13),
        revision(3, MONDAY, None, True, state="Bora"),
    ]
    feed += [
        revision(4, MONDAY, 2, state="Cora"),
        revision(5, MONDAY, 50, state="Cora", ethnicity="a"),
    ]
    births = [events(10), events(5, state="Bora"), events(2, state="Cora")]
    assert_same_rows(
        run(jobs.revision_impact, births=births, revisions=feed),
        [("births", 2000, 2, 17.0, -2.0, 8.0)],
    )


def test_split_backtest_requires_counts_for_both_sexes_and_population_weights(run):
    result = run(
        jobs.split_backtest,
        population=[people(4, sex="m"), people(1, sex="f")],
        births=[
            events(n, sex=sex, state=state)
            for sex, n in (("m", 160), ("f", 45))
            for state in ("Alta", "Bora")
        ],
        deaths=[events(1, sex="m")],
    )
    assert_same_rows(result, [("births", 2000, 1, 205.0, 4.0, 55.0)])


def test_allocation_modes_ignore_add_or_fall_back_to_totals(run):
    result = run(
        jobs.allocation_modes,
        population=[people(1, sex="m"), people(3, sex="f")],
        births=[events(10), events(4.5, sex="m")],
        deaths=[events(205, 2001)],
    )
    assert_same_rows(
        result.drop("state"),
        [
            ("births", 2000, "Male", 4.5, 6.5, 4.5),
            ("births", 2000, "Female", 0.0, 8.0, 0.0),
            ("deaths", 2001, "Male", 0.0, 105.0, 105.0),
            ("deaths", 2001, "Female", 0.0, 100.0, 100.0),
        ],
    )


def test_alias_suggestions_rank_by_edit_distance_then_frequency(run):
    result = run(
        jobs.alias_suggestions,
        population=[
            people(1, state=name)
            for name in ("Alta", "Bara", "Bura", "Bura", "Élane", "Dijelodas")
        ],
        targets=[(name, 1) for name in ("Alta", "Alto", "Bora", "Elan", "Dije")],
    )
    assert_same_rows(
        result,
        [
            ("Alto", None, None),
            ("Bora", "Bura", 1),
            ("Elan", "Élane", 2),
            ("Dije", None, None),
        ],
    )


def test_alias_chain_resolution_returns_final_name_or_flags_cycle(run):
    aliases = [
        ("A", "B"),
        ("B", "C"),
        ("C", "C"),
        ("D", "a"),
        ("Into", "X"),
        ("X", "Y"),
        ("Y", "X"),
    ]
    resolved = [
        ("A", "C", 2, False),
        ("B", "C", 1, False),
        ("C", "C", 0, False),
        ("D", "a", 1, False),
    ]
    cyclic = [(name, None, None, True) for name in ("Into", "X", "Y")]
    assert_same_rows(
        run(jobs.alias_chain_resolution, aliases=aliases), resolved + cyclic
    )
