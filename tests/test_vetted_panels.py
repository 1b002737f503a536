"""Tests for audited releases and deduplicated panels, using synthetic data and hand-computed results."""

from codecs import BOM_UTF8

import pytest

from panelkit import InputError, OutputError, jobs
from panelkit.sources import files, releases
from panelkit.sources.releases import current_release, publish_release
from panelkit.vocabulary import CUBES
from tests.interruptions import with_failing_tasks
from tests.made_up_tables import events, people, write_tables
from tests.support import assert_same_rows, csv_parts, read_csv_export, read_report

VALID_COUNTS = {
    "population": (100, 100, 200),
    "births": (50, 50, 100),
    "deaths": (5, 5, 10),
}

# Per state: the (male, female, both) counts that override VALID_COUNTS, and the expected audit faults.
AUDITS = {
    "Sound": ({}, []),
    "At Percent": (
        {"population": (101.1, 102.011, 201.1), "births": (500, 490, 1000)},
        [],
    ),
    "Past Percent": (
        {"population": (101.1, 102.01100000000001, 201.1)},
        ["population_off"],
    ),
    "At Floor": ({"deaths": (5, 6, 10)}, []),
    "Truncated": ({"deaths": (4.9, 4.9, 9.8)}, ["deaths_off"]),
    "Split": ({"births": (None, None, 101)}, []),
    "One Sex": (
        {"population": (100, None, None), "births": (None, None, None)},
        ["no_population", "no_births"],
    ),
    "Minus": (
        {"births": (-1, 50, 100), "deaths": (None, None, None)},
        ["no_deaths", "negative", "births_off"],
    ),
}


@pytest.fixture(scope="module")
def audited_folder(tmp_path_factory):
    cubes = {
        cube: [
            (people if cube == "population" else events)(value, sex=sex, state=state)
            for state, (overrides, _) in AUDITS.items()
            for sex, value in zip(("m", "f", "both"), (VALID_COUNTS | overrides)[cube])
        ]
        for cube in CUBES
    }
    targets = [(state, position) for position, state in enumerate(AUDITS)]
    return write_tables(tmp_path_factory.mktemp("audited"), targets=targets, **cubes)


def test_rows_are_released_or_quarantined_with_faults(spark, audited_folder, tmp_path):
    audit_results = jobs.audited_panel_release(
        spark, audited_folder, str(tmp_path), years=[2000]
    )
    expected = [
        (state, faults, not faults)
        for state, (_, faults) in AUDITS.items()
        for _ in range(2)
    ]
    assert_same_rows(audit_results.select("state", "faults", "is_released"), expected)

    report = read_report(tmp_path, "audited_panel_release")
    folder = tmp_path / "panel_releases" / "0000000001"
    released = read_csv_export(folder)
    assert [row["state"] for row in released] == [
        state for state, _, is_released in expected if is_released
    ]
    assert list(released[0].values()) == [
        "Sound",
        "2000",
        "Male",
        "100.0",
        "50",
        "5",
        "0.5",
        "0.05",
        "45",
    ]
    assert csv_parts(folder)[0].read_bytes().startswith(BOM_UTF8)
    quarantined = spark.read.parquet(report["quarantine"]).select("state", "faults")
    assert_same_rows(quarantined, [row[:2] for row in expected if row[1]])
    assert (report["released_rows"], report["held_rows"], report["negative"]) == (
        8,
        8,
        2,
    )


def test_higher_tolerance_releases_more_rows_and_failed_audit_keeps_current_release(
    spark, audited_folder, tmp_path
):
    options = {
        "years": [2000],
        "release": str(tmp_path / "public"),
        "min_released_share": 0.7,
    }
    jobs.audited_panel_release(
        spark, audited_folder, allowance_percent=1.5, least_allowance=1.8, **options
    )
    with pytest.raises(OutputError, match="too few rows"):
        jobs.audited_panel_release(spark, audited_folder, **options)
    assert current_release(spark, options["release"]).read(spark).count() == 12


@pytest.mark.parametrize(
    "mishap", ["the write fails", "a row is lost", "the last step fails"]
)
def test_failed_publish_leaves_previous_release_intact(spark, tmp_path, mishap):
    path = str(tmp_path)
    original_write_csv = releases.write_csv
    original_move = files.move
    with pytest.raises(InputError, match="nothing has been released"):
        current_release(spark, path)
    first_release = publish_release(spark.range(3), path, note="first")

    def faulty_write(df, *args, **kwargs):
        output_df = {
            "the write fails": with_failing_tasks(df),
            "a row is lost": df.filter("id > 0"),
        }.get(mishap, df)
        return original_write_csv(output_df, *args, **kwargs)

    def faulty_move(session, source, target):
        assert not target.endswith(releases.MANIFEST), "stopped"
        original_move(session, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped|read back"
    ):
        patch.setattr(releases, "write_csv", faulty_write)
        patch.setattr(files, "move", faulty_move)
        publish_release(spark.range(5), path)
    assert current_release(spark, path).manifest == first_release.manifest
    assert_same_rows(current_release(spark, path).read(spark), spark.range(3))
    publish_release(spark.range(5), path)
    assert_same_rows(current_release(spark, path).read(spark), spark.range(5))


def test_deduplication_keeps_most_frequent_value_and_writes_conflicts(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        population=[
            *(people(value, sex="m") for value in (1.5, 1.5, 15.0, None, None, None)),
            *(
                people(2.0, sex=sex, district=district)
                for sex in ("f", " F")
                for district in ("North", "South")
            ),
            *(people(value) for value in (7.0, 8.0)),
        ],
        births=[
            events(11),
            events(22, state="old"),
            ("WP Alta", "2000-12-31", "total", "overall", 9.0, ""),
        ],
        deaths=[events(3, sex="m")] * 2
        + [events(value, state=state) for value in (7, 8) for state in ("Alta", "B")],
        aliases=[("Old", "Alta")],
        targets=[("Alta", 1)],
    )
    panel = jobs.deduplicated_panel(spark, folder, str(tmp_path / "out"), years=[2000])
    assert_same_rows(
        panel.select(panel.columns[2:6]), [("Male", 1.5, 6, 3), ("Female", 4.0, 16, 0)]
    )
    conflicts = spark.read.parquet(str(tmp_path / "out" / "conflicting_cells"))
    assert_same_rows(
        conflicts.select("source", "sex", "copies", "values", "votes", "kept_value"),
        [("population", "Male", 3, 2, 2, 1.5), ("births", "Both", 3, 3, 1, 22.0)],
    )
    assert [
        row["sex"] for row in read_csv_export(tmp_path / "out" / "deduplicated_panel")
    ] == ["Male", "Female"]


def test_deduplicated_panel_matches_corrected_panel_when_input_has_no_duplicates(
    spark, audited_folder
):
    assert_same_rows(
        jobs.deduplicated_panel(spark, audited_folder),
        jobs.corrected_panel(spark, audited_folder),
    )
