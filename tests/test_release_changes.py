"""Tests for diffing, validating and restoring releases. All states and figures are synthetic."""

from pathlib import Path

import pytest

from panelkit import InputError, OutputError, jobs
from panelkit.operators.changes import diff_rows
from panelkit.sources.releases import current_release, publish_release, restore_release
from tests.made_up_tables import events, people, write_tables
from tests.support import (
    assert_same_rows,
    csv_parts,
    read_csv_export,
    read_report,
    run_sql,
)

MEASURES = ("population", "live_births", "deaths")


def reference_changes(old_folder: str, new_folder: str) -> list[tuple]:
    """Compute the expected diff between two data folders' releases by comparing the audit SQL results row by row."""
    old_audit, new_audit = (
        {
            row[:3]: row[3:]
            for row in run_sql(folder, "audited_panel_release").fetchall()
        }
        for folder in (old_folder, new_folder)
    )
    changes, absent = [], (None,) * len(MEASURES)
    for key in old_audit.keys() | new_audit.keys():
        old, new = (
            audit[key][:3] if key in audit and audit[key][-1] else absent
            for audit in (old_audit, new_audit)
        )
        if old != new:
            change = (
                "entered" if old == absent else "left" if new == absent else "changed"
            )
            changed_measures = [
                name
                for name, *pair in zip(MEASURES, old, new)
                if change == "changed" and pair[0] != pair[1]
            ]
            values = (value for pair in zip(old, new) for value in pair)
            changes.append(
                (
                    *key,
                    change,
                    changed_measures,
                    *values,
                    new_audit[key][3] if key in new_audit else None,
                )
            )
    return changes


def write_birth_tables(folder: Path, male_births: dict[str, int]) -> str:
    """Write input tables in which states differ only in their male birth count, and return the folder path."""
    return write_tables(
        folder,
        population=[
            people(0.1 + 0.2, sex=sex, state=state)
            for state in male_births
            for sex in "mf"
        ],
        births=[
            events(n, sex=sex, state=state)
            for state in male_births
            for sex, n in (("m", male_births[state]), ("f", 9))
        ],
        deaths=[events(4, state=state) for state in male_births],
        targets=[(state, position) for position, state in enumerate(male_births)],
        aliases=[("Na", "NA")],
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> tuple[str, str]:
    old_births = {
        "NA": 1,
        "": 1,
        "Revised": 2,
        "Spoiled": 3,
        "Mended": -4,
        "Dropped": 5,
        "Unfit": -6,
    }
    new_births = {
        "NA": 1,
        "": 1,
        "Revised": 20,
        "Spoiled": -3,
        "Mended": 4,
        "Unfit": -7,
    }
    return write_birth_tables(
        tmp_path_factory.mktemp("earlier"), old_births
    ), write_birth_tables(tmp_path_factory.mktemp("later"), new_births)


def test_previews_changes_and_blocks_release_above_max_revised_share(
    spark, folders, tmp_path
):
    (old_folder, new_folder), output, release_path = (
        folders,
        str(tmp_path),
        str(tmp_path / "panel_releases"),
    )
    jobs.audited_panel_release(spark, old_folder, output, max_revised_share=0)
    changes = jobs.release_changes(spark, new_folder, output)
    assert_same_rows(changes, reference_changes(old_folder, new_folder))
    assert_same_rows(
        changes.filter("sex = 'Male'").select(
            "state", "change", "old_live_births", "new_live_births", "faults"
        ),
        [
            ("Revised", "changed", 2, 20, []),
            ("Spoiled", "left", 3, None, ["negative"]),
            ("Mended", "entered", None, 4, []),
            ("Dropped", "left", 5, None, None),
        ],
    )
    assert read_report(tmp_path, "release_changes")["left"] == 4

    with pytest.raises(OutputError, match="too many rows of release 1"):
        jobs.audited_panel_release(spark, new_folder, output, max_revised_share=0.49)
    assert current_release(spark, release_path).number == 1
    jobs.audited_panel_release(spark, new_folder, output, max_revised_share=0.5)
    assert current_release(spark, release_path).manifest["changes"] == {
        "entered": 2,
        "left": 4,
        "changed": 1,
    }
    assert jobs.release_changes(
        spark, old_folder, release=release_path, since=1
    ).isEmpty()


def test_missing_release_raises_descriptive_error(spark, folders, tmp_path):
    with pytest.raises(InputError, match="nothing has been released"):
        jobs.release_changes(spark, folders[0], str(tmp_path))
    with pytest.raises(InputError, match="no release 3"):
        restore_release(spark, str(tmp_path), 3)


def test_diff_distinguishes_null_from_value_and_missing_row(spark):
    before = spark.createDataFrame([(1, None), (2, None), (3, None)], "key int, n int")
    after = spark.createDataFrame([(1, None), (2, 0), (4, None)], "key int, n int")
    expected = [
        (2, "changed", ["n"], None, 0),
        (3, "left", [], None, None),
        (4, "entered", [], None, None),
    ]
    assert_same_rows(diff_rows(before, after, ["key"], ["n"]), expected)


def test_restore_preserves_row_order_and_rejects_altered_release(spark, tmp_path):
    df = spark.range(0, 60, 1, 5).selectExpr(
        "99 - id AS n", "if(id = 7, 'NA', repeat('a,\\n', id + 1)) AS name"
    )
    first_release, _ = (
        publish_release(table, str(tmp_path)) for table in (df, df.limit(1))
    )
    restored = restore_release(spark, str(tmp_path), first_release.number)
    assert (
        current_release(spark, str(tmp_path)).manifest
        == restored.manifest
        == first_release.manifest | {"restored_from": 1}
    )
    assert read_csv_export(tmp_path / "0000000003") == read_csv_export(
        tmp_path / "0000000001"
    )

    part_file = csv_parts(tmp_path / "0000000001")[0]
    part_file.with_name("part-copied.csv").write_bytes(part_file.read_bytes())
    with pytest.raises(InputError, match="has been altered"):
        restore_release(spark, str(tmp_path), 1)
