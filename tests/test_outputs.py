"""Tests for job outputs: exports, quarantine tables and reports."""

import logging
from codecs import BOM_UTF8
from operator import itemgetter
from types import SimpleNamespace

import pytest

from panelkit import InputError, Inputs, OutputError, jobs
from panelkit.cli import main
from panelkit.operators.allocation import SplitMode
from panelkit.workspace import get_shared_folder
from tests.made_up_tables import TARGETS, make_edge_case_tables, write_tables
from tests.plain_reader import read_files
from tests.support import (
    assert_same_rows,
    csv_parts,
    read_csv_export,
    read_report,
    run_sql,
    settings,
)

GRID = [
    (state, str(year), sex)
    for state, _ in sorted(TARGETS, key=lambda target: target[::-1])
    for year in range(2000, 2020)
    for sex in ("Male", "Female")
]


@pytest.fixture
def several_files(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def get_record_keys(records):
    return [(record["state"], record["year"], record.get("sex")) for record in records]


def get_bom_flags(folder) -> set[bool]:
    return {part.read_bytes().startswith(BOM_UTF8) for part in csv_parts(folder)}


@pytest.mark.parametrize(
    "name",
    ["complete_panel_unsplit", "corrected_panel", "clean_population", "staged_panel"],
)
def test_balanced_panels_are_exported_in_grid_order(
    spark, awkward_folder, tmp_path, several_files, name
):
    result = getattr(jobs, name)(spark, awkward_folder, str(tmp_path))
    records = read_csv_export(tmp_path / name)
    assert len(csv_parts(tmp_path / name)) > 1 and get_bom_flags(tmp_path / name) == {
        True
    }
    assert get_record_keys(records) == GRID and list(records[0]) == result.columns
    assert read_report(tmp_path, name)["rows"] == len(GRID)


def test_population_export_is_in_line_order_with_missing_values_empty(
    spark, awkward_folder, tmp_path, several_files
):
    jobs.ordered_population_export(spark, awkward_folder, str(tmp_path))
    records = read_csv_export(tmp_path / "ordered_population_export")
    assert get_record_keys(records) == GRID
    assert [int(record["line_no"]) for record in records] == list(
        range(1, len(GRID) + 1)
    )
    assert {
        record["population"] for record in records if record["state"] == "Nowhere"
    } == {""}


def test_complete_panel_writes_diagnostics_and_reports_gaps(
    spark, awkward_folder, tmp_path, several_files
):
    jobs.complete_panel(spark, awkward_folder, str(tmp_path))
    assert get_record_keys(
        read_csv_export(tmp_path / "complete_panel")
    ) == GRID and get_bom_flags(tmp_path / "complete_panel") == {True}
    diagnostics = get_record_keys(read_csv_export(tmp_path / "panel_diagnostics"))
    assert diagnostics == sorted({(*key[:2], None) for key in GRID}) and get_bom_flags(
        tmp_path / "panel_diagnostics"
    ) == {False}
    report = read_report(tmp_path, "complete_panel")
    missing = run_sql(awkward_folder, "missing_population_keys").fetchall()
    assert report["expected_rows"] == report["actual_rows"] == len(GRID)
    assert report["zero_population_rows"] == missing[0][-1]
    assert get_record_keys(report["first_without_population"]) == [
        row[1:4] for row in sorted(missing)
    ]


def test_small_panel_warns_and_overwrites_previous_export(
    spark, awkward_folder, tmp_path, caplog
):
    jobs.complete_panel(spark, awkward_folder, str(tmp_path))
    with caplog.at_level(logging.WARNING):
        jobs.complete_panel(
            spark,
            awkward_folder,
            str(tmp_path),
            states=["Cora", "Alta"],
            years=range(2001, 2002),
        )
    assert "only 4 rows" in caplog.text
    assert [
        record["state"] for record in read_csv_export(tmp_path / "complete_panel")
    ] == ["Cora"] * 2 + ["Alta"] * 2


@pytest.mark.parametrize("name", ["student_panel"])
def test_student_panels_are_exported_in_key_order(
    spark, awkward_folder, tmp_path, several_files, name
):
    panel = getattr(jobs, name)(spark, awkward_folder, str(tmp_path)).collect()
    report = read_report(tmp_path, name)
    assert get_record_keys(read_csv_export(tmp_path / name)) == sorted(
        (row.state, str(row.year), row.sex) for row in panel
    )
    assert (report["expected_rows"], report["actual_rows"]) == (len(GRID), len(panel))
    assert report["zero_birth_rows"] == sum(row.live_births == 0 for row in panel)
    assert report["first_rows"] == [row.asDict() for row in sorted(panel)[:10]]


def test_each_correction_is_configurable(spark, tmp_path):
    cells = [
        (age, group) for age in ("0-14", "overall") for group in ("averin", "overall")
    ]
    folder = write_tables(
        tmp_path,
        population=[("Pulau Kora", "2001-01-01", "male", *cell, 2.0) for cell in cells],
        births=[
            ("Pulau Kora", "2001-01-01", sex, "overall", 41.0)
            for sex in ("male", "both")
        ],
        aliases=[("Kora", "Cora")],
    )

    def get_male_row(**options):
        panel = jobs.corrected_panel(
            spark, folder, states=["Cora"], years=range(2001, 2002), **options
        )
        return (
            panel.filter("sex = 'Male'")
            .select("population", "live_births", "births_per_1000")
            .first()
        )

    assert get_male_row() == (2, 41, 20.5)
    assert get_male_row(count_subtotals=True)[0] == 8
    assert get_male_row(use_aliases=False) == (0, 0, None)
    assert get_male_row(split_mode=SplitMode.ADD)[1] == 41 + 21
    assert get_male_row(population_unit=1)[2] == 20500


@pytest.fixture
def undated_folder(tmp_path) -> str:
    dates = ["2001-01-01", "mid-2002", None]
    return write_tables(
        tmp_path / "data",
        population=[("Alta", day, "both", "overall", "overall", 2.0) for day in dates],
        deaths=[("Alta", day, "both", "overall", 1.0) for day in dates],
    )


def test_totals_with_unparseable_dates_are_quarantined(spark, undated_folder, tmp_path):
    jobs.vital_rates(spark, undated_folder, str(tmp_path))
    for quarantine in ("undated_population", "undated_events"):
        assert {
            row.date for row in spark.read.parquet(str(tmp_path / quarantine)).collect()
        } == {"mid-2002", None}
    (record,) = read_csv_export(tmp_path / "vital_rates")
    assert (record["live_births"], record["death_rate"]) == (
        "",
        "500.0",
    ) and get_bom_flags(tmp_path / "vital_rates") == {False}
    report = read_report(tmp_path, "vital_rates")
    assert (report["rows"], report["columns"], len(report["first_rows"])) == (1, 8, 1)


@pytest.mark.parametrize("job", [jobs.population_totals, jobs.vital_rates])
def test_unparseable_date_raises_in_strict_mode(spark, undated_folder, tmp_path, job):
    with pytest.raises(InputError, match="mid-2002"):
        job(spark, undated_folder, str(tmp_path), strict=True)
    assert not (tmp_path / job.__name__).exists()


def test_every_cube_row_is_either_valid_or_quarantined(spark, awkward_folder, tmp_path):
    invalid_counts = dict(
        jobs.cube_row_validation(spark, awkward_folder, str(tmp_path))
        .groupBy("source")
        .count()
        .collect()
    )
    for source, table in {
        "population": "population_cube",
        "births": "birth_cube",
        "deaths": "death_cube",
    }.items():
        valid_df = spark.read.parquet(str(tmp_path / "checked" / table / "faults=none"))
        raw_df = spark.read.parquet(f"{awkward_folder}/{table}.parquet")
        assert valid_df.schema == raw_df.schema and valid_df.exceptAll(raw_df).isEmpty()
        assert valid_df.count() + invalid_counts[source] == len(
            make_edge_case_tables()[source]
        )
    assert jobs.cube_row_validation(spark, str(tmp_path / "checked")).isEmpty()


def test_invalid_files_are_quarantined(spark, awkward_folder, tmp_path):
    files = read_files(awkward_folder)
    for job in (jobs.file_records, jobs.file_transcoding, jobs.delivery_validation):
        job(spark, awkward_folder, str(tmp_path))

    def read_output(name, *columns):
        return spark.read.parquet(str(tmp_path / name)).select("file_id", *columns)

    assert_same_rows(
        read_output("broken_files"),
        [(file.file_id,) for file in files if not file.is_sound],
    )
    assert_same_rows(
        read_output("texts", "text"), [(file.file_id, file.text) for file in files]
    )
    assert_same_rows(
        read_output("rejected_files", "status"),
        [(file.file_id, file.status) for file in files if file.status != "accepted"],
    )


def test_folder_with_unrelated_files_is_not_overwritten(
    spark, awkward_folder, tmp_path
):
    notes = tmp_path / "population_totals" / "notes.txt"
    jobs.population_totals(spark, awkward_folder, str(tmp_path))
    notes.write_text("keep")
    with pytest.raises(OutputError):
        jobs.population_totals(spark, awkward_folder, str(tmp_path))
    assert notes.read_text() == "keep"


def test_externally_written_table_is_not_overwritten(spark, awkward_folder, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "population_cube"))
    with pytest.raises(OutputError):
        jobs.cube_csv_round_trip(spark, awkward_folder, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "population_cube")).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(OutputError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_cli_builds_panel(spark, awkward_folder, tmp_path):
    options = ["--states", "Alta", "Bora Selm", "--years", "2001-2003", "--no-split"]
    assert (
        main(
            [
                "complete_panel",
                "--data",
                awkward_folder,
                "--output",
                str(tmp_path),
                *options,
            ]
        )
        == 0
    )
    expected = jobs.complete_panel_unsplit(
        spark, awkward_folder, states=["Alta", "Bora Selm"], years=range(2001, 2004)
    )
    actual = map(
        itemgetter("state", "year", "sex", "deaths"),
        read_csv_export(tmp_path / "complete_panel"),
    )
    assert_same_rows(
        actual,
        [
            (row.state, str(row.year), row.sex, str(row.deaths))
            for row in expected.collect()
        ],
    )


def test_cli_writes_report(spark, awkward_folder, tmp_path):
    population = f"{awkward_folder}/population_cube.parquet"
    assert (
        main(
            [
                "sex_weights",
                "--population",
                population,
                "--output",
                str(tmp_path),
                "--fallback-ratio",
                "100",
            ]
        )
        == 0
    )
    expected = jobs.sex_weights(
        spark, Inputs(population=population), fallback_ratio=100
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "sex_weights")), expected)


def test_cli_fails_on_missing_input(spark, tmp_path, capsys):
    assert main(["vital_rates", "--data", str(tmp_path)]) == 1
    assert "population input is missing" in capsys.readouterr().err
