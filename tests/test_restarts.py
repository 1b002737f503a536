"""Tests that jobs produce the same tables when interrupted, rerun or given their input incrementally."""

import bz2
import gzip
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from panelkit import InputError, Inputs, jobs
from panelkit.sources.inputs import TABLE_NAMES
from panelkit.sources.versioned import KeyedTable, VersionedFolder
from tests.interruptions import with_failing_tasks, shuffled_thirds, stop_while_writing
from tests.made_up_tables import make_edge_case_tables, write_table, write_tables
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def test_stage_is_rebuilt_when_input_or_settings_change(spark, tmp_path):
    def run_clean_population(**options):
        cleaned = jobs.clean_population(
            spark,
            str(tmp_path / "data"),
            str(tmp_path),
            states=["Alta"],
            years=range(2001, 2002),
            **options,
        )
        return [row.population for row in cleaned.orderBy("sex").collect()]

    for size in (1.0, 2.5):
        write_tables(
            tmp_path / "data",
            population=[("Alta", "2001-01-01", "m", "overall", "overall", size)],
        )
        assert run_clean_population() == [0, size]
    assert run_clean_population(fill_zero=False) == [None, 2.5]


def test_rates_use_stored_totals_without_population_cube(spark, sample_data, tmp_path):
    folder = str(sample_data / "sf0.001")
    output = str(tmp_path)
    inputs = Inputs(
        births=f"{folder}/birth_cube.parquet", deaths=f"{folder}/death_cube.parquet"
    )
    with pytest.raises(InputError, match="no population input"):
        jobs.vital_rates(spark, inputs, output)
    jobs.population_totals(spark, folder, output)
    assert_matches_sql(jobs.vital_rates(spark, inputs, output), folder, "vital_rates")
    assert_matches_sql(
        jobs.vital_rates(spark, inputs, stage=f"{output}/population_totals"),
        folder,
        "vital_rates",
    )


def test_reload_overwrites_only_selected_years(spark, awkward_folder, tmp_path):
    output = str(tmp_path / "out")
    jobs.staged_source_sums(spark, awkward_folder, output)
    new_folder = write_tables(
        tmp_path / "later", students=[(year, "m", "Alta", 9) for year in (2001, 2003)]
    )
    with pytest.raises(Exception, match="stopped"):
        students = with_failing_tasks(
            spark.read.parquet(f"{new_folder}/student_counts.parquet")
        )
        jobs.staged_source_sums(
            spark,
            Inputs(new_folder, students=students),
            output,
            only_years=[2001, 2002],
        )
    unchanged = [
        row
        for row in run_sql(awkward_folder, "staged_source_sums").fetchall()
        if row[2] not in (2001, 2002)
    ]
    for _ in range(2):
        reloaded = jobs.staged_source_sums(
            spark, new_folder, output, only_years=[2001, 2002]
        )
        assert_same_rows(
            reloaded, [*unchanged, ("students", "Alta", 2001, "Male", 1, 9.0, 9.0)]
        )
    assert jobs.staged_source_sums(spark, new_folder, output).count() == 2


def test_revision_upsert_is_order_independent_and_restartable(
    spark, awkward_folder, tmp_path
):
    output = str(tmp_path / "out")
    for batch_index, rows in enumerate(shuffled_thirds("revisions")):
        write_table(tmp_path / f"{batch_index}.parquet", "revisions", rows)
        inputs = Inputs(
            awkward_folder, revisions=str(tmp_path / f"{batch_index}.parquet")
        )
        with stop_while_writing("changes"):
            jobs.revision_upsert(spark, inputs, output)
        merged = jobs.revision_upsert(spark, inputs, output)
    assert_matches_sql(merged, awkward_folder, "revision_upsert")
    assert_matches_sql(
        jobs.revision_upsert(spark, awkward_folder, output),
        awkward_folder,
        "revision_upsert",
    )
    assert spark.read.parquet(
        str(max((tmp_path / "out" / "vital_cells").iterdir()))
    ).isEmpty()


def test_rates_refresh_incrementally_as_revisions_arrive(
    spark, awkward_folder, tmp_path
):
    initial_revisions = spark.read.parquet(
        f"{awkward_folder}/vital_revisions.parquet"
    ).filter("revision_id < 2500")
    jobs.revised_rates_refresh(
        spark, Inputs(awkward_folder, revisions=initial_revisions), str(tmp_path)
    )
    with stop_while_writing("changes"):
        jobs.revised_rates_refresh(spark, awkward_folder, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            jobs.revised_rates_refresh(spark, awkward_folder, str(tmp_path)),
            awkward_folder,
            "revised_rates_refresh",
        )
    row_counts = [
        spark.read.parquet(version).count()
        for version in VersionedFolder(spark, str(tmp_path / "revised_rates")).versions
    ]
    assert (
        row_counts[0] > row_counts[1] > 0
        and row_counts[0] > row_counts[2] > 0
        and row_counts[3] == 0
    )


def test_keyed_table_is_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=3)
    for step in range(6):
        table.upsert(spark.range(step, step + 3).withColumn("step", lit(step)))
    assert [version.rpartition("-")[2] for version in table.versions].count("full") == 2
    assert_same_rows(
        KeyedTable(spark, str(tmp_path), ["id"]).read(),
        [(key, min(key, 5)) for key in range(8)],
    )


def test_small_changes_are_merged_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=3)
    table.upsert(spark.range(50_000).withColumn("step", lit(0)))
    for step in range(1, 7):
        table.upsert(
            spark.range(step, step + 2, numPartitions=1).withColumn("step", lit(step))
        )
    version_types = [version.rpartition("-")[2] for version in table.versions]
    assert (version_types.count("full"), version_types.count("merged")) == (1, 2)
    assert_same_rows(
        table.read().filter("step > 0"), [(key, min(key, 6)) for key in range(1, 8)]
    )
    assert table.read().count() == 50_000


@pytest.mark.parametrize(
    "job, streams",
    [
        (jobs.stream_clean_population, ["population"]),
        (jobs.stream_birth_allocation, ["births"]),
        (jobs.stream_natural_increase, ["births", "deaths"]),
        (jobs.stream_latest_revisions, ["revisions"]),
        (jobs.stream_revision_activity, ["revisions"]),
        (jobs.stream_delivery_register, ["deliveries"]),
        (jobs.stream_delivered_rates, ["deliveries"]),
    ],
)
def test_stream_resumes_without_losing_or_double_counting_rows(
    spark, awkward_folder, tmp_path, job, streams
):
    inputs = Inputs(
        awkward_folder, **{name: str(tmp_path / TABLE_NAMES[name]) for name in streams}
    )
    output = str(tmp_path / "out")

    def write_batch(batch_index: int) -> None:
        for name in streams:
            write_table(
                tmp_path / TABLE_NAMES[name] / f"{batch_index}.parquet",
                name,
                shuffled_thirds(name)[batch_index],
            )

    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("stopped before the batch was committed")

    write_batch(0)
    job(spark, inputs, output)
    write_batch(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job(spark, inputs, output)
    write_batch(2)
    assert_same_rows(
        job(spark, inputs, output, files_per_batch=1), job(spark, awkward_folder)
    )


def test_running_stream_ingests_new_files(spark, awkward_folder, tmp_path):
    first_batch, *remaining_batches = shuffled_thirds("revisions")
    write_table(tmp_path / "feed" / "first.parquet", "revisions", first_batch)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_revision_activity,
            spark,
            Inputs(revisions=str(tmp_path / "feed")),
            every=1,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_index, rows in enumerate(remaining_batches):
                write_table(tmp_path / "upload", "revisions", rows)
                (tmp_path / "upload").rename(
                    tmp_path / "feed" / f"{batch_index}.parquet"
                )
            while sum(batch.numInputRows for batch in query.recentProgress) < len(
                make_edge_case_tables()["revisions"]
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), awkward_folder, "stream_revision_activity")


def test_late_file_only_backfills_values_missing_from_newer_files(spark, tmp_path):
    def write_delivery(file_id: int, day: int, *records: str):
        content = "\n".join(["state,year,sex,abs", *records]).encode()
        delivery = (file_id, "births", "b.csv", datetime(2024, 1, day), content)
        write_table(tmp_path / "in" / f"{file_id}.parquet", "deliveries", [delivery])

    inputs = Inputs(deliveries=str(tmp_path / "in"))
    output = tmp_path / "out"
    write_delivery(5, 2, "Alta,2000,m,3", "Alta,2000,m,3", "Alta,2001,both,NA")
    jobs.stream_delivered_rates(spark, inputs, str(output))
    write_delivery(9, 1, "Alta,2000,both,50", "Alta,2001,both,60")
    write_delivery(7, 3, 'Alta,2000,both,"70')
    rates = jobs.stream_delivered_rates(spark, inputs, str(output))
    assert_same_rows(
        rates.select("year", "live_births", "births_file"),
        [(2000, 6.0, 5), (2001, 60.0, 9)],
    )
    assert (
        spark.read.parquet(
            str(max((output / "stream_delivered_rates").iterdir()))
        ).count()
        == 1
    )
    rejected = KeyedTable(
        spark, str(output / "rejected_deliveries"), ["file_id"]
    ).read()
    assert rejected.select("file_id", "status", "defect").collect() == [
        (7, "broken", "bad_quote")
    ]
