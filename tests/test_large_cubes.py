"""Tests that per-task memory and disk usage stay small relative to the input cubes, using synthetic data."""

from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from panelkit import Inputs, jobs
from panelkit.operators import hot_keys
from panelkit.operators.validation import reconcile_subtotals
from panelkit.plans import source_checks
from panelkit.sources import dense_tables
from panelkit.sources.inputs import read_input
from panelkit.sources.statistics import read_sources
from panelkit.workspace import get_shared_folder
from tests.made_up_tables import events, people, write_tables
from tests.support import assert_matches_sql, assert_same_rows, physical_plan, settings

STATES = [f"State {number}" for number in range(60)]
YEARS = range(2000, 2010)
AGES = {"0-14": 1, "15-64": 1, "65+": 1, "overall": 3}
GROUPS = {"a": 1, "b": 1, "overall": 2}
SEXES = {"m": 1, "f": 1, "both": 2}
N_ROWS = len(STATES) * len(YEARS) * len(AGES) * len(GROUPS) * len(SEXES)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a complete population cube with consistent subtotals across many Parquet row groups."""
    population = [
        people(
            1.5 * AGES[age] * GROUPS[group] * SEXES[sex],
            year,
            state=state,
            sex=sex,
            age=age,
            ethnicity=group,
        )
        for state, year, age, group, sex in product(STATES, YEARS, AGES, GROUPS, SEXES)
    ]
    folder = write_tables(tmp_path_factory.mktemp("large"), population=population)
    path = f"{folder}/population_cube.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    return folder


@pytest.fixture
def n_splits(spark, folder, monkeypatch):
    """Lower the split size to give several splits per core, and return the minimum split count."""
    min_splits = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        dense_tables,
        "SPLIT_BYTES",
        Path(folder, "population_cube.parquet").stat().st_size // min_splits,
    )
    return min_splits


def list_checkpoint_files(spark) -> set[Path]:
    return set(Path(urlparse(get_shared_folder(spark)).path).rglob("part-*"))


def test_cube_is_read_in_small_splits_without_changing_spark_conf(
    spark, folder, n_splits
):
    conf_before = spark.conf.getAll
    cube = read_input(spark, folder, "population")
    assert cube.rdd.getNumPartitions() >= n_splits and spark.conf.getAll == conf_before
    assert_same_rows(cube, spark.read.parquet(f"{folder}/population_cube.parquet"))


def test_recovery_does_not_checkpoint_full_cube(spark, folder, tmp_path):
    files_before = list_checkpoint_files(spark)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        gaps = jobs.missing_cell_recovery(spark, folder, str(tmp_path))
    assert (
        sum(file.stat().st_size for file in list_checkpoint_files(spark) - files_before)
        < N_ROWS
    )
    assert (
        gaps.count() == 0
        and spark.read.parquet(str(tmp_path / "repaired_cubes")).count() == N_ROWS
    )


def test_recovery_is_exact_for_any_precision_or_magnitude(spark, tmp_path):
    counts = {
        2000: (0.3, 0.1),
        2001: (0.30000001, 0.1),
        2002: (2e19, 5e18),
        2003: (0.1, 0.10000000000000002),
    }
    births = [
        events(n, year, sex=sex)
        for year, pair in counts.items()
        for sex, n in zip(("both", "m"), pair)
    ]
    gaps = jobs.missing_cell_recovery(spark, write_tables(tmp_path, births=births))
    assert dict(gaps.select("year", "amount").collect()) == {
        2000: 0.2,
        2001: 0.20000001,
        2002: 1.5e19,
        2003: None,
    }


def test_fact_checkpoint_stays_small_without_broadcast_dimensions(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_LOOKUP_BYTES", 0)
    files_before = list_checkpoint_files(spark)
    facts = jobs.dashboard_star_schema(spark, folder, str(tmp_path))
    assert (
        sum(file.stat().st_size for file in list_checkpoint_files(spark) - files_before)
        < 30 * N_ROWS
    )
    assert_matches_sql(facts.drop("area_key", "segment_key"), folder, "additive_facts")


def test_as_of_rates_partition_count_scales_with_input_size(spark, folder, n_splits):
    rates = jobs.vital_rates_as_of(spark, folder)
    assert rates.rdd.getNumPartitions() >= n_splits
    assert_matches_sql(rates, folder, "vital_rates_as_of")


def test_repeated_cells_skips_map_side_aggregation_and_uses_small_partitions(
    spark, folder, n_splits
):
    duplicates = jobs.repeated_cells(spark, folder)
    assert "Aggregate" not in physical_plan(duplicates).partition("Exchange")[2]
    assert duplicates.rdd.getNumPartitions() >= n_splits and duplicates.count() == 0


def test_age_panel_partition_count_scales_with_data_size(spark, folder, monkeypatch):
    monkeypatch.setattr(
        dense_tables, "SPLIT_BYTES", 2048 // spark.sparkContext.defaultParallelism
    )
    panel = jobs.five_year_age_panel(
        spark,
        Inputs(population=spark.read.parquet(f"{folder}/population_cube.parquet")),
    )
    assert panel.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    assert_matches_sql(panel, folder, "five_year_age_panel")


def test_cube_rebuild_partition_count_scales_with_input_size(spark, folder, n_splits):
    rebuilt_df = jobs.cube_rebuild(spark, folder)
    assert rebuilt_df.rdd.getNumPartitions() >= n_splits
    assert_matches_sql(rebuilt_df, folder, "cube_rebuild")


def test_matching_subtotals_are_filtered_early_and_borderline_mismatches_are_reported(
    spark, folder, tmp_path
):
    assert (
        reconcile_subtotals(read_sources(spark, folder, ["population"]), lit(0)).count()
        == 0
    )
    totals = {
        2000: 1.1,
        2001: 1.100001,
        2002: 1.1000000000001,
        2003: 1.0999999999999,
        2004: 5e12,
    }
    population = [
        people(n, year, sex=sex)
        for year in totals
        for sex, n in (("both", totals[year]), ("m", 1.0))
    ]
    mismatches = jobs.subtotal_mismatches(
        spark, write_tables(tmp_path, population=population)
    )
    assert sorted(row.year for row in mismatches.collect()) == [2001, 2002, 2004]


def test_validation_writes_fault_partitions_with_concurrent_writers(
    spark, awkward_folder, tmp_path, monkeypatch
):
    write_table = source_checks.write_table
    writer_limits = []

    def write_table_spy(*args):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        return write_table(*args)

    monkeypatch.setattr(source_checks, "write_table", write_table_spy)
    conf_before = spark.conf.getAll
    jobs.cube_row_validation(spark, awkward_folder, str(tmp_path))
    assert (
        min(writer_limits)
        > len({part.name for part in tmp_path.glob("checked/*/faults=*")})
        > 1
    )
    assert spark.conf.getAll == conf_before
