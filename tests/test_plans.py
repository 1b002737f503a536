"""Regression tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from panelkit import Inputs, jobs
from panelkit.layouts import PUBLISHED
from panelkit.operators.panels import filter_grand_totals
from panelkit.sources.statistics import read_sources
from tests.made_up_tables import events, write_tables
from tests.support import physical_plan, settings


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables, and avoid truncating plan metadata."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("sex_weights", 1, 2),
        ("both_totals_split", 3, 2),
        ("sex_gap_indicators", 4, 2),
        ("overcount_reconciliation", 3, 2),
        ("grid_coverage", 5, 3),
        ("panel_version_diff", 4, 3),
        ("repeated_cells", 3, 1),
        ("subtotal_mismatches", 3, 2),
        ("cube_rebuild", 1, 2),
        ("approx_distinct_keys", 3, 1),
        ("rate_outliers", 3, 3),
        ("file_records", 0, 0),
    ],
)
def test_each_input_is_scanned_once_without_python_udfs(
    spark, awkward_folder, as_if_large, name, scans, shuffles
):
    plan = physical_plan(getattr(jobs, name)(spark, awkward_folder))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)


def count_birth_cube_scans(spark, job, folder):
    """Return the number of times a job reads each row of the birth cube."""
    births = spark.read.parquet(f"{folder}/birth_cube.parquet")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    job(
        spark, Inputs(folder, births=births.mapInArrow(count_rows, births.schema))
    ).collect()
    return rows_read.value / births.count()


@pytest.mark.parametrize("name", ["cube_row_validation", "revision_impact"])
def test_multi_output_job_reads_each_row_once(spark, awkward_folder, name):
    assert count_birth_cube_scans(spark, getattr(jobs, name), awkward_folder) == 1


@pytest.mark.parametrize("value, passes", [(123_456.5, 1), (1e-30, 2)])
def test_panel_rescans_only_for_values_exceeding_decimal_precision(
    spark, tmp_path, value, passes
):
    folder = write_tables(
        tmp_path,
        births=[events(value, sex="m"), events(2.0, sex="f")],
        targets=[("Alta", 1)],
    )
    assert count_birth_cube_scans(spark, jobs.complete_panel_unsplit, folder) == passes


def test_district_allocation_avoids_aggregate_self_join(
    spark, awkward_folder, as_if_large
):
    plan = physical_plan(jobs.district_student_allocation(spark, awkward_folder))
    assert plan.count("Exchange") == 6 and "sum(floor" not in plan


def test_state_names_are_cleaned_after_first_aggregation(
    spark, awkward_folder, as_if_large
):
    plan = physical_plan(jobs.panel_version_diff(spark, awkward_folder))
    post_shuffle, _, pre_shuffle = plan.rpartition("Exchange")
    assert "initcap" in post_shuffle and "initcap" not in pre_shuffle


def test_simple_aggregation_prunes_unused_columns(spark, awkward_folder, as_if_large):
    plan = physical_plan(jobs.sex_weights(spark, awkward_folder))
    assert (
        "ReadSchema: struct<state:string,date:string,sex:string,population:double>"
        in plan
    )


def test_year_filter_is_pushed_down_for_string_dates(
    spark, awkward_folder, as_if_large
):
    plan = physical_plan(
        jobs.panel_rollup(spark, awkward_folder, years=range(2005, 2008))
    )
    assert (
        plan.count("And(GreaterThanOrEqual(date,2005-),LessThanOrEqual(date,2007.))")
        == 3
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_folder):
    assert re.search(
        "WindowGroupLimit .*Partial",
        physical_plan(jobs.top_states_by_rate(spark, awkward_folder)),
    )


def test_grand_totals_are_filtered_without_shuffle(spark, awkward_folder):
    assert "Exchange" not in physical_plan(
        filter_grand_totals(
            read_sources(spark, awkward_folder, ["population"], PUBLISHED)
        )
    )
