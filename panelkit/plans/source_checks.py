"""Data quality checks on the raw sources: invalid rows, duplicates, subtotal mismatches and column profiles."""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
)

from panelkit.functions.exact import truncate_to_long
from panelkit.layouts import PUBLISHED
from panelkit.operators.cleaning import cell_rows, repartition_cell_rows
from panelkit.operators.profile import profile_columns
from panelkit.operators.reshape import union_all
from panelkit.operators.tally import aggregate_long
from panelkit.operators.validation import (
    get_invalid_rows,
    reconcile_subtotals,
    with_validation_errors,
)
from panelkit.session import run_in_parallel, temporary_settings
from panelkit.sources.inputs import TABLE_NAMES, Inputs, as_inputs, read_input
from panelkit.sources.outputs import JobOutput, write_table
from panelkit.sources.statistics import resolve_layout, read_sources, read_typed
from panelkit.vocabulary import CELL_KEY, CUBES, NATION, POPULATION, SOURCES, STUDENTS

# Population is published to one decimal place, so this is the maximum rounding error per row.
ROUNDING_TOLERANCE = Decimal("0.05")

# HyperLogLog sketches with 2^15 registers have a standard error of 0.6 percent.
SKETCH_PRECISION = 15

# Upper bound on the number of distinct validation error combinations in a cube.
_MAX_ERROR_COMBINATIONS = 256


def cube_row_validation(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Validate every cube row; quarantine and return the invalid rows with all their validation errors.

    Each cube is read and validated once, then written under ``checked``, partitioned by error combination.
    Downstream jobs can use ``checked`` as their data directory to read only the valid rows.
    """
    job_output = JobOutput(spark, "cube_row_validation", output)

    def validate_cube(cube: str) -> DataFrame:
        layout = resolve_layout(inputs, cube, PUBLISHED)
        validated_df = with_validation_errors(
            read_input(spark, inputs, cube), cube, layout, as_inputs(inputs).spellings
        )
        return get_invalid_rows(
            write_table(
                validated_df,
                job_output.path(f"checked/{TABLE_NAMES[cube]}"),
                ["faults"],
            ),
            cube,
            layout,
        )

    # Allow one open writer per error combination, so tasks can skip sorting rows before the partitioned write.
    with temporary_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_ERROR_COMBINATIONS}
    ):
        invalid_dfs = run_in_parallel(
            spark, [partial(validate_cube, cube) for cube in CUBES]
        )
    return job_output.table(union_all(invalid_dfs), "faulty_rows")


def repeated_cells(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find duplicate cells, which inflate sums, and flag those with conflicting values."""
    return (
        repartition_cell_rows(read_sources(spark, inputs, CUBES))
        .groupBy("source", *CELL_KEY)
        .agg(
            count("*").alias("row_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter("row_count > 1")
        .withColumn("is_conflict", ~col("min_value").eqNullSafe(col("max_value")))
    )


def subtotal_mismatches(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find cube subtotals that differ from the sum of their member rows, aggregated across districts.

    Births and deaths must match exactly; population must match within the rounding tolerance of its rows.
    """
    total = col("total")
    members_sum = col("members_sum")
    tolerance = when(
        col("source") == POPULATION, col("row_count") * lit(ROUNDING_TOLERANCE)
    ).otherwise(0)
    row_tolerance_billionths = when(
        col("source") == POPULATION, int(ROUNDING_TOLERANCE * 10**9)
    ).otherwise(0)
    return (
        reconcile_subtotals(
            read_sources(spark, inputs, CUBES), row_tolerance_billionths
        )
        .filter(F.abs(total - members_sum) > tolerance)
        .withColumns(
            {"total": total.cast("double"), "members_sum": members_sum.cast("double")}
        )
        .drop("row_count")
    )


def national_student_check(
    spark: SparkSession, inputs: Inputs | str, *, nation: str = NATION
) -> DataFrame:
    """Reconcile national enrolment totals, reported under the state name ``nation``, with the sum over states."""
    aggregates = aggregate_long(
        read_sources(spark, inputs, [STUDENTS]).filter("value IS NOT NULL")
    )
    is_national = col("state") == nation
    student_count = col("amount")
    return (
        aggregates.groupBy("year", "sex")
        .agg(
            truncate_to_long(F.sum(when(is_national, student_count))).alias("national"),
            truncate_to_long(F.sum(when(~is_national, student_count))).alias(
                "states_sum"
            ),
            count_distinct(when(~is_national, col("state"))).alias("states"),
        )
        .withColumn("difference", col("national") - col("states_sum"))
        .withColumn("agrees", col("difference").eqNullSafe(0))
    )


def source_profile(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Profile the rows, nulls, distinct values, zeros and text lengths of every column of the four sources."""
    return profile_columns(
        {source: read_typed(spark, inputs, source) for source in SOURCES}
    )


def approx_distinct_keys(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Estimate distinct states and cells per cube and year, as a cheap check for coverage and duplicates.

    Only HLL sketches are shuffled. More rows than cells indicates duplicates, which :func:`repeated_cells` lists.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_PRECISION))

    return (
        cell_rows(read_sources(spark, inputs, CUBES))
        .groupBy("source", "year")
        .agg(
            count("*").alias("row_count"),
            estimate_distinct_count("state").alias("approx_states"),
            estimate_distinct_count(*CELL_KEY).alias("approx_cells"),
        )
    )
