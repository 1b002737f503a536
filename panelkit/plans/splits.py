"""Reports on the population-weighted allocation of totals, for all states and years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from panelkit.functions.exact import AMOUNT_TYPE, truncate_to_long
from panelkit.functions.rates import rate
from panelkit.operators.allocation import (
    SplitMode,
    SplitRule,
    allocated,
    apportion,
    allocated_portion,
    split_totals,
    with_male_share,
)
from panelkit.operators.cleaning import filter_overall_rows
from panelkit.operators.grid import unpivot_by_sex
from panelkit.operators.tally import (
    EVENTS,
    amount,
    amount_name,
    compute_figures,
    headline,
    unpivot_by_event,
    compute_plain_sums,
    aggregate_long,
)
from panelkit.sources.inputs import Inputs
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import (
    BOTH,
    CUBES,
    FALLBACK_SEX_RATIO,
    FEMALE,
    MALE,
    PANEL_KEY,
    POPULATION,
    SEXES,
    STATE_YEAR,
    STUDENTS,
)
from panelkit.workspace import materialize


def sex_weights(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    fallback_ratio: float = FALLBACK_SEX_RATIO,
) -> DataFrame:
    """Return male and female population (plain sums) and the male share used for splitting, per state and year."""
    sums = compute_plain_sums(read_sources(spark, inputs, [POPULATION]), [POPULATION])
    return with_male_share(sums, SplitRule(fallback_ratio=fallback_ratio)).select(
        *STATE_YEAR,
        amount(POPULATION, MALE).cast("double").alias("male_population"),
        amount(POPULATION, FEMALE).cast("double").alias("female_population"),
        rate(col("share_part"), col("share_whole")).alias("male_share"),
        "is_fallback",
    )


def both_totals_split(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    fallback_ratio: float = FALLBACK_SEX_RATIO,
) -> DataFrame:
    """Split each both-sexes plain sum of births and deaths into male and female rows, preserving the total."""
    total = amount(EVENTS, BOTH)
    events = unpivot_by_event(
        compute_plain_sums(read_sources(spark, inputs, CUBES), CUBES)
    ).filter(total.isNotNull())

    def build_allocation_columns(sex: str) -> dict[str, Column]:
        return {
            "total": total.cast("double"),
            "allocated": allocated_portion(EVENTS, sex).cast("double"),
            "is_fallback": col("is_fallback"),
        }

    allocations = split_totals(
        events, [EVENTS], SplitRule(fallback_ratio=fallback_ratio)
    )
    return unpivot_by_sex(
        allocations, build_allocation_columns, keep=("source", *STATE_YEAR)
    )


def allocation_modes(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    fallback_ratio: float = FALLBACK_SEX_RATIO,
) -> DataFrame:
    """Compare the counts by sex when both-sexes totals are ignored, added on top, or used only to fill gaps."""
    events = unpivot_by_event(
        compute_figures(read_sources(spark, inputs, CUBES), CUBES)
    ).filter(headline(EVENTS).isNotNull())
    return unpivot_by_sex(
        split_totals(events, [EVENTS], SplitRule(fallback_ratio=fallback_ratio)),
        lambda sex: {
            f"count_{mode}": allocated(EVENTS, sex, mode).cast("double")
            for mode in SplitMode
        },
        keep=("source", *STATE_YEAR),
    )


def split_backtest(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    fallback_ratio: float = FALLBACK_SEX_RATIO,
) -> DataFrame:
    """Backtest the split methods against state-years that report both male and female counts.

    The counts are summed and split again, once by population and once by ``fallback_ratio``. The report
    gives, per source and year, how many of the ``persons`` each method allocates to the wrong sex.
    """
    males = amount(EVENTS, MALE)
    females = amount(EVENTS, FEMALE)
    actuals = unpivot_by_event(
        compute_figures(read_sources(spark, inputs, CUBES), CUBES)
    ).filter((males >= 0) & (females >= 0))
    absolute_error = F.abs(allocated_portion(EVENTS, MALE) - males)
    return (
        actuals.withColumn(amount_name(EVENTS, BOTH), males + females)
        .transform(split_totals, [EVENTS])
        .filter("NOT is_fallback")
        .withColumns(
            {
                "by_population": absolute_error,
                amount_name(POPULATION, MALE): lit(None).cast(AMOUNT_TYPE),
            }
        )
        .transform(split_totals, [EVENTS], SplitRule(fallback_ratio=fallback_ratio))
        .groupBy("source", "year")
        .agg(
            count("*").alias("states"),
            F.sum(amount(EVENTS, BOTH)).cast("double").alias("persons"),
            F.sum("by_population").cast("double").alias("misplaced_by_population"),
            F.sum(absolute_error).cast("double").alias("misplaced_by_ratio"),
        )
    )


def district_student_allocation(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Apportion each state's students to its districts by population, as integers that sum to the state total."""
    is_student_row = col("source") == STUDENTS
    rows = read_sources(spark, inputs, [POPULATION, STUDENTS]).filter(
        is_student_row | (col("district") != "")
    )
    weights_and_totals = (
        aggregate_long(filter_overall_rows(rows), [*PANEL_KEY, "district"])
        .filter(col("sex").isin(*SEXES))
        .groupBy(*PANEL_KEY, "district")
        .agg(
            F.sum(when(~is_student_row, col("amount"))).alias("weight"),
            truncate_to_long(F.sum(when(is_student_row, col("amount")))).alias("total"),
        )
        .filter("weight > 0 OR total IS NOT NULL")
    )
    return apportion(materialize(weights_and_totals), PANEL_KEY, "district").select(
        *PANEL_KEY,
        "district",
        col("weight").cast("double"),
        col("allocated").alias("students"),
    )
