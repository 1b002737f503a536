"""Demographic indicators for dashboards. All use figures rather than plain sums to avoid double counting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, lit, when

from panelkit.functions.exact import truncate_to_long
from panelkit.functions.rates import safe_rate, rate, build_vital_rate_columns
from panelkit.operators.ages import AGE_GROUPS, figures_with_ages
from panelkit.operators.allocation import is_reported_by_sex
from panelkit.operators.cleaning import (
    filter_overall_rows,
    filter_detail_rows,
    filter_total_rows,
)
from panelkit.operators.grid import unpivot_by_sex, filter_to_grid
from panelkit.operators.reshape import unpivot
from panelkit.operators.series import full_years
from panelkit.operators.tally import (
    amount,
    compute_figures,
    headline,
    select_headlines,
    compute_plain_sums,
)
from panelkit.sources.inputs import Inputs, read_targets
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import (
    BIRTHS,
    CUBES,
    DEATHS,
    FEMALE,
    KNOWN_SEXES,
    MALE,
    NATION,
    OVERALL,
    PANEL_KEY,
    PANEL_YEARS,
    POPULATION,
    SOURCES,
    STATE_YEAR,
    STUDENTS,
)

# Primary school ages, in whole years since the year of birth.
PRIMARY_AGES = range(7, 13)


def panel_rollup(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Compute totals and true rates per state and year, per state, per year and overall.

    Only state-years with all three headlines are included, so every level adds up to the same totals. Rates
    are ratios of the sums, never means of rates.
    """
    table = compute_figures(
        read_sources(spark, inputs, CUBES, years=years), CUBES, for_grid=True
    )
    level = lit(["state_year", "state", "year", "all"])[grouping_id()]
    sums = (
        full_years(
            select_headlines(
                filter_to_grid(table, read_targets(spark, inputs, states), years), CUBES
            )
        )
        .cube(*STATE_YEAR)
        .agg(
            level.alias("level"),
            count("*").alias("state_years"),
            *(F.sum(cube).alias(cube) for cube in CUBES),
        )
    )
    return sums.filter("state_years > 0").select(
        "level", *STATE_YEAR, "state_years", *build_vital_rate_columns(*map(col, CUBES))
    )


def ethnicity_panel(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Build the panel by ethnic group instead of by sex, with true birth and death rates."""
    rows = filter_total_rows(
        read_sources(spark, inputs, CUBES).filter("value IS NOT NULL"), age=OVERALL
    )
    return _rates_by(filter_detail_rows(rows, "ethnicity"), "ethnicity")


def district_vital_rates(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute true birth and death rates for each district that reports its own cubes."""
    return _rates_by(
        filter_overall_rows(
            read_sources(spark, inputs, CUBES).filter("district != ''")
        ),
        "district",
    )


def sex_gap_indicators(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compare the sexes per state and year in population, births, mortality and schooling.

    An indicator is null unless every figure it uses is positive. Both-sexes totals aren't split.
    """

    def compute_sex_ratio(
        source: str, numerator_sex: str, denominator_sex: str, scale: float = 1.0
    ) -> Column:
        return when(
            amount(source, numerator_sex) > 0,
            safe_rate(
                amount(source, numerator_sex), amount(source, denominator_sex), scale
            ),
        )

    table = compute_figures(read_sources(spark, inputs, SOURCES), SOURCES)
    return table.filter(is_reported_by_sex(POPULATION)).select(
        *STATE_YEAR,
        compute_sex_ratio(POPULATION, MALE, FEMALE, 100).alias("males_per_100_females"),
        compute_sex_ratio(BIRTHS, MALE, FEMALE, 100).alias("boys_per_100_girls_born"),
        rate(
            compute_sex_ratio(DEATHS, MALE, FEMALE),
            compute_sex_ratio(POPULATION, MALE, FEMALE),
        ).alias("death_rate_ratio"),
        compute_sex_ratio(STUDENTS, FEMALE, MALE).alias("student_parity"),
    )


def age_structure(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Aggregate varying age bands into children, working age and seniors, and compute the dependency ratio."""
    table = figures_with_ages(
        filter_detail_rows(read_sources(spark, inputs, [POPULATION]), "age")
    )
    groups = unpivot(
        table,
        STATE_YEAR,
        "sex",
        KNOWN_SEXES,
        lambda sex: {group: amount(group, sex) for group in AGE_GROUPS},
    )
    dependency_ratio = safe_rate(
        col("children") + col("seniors"), col("working_age"), 100
    )
    return groups.dropna(how="all", subset=list(AGE_GROUPS)).select(
        *PANEL_KEY,
        *(col(group).cast("double") for group in AGE_GROUPS),
        dependency_ratio.alias("dependency_ratio"),
    )


def cohort_enrolment(
    spark: SparkSession, inputs: Inputs | str, *, nation: str = NATION
) -> DataFrame:
    """Compare primary school enrolment with births seven to twelve years earlier in the same state.

    The ratio is null unless births are available for all six years.
    """
    sources = [BIRTHS, STUDENTS]
    table = compute_figures(read_sources(spark, inputs, sources), sources).filter(
        col("state") != nation
    )
    series = unpivot_by_sex(
        table,
        lambda sex: {source: amount(source, sex) for source in sources},
        keep=STATE_YEAR,
    )
    cohort_window = (
        Window.partitionBy("state", "sex")
        .orderBy(col("year").cast("long"))
        .rangeBetween(-PRIMARY_AGES[-1], -PRIMARY_AGES[0])
    )
    cohorts = series.withColumns(
        {
            "cohort_years": count(BIRTHS).over(cohort_window).cast("int"),
            "cohort_births": F.sum(BIRTHS).over(cohort_window),
        }
    )
    students = col(STUDENTS)
    cohort_births = col("cohort_births")
    return cohorts.filter(students.isNotNull()).select(
        *PANEL_KEY,
        truncate_to_long(students).alias(STUDENTS),
        "cohort_years",
        cohort_births.cast("double"),
        when(
            col("cohort_years") == len(PRIMARY_AGES), safe_rate(students, cohort_births)
        ).alias("enrolment_ratio"),
    )


def _rates_by(rows: DataFrame, label: str) -> DataFrame:
    """Compute headlines and rates for every state, year and ``label`` that has a headline in any cube."""
    keys = [*STATE_YEAR, label]
    amounts = compute_plain_sums(rows, CUBES, labels=keys).select(
        *keys, *(headline(cube).alias(cube) for cube in CUBES)
    )
    return amounts.dropna(how="all", subset=list(CUBES)).select(
        *keys, *build_vital_rate_columns(*map(col, CUBES))
    )
