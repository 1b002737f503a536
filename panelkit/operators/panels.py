"""Build the published tables from source rows and partial sums."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from panelkit.functions.exact import zero_if_null, to_amount, to_count
from panelkit.functions.rates import safe_rate, rate
from panelkit.operators.allocation import SplitMode, SplitRule, allocate_totals
from panelkit.operators.cleaning import clean_labels, filter_total_rows
from panelkit.operators.full_sums import difference
from panelkit.operators.grid import GRID_KEY, unpivot_by_sex
from panelkit.operators.hot_keys import left_join_all
from panelkit.operators.stored_sums import untruncated_column_name, sum_as_double
from panelkit.operators.tally import amount, amount_name, pivot_by_state_year
from panelkit.vocabulary import (
    BIRTHS,
    DEATHS,
    FALLBACK_SEX_RATIO,
    MEASURE_NAMES,
    OVERALL,
    POPULATION,
    SEXES,
    STATE_YEAR,
    STUDENTS,
    VITAL_EVENTS,
)

# Fallback male share for the one-run build when the total population is zero or negative.
ONE_RUN_EMPTY_SHARE = 0.5125


def filter_grand_totals(df: DataFrame) -> DataFrame:
    """Return the source rows that are totals in every dimension, with their year. State names are not normalized."""
    totals = filter_total_rows(df, sex="both", age=OVERALL, ethnicity=OVERALL)
    return clean_labels(
        totals.select("source", "state", "district", "date", "year", "value"), ["year"]
    )


def join_vital_totals(
    population: DataFrame, events: DataFrame, *, has_wide: bool = True
) -> DataFrame:
    """Join birth and death totals from :func:`filter_grand_totals` to population totals, and derive rates.

    Inputs are not pre-aggregated, so duplicate join keys produce every combination. Rates are per 1000
    stored population units. If the events are known to contain no wide values, set ``has_wide`` to False
    for a smaller query plan with the same result.
    """
    event_tables = [
        events.filter(col("source") == source).select(
            *STATE_YEAR, col("value").alias(MEASURE_NAMES[source])
        )
        for source in VITAL_EVENTS
    ]
    population_col = col("population")
    births = col("live_births")
    deaths = col("deaths")
    natural_increase = (
        difference(births, deaths)
        if has_wide
        else (to_amount(births) - to_amount(deaths)).cast("double")
    )
    return left_join_all(population, event_tables, STATE_YEAR).select(
        *STATE_YEAR,
        population_col,
        births,
        deaths,
        rate(births, population_col, 1000).alias("birth_rate"),
        rate(deaths, population_col, 1000).alias("death_rate"),
        natural_increase.alias("natural_increase"),
    )


def one_run_split_rule(
    split: bool = True, fallback_ratio: float = FALLBACK_SEX_RATIO
) -> SplitRule:
    """Return the split rule for the one-run build. The two-stage build uses the default :class:`SplitRule`."""
    mode = SplitMode.ADD if split else SplitMode.OFF
    return SplitRule(
        mode, fallback_ratio, empty_share=ONE_RUN_EMPTY_SHARE, whole_rest=True
    )


def fill_population(grid: DataFrame) -> DataFrame:
    """Fill null populations in a state-year table with 0 so that each sex has an allocation weight."""
    return grid.withColumns(
        {
            amount_name(POPULATION, sex): zero_if_null(amount(POPULATION, sex))
            for sex in SEXES
        }
    )


def build_population_panel(grid: DataFrame) -> DataFrame:
    """Unpivot a completed state-year table into ``population`` by sex, with the untruncated ``in_full`` if present."""

    def columns_for_sex(sex: str) -> dict[str, Column]:
        name = untruncated_column_name(POPULATION, sex)
        return {"population": amount(POPULATION, sex)} | (
            {"in_full": col(name)} if name in grid.columns else {}
        )

    return unpivot_by_sex(grid, columns_for_sex)


def to_published_panel(panel: DataFrame) -> DataFrame:
    """Convert each ``population`` sum in a :func:`build_population_panel` result to the nearest double."""
    population_cols = (
        col(name).cast("double")
        for name in ("in_full", "population")
        if name in panel.columns
    )
    return panel.withColumn("population", coalesce(*population_cols)).drop("in_full")


def to_population_table(panel: DataFrame) -> DataFrame:
    """Pivot a :func:`build_population_panel` result back to a state-year table, filling null populations with 0."""
    population_rows = panel.withColumns(
        {"source": lit(POPULATION), "amount": zero_if_null(col("population"))}
    )
    pivoted = pivot_by_state_year(population_rows, [POPULATION])
    if "in_full" not in panel.columns:
        return pivoted
    untruncated_aggs = (
        expr(
            f"max(in_full) FILTER (WHERE sex = '{sex}') AS {untruncated_column_name(POPULATION, sex)}"
        )
        for sex in SEXES
    )
    return pivoted.join(
        panel.groupBy(*STATE_YEAR).agg(*untruncated_aggs), list(STATE_YEAR), "left"
    )


def build_gapless_panel(
    grid: DataFrame, rule: SplitRule = SplitRule(), population_unit: float = 1
) -> DataFrame:
    """Compute population, births, deaths, rates and natural increase by sex from a completed state-year table.

    ``population_unit`` is the number of persons per stored population unit, used to scale the rates.
    """
    return build_vital_panel(allocate_totals(grid, VITAL_EVENTS, rule), population_unit)


def build_vital_panel(
    df: DataFrame, population_unit: float, keep: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Build the same rows as :func:`build_gapless_panel` from a table whose both-sexes totals are already allocated."""
    counts = unpivot_by_sex(
        df, lambda sex: _measure_columns(df, sex, VITAL_EVENTS), keep
    )
    natural_increase = col("live_births") - col("deaths")
    return counts.withColumns(
        _rate_columns(population_unit) | {"natural_increase": natural_increase}
    )


def build_observed_panel(df: DataFrame) -> DataFrame:
    """Return all four sources and the rates for each state, year and sex with population data. Totals are not allocated."""

    def columns_for_sex(sex: str) -> dict[str, Column]:
        is_observed = amount(POPULATION, sex).isNotNull()
        return _measure_columns(df, sex, (BIRTHS, DEATHS, STUDENTS)) | {
            "is_observed": is_observed
        }

    observed = unpivot_by_sex(df, columns_for_sex, keep=STATE_YEAR).filter(
        "is_observed"
    )
    return observed.drop("is_observed").withColumns(_rate_columns(1))


def _measure_columns(
    df: DataFrame, sex: str, count_sources: tuple[str, ...]
) -> dict[str, Column]:
    population = {"population": zero_if_null(sum_as_double(df, POPULATION, sex))}
    return population | {
        MEASURE_NAMES[source]: _count_column(source, sex) for source in count_sources
    }


@cache
def _count_column(source: str, sex: str) -> Column:
    return to_count(amount(source, sex))


def _rate_columns(population_unit: float) -> dict[str, Column]:
    multiplier = 1000 / population_unit
    return {
        f"{source}_per_1000": safe_rate(
            col(MEASURE_NAMES[source]), col("population"), multiplier
        )
        for source in VITAL_EVENTS
    }
