"""Project each state's population by age and sex with the cohort-component method.

Spark aggregates the cubes to one row per state: its base-year population and its median birth, death and
migration rates. Each task then projects its states with :mod:`panelkit.models.cohorts`.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exists,
    greatest,
    isnull,
    least,
    lit,
    median,
    percentile_approx,
    struct,
    when,
)

from panelkit.functions.rates import safe_rate, rate
from panelkit.models import cohorts
from panelkit.operators.ages import AGE_GROUPS, figures_with_ages
from panelkit.operators.tally import amount, headline
from panelkit.sources.inputs import Inputs
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import (
    BIRTHS,
    BOTH,
    CUBES,
    DEATHS,
    POPULATION,
    POPULATION_UNIT,
    SEXES,
    STATE_YEAR,
    VITAL_EVENTS,
)
from panelkit.workspace import materialize_with_metrics

# A year whose age groups differ from its headline total by more than this fraction is only a fallback base year.
BASE_TOLERANCE = 0.05

RATES = ("birth_rate", "death_rate", "migration_rate")
CELLS = {
    f"{sex.lower()}_{group}": (sex, group) for sex in SEXES for group in AGE_GROUPS
}
_SCHEMA = (
    "state string, base_year int, year int, sex string, age_group string, population double, live_births double, "
    "deaths double, net_migration double, is_base_filled boolean, is_rate_filled boolean"
)


def cohort_population_projection(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    horizon: int = 10,
    present_year: int | None = None,
    recent_years: int | None = None,
    migration_limit: float | None = None,
) -> DataFrame:
    """Project every state that has a population over the ``horizon`` years after ``present_year``.

    Returns one row per state, year, sex and age group. ``population`` is in thousands. ``live_births``,
    ``deaths`` and ``net_migration`` are the components of change since the previous year, in persons.

    ``present_year`` defaults to the end of the longest run of consecutive years in the data. A state with an earlier
    ``base_year`` is first projected up to it. A sex or age group missing from the base year is imputed from its share
    in the state's other years, or else the median share across states (``is_base_filled``). A missing rate is imputed
    with the median across states (``is_rate_filled``). Rates are medians over all of a state's years, or over its last
    ``recent_years``. ``migration_limit`` caps yearly net migration at that fraction of the population.
    """
    pyramids_df, metrics = materialize_with_metrics(
        _build_pyramids(read_sources(spark, inputs, CUBES)), years=collect_set("year")
    )
    present_year = present_year or _end_of_longest_run(metrics["years"])
    share_cols = [f"{cell}_share" for cell in CELLS]
    states_df, medians = materialize_with_metrics(
        _build_baselines(pyramids_df, present_year, recent_years),
        **{name: percentile_approx(name, 0.5) for name in (*RATES, *share_cols)},
    )
    flags = {
        "is_base_filled": exists(array(*CELLS), isnull),
        "is_rate_filled": exists(array(*RATES), isnull),
    }
    fill_values = {name: medians[name] or 0.0 for name in RATES} | {
        name: medians[name] or 1.0 for name in share_cols
    }
    states_df = states_df.withColumns(flags).fillna(fill_values)
    if migration_limit is not None:
        clamped_rate = least(
            greatest("migration_rate", lit(-migration_limit)), lit(migration_limit)
        )
        states_df = states_df.withColumn("migration_rate", clamped_rate)
    # Pickle the module by value, so the executors don't need the library installed.
    cloudpickle.register_pickle_by_value(cohorts)
    project_cohorts = partial(
        cohorts.advance, years=range(present_year + 1, present_year + horizon + 1)
    )
    return states_df.select(
        "state", "base_year", _impute_base_pyramid(), *RATES, *flags
    ).mapInPandas(project_cohorts, _SCHEMA)


def _end_of_longest_run(years: list[int]) -> int:
    """Return the last year of the longest consecutive run, which is robust to outlier dates far in the future."""
    run_lengths = {0: 0}
    for year in sorted(years):
        run_lengths[year] = run_lengths.get(year - 1, 0) + 1
    return max(run_lengths, key=lambda year: (run_lengths[year], year))


def _build_baselines(
    pyramids_df: DataFrame, present_year: int, recent_years: int | None
) -> DataFrame:
    """Return each state's ``base_year``, that year's cells, median cell shares and median yearly per-capita rates."""
    population = col("population")
    persons = col("persons")
    year = col("year")
    state_window = Window.partitionBy("state")

    def per_capita(source: str) -> Column:
        return when(
            col(source) >= 0, rate(col(source), population, 1 / POPULATION_UNIT)
        )

    growth = (
        F.max(population).over(state_window.orderBy("year").rangeBetween(1, 1))
        / population
        - 1
    )
    yearly_rates = (
        per_capita(BIRTHS),
        per_capita(DEATHS),
        growth - per_capita(BIRTHS) + per_capita(DEATHS),
    )
    is_recent = (
        year > F.max(year).over(state_window) - recent_years
        if recent_years
        else lit(True)
    )
    rank_criteria = (
        year <= present_year,
        F.abs(persons / population - 1) <= BASE_TOLERANCE,
        persons > 0,
    )
    candidate = struct(
        *(criterion.eqNullSafe(True) for criterion in rank_criteria),
        year.alias("base_year"),
        population,
        *CELLS,
    )
    medians = {name: median(name) for name in RATES}
    medians |= {
        f"{cell}_share": median(safe_rate(col(cell), persons)) for cell in CELLS
    }
    return (
        pyramids_df.withColumns(
            {name: when(is_recent, value) for name, value in zip(RATES, yearly_rates)}
        )
        .groupBy("state")
        .agg(
            F.max(candidate).alias("base"),
            *(value.alias(name) for name, value in medians.items()),
        )
        .select(
            "state",
            *(f"base.{name}" for name in ("base_year", "population", *CELLS)),
            *medians,
        )
    )


def _impute_base_pyramid() -> Column:
    """Impute missing base-year cells in proportion to the known cells, or to the headline total if there are none."""
    cell_shares = [(col(cell), col(f"{cell}_share")) for cell in CELLS]
    known_total = sum(coalesce(cell, lit(0.0)) for cell, _ in cell_shares)
    known_share = sum(
        when(cell.isNotNull(), share).otherwise(0.0) for cell, share in cell_shares
    )
    scale = coalesce(
        when(known_total > 0, safe_rate(known_total, known_share)),
        safe_rate(col("population"), sum(share for _, share in cell_shares)),
        lit(0.0),
    )
    return array(*(coalesce(cell, share * scale) for cell, share in cell_shares)).alias(
        "pyramid"
    )


def _build_pyramids(df: DataFrame) -> DataFrame:
    """Return headline totals and :data:`CELLS` per populated state-year. ``persons`` sums the cells if none is null."""

    def cell_population(sex: str, group: str) -> Column:
        by_sex, both_sexes = (
            amount(group, label).cast("double") for label in (sex, BOTH)
        )
        return when(by_sex >= 0, by_sex).when(both_sexes >= 0, both_sexes / 2)

    pyramids_df = figures_with_ages(df, CUBES).select(
        *STATE_YEAR,
        when(headline(POPULATION) > 0, headline(POPULATION).cast("double")).alias(
            POPULATION
        ),
        *(headline(source).cast("double").alias(source) for source in VITAL_EVENTS),
        *(cell_population(*labels).alias(name) for name, labels in CELLS.items()),
    )
    return pyramids_df.where(greatest(POPULATION, *CELLS) > 0).withColumn(
        "persons", sum(map(col, CELLS))
    )
