"""Compare age-adjusted mortality across states, although deaths aren't reported by age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from panelkit.functions.exact import AMOUNT_TYPE
from panelkit.functions.rates import rate
from panelkit.models.least_squares import normal_equations, solve_non_negative
from panelkit.operators.ages import AGE_GROUPS, figures_with_ages
from panelkit.operators.tally import amount, headline
from panelkit.sources.inputs import Inputs
from panelkit.sources.outputs import JobOutput
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import BOTH, DEATHS, POPULATION, STATE_YEAR
from panelkit.workspace import materialize_with_metrics


def age_adjusted_mortality(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Apply indirect age standardisation to each state's yearly deaths, using age-specific rates fitted to totals.

    The rates for children, working ages and seniors are shared by all states and years. They are fitted by
    non-negative least squares, weighted by inverse population, and written to the report per 1000 persons.
    ``mortality_ratio`` is observed deaths divided by expected deaths, and ``adjusted_rate`` is that ratio times
    the overall crude rate; both are null where expected deaths are zero.

    A state-year is included if its deaths are non-negative and all three groups have a positive both-sexes population.
    """
    children, working_age, seniors = group_sizes = [
        amount(group, BOTH) for group in AGE_GROUPS
    ]
    df = figures_with_ages(read_sources(spark, inputs, [POPULATION, DEATHS]), [DEATHS])
    df = df.filter(
        (headline(DEATHS) >= 0) & (children > 0) & (working_age > 0) & (seniors > 0)
    ).select(
        *STATE_YEAR,
        ((children + working_age).cast(AMOUNT_TYPE) + seniors)
        .cast("double")
        .alias("population"),
        headline(DEATHS).cast("double").alias("deaths"),
        *(
            size.cast("double").alias(group)
            for group, size in zip(AGE_GROUPS, group_sizes)
        ),
    )
    group_cols = [col(group) for group in AGE_GROUPS]
    deaths = col("deaths")
    df, metrics = materialize_with_metrics(
        df,
        equations=normal_equations(group_cols, deaths, weight=1 / col("population")),
        rows=count("*"),
        crude_rate=rate(F.sum(deaths), F.sum("population")),
    )
    rates = solve_non_negative(metrics.pop("equations"))
    JobOutput(spark, "age_adjusted_mortality", output).report(
        death_rates=dict(zip(AGE_GROUPS, rates)), **metrics
    )

    expected = sum(group * death_rate for group, death_rate in zip(group_cols, rates))
    return df.select(
        *STATE_YEAR,
        "population",
        deaths,
        expected.alias("expected_deaths"),
        rate(deaths, expected).alias("mortality_ratio"),
        rate(deaths, expected, metrics["crude_rate"] or 0.0).alias("adjusted_rate"),
    )
