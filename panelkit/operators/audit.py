"""Reconcile a panel against the headline totals of its source cubes.

Both come from the same row of a state-year table, so the audit needs no second scan and no join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, isnull, least, lit, when

from panelkit.functions.exact import (
    AMOUNT_TYPE,
    exceeds_percent,
    zero_if_null,
    to_amount,
    to_count,
)
from panelkit.operators.allocation import SplitRule, allocate_totals
from panelkit.operators.grid import GRID_KEY
from panelkit.operators.panels import build_vital_panel
from panelkit.operators.reshape import with_columns_evaluated_once
from panelkit.operators.tally import amount, headline
from panelkit.vocabulary import CUBES, POPULATION, SEXES, VITAL_EVENTS

# Data quality checks for each state-year, in the order in which failures are reported.
AUDIT_CHECKS = (
    "no_population",
    "no_births",
    "no_deaths",
    "negative",
    "population_off",
    "births_off",
    "deaths_off",
)


@dataclass(frozen=True)
class Tolerance:
    """Allowed deviation from a headline total: the greater of ``percent`` of its magnitude and ``at_least`` units."""

    percent: float = 1.0
    at_least: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and self.at_least >= 0):
            raise ValueError("an allowance is 0 to 100 percent, and at least 0")

    def is_exceeded(self, actual: Column, expected: Column) -> Column:
        """Return whether the exact difference between two amounts exceeds the tolerance; null if ``expected`` is null."""
        difference = F.abs(actual - expected).cast(AMOUNT_TYPE)
        exceeds_relative = exceeds_percent(difference, F.abs(expected), self.percent)
        return (difference > to_amount(lit(float(self.at_least)))) & exceeds_relative


def build_audited_panel(
    grid_df: DataFrame, rule: SplitRule, tolerance: Tolerance, population_unit: float
) -> DataFrame:
    """Build a balanced panel from a completed grid. Both rows of a state-year list its failed :data:`AUDIT_CHECKS`."""
    allocated_df = allocate_totals(
        grid_df.withColumns({cube: headline(cube) for cube in CUBES}),
        VITAL_EVENTS,
        rule,
    )
    published = {POPULATION: [zero_if_null(amount(POPULATION, sex)) for sex in SEXES]}
    published |= {
        source: [to_count(amount(source, sex)) for sex in SEXES]
        for source in VITAL_EVENTS
    }

    def sum_sexes(cube: str) -> Column:
        male, female = (part.cast(AMOUNT_TYPE) for part in published[cube])
        return (male + female).cast(AMOUNT_TYPE)

    failure_conditions = {
        "no_population": least(*published[POPULATION]) <= 0,
        **{f"no_{source}": isnull(source) for source in VITAL_EVENTS},
        "negative": least(
            *(count for source in VITAL_EVENTS for count in published[source])
        )
        < 0,
        **{
            f"{cube}_off": tolerance.is_exceeded(sum_sexes(cube), col(cube))
            for cube in CUBES
        },
    }
    failed_checks = array_compact(
        array(*(when(failure_conditions[check], check) for check in AUDIT_CHECKS))
    )
    panel_df = build_vital_panel(
        with_columns_evaluated_once(allocated_df, faults=failed_checks),
        population_unit,
        keep=[*GRID_KEY, "faults"],
    )
    return panel_df.select(*panel_df.drop("faults").columns, "faults")
