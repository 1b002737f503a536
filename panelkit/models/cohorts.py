"""Annual cohort-component population projection, vectorized over batches of states.

* Survivors age by one year. Mortality follows one standard curve by age and sex, scaled so that the base
  population matches the state's death rate.
* Births are proportional to the number of women of childbearing age, scaled to the state's birth rate.
* Net migration applies the same rate to every age.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from panelkit.operators.ages import AGE_GROUPS
from panelkit.vocabulary import FALLBACK_SEX_RATIO, POPULATION_UNIT, SEXES

# Single years of age; the last one is open-ended (100+).
AGES = np.arange(101)
CHILDBEARING_AGES = slice(15, 50)


def advance(batches: Iterator[pd.DataFrame], years: range) -> Iterator[pd.DataFrame]:
    """Project states from their base years through ``years``. Arrays hold person counts by state, sex and age."""
    group_matrix = np.array(
        [(first <= AGES) & (AGES <= last) for first, last in AGE_GROUPS.values()],
        dtype=float,
    )
    newborn_shares = np.array([FALLBACK_SEX_RATIO, 100]) / (FALLBACK_SEX_RATIO + 100)
    for base_year, states in (
        group for batch in batches for group in batch.groupby("base_year")
    ):
        population = _split_into_single_ages(
            np.stack(states.pyramid) * POPULATION_UNIT, group_matrix
        )
        totals = population.sum(axis=(1, 2))
        mortality_scale = _safe_divide(
            states.death_rate.to_numpy() * totals,
            (population * _standard_mortality_curve()).sum(axis=(1, 2)),
        )
        mortality = np.minimum(
            mortality_scale[:, None, None] * _standard_mortality_curve(), 1
        )
        fertility = _safe_divide(
            states.birth_rate.to_numpy() * totals, _count_childbearing_women(population)
        )
        # Clamp the rate at -1 so that emigration can't exceed the population.
        migration_rate = np.maximum(states.migration_rate.to_numpy(), -1)[:, None, None]
        for year in range(min(base_year + 1, years.start), years.stop):
            births = np.zeros_like(population)
            births[:, :, 0] = np.outer(
                fertility * _count_childbearing_women(population), newborn_shares
            )
            deaths = population * mortality
            survivors = _age_one_year(population - deaths)
            net_migration = survivors * migration_rate
            population = survivors + net_migration + births
            measures = {
                "population": population / POPULATION_UNIT,
                "live_births": births,
                "deaths": deaths,
                "net_migration": net_migration,
            }
            if year in years:
                by_age_group = {
                    name: (values @ group_matrix.T).ravel()
                    for name, values in measures.items()
                }
                yield _build_label_columns(states).assign(year=year, **by_age_group)


def _safe_divide(events: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    return np.divide(events, exposure, out=np.zeros_like(events), where=exposure > 0)


def _standard_mortality_curve() -> np.ndarray:
    """Return Gompertz-Makeham annual death probabilities, with added infant mortality and higher rates for males."""
    by_age = 0.0005 + 0.00003 * np.exp(0.092 * AGES) + 0.006 * (AGES == 0)
    return np.outer([1.2, 0.8], by_age)


def _split_into_single_ages(
    pyramids: np.ndarray, group_matrix: np.ndarray
) -> np.ndarray:
    """Disaggregate each age group into single ages in proportion to their survival probabilities."""
    survival = np.cumprod(1 - _standard_mortality_curve(), axis=1)
    group_scale = pyramids.reshape(-1, len(SEXES), len(AGE_GROUPS)) / (
        survival @ group_matrix.T
    )
    return (group_scale @ group_matrix) * survival


def _count_childbearing_women(population: np.ndarray) -> np.ndarray:
    return population[:, 1, CHILDBEARING_AGES].sum(axis=1)


def _age_one_year(population: np.ndarray) -> np.ndarray:
    aged = np.zeros_like(population)
    aged[:, :, 1:] = population[:, :, :-1]
    aged[:, :, -1] += population[:, :, -1]
    return aged


def _build_label_columns(states: pd.DataFrame) -> pd.DataFrame:
    """Build the columns shared by all projected years, with rows in the order of the flattened arrays."""
    cells = pd.MultiIndex.from_product(
        [SEXES, list(AGE_GROUPS)], names=["sex", "age_group"]
    ).to_frame(index=False)
    return states[["state", "base_year", "is_base_filled", "is_rate_filled"]].merge(
        cells, how="cross"
    )
