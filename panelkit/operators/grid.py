"""Build the panel grid: every combination of target state, year and sex.

The state list may be as large as the data, so it is never collected or explicitly broadcast.
Each state is exploded into years and sexes within its existing partition.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr

from panelkit.operators.reshape import unpivot
from panelkit.operators.tally import check_amounts
from panelkit.vocabulary import MALE, SEXES, STATE_YEAR

GRID_KEY = ("list_order", *STATE_YEAR)


def in_years(years: Sequence[int]) -> Column:
    """Return a predicate that checks whether ``year`` is in ``years``."""
    return expr(f"year IN ({_format_years(years)})")


def year_list(years: Sequence[int]) -> Column:
    """Return the distinct ``years`` as an array column in ascending order."""
    return expr(f"array({_format_years(years)})")


def complete_grid(
    targets: DataFrame, years: Sequence[int], *tables: DataFrame
) -> DataFrame:
    """Build exactly one row per target state and year, with its ``list_order``, and left-join ``tables`` to it.

    Each table must have at most one row per state and year. The join reuses the partitioning from its aggregation;
    a broadcast join would run all downstream work in the single task that reads the state list.
    """
    grid = targets.withColumn("year", explode(year_list(years)))
    for table in tables:
        grid = grid.join(
            table.filter(in_years(years)).hint("merge"), list(STATE_YEAR), "left"
        )
    return check_amounts(grid)


def filter_to_grid(
    df: DataFrame, targets: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Filter ``df`` to the target states and years without adding missing rows."""
    return check_amounts(df.filter(in_years(years)).join(targets, "state", "left_semi"))


def unpivot_by_sex(
    df: DataFrame,
    columns_for_sex: Callable[[str], Mapping[str, Column]],
    keep: Sequence[str] = GRID_KEY,
) -> DataFrame:
    """Unpivot each row into a male and a female row with ``keep``, ``sex`` and ``columns_for_sex(sex)``."""
    return unpivot(df, keep, "sex", SEXES, columns_for_sex)


def grid_order() -> list[Column]:
    """Return the sort keys that analysts expect: position in the state list, then year, then sex (male first)."""
    return [*map(col, GRID_KEY), col("sex") != MALE]


def sort_by_grid_order(panel: DataFrame) -> DataFrame:
    """Sort the panel for export and drop ``list_order``."""
    return panel.orderBy(grid_order()).drop("list_order")


def _format_years(years: Sequence[int]) -> str:
    if not years:
        raise ValueError("a panel needs at least one year")
    return ", ".join(f"{year:d}" for year in sorted(set(years)))
