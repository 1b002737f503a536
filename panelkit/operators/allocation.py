"""Allocate totals in proportion to population, without losing counts to rounding."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from fractions import Fraction
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, transform, when

from panelkit.functions.exact import (
    AMOUNT_TYPE,
    rescale_to_amount,
    multiply_divide,
    zero_if_null,
    share_half_even,
)
from panelkit.operators.hot_keys import with_row_number, with_group_aggregates
from panelkit.operators.reshape import with_columns_evaluated_once
from panelkit.operators.stored_sums import untruncated_column_name, sum_as_double
from panelkit.operators.tally import amount, amount_name
from panelkit.vocabulary import (
    BOTH,
    FALLBACK_SEX_RATIO,
    FEMALE,
    MALE,
    POPULATION,
    SEXES,
)
from panelkit.workspace import materialize


class SplitMode(StrEnum):
    """How a both-sexes total is handled."""

    OFF = "off"
    """Ignore the total."""
    ADD = "add"
    """Split the total and add it to the counts reported by sex."""
    FILL = "fill"
    """Split the total only where nothing is reported by sex."""


@dataclass(frozen=True)
class SplitRule:
    """Configuration for splitting a both-sexes total.

    The male share is taken from the population. If either sex's population is missing, or their sum is not
    positive, it is derived from ``fallback_ratio`` (males per 100 females). ``empty_share``, if
    set, overrides the fallback in the second case. ``whole_rest`` truncates the female portion of a
    fractional total.
    """

    mode: SplitMode = SplitMode.ADD
    fallback_ratio: float = FALLBACK_SEX_RATIO
    empty_share: float | None = None
    whole_rest: bool = False


def with_male_share(table: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Add the male share to a state-year table: the fraction ``share_part / share_whole``, and ``is_fallback``."""
    males, females = _sex_weights(table)
    total = males + females
    ratio = Fraction(str(rule.fallback_ratio))
    fallback_share = ratio / (ratio + 100)
    empty_share = (
        fallback_share if rule.empty_share is None else Fraction(str(rule.empty_share))
    )

    def weight_or_fallback(weight: Column, if_empty: int, if_missing: int) -> Column:
        return (
            when(total > 0, weight.cast(AMOUNT_TYPE))
            .when(total <= 0, if_empty)
            .otherwise(if_missing)
        )

    return table.withColumns(
        {
            "share_part": weight_or_fallback(
                males, empty_share.numerator, fallback_share.numerator
            ),
            "share_whole": weight_or_fallback(
                total, empty_share.denominator, fallback_share.denominator
            ),
            "is_fallback": zero_if_null(total) <= 0,
        }
    )


def allocated_portion(source: str, sex: str) -> Column:
    """Return one sex's portion of a source's both-sexes total. Use after :func:`split_totals`."""
    return col(_portion_name(source, sex))


def split_totals(
    table: DataFrame, sources: Sequence[str], rule: SplitRule = SplitRule()
) -> DataFrame:
    """Add an :func:`allocated_portion` column for each source and sex to a state-year table.

    Males get their share of the total, rounded half to even, and females get the remainder.
    """
    male_portions = _male_portions(tuple(sources))
    portions = {}
    for index, source in enumerate(sources):
        males = portions[_portion_name(source, MALE)] = col("of_males")[index]
        remainder = zero_if_null(amount(source, BOTH)) - males
        portions[_portion_name(source, FEMALE)] = (
            remainder - remainder % 1 if rule.whole_rest else remainder
        ).cast(AMOUNT_TYPE)
    return (
        with_columns_evaluated_once(
            with_male_share(table, rule), of_males=male_portions
        )
        .withColumns(portions)
        .drop("of_males")
    )


def is_reported_by_sex(source: str) -> Column:
    """Return whether a state-year has an amount for males or for females."""
    return amount(source, MALE).isNotNull() | amount(source, FEMALE).isNotNull()


@cache
def allocated(source: str, sex: str, mode: SplitMode) -> Column:
    """Return one sex's count under ``mode``; never null. Use after :func:`split_totals`."""
    reported = zero_if_null(amount(source, sex))
    match SplitMode(mode):
        case SplitMode.OFF:
            return reported
        case SplitMode.ADD:
            return reported + allocated_portion(source, sex)
        case SplitMode.FILL:
            return when(is_reported_by_sex(source), reported).otherwise(
                allocated_portion(source, sex)
            )


def allocate_totals(
    table: DataFrame, sources: Sequence[str], rule: SplitRule = SplitRule()
) -> DataFrame:
    """Allocate the both-sexes totals of ``sources`` to the per-sex amounts of a state-year table."""
    counts = {
        amount_name(source, sex): allocated(source, sex, rule.mode)
        for source in sources
        for sex in SEXES
    }
    split_df = (
        table if rule.mode == SplitMode.OFF else split_totals(table, sources, rule)
    )
    return split_df.withColumns(counts).select(table.columns)


def apportion(members_df: DataFrame, keys: Sequence[str], member_col: str) -> DataFrame:
    """Assign each group member an integer ``allocated`` count using the largest remainder method.

    ``members_df`` has one row per member with a positive ``weight``, plus one row with a null weight
    that holds the group's integer ``total``. Groups with a missing or negative total are dropped. Ties between
    remainders are broken by ascending ``member_col``. No group has to fit into a single task.
    """
    aggregates = {"group_total": (F.max, "total"), "group_weight": (F.sum, "weight")}
    eligible_df = with_group_aggregates(
        members_df, keys, member_col, aggregates
    ).filter("weight IS NOT NULL AND group_total >= 0")
    quota = multiply_divide(col("group_total"), col("weight"), col("group_weight"))
    quotas_df = with_columns_evaluated_once(eligible_df, quota=quota).select(
        *keys,
        member_col,
        "weight",
        "group_total",
        col("quota.quotient").cast("long").alias("floor"),
        (0 - col("quota.remainder")).alias("shortfall"),
    )
    quotas_df = with_group_aggregates(
        materialize(quotas_df), keys, member_col, {"handed_out": (F.sum, "floor")}
    )
    ranked_df = with_row_number(quotas_df, keys, ["shortfall", member_col], "place")
    should_round_up = col("place") <= col("group_total") - col("handed_out")
    return ranked_df.select(
        *keys,
        member_col,
        "weight",
        (col("floor") + should_round_up.cast("long")).alias("allocated"),
    )


def _sex_weights(table: DataFrame) -> list[Column]:
    """Return male and female population weights, rescaling very small populations whose amounts lost precision."""
    amounts = [amount(POPULATION, sex) for sex in SEXES]
    if untruncated_column_name(POPULATION, MALE) not in table.columns:
        return amounts
    doubles = [sum_as_double(table, POPULATION, sex) for sex in SEXES]
    max_abs = greatest(*map(F.abs, doubles))
    needs_rescaling = coalesce(
        *(untruncated_column_name(POPULATION, sex) for sex in SEXES)
    ).isNotNull() & (max_abs < 0.1)
    return [
        when(needs_rescaling, rescale_to_amount(value, max_abs)).otherwise(original)
        for value, original in zip(doubles, amounts)
    ]


@cache
def _male_portions(sources: tuple[str, ...]) -> Column:
    totals = array([zero_if_null(amount(source, BOTH)) for source in sources])
    return transform(
        totals,
        lambda total: share_half_even(total, col("share_part"), col("share_whole")),
    )


def _portion_name(source: str, sex: str) -> str:
    return f"{amount_name(source, sex)}_portion"
