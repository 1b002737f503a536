"""Tests comparing operators with brute-force reference implementations on skewed synthetic data."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from panelkit.functions.exact import AMOUNT_TYPE
from panelkit.operators.allocation import (
    SplitMode,
    SplitRule,
    allocate_totals,
    apportion,
)
from panelkit.operators.chains import resolve_alias_chains
from panelkit.operators.hot_keys import (
    left_join_all,
    with_row_number,
    with_group_aggregates,
)
from panelkit.operators.panels import one_run_split_rule
from panelkit.operators.spelling import find_nearest_names
from tests.support import assert_same_rows, settings


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions even in small shuffles."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = [
        (
            "hot" if rng.random() < 0.5 else f"key {rng.randrange(40)}",
            n,
            rng.choice([None, 1, 5]),
        )
        for n in range(900)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, n int, value int")


@pytest.mark.parametrize(
    "population, births, rule, expected",
    [
        ((60, 40), (None, None, 100), SplitRule(), (60, 40)),
        ((1, 1), (None, None, 5), SplitRule(), (2, 3)),
        ((1, 1), (None, None, 7), SplitRule(), (4, 3)),
        ((1, 1), (None, None, -5), SplitRule(), (-2, -3)),
        ((0.1, 0.5), (None, None, 15), SplitRule(), (2, 13)),
        ((None, None), (None, None, 205), SplitRule(), (105, 100)),
        ((9, None), (None, None, 205), one_run_split_rule(), (105, 100)),
        ((9, None), (None, None, 405), SplitRule(fallback_ratio=102.5), (205, 200)),
        ((9, 0), (None, None, 205), SplitRule(), (205, 0)),
        ((0, 0), (None, None, 10000), SplitRule(), (5122, 4878)),
        ((0, 0), (None, None, 10000), one_run_split_rule(), (5125, 4875)),
        ((1, 1), (None, None, 4.5), SplitRule(), (2, 2.5)),
        ((1, 1), (None, None, 4.5), one_run_split_rule(), (2, 2)),
        ((1, 1), (70, 30, 100), SplitRule(SplitMode.ADD), (120, 80)),
        ((1, 1), (70, 30, 100), SplitRule(SplitMode.OFF), (70, 30)),
        ((1, 1), (70, None, 100), SplitRule(SplitMode.FILL), (70, 0)),
        ((1, 1), (None, None, 100), SplitRule(SplitMode.FILL), (50, 50)),
        ((2e15, 4e15), (None, None, 3e15 + 1.5), SplitRule(), (1e15, 2e15 + 1.5)),
    ],
)
def test_allocate_totals_follows_split_rule(spark, population, births, rule, expected):
    names = [
        "population_male",
        "population_female",
        "births_male",
        "births_female",
        "births_both",
    ]
    df = (
        spark.range(1)
        .select(*(lit(value).cast(AMOUNT_TYPE) for value in population + births))
        .toDF(*names)
    )
    assert (
        allocate_totals(df, ["births"], rule)
        .select("births_male", "births_female")
        .first()
        == expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbering_matches_window_functions(skewed, many_partitions, keys):
    window = Window.partitionBy(*keys).orderBy("n")
    row_struct = struct("n", "value")
    expected = skewed.select(
        "n",
        row_number().over(window),
        lag(row_struct).over(window),
        lead(row_struct).over(window),
    )
    numbered_df = with_row_number(
        skewed, keys, ["n"], "place", neighbours=["n", "value"]
    )
    assert_same_rows(numbered_df.select("n", "place", "previous", "next"), expected)


def test_group_aggregates_match_window_functions(skewed, many_partitions):
    window = Window.partitionBy("key")
    actual = with_group_aggregates(
        skewed, ["key"], "n", {"total": (F.sum, "value"), "first": (F.min, "n")}
    )
    assert_same_rows(
        actual, skewed.select("*", F.sum("value").over(window), F.min("n").over(window))
    )


def test_row_numbering_spreads_hot_key_across_partitions(skewed, many_partitions):
    numbered_df = with_row_number(skewed, ["key"], ["n"], "place").withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in numbered_df.collect() if row.key == "hot"}) > 1


@pytest.mark.parametrize("rows_per_task", [1, 50, 10**6])
def test_salted_joins_match_unsalted_joins(spark, many_partitions, rows_per_task):
    sizes = {
        "a": (90, 2, 0),
        "b": (2, 70, 3),
        "c": (1, 0, 60),
        "d": (1, 1, 1),
        "e": (0, 80, 1),
        None: (70, 5, 5),
    }
    left_df, *right_dfs = (
        spark.createDataFrame(
            [(key, n % 4 or None) for key in sizes for n in range(sizes[key][side])],
            f"key string, v{side} int",
        )
        for side in range(3)
    )
    expected = left_df.join(right_dfs[0], "key", "left").join(
        right_dfs[1], "key", "left"
    )
    assert_same_rows(
        left_join_all(left_df, right_dfs, ["key"], rows_per_task), expected
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    left_df, right_df = (
        spark.range(size).selectExpr("CAST(id < 0 AS string) AS key")
        for size in (1, 4000)
    )
    partition_ids = (
        left_join_all(left_df, [right_df], ["key"], rows_per_task=100)
        .select(spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 4000 and max(Counter(partition_ids).values()) < 1500


def test_apportion_uses_largest_remainder_method(spark, many_partitions):
    rng = random.Random(5)
    totals = {"hot": 1234, "even": 7, "none": 0, "negative": -4, "absent": None}
    weights = {
        group: {
            f"d{n:03}": Decimal(1 if group == "even" else rng.randint(1, 9)) / 10
            for n in range(500 if group == "hot" else 5)
        }
        for group in totals
    }
    expected = []
    for group in ("hot", "even", "none"):
        quotas = {
            name: totals[group]
            * Fraction(weight)
            / Fraction(sum(weights[group].values()))
            for name, weight in weights[group].items()
        }
        unallocated = totals[group] - sum(map(int, quotas.values()))
        rounded_up = sorted(quotas, key=lambda name: (-(quotas[name] % 1), name))[
            :unallocated
        ]
        expected += [
            (group, name, int(quota) + (name in rounded_up))
            for name, quota in quotas.items()
        ]
    rows = [
        (group, name, weight, None)
        for group in weights
        for name, weight in weights[group].items()
    ]
    rows += [(group, "", None, total) for group, total in totals.items()]
    df = spark.createDataFrame(
        rows, f"state string, district string, weight {AMOUNT_TYPE}, total long"
    )
    assert_same_rows(apportion(df, ["state"], "district").drop("weight"), expected)


def test_alias_resolution_handles_long_chains_and_cycles(spark):
    chain = [(f"n{step}", f"n{step + 1}") for step in range(300)]
    cycle = [(f"l{step}", f"l{(step + 1) % 64}") for step in range(64)] + [
        ("tail", "l7")
    ]
    aliases = spark.createDataFrame(
        [*chain, *cycle, ("self", "self"), ("to", "self")],
        "alias_name string, state string",
    )
    expected = [(f"n{step}", "n300", 300 - step, False) for step in range(300)]
    expected += [(name, None, None, True) for name, _ in cycle] + [
        ("self", "self", 0, False),
        ("to", "self", 1, False),
    ]
    assert_same_rows(resolve_alias_chains(aliases), expected)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("lengths", [range(6), range(6, 20), [35, 36, 83]])
def test_nearest_names_match_brute_force_search(spark, lengths):
    rng = random.Random(7)
    alphabet = "abx\N{DESERT ISLAND}"

    def apply_random_edits(name: str) -> str:
        for _ in range(rng.randint(0, 4)):
            index = rng.choice([0, len(name), *rng.choices(range(len(name) + 1), k=6)])
            name = (
                name[:index]
                + rng.choice(["", "", *alphabet])
                + name[index + rng.randint(0, 1) :]
            )
        return name.upper()

    weights = {
        "".join(rng.choices(alphabet, k=length)): rng.randint(1, 2)
        for length in [*lengths, *lengths]
    }
    query_names = {
        apply_random_edits(name) for name in weights for _ in range(600 // len(weights))
    }
    expected = []
    for name in query_names:
        similar_length = [
            other for other in weights if abs(len(other) - len(name)) <= 2
        ]
        ranked = sorted(
            (edit_distance(name.lower(), other), -weights[other], other)
            for other in similar_length
        )
        expected += [
            (name, other, distance)
            for distance, _, other in ranked[:1]
            if distance <= 2
        ]
    candidates = spark.createDataFrame(weights.items(), "candidate string, weight long")
    assert_same_rows(
        find_nearest_names(
            spark.createDataFrame(zip(query_names), "name string"), candidates
        ),
        expected,
    )


def test_names_with_common_prefix_are_matched_without_pairwise_comparison(spark):
    prefix = "Autonomous Region Of The Upper Valley Number "
    names_df = spark.range(1000, 2000).select(
        concat(lit(prefix), "id").alias("name"), "id"
    )
    candidates = names_df.filter("id >= 1010").toDF("candidate", "weight")
    actual = find_nearest_names(names_df.filter("id < 1010"), candidates)
    assert_same_rows(
        actual,
        [(f"{prefix}100{digit}", f"{prefix}190{digit}", 1) for digit in range(10)],
    )
