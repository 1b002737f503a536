"""Tests that the prefix trie matches a reference trie for any sharding and section size. All turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelkit.llm.parentheses import BalancedParentheses
from panelkit.llm.prefix_trie import build_prefix_trie
from tests.llm.plain_conversations import (
    TURNS,
    digest,
    group_sorted_turns,
    build_reference_trie,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import settings

SMALL_SHARDS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def collect_nodes(trie) -> list[tuple]:
    return sorted(map(tuple, trie.with_end_digests().drop("n_tokens").collect()))


def expected_nodes(rows, extra_conv_ids=()) -> list[tuple]:
    conversations = {
        conv_id: [row[1:] for row in turns]
        for conv_id, turns in group_sorted_turns(rows).items()
    }
    return build_reference_trie(dict.fromkeys(extra_conv_ids, []) | conversations)


def make_branching_rows(seed: int) -> list[tuple]:
    """Generate conversations that extend a prefix (or all) of an earlier one with turns drawn from a small pool."""
    rng, conversations = random.Random(seed), [[]]
    turn_pool = [
        ("user", "hello there"),
        ("assistant", "hello there"),
        ("user", "one two three"),
        ("user", ""),
    ]
    for _ in range(90):
        prefix = rng.choice(conversations)[: rng.choice([0, 1, 2, 4, 6, 99, 99])]
        conversations.append(
            prefix + rng.choices(turn_pool, k=rng.choice([0, 0, 1, 2, 5]))
        )
    conv_ids = rng.sample(range(-20, 1000), len(conversations))
    return [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in zip(conv_ids, conversations)
        for i, turn in enumerate(turns)
    ]


@given(st.lists(st.tuples(st.integers(1, 200), st.integers(0, 200)), max_size=12))
def test_balanced_parentheses_navigation_matches_stack_reference(runs):
    bits = [True]
    for n_open, n_close in runs:
        bits += [True] * n_open
        bits += [False] * min(n_close, 2 * sum(bits) - len(bits) - 1)
    bits += [False] * (2 * sum(bits) - len(bits))
    stack, close_positions, parents = [], {}, {}
    for position, is_open in enumerate(bits):
        if is_open:
            parents[position] = stack[-1] if stack else 0
            stack.append(position)
        else:
            close_positions[stack.pop()] = position
    tree = BalancedParentheses(np.array(bits))
    nodes = np.flatnonzero(bits)
    assert tree.find_close(nodes).tolist() == [close_positions[node] for node in nodes]
    assert tree.enclose(nodes).tolist() == [parents[node] for node in nodes]
    assert tree.rank(nodes).tolist() == list(range(len(nodes)))
    assert tree.leaf_rank(np.array([len(bits) - 1])) == sum(
        close == node + 1 for node, close in close_positions.items()
    )


def test_trie_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "user", "a b"),
        (7, 1, "assistant", "c"),
        (3, 5, "user", "a b"),
        (10, None, "user", "a b"),
    ]
    rows += [(10, 0, "assistant", "d e f"), (12, 0, "user", "a b")]
    assert collect_nodes(build_prefix_trie(spark.createDataFrame(rows, TURNS))) == [
        (3, 0, None, 4, 1, 2, 6, digest("")),
        (3, 1, 3, 4, 2, 2, 6, digest("3,12")),
        (7, 2, 3, 1, 0, 1, 0, digest("7")),
        (10, 2, 3, 1, 0, 1, 0, digest("10")),
    ]


@pytest.mark.parametrize(
    "seed, section_turns, shards",
    [(1, 1024, {}), (2, 1024, SMALL_SHARDS), (3, 3, SMALL_SHARDS)],
)
def test_trie_is_independent_of_sharding_and_section_size(
    spark, seed, section_turns, shards
):
    rows = make_branching_rows(seed)
    extra_conv_ids = [rows[0][0], 2000, -500, -500]
    conversations_df = spark.createDataFrame(
        [(conv_id,) for conv_id in extra_conv_ids], "conv_id int"
    )
    with settings(spark, shards):
        trie = build_prefix_trie(
            spark.createDataFrame(rows, TURNS),
            conversations_df,
            section_turns=section_turns,
        )
        assert collect_nodes(trie) == expected_nodes(rows, extra_conv_ids)


def test_duplicate_conversations_are_distributed_across_shards(spark):
    rows = [
        (conv_id, turn, "user", f"say {turn}")
        for conv_id in range(300)
        for turn in range(2)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        trie = build_prefix_trie(spark.createDataFrame(rows, TURNS))
        assert max(len(row.ends) for row in trie.endings.collect()) < 100
        assert collect_nodes(trie) == expected_nodes(rows)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000, "word " * 300_000 + "!"]
    rows = [
        (2 * i + copy, 0, None, text)
        for i, text in enumerate(texts)
        for copy in range(2)
    ]
    rows += [
        (50, None, "a", "bc"),
        (51, None, "ab", "c"),
        (52, 1, "user", "twice"),
        (52, 1, "user", "twice"),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, 0, "user", "lost")], TURNS),
        "label",
        "path",
        "section",
    )
    assert collect_nodes(build_prefix_trie(turns_df)) == expected_nodes(rows)


def test_turn_order_ties_are_broken_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 4, "user", "y"),
        (2, 4, "user", "x"),
    ]
    nodes = collect_nodes(build_prefix_trie(spark.createDataFrame(rows, TURNS)))
    assert [node[:4] for node in nodes] == [(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 2)]


def test_empty_input_returns_no_nodes(spark):
    assert collect_nodes(build_prefix_trie(spark.createDataFrame([], TURNS))) == []
