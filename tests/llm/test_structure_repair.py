"""Test repairs against an exhaustive edit script search, with and without sectioning. All chat turns are synthetic."""

import random
import tracemalloc
from itertools import product

import pytest

from panelkit.llm.edit_scripts import (
    BLANK,
    ROLE_INITIALS,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    EditPlanner,
)
from panelkit.llm.structure_repair import (
    repair_conversations,
    explode_repaired_turns,
    summarize_repairs,
)
from tests.llm.plain_conversations import (
    TURNS,
    find_min_cost_edit_script,
    digest,
    group_sorted_turns,
    reference_repair,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import settings


def collect_summaries(repairs, conversations=None) -> dict:
    return {
        row[0]: tuple(row[1:])
        for row in summarize_repairs(repairs, conversations).collect()
    }


def expected_summaries(rows) -> dict:
    return {
        conv_id: reference_repair(turns)
        for conv_id, turns in group_sorted_turns(rows).items()
    }


def make_faulty_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "admin", "User", "tool", "", None]

    def random_text() -> str | None:
        return rng.choice(
            [
                None,
                " \t",
                *(
                    f"Point {rng.randrange(9)}{suffix}"
                    for suffix in (".", "?\n", "!", ".", "")
                ),
            ]
        )

    return [
        (conv_id, rng.choice([None, *range(-2, 30)]), rng.choice(roles), random_text())
        for conv_id in [None, *range(60)]
        for _ in range(rng.choice([1, 2, 3, 4, 8, 9, 25]))
    ]


def test_every_short_conversation_gets_first_min_cost_edit_script():
    planner = EditPlanner()
    templates = {SOUND: "Turn {}.", TRUNCATED: "Turn {}", BLANK: ""}
    for length in range(5):
        for turn_specs in product(
            product(templates, range(len(ROLE_INITIALS))), repeat=length
        ):
            moves = list(
                planner.walk(
                    [f * len(ROLE_INITIALS) + i for f, i in turn_specs],
                    START,
                    planner.closing_costs,
                )
            )
            moves.append(planner.closings[moves[-1].state if moves else START])
            turns = [
                (ROLE_INITIALS[role_index], templates[fault].format(index))
                for index, (fault, role_index) in enumerate(turn_specs)
            ]
            assert (
                sum(m.cost for m in moves),
                "".join(m.audit for m in moves),
            ) == find_min_cost_edit_script(turns)[:2]


def test_memory_scales_with_square_root_of_turn_count():
    planner = EditPlanner()
    kinds = bytes(random.Random(1).choices(range(16), k=40_000))
    tracemalloc.start()
    cost = sum(move.cost for move in planner.walk(kinds, START, [0] * 4))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cost == planner.costs_before(kinds, [0] * 4)[START]
    assert peak < 1000 * len(kinds) ** 0.5


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (2, "user", "Why?"),
        (5, "user", "Because"),
    ]
    rows = [(1, *turn) for turn in turns] + [
        (1, 6, "user", ""),
        (2, 0, "assistant", "Hello!"),
    ]
    first, second = sorted(
        repair_conversations(spark.createDataFrame(rows, TURNS)).collect()
    )
    assert first[2:9] == (2, 1, 1, 1, 3, 9, "KKDRD")
    assert list(map(tuple, first.turns)) == [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("assistant", "Because"),
    ]
    assert (second.audit, list(map(tuple, second.turns))) == (
        "IK",
        [("user", ""), ("assistant", "Hello!")],
    )


def test_custom_costs_change_edit_script(spark):
    turns = spark.createDataFrame([(2, 0, "assistant", "Hello!")], TURNS)
    assert repair_conversations(turns, EditCosts(insert=9)).first().audit == "D"
    with pytest.raises(ValueError):
        EditPlanner(EditCosts(insert=0))


@pytest.mark.parametrize("seed, section_turns", [(1, 1024), (2, 4), (3, 1)])
def test_repairs_are_independent_of_section_size(spark, seed, section_turns):
    rows = make_faulty_rows(seed)
    repairs = repair_conversations(
        spark.createDataFrame(rows, TURNS), section_turns=section_turns
    )
    assert collect_summaries(repairs) == expected_summaries(rows)


@pytest.mark.parametrize("section_turns", [1024, 4])
def test_repaired_turns_are_numbered_without_gaps_across_sections(spark, section_turns):
    rows = make_faulty_rows(4)
    repairs = repair_conversations(
        spark.createDataFrame(rows, TURNS), section_turns=section_turns
    )
    repaired_turns = explode_repaired_turns(repairs).orderBy("turn").collect()
    for conv_id, (*_, audit, sha256) in expected_summaries(rows).items():
        turns = [row for row in repaired_turns if row.conv_id == conv_id]
        assert [row.turn for row in turns] == list(range(len(turns)))
        assert digest("\n".join(f"{row.role}:{row.text}" for row in turns)) == sha256
        assert [row.is_inserted for row in turns] == [
            edit == "I" for edit in audit if edit != "D"
        ]


def test_heavily_duplicated_row_is_distributed_across_sections(spark):
    rows = [(1, 0, "user", "Again?")] * 200
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repairs = repair_conversations(
            spark.createDataFrame(rows, TURNS), section_turns=16
        )
        assert repairs.count() == 13
        assert collect_summaries(repairs)[1][:7] == (
            0,
            0,
            199,
            0,
            199,
            599,
            "K" + "D" * 199 + "I",
        )


def test_edge_case_and_long_texts_with_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Spaced. ",
        "Done. \x0b",
        "word " * 300_000,
        "word " * 300_000 + ".",
    ]
    rows = [
        (index // 3, index, ("user", "assistant")[index % 2], text)
        for index, text in enumerate(texts)
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS), "kind", "section", "audit", "place"
    )
    assert collect_summaries(repair_conversations(turns)) == expected_summaries(rows)


def test_listed_conversation_without_turns_has_empty_repair(spark):
    repairs = repair_conversations(spark.createDataFrame([], TURNS))
    assert (
        collect_summaries(repairs) == {} and explode_repaired_turns(repairs).isEmpty()
    )
    assert collect_summaries(
        repairs, spark.createDataFrame([(4,), (4,)], "conv_id long")
    ) == {4: (*[0] * 6, "", digest(""))}
