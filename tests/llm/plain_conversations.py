"""Naive reference implementations of conversation tries and repair, used to verify the operators."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

from tests.llm.support import split_words

TURNS = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Group (turn, role, text) tuples by conversation, sorted by turn (nulls first), then role and text."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in conversations.items()
    }


def build_reference_trie(conversations: Mapping[int, Sequence[tuple]]) -> list[tuple]:
    """Return one row per prefix of (role, text) turns, with its statistics and a hash of the conversation IDs ending there."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    words_saved = defaultdict(int)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not children[prefix]
            words_saved[prefix[:depth]] += (
                (len(ids) - 1) * len(split_words(prefix[-1][1])) if prefix else 0
            )
    return sorted(
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(children[prefix]),
            leaf_counts[prefix],
            words_saved[prefix],
            digest(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(prefix)
                )
            ),
        )
        for prefix, ids in ids_by_prefix.items()
    )


def find_turn_faults(turns: Sequence[tuple]) -> list[str | None]:
    def detect_fault(index: int, text: str) -> str | None:
        if not split_words(text):
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if split_words(text)[-1][-1] in ".!?" else "truncated"

    return [detect_fault(index, text) for index, (_, text) in enumerate(turns)]


def find_min_cost_edit_script(turns: Sequence[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, edit script and repaired (role, text) turns, using uniform-cost search with ties broken by script."""
    faults = find_turn_faults(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, script, index, repaired = heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (index, role_initials) in visited
        ):
            continue
        visited.add((index, role_initials))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, script, repaired
        for role in ("user", "assistant"):
            heappush(queue, (cost + 2, script + "I", index, (*repaired, (role, ""))))
        if index < len(turns):
            heappush(queue, (cost + 3, script + "D", index + 1, repaired))
            if faults[index] not in ("blank", "duplicate"):
                keep_cost = cost + (faults[index] == "truncated")
                heappush(
                    queue,
                    (keep_cost, script + "K", index + 1, (*repaired, turns[index])),
                )
                for role in ("user", "assistant"):
                    heappush(
                        queue,
                        (
                            keep_cost + 2,
                            script + "R",
                            index + 1,
                            (*repaired, (role, turns[index][1])),
                        ),
                    )


def reference_repair(rows: Sequence[tuple]) -> tuple:
    """Return the expected repair summary for one conversation's sorted (turn, role, text) rows."""
    turn_numbers = {turn for turn, *_ in rows} - {None}
    turns = [row[1:] for row in rows]
    cost, script, repaired = find_min_cost_edit_script(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(turns)
        ),
        cost,
        script,
        digest("\n".join(map(":".join, repaired))),
    )
