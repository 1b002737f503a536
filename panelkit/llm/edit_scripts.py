"""Memory-efficient, minimum-cost edit scripts that make a conversation's roles match ``(s?(ua)+)?``.

The grammar has four states. A backward pass computes, for each turn, a vector of the minimum remaining cost per state.
Only about sqrt(n) of the n vectors are stored, as checkpoints. The forward pass recomputes one block at a time and
picks, for each turn, the step that minimizes its own cost plus the remaining cost, breaking ties in ASCII order.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from math import inf, isqrt
from operator import add
from typing import NamedTuple

# The state tracks the previous turn's role: none, system, user or assistant.
STATES = START, PROMPTED, ASKED, ANSWERED = range(4)

# Each turn is encoded as ``fault * len(ROLE_INITIALS) + role_index``. "?" represents any other role.
ROLE_INITIALS = "sua?"
FAULTS = SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

_EXPECTED_ROLE = {START: "user", PROMPTED: "user", ASKED: "assistant", ANSWERED: "user"}
_STATE_AFTER_ROLE = {"user": ASKED, "assistant": ANSWERED}

CostVector = Sequence[float]


class EditCosts(NamedTuple):
    """Costs of changing a role, deleting a turn, inserting an empty turn and keeping a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class EditStep(NamedTuple):
    """Edits for one turn. ``audit`` has an I per role ``inserted`` before it, then D (delete), K (keep) or R (change role)."""

    audit: str
    cost: int
    state: int
    inserted: tuple[str, ...]
    new_role: str | None = None


class EditPlanner:
    """Computes the minimum-cost edit script for a sequence of encoded turns."""

    def __init__(self, costs: EditCosts = EditCosts()) -> None:
        if min(costs) < 0 or not costs.insert:
            raise ValueError(
                "no edit may cost less than nothing, and an insertion must cost something"
            )
        self._costs = costs
        turn_codes = range(len(FAULTS) * len(ROLE_INITIALS))
        self._moves = [
            [self._useful_moves(state, turn_code) for state in STATES]
            for turn_code in turn_codes
        ]
        self._matrices = [
            [_costs_by_state(steps) for steps in steps_by_state]
            for steps_by_state in self._moves
        ]
        self.closings = [
            next(
                step
                for step in self._insertions(state)
                if step.state in (START, ANSWERED)
            )
            for state in STATES
        ]
        self.closing_costs = [step.cost for step in self.closings]

    def walk(
        self, turn_codes: Sequence[int], state: int, costs_after: CostVector
    ) -> Iterator[EditStep]:
        """Yield the optimal step for each turn, starting in ``state``, given the per-state costs after the last turn."""
        block_size = isqrt(len(turn_codes)) + 1
        starts = range(0, len(turn_codes), block_size)
        checkpoints = [costs_after]
        for start in reversed(starts[1:]):
            checkpoints.append(
                self.costs_before(
                    turn_codes[start : start + block_size], checkpoints[-1]
                )
            )
        for start in starts:
            block = turn_codes[start : start + block_size]
            suffix_costs = list(
                accumulate(
                    reversed(block[1:]), self._step_back, initial=checkpoints.pop()
                )
            )
            for turn_code, remaining_costs in zip(block, reversed(suffix_costs)):
                _, step = min(
                    (step.cost + remaining_costs[step.state], step)
                    for step in self._moves[turn_code][state]
                )
                state = step.state
                yield step

    def costs_before(
        self, turn_codes: Sequence[int], costs_after: CostVector
    ) -> CostVector:
        """Return the minimum remaining cost from each state before these turns."""
        return reduce(self._step_back, reversed(turn_codes), costs_after)

    def transfer(self, turn_codes: Sequence[int]) -> list[CostVector]:
        """Return the state-to-state minimum cost matrix for these turns, for use with :func:`min_plus`."""
        unit_vectors = (
            [0.0 if state == end_state else inf for state in STATES]
            for end_state in STATES
        )
        return list(
            zip(
                *(
                    self.costs_before(turn_codes, unit_vector)
                    for unit_vector in unit_vectors
                )
            )
        )

    def _step_back(self, costs_after: CostVector, turn_code: int) -> CostVector:
        return min_plus(self._matrices[turn_code], costs_after)

    def _insertions(self, state: int) -> Iterator[EditStep]:
        """Yield steps with zero, one and two insertions. A third would reach the same state as the first."""
        roles: tuple[str, ...] = ()
        for count in range(3):
            yield EditStep("I" * count, count * self._costs.insert, state, roles)
            roles += (_EXPECTED_ROLE[state],)
            state = _STATE_AFTER_ROLE[roles[-1]]

    def _useful_moves(self, start_state: int, turn_code: int) -> list[EditStep]:
        """Return the minimum-cost step to each state reachable on this turn, breaking ties in ASCII order."""
        fault, role_index = divmod(turn_code, len(ROLE_INITIALS))
        steps = []
        for audit, cost, state, inserted, _ in self._insertions(start_state):
            steps.append(
                EditStep(audit + "D", cost + self._costs.delete, state, inserted)
            )
            if fault in (BLANK, DUPLICATE):
                continue
            expected_role = _EXPECTED_ROLE[state]
            cost = cost + self._costs.truncated * (fault == TRUNCATED)
            if (state, ROLE_INITIALS[role_index]) == (START, "s"):
                steps.append(EditStep(audit + "K", cost, PROMPTED, inserted))
            if ROLE_INITIALS[role_index] == expected_role[0]:
                steps.append(
                    EditStep(
                        audit + "K", cost, _STATE_AFTER_ROLE[expected_role], inserted
                    )
                )
            else:
                steps.append(
                    EditStep(
                        audit + "R",
                        cost + self._costs.rerole,
                        _STATE_AFTER_ROLE[expected_role],
                        inserted,
                        expected_role,
                    )
                )
        steps_by_cost_desc = sorted(
            steps, key=lambda step: (step.cost, step.audit), reverse=True
        )
        return list({step.state: step for step in steps_by_cost_desc}.values())


def min_plus(
    transfer_matrix: Sequence[CostVector], costs_after: CostVector
) -> CostVector:
    """Return the costs before a run of turns: the min-plus product of :meth:`EditPlanner.transfer` and ``costs_after``."""
    return [min(map(add, row, costs_after)) for row in transfer_matrix]


def _costs_by_state(steps: Sequence[EditStep]) -> CostVector:
    return [
        min((step.cost for step in steps if step.state == state), default=inf)
        for state in STATES
    ]
