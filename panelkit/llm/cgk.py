"""Locality-sensitive hashing for word-level edit distance, and exact edit distance computation.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the
current word and advances by a random bit that depends only on the step and that word. Walks over similar sequences
realign soon after each edit, so their embeddings differ in few positions and hashes of sampled positions often collide.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from panelkit.llm.hashing import mix64, generate_odd_multipliers

_TABLES_PER_WALK = 8
_MAX_WALKS = 512
_CALIBRATION_TRIALS = 512

# Approximate number of array elements processed per batch.
WORKING_CELLS = 1 << 19


@dataclass(frozen=True)
class MatchTolerance:
    """A passage matches an item if their word-level edit distance is at most ``edit_percent`` of the item's length.

    Passages exactly at the threshold are found with probability ``target_recall``, closer ones more often, and exact
    copies always. Each hash table samples ``sampled_steps`` positions of an embedding.
    """

    edit_percent: int = 15
    target_recall: float = 0.95
    sampled_steps: int = 4

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent < 50
            and 0 < self.target_recall < 1
            and self.sampled_steps >= 1
        ):
            raise ValueError(
                "edit_percent must be 0 to 49, target_recall between 0 and 1, and sampled_steps positive"
            )

    def edits(self, n_words: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum number of edits allowed for an item of ``n_words`` words."""
        return n_words * self.edit_percent // 100


@dataclass(frozen=True)
class WalkHashes:
    """Hash functions for windows of similar length.

    ``coins`` holds the random multipliers by walk and step, and ``sampled`` the sampled steps by walk and table.
    """

    coins: np.ndarray
    sampled: np.ndarray
    weights: np.ndarray

    @classmethod
    def calibrated(
        cls, min_len: int, max_len: int, tolerance: MatchTolerance
    ) -> "WalkHashes":
        """Select the fewest walks that reach the target recall on random sequences with the maximum allowed edits."""
        rng = np.random.default_rng(max_len)
        n_steps = min_len + max_len
        shape = (_MAX_WALKS, _TABLES_PER_WALK, tolerance.sampled_steps)
        sampled = rng.integers(n_steps, size=shape)
        # The first min_len steps stay within any item, so this table indexes every item and no exact copy is missed.
        sampled[0, 0] = np.linspace(0, min_len - 1, tolerance.sampled_steps)
        multipliers = generate_odd_multipliers(_MAX_WALKS * n_steps, stream=3).reshape(
            _MAX_WALKS, n_steps
        )
        all_walks = cls(
            multipliers,
            sampled,
            generate_odd_multipliers(sampled.size, stream=4).reshape(shape),
        )

        words, lengths, originals, copies = _generate_edited_pairs(
            rng, min_len, max_len, tolerance
        )
        for walk in range(_MAX_WALKS):
            keys, max_offsets = all_walks._walks(slice(walk, walk + 1)).keys(
                words, np.concatenate([originals, copies])
            )
            original_keys, copy_keys = np.split(keys, 2, axis=1)
            missed = ~(
                (original_keys == copy_keys)
                & (max_offsets[:, : len(lengths)] < lengths)
            ).any(axis=0)
            lengths = lengths[missed]
            originals = originals[missed]
            copies = copies[missed]
            if len(lengths) <= (1 - tolerance.target_recall) * _CALIBRATION_TRIALS:
                return all_walks._walks(slice(walk + 1))
        raise ValueError(
            f"{_MAX_WALKS} walks don't reach the target recall; allow fewer edits or sample fewer steps"
        )

    def keys(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, by table and window, the hash key and the offset of the last sampled word from the window start."""
        n_walks, n_steps = self.coins.shape
        paths = np.empty((n_steps, n_walks, len(starts)), np.int64)
        paths[0] = starts
        for step in range(n_steps - 1):
            advance_bits = (
                words.take(paths[step], mode="clip") * self.coins[:, step, None] >> 63
            )
            np.add(paths[step], advance_bits.view(np.int64), out=paths[step + 1])
        positions = paths[self.sampled, np.arange(n_walks)[:, None, None]]
        keys = mix64(
            (words.take(positions, mode="clip") * self.weights[..., None]).sum(axis=2)
        )
        return (
            keys.reshape(-1, len(starts)),
            positions.max(axis=2).reshape(-1, len(starts)) - starts,
        )

    def portions(self, n_windows: int) -> Iterator[slice]:
        """Split ``n_windows`` windows into slices that :meth:`keys` can process within the memory budget."""
        batch_size = max(1, WORKING_CELLS // max(self.coins.size, self.sampled.size))
        return (
            slice(start, start + batch_size)
            for start in range(0, n_windows, batch_size)
        )

    def _walks(self, subset: slice) -> "WalkHashes":
        return replace(
            self,
            coins=self.coins[subset],
            sampled=self.sampled[subset],
            weights=self.weights[subset],
        )


def _generate_edited_pairs(
    rng: np.random.Generator, min_len: int, max_len: int, tolerance: MatchTolerance
) -> tuple:
    """Generate random sequences and an edited copy of each, as (words, lengths, original starts, copy starts)."""
    lengths = rng.integers(min_len, max_len + 1, _CALIBRATION_TRIALS)
    words = rng.integers(
        1 << 64, size=(_CALIBRATION_TRIALS, 2, 3 * max_len), dtype=np.uint64
    )
    for (original, copy), length in zip(words, lengths):
        edited = list(original[:length])
        for new_word in copy[len(copy) - tolerance.edits(length) :]:
            position = rng.integers(len(edited))
            edit_type = rng.integers(3)
            edited[position : position + (edit_type != 0)] = (
                [new_word] if edit_type != 1 else []
            )
        copy[: len(edited)] = edited
    starts = np.arange(_CALIBRATION_TRIALS) * 6 * max_len
    return words.ravel(), lengths, starts, starts + 3 * max_len


def find_closest_passages(
    items: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per row, the minimum edit distance from the item to a passage of the region, and its start and end.

    Each dynamic programming cell encodes ``distance * scale + start``, so taking the minimum also tracks the start.
    """
    scale = regions.shape[1] + 1
    insertion_costs = np.arange(scale) * scale
    dp_row = np.tile(np.arange(scale), (len(regions), 1))
    for word in items.T:
        substitution_costs = dp_row[:, :-1] + (regions != word[:, None]) * scale
        dp_row += scale
        np.minimum(dp_row[:, 1:], substitution_costs, out=dp_row[:, 1:])
        dp_row = (
            np.minimum.accumulate(dp_row - insertion_costs, axis=1) + insertion_costs
        )
    distances, starts = np.divmod(dp_row.min(axis=1), scale)
    return distances, starts, dp_row.argmin(axis=1)
