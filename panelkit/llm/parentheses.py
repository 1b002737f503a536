"""Balanced-parentheses representation of an ordered tree, with vectorized navigation.

A node is an opening parenthesis, and its subtree extends to the matching closing one. The *excess* at a position is
the number of parentheses still open after it. See Navarro and Sadakane, "Fully Functional Static and Dynamic
Succinct Trees" (2014).
"""

import numpy as np

from panelkit.llm.batches import lengths_to_offsets

BLOCK_BITS = 64

_FORWARD, _BACKWARD = 1, -1


class RankBitVector:
    """A bit vector packed into word-sized blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.pad(bits, (0, BLOCK_BITS - len(bits) % BLOCK_BITS))
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.blocks))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        low_mask = (np.uint64(1) << offset.astype(np.uint64)) - np.uint64(1)
        return self.ones_before[block] + np.bitwise_count(self.blocks[block] & low_mask)


class BalancedParentheses:
    """A balanced sequence (True for an opening parenthesis), indexed by a range min-max tree of per-block excess."""

    def __init__(self, is_open: np.ndarray) -> None:
        self._opens = RankBitVector(is_open)
        self._leaves = RankBitVector(is_open[:-1] & ~is_open[1:])
        n_blocks = len(self._opens.blocks)
        excess = self._excess_in(np.arange(n_blocks))

        # Binary heap layout: range 1 covers all blocks, and range r has children 2r and 2r + 1.
        self._first_block = width = 1 << (n_blocks - 1).bit_length()
        self._least = np.full(2 * width, len(is_open) + 1)
        self._most = np.full(2 * width, -1)
        self._least[width : width + n_blocks], self._most[width : width + n_blocks] = (
            excess.min(1),
            excess.max(1),
        )
        while width := width // 2:
            self._least[width : 2 * width] = (
                self._least[2 * width : 4 * width].reshape(-1, 2).min(1)
            )
            self._most[width : 2 * width] = (
                self._most[2 * width : 4 * width].reshape(-1, 2).max(1)
            )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses before each position. For a node, this is its preorder index."""
        return self._opens.rank(positions)

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, i.e. ``()`` pairs, that start before each position."""
        return self._leaves.rank(positions)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Return the excess at each position. The root has excess 1."""
        return 2 * self.rank(positions + 1) - (positions + 1)

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return the position of each node's closing parenthesis."""
        return self._search(nodes, self.excess(nodes) - 1, _FORWARD)

    def enclose(self, nodes: np.ndarray) -> np.ndarray:
        """Return the opening position of each node's parent. The root is its own parent."""
        targets = self.excess(nodes) - 2
        parents = np.zeros_like(nodes)
        has_non_root_parent = targets > 0
        parents[has_non_root_parent] = (
            self._search(
                nodes[has_non_root_parent], targets[has_non_root_parent], _BACKWARD
            )
            + 1
        )
        return parents

    def _excess_in(self, blocks: np.ndarray) -> np.ndarray:
        """Return the excess at every position of the given blocks, one row per block."""
        bits = np.unpackbits(
            self._opens.blocks[blocks].view(np.uint8), bitorder="little"
        ).reshape(-1, BLOCK_BITS)
        base_excess = (
            2 * self._opens.ones_before[blocks] - blocks * BLOCK_BITS
        ).astype(np.int32)
        return (
            np.cumsum(2 * bits.view(np.int8) - 1, axis=1, dtype=np.int8)
            + base_excess[:, None]
        )

    def _search(
        self, starts: np.ndarray, targets: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the nearest position past each start, in ``direction``, with the target excess. A match must exist."""
        positions = self._scan(starts // BLOCK_BITS, starts, targets, direction)
        unmatched = np.flatnonzero(positions < 0)
        blocks = self._nearest_blocks(
            starts[unmatched] // BLOCK_BITS, targets[unmatched], direction
        )
        positions[unmatched] = self._scan(
            blocks, starts[unmatched], targets[unmatched], direction
        )
        return positions

    def _scan(
        self,
        blocks: np.ndarray,
        starts: np.ndarray,
        targets: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Like :meth:`_search`, but scan a single block per start and return -1 where there is no match."""
        offsets = np.arange(BLOCK_BITS)[::direction]
        is_past_start = (
            direction * offsets > direction * (starts - blocks * BLOCK_BITS)[:, None]
        )
        hits = (
            self._excess_in(blocks)[:, ::direction] == targets[:, None]
        ) & is_past_start
        return np.where(hits.any(1), blocks * BLOCK_BITS + offsets[hits.argmax(1)], -1)

    def _nearest_blocks(
        self, blocks: np.ndarray, targets: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the nearest other block in ``direction`` that contains each target excess.

        The excess changes in steps of one, so a range contains every value between its minimum and maximum.
        """

        def excludes_target(ranges: np.ndarray) -> np.ndarray:
            return (targets < self._least[ranges]) | (targets > self._most[ranges])

        near_child = int(direction == _BACKWARD)
        ranges = self._first_block + blocks + direction
        while (is_miss := excludes_target(ranges)).any():
            neighbors = ranges + direction
            ranges = np.where(
                is_miss,
                np.where(neighbors % 2 == near_child, neighbors // 2, neighbors),
                ranges,
            )
        while (is_internal := ranges < self._first_block).any():
            ranges = np.where(is_internal, 2 * ranges + near_child, ranges)
            ranges += direction * excludes_target(ranges)
        return ranges - self._first_block
