"""SentencePiece segmentation lattice, with forward Viterbi scoring and backward A* search for the n-best paths.

Scores are fixed-point integers in units of 1e-6, so equal paths tie exactly and A* wastes no work exploring ties.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from panelkit.llm.batches import lengths_to_offsets

SCORE_UNIT = 1e-6

# Sentinels for the score of an unreachable position and the regret of a span with only one path.
_UNREACHABLE_SCORE = -(1 << 60)
NO_SECOND_PATH = 1 << 31

# Terminates each span in batch scoring. This byte never occurs in valid UTF-8.
TERMINATOR = 0xFF


class Path(NamedTuple):
    """The score and piece ids of one segmentation."""

    score: int
    ids: tuple[int, ...]


class BestPaths(NamedTuple):
    """The best paths for a batch of spans. ``regrets`` holds each path's score margin over the second best."""

    ids: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    regrets: np.ndarray


class PieceLattice:
    """Segments text using ``pieces``, a piece-to-id mapping, with byte fallback for out-of-vocabulary characters."""

    def __init__(
        self, pieces: Mapping[str, int], byte_ids: Sequence[int], scores: np.ndarray
    ) -> None:
        self._byte_ids = np.array(byte_ids, np.int32)
        self._scores = scores
        self._endings = {
            piece[start:]: None for piece in pieces for start in range(1, len(piece))
        }
        self._endings |= {
            piece: Path(int(scores[piece_id]), (piece_id,))
            for piece, piece_id in pieces.items()
        }
        self._is_piece = np.zeros(0x110000, bool)
        self._is_piece[[ord(piece) for piece in pieces if len(piece) == 1]] = True

        encoded_pieces = {
            piece.encode(): piece_id for piece, piece_id in pieces.items()
        }
        self._lengths = np.ones(len(scores), np.int64)
        self._lengths[list(encoded_pieces.values())] = list(map(len, encoded_pieces))
        self._first_child, self._parent, self._piece_at = _build_double_array_trie(
            encoded_pieces
        )
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for left, right in {
            pair for encoded in encoded_pieces for pair in zip(encoded, encoded[1:])
        }:
            self._joins[left, right] = True

    def stretch_starts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the span boundaries shared by all paths: positions between two bytes that are adjacent in no piece."""
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self._joins.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[text_starts] = True
        return np.flatnonzero(is_start)

    def n_best(self, text: str, n: int) -> list[Path]:
        """Return the ``n`` best paths by descending score, breaking ties in favor of longer trailing pieces.

        The forward score at each position is an exact heuristic for the backward search, so A* completes
        paths in score order and hypotheses outside the top ``n`` can be pruned.
        """
        forward = [0]
        for end in range(1, len(text) + 1):
            forward.append(
                max(
                    forward[start] + edge.score
                    for start, edge in self._steps_into(text, end)
                )
            )

        paths: list[Path] = []
        tiebreaker = count()
        heap = [(-forward[-1], len(text), next(tiebreaker), 0, None)]
        while heap and len(paths) < n:
            _, position, _, score, tail = heapq.heappop(heap)
            if position == 0:
                paths.append(Path(score, tuple(_flatten_linked_list(tail))))
            for start, edge in self._steps_into(text, position):
                new_score = score + edge.score
                heapq.heappush(
                    heap,
                    (
                        -new_score - forward[start],
                        start,
                        next(tiebreaker),
                        new_score,
                        (edge.ids, tail),
                    ),
                )
            if len(heap) > 64 * n:
                heap = heapq.nsmallest(n, heap)
        return paths

    def best_paths(self, data: np.ndarray, offsets: np.ndarray) -> BestPaths:
        """Run Viterbi decoding on a batch of short spans, each followed by :data:`TERMINATOR`."""
        starts, ends = offsets[:-1], offsets[1:] - 1
        best, second_best = np.full((2, len(data)), _UNREACHABLE_SCORE)
        last_piece = np.zeros(len(data), np.int32)
        best[starts] = 0

        def relax(sources: np.ndarray, length: int, piece_ids: np.ndarray) -> None:
            targets = sources + length
            edge_scores = self._scores[piece_ids]
            new_scores = best[sources] + edge_scores
            current_scores = best[targets]
            runners_up = np.maximum(
                second_best[targets], second_best[sources] + edge_scores
            )
            second_best[targets] = np.maximum(
                np.minimum(new_scores, current_scores), runners_up
            )
            improved = np.flatnonzero(new_scores > current_scores)
            best[targets[improved]], last_piece[targets[improved]] = (
                new_scores[improved],
                piece_ids[improved],
            )

        code_points = np.frombuffer(
            data.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        needs_fallback = ~self._is_piece[code_points][
            np.cumsum(data & 0xC0 != 0x80) - 1
        ]
        positions = starts
        while len(positions := positions[data[positions] != TERMINATOR]):
            fallback_positions = positions[needs_fallback[positions]]
            relax(fallback_positions, 1, self._byte_ids[data[fallback_positions]])
            for sources, length, piece_ids in self._pieces_from(data, positions):
                relax(sources, length, piece_ids)
            positions = positions + 1

        on_path = np.zeros(len(data), bool)
        positions, span_starts = ends, starts
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions, span_starts = (
                positions[positions > span_starts],
                span_starts[positions > span_starts],
            )
        margins = np.minimum(best[ends] - second_best[ends], NO_SECOND_PATH)
        return BestPaths(
            last_piece[on_path],
            np.diff(lengths_to_offsets(on_path)[offsets]),
            best[ends],
            margins,
        )

    def _steps_into(self, text: str, end: int) -> Iterator[tuple[int, Path]]:
        if end and self._endings.get(text[end - 1]) is None:
            ids = self._byte_ids[list(text[end - 1].encode())]
            yield end - 1, Path(int(self._scores[ids].sum()), tuple(ids.tolist()))
        for start in range(end - 1, -1, -1):
            edge = self._endings.get(text[start:end], False)
            if edge is False:
                return
            if edge:
                yield start, edge

    def _pieces_from(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Run a vectorized trie prefix search from ``starts``, yielding (starts, length, piece ids) per length."""
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            children = self._first_child[nodes] + data[starts + length]
            active = np.flatnonzero(self._parent[children] == nodes)
            starts = starts[active]
            nodes = children[active]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            yield starts[matches], length, piece_ids[matches]


def _flatten_linked_list(tail: tuple | None) -> Iterator[int]:
    while tail:
        ids, tail = tail
        yield from ids


def _build_double_array_trie(
    encoded_pieces: Mapping[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a double-array trie, where ``child = first_child[node] + byte`` is valid if ``parent[child] == node``."""
    transitions: dict[bytes, set[int]] = {}
    for encoded in encoded_pieces:
        for length, byte in enumerate(encoded):
            transitions.setdefault(encoded[:length], set()).add(byte)
    size = 512 + sum(
        max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
    )
    first_child = np.zeros(size, np.int64)
    parent = np.full(size, -1, np.int32)
    piece_at = np.full(size, -1, np.int32)
    nodes, next_free = {b"": 0}, 256
    for prefix in sorted(transitions, key=len):
        next_bytes = transitions[prefix]
        first_child[nodes[prefix]] = base = next_free - min(next_bytes)
        next_free = base + max(next_bytes) + 1
        for byte in next_bytes:
            nodes[child := prefix + bytes([byte])] = base + byte
            parent[base + byte], piece_at[base + byte] = nodes[
                prefix
            ], encoded_pieces.get(child, -1)
    return first_child, parent, piece_at
