"""Shingle sets, b-bit MinHash signatures, and exact Jaccard verification of candidates within a task."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelkit.llm.batches import lengths_to_offsets, concat_ranges, utf8_buffers
from panelkit.llm.hashing import (
    hash_words,
    mix64,
    generate_odd_multipliers,
    word_bounds,
)

# Maps ASCII whitespace to zero and every other byte to a nonzero symbol, case-folding A-Z to a-z.
_BYTE_TO_SYMBOL = np.array(
    [
        0 if bytes([byte]).isspace() else bytes([byte]).lower()[0] + 1
        for byte in range(256)
    ],
    np.uint16,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and signature search parameters.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. A signature holds ``hashes`` MinHash values of ``bits`` bits each. For a pair exactly at
    the threshold, the signature distance exceeds :attr:`max_distance` with probability at most ``miss_rate``.
    More similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes: int = 96
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and 1 <= self.bits <= 16 and self.shingle_words >= 1
        ):
            raise ValueError(
                "percent must be 1 to 100, bits 1 to 16, and a shingle at least one word"
            )
        if self.hashes // self.chunks <= self.chunk_errors:
            raise ValueError(
                "so low a similarity needs more hashes or fewer errors per chunk"
            )

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance between the signatures of a candidate pair, computed as a binomial quantile."""
        n = self.hashes
        p = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return next(
            (
                k
                for k, probability in enumerate(cdf)
                if probability >= 1 - self.miss_rate
            ),
            n,
        )

    @property
    def chunks(self) -> int:
        """Number of signature chunks.

        By the pigeonhole principle, a pair within :attr:`max_distance` has at most ``chunk_errors`` mismatches
        in at least one chunk.
        """
        return self.max_distance // (self.chunk_errors + 1) + 1

    def probes(self) -> list[list[tuple[int, int]]]:
        """Return the signature ranges that must match, for each chunk and combination of allowed mismatches."""
        bounds = [
            self.hashes * chunk // self.chunks for chunk in range(self.chunks + 1)
        ]
        return [
            [
                (left + 1, right)
                for left, right in pairwise((start - 1, *mismatches, stop))
            ]
            for start, stop in pairwise(bounds)
            for mismatches in combinations(range(start, stop), self.chunk_errors)
        ]

    def reached(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold for two sets that share ``overlap`` shingles and whose sizes sum to ``total_size``."""
        return 100 * overlap >= self.percent * (total_size - overlap)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    data, offsets = utf8_buffers(pc.binary_join_element_wise(texts, empty, space))
    symbols = _BYTE_TO_SYMBOL[data]
    in_word = symbols != 0
    starts, ends = word_bounds(in_word)
    n_words = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that its shingles don't extend into the next one.
    word_offsets = lengths_to_offsets(n_words + width - 1)
    word_hashes = np.zeros(word_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(word_offsets[:-1], n_words)] = hash_words(
        symbols[in_word], ends - starts
    )
    weights = generate_odd_multipliers(width, stream=1)
    shingles = mix64(
        sum(word_hashes[i : i + word_offsets[-1]] * weights[i] for i in range(width))
    )

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(word_offsets.tolist(), counts.tolist())
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Return one b-bit MinHash signature row per shingle set. Empty sets get all zeros."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    signatures = np.zeros((len(shingle_sets), similarity.hashes), np.uint16)
    if sizes.any():
        shingles = np.concatenate(shingle_sets)
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        permuted = np.empty_like(shingles)
        min_hashes = [
            np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
            for multiplier in generate_odd_multipliers(similarity.hashes, stream=2)
        ]
        signatures[sizes > 0] = mix64(np.stack(min_hashes, axis=1)) >> (
            64 - similarity.bits
        )
    return signatures


class Sketch(NamedTuple):
    """A document's current component id, shingle set and MinHash signature."""

    component: int
    shingles: np.ndarray
    signature: np.ndarray


class ComparisonBlock:
    """Compares a bounded set of in-memory documents (residents) with each other and with streamed ones (visitors).

    Only edges between different components are searched for, so a block of near duplicates needs about one exact
    comparison per document and yields a spanning tree rather than all pairs.
    """

    def __init__(
        self,
        residents: Sequence[Sketch],
        similarity: SimilarityConfig,
        max_distance: int,
    ) -> None:
        self._residents = residents
        self._similarity = similarity
        self._max_distance = max_distance
        self._components = np.array(
            [sketch.component for sketch in residents], np.int64
        )
        self._signatures = np.stack([sketch.signature for sketch in residents], axis=1)
        self._sizes = np.array([len(sketch.shingles) for sketch in residents])
        self._firsts = lengths_to_offsets(self._sizes)
        self._shingles, self._codes, doc_frequencies = np.unique(
            np.concatenate([sketch.shingles for sketch in residents]),
            return_inverse=True,
            return_counts=True,
        )
        self._is_shared = doc_frequencies > 1
        self._marked = np.zeros(len(self._shingles), bool)
        self._merges: list[tuple[int, int]] = []

    def link_residents(self) -> None:
        """Compare each resident with all preceding ones and merge the components of matches."""
        for i, sketch in enumerate(self._residents[1:], 1):
            codes = self._codes[self._firsts[i] : self._firsts[i + 1]]
            self._link(
                sketch._replace(component=int(self._components[i])),
                codes[self._is_shared[codes]],
                i,
            )

    def link_visitor(self, query: Sketch) -> None:
        """Compare a streamed document with all residents and merge the components of matches."""
        indices = np.searchsorted(self._shingles, query.shingles).clip(
            max=len(self._shingles) - 1
        )
        self._link(
            query,
            indices[self._shingles[indices] == query.shingles],
            len(self._residents),
        )

    def take_merges(self) -> list[tuple[int, int]]:
        """Return and clear the pending (source, target) component merges, including those of streamed documents."""
        merges, self._merges = self._merges, []
        return merges

    def _link(self, query: Sketch, codes: np.ndarray, stop: int) -> None:
        """Merge the component of ``query`` with those of its near duplicates among the first ``stop`` residents.

        ``codes`` holds the dictionary-encoded shingles that ``query`` shares with other documents in the block.
        """
        component = query.component
        total_sizes = self._sizes[:stop] + len(query.shingles)
        is_eligible = self._similarity.reached(
            np.minimum(self._sizes[:stop], len(codes)), total_sizes
        )
        is_eligible &= self._components[:stop] != component
        if not is_eligible.any():
            return
        distances = (self._signatures[:, :stop] != query.signature[:, None]).sum(
            axis=0, dtype=np.uint16
        )
        candidates = np.flatnonzero(is_eligible & (distances <= self._max_distance))
        candidates = candidates[np.argsort(distances[candidates], kind="stable")]

        self._marked[codes] = True
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            hits = self._marked[
                self._codes[concat_ranges(self._firsts[batch], self._sizes[batch])]
            ]
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(self._sizes[batch])[:-1], dtype=np.int64
            )
            to_merge = {
                component,
                *self._components[
                    batch[self._similarity.reached(overlap, total_sizes[batch])]
                ].tolist(),
            }
            component = min(to_merge)
            for other in to_merge - {component}:
                self._components[self._components == other] = component
                self._merges.append((other, component))
            candidates = candidates[self._components[candidates] != component]
            batch_size *= 4
        self._marked[codes] = False
