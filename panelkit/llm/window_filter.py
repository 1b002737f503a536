"""Prune text windows that share too few word n-grams with a benchmark, with no false negatives.

An edit destroys at most ``q`` n-grams of size ``q`` (Ukkonen's q-gram lemma, 1992). So a passage within ``k`` edits of
an ``n``-word item keeps at least ``n - q + 1 - q * k`` of the item's n-grams. Bigrams are counted in every window. A
large benchmark contains most common bigrams, so the remaining candidates are then checked against longer n-grams,
which rarely match by chance.
"""

import numpy as np

from panelkit.llm.batches import lengths_to_offsets, concat_ranges
from panelkit.llm.cgk import MatchTolerance
from panelkit.llm.hashing import mix64, generate_odd_multipliers

# The n-gram sizes to check, in evaluation order.
NGRAM_SIZES = (2, 4, 3)


class BloomFilter:
    """A single-hash Bloom filter with a false positive rate of at most 1 in 30 for up to ``capacity`` members."""

    def __init__(self, capacity: int) -> None:
        self._shift = 64 - (32 * capacity + 32).bit_length()
        self._bits = np.zeros(1 << 61 - self._shift, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes to the filter."""
        np.bitwise_or.at(
            self._bits, hashes >> self._shift + 3, 1 << (hashes & 7).astype(np.uint8)
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return 1 for each hash that may be a member, otherwise 0."""
        return (
            self._bits.take((hashes >> self._shift + 3).view(np.int64))
            >> (hashes.astype(np.uint8) & 7)
            & 1
        )


def hash_bigrams(words: np.ndarray) -> np.ndarray:
    """Hash the word bigram starting at each position."""
    return mix64(words + 3 * np.concatenate([words[1:], words[-1:]]))


def _hash_ngrams(words: np.ndarray, starts: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = words[starts]
    for offset in range(1, ngram_size):
        hashes = mix64(hashes + 3 * words.take(starts + offset, mode="clip"))
    return hashes


class WindowFilter:
    """N-gram filter for items of ``min_words`` to ``max_words`` words. Other lengths may share ``bloom_filter``."""

    def __init__(
        self,
        min_words: int,
        max_words: int,
        tolerance: MatchTolerance,
        bloom_filter: BloomFilter,
    ) -> None:
        lengths = np.arange(min_words, max_words + 1)
        min_shared = {
            q: int((lengths - q + 1 - q * tolerance.edits(lengths)).min())
            for q in (*NGRAM_SIZES, 1)
        }
        self._needed = {q: min_shared[q] for q in NGRAM_SIZES if min_shared[q] > 0} or {
            1: min_shared[1]
        }
        self._window_words = max_words + tolerance.edits(max_words)
        self._sieve = bloom_filter
        self._salt = generate_odd_multipliers(max_words, stream=5)[-1]

    def add(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Index the n-grams of the items located in ``words`` by ``starts`` and ``lengths``."""
        for q in self._needed:
            self._sieve.add(
                _hash_ngrams(words, concat_ranges(starts, lengths - q + 1), q)
                ^ self._salt
            )

    def windows(self, words: np.ndarray, bigrams: np.ndarray) -> np.ndarray:
        """Return candidate match start positions in ascending order. ``bigrams`` comes from :func:`hash_bigrams`."""
        starts = self._by_pairs(bigrams) if 2 in self._needed else np.arange(len(words))
        for q, min_hits in self._needed.items():
            if q != 2 and len(starts):
                span = self._window_words - q + 1
                gaps = np.minimum(np.diff(starts, append=len(words)), span)
                cum_hits = lengths_to_offsets(
                    self._sieve.passes(
                        _hash_ngrams(words, concat_ranges(starts, gaps), q) ^ self._salt
                    )
                )
                offsets = lengths_to_offsets(gaps)[:-1]
                starts = starts[
                    cum_hits.take(offsets + span, mode="clip") - cum_hits[offsets]
                    >= min_hits
                ]
        return starts

    def _by_pairs(self, bigrams: np.ndarray) -> np.ndarray:
        cum_hits = lengths_to_offsets(self._sieve.passes(bigrams ^ self._salt))
        span = self._window_words - 1
        return np.flatnonzero(
            np.pad(cum_hits, (0, span), mode="edge")[span:] - cum_hits
            >= self._needed[2]
        )
