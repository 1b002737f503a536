"""Vectorized 64-bit hashing of the words in a batch of text."""

import numpy as np

from panelkit.llm.batches import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int, stream: int) -> np.ndarray:
    """Return the first ``count`` odd pseudo-random multipliers of ``stream``. Deterministic across machines."""
    return (
        mix64((np.arange(1, count + 1, dtype=np.uint64) + (stream << 40)) * _GAMMA) | 1
    )


def word_bounds(
    word_mask: np.ndarray, alone: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs in ``word_mask``. Each symbol set in ``alone`` forms its own run."""
    joinable = word_mask if alone is None else word_mask & ~alone
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = joinable[1:] & joinable[:-1]
    return (
        np.flatnonzero(word_mask & ~continues_word[:-1]),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
    )


def hash_words(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute multilinear hashes of consecutive words with the given ``lengths``. All symbols must be nonzero."""
    if not len(lengths):
        return np.empty(0, np.uint64)
    terms = generate_odd_multipliers(int(lengths.max()), stream=0)[
        concat_ranges(0, lengths)
    ]
    terms *= symbols
    return mix64(np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1]))
