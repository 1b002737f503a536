"""Language-agnostic document statistics for quality filtering, vectorized over a batch of texts."""

import unicodedata

import numpy as np
import pyarrow as pa

from panelkit.llm.batches import SLICE_BYTES, lengths_to_offsets, split_ranges_by_size
from panelkit.llm.hashing import hash_words, mix64, word_bounds

# Each character has one class. Classes are bit flags, so those of a word's characters can be ORed together.
CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "stop",
    "pause",
    "symbol",
    "space",
    "newline",
)
_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL, _SPACE, _NEWLINE = (
    1 << bit for bit in range(len(CHAR_CLASSES))
)

# Sentence terminators, and other punctuation common in prose.
_STOPS = ".!?…。！？؟।"
_PAUSES = ",;:'\"()-‐–—‘’“”„«»、，；：،"

STATISTICS = (
    "n_chars",
    "n_words",
    "n_lines",
    *(f"{name}_chars" for name in CHAR_CLASSES),
    "word_length",
    "longest_word",
    "short_words",
    "letterless_words",
    "shouted_words",
    "symbol_words",
    "sentence_ends",
    "distinct_words",
    "commonest_word",
    "repeated_trigrams",
    "line_words",
    "finished_lines",
    "repeated_lines",
    "repeated_line_words",
)


def build_char_class_table() -> np.ndarray:
    """Build a character class lookup table up to U+20000, a rare ideograph that represents all higher code points."""

    def classify_char(char: str) -> int:
        if char.isspace():
            return _NEWLINE if char == "\n" else _SPACE
        if char.isupper():
            return _UPPER
        category_class = {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(
            unicodedata.category(char)[0]
        )
        return category_class or (
            _STOP if char in _STOPS else _PAUSE if char in _PAUSES else _SYMBOL
        )

    return np.fromiter(map(classify_char, map(chr, range(0x20001))), np.uint8)


def compute_text_statistics(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    """Return a row of :data:`STATISTICS` per text. Ratios are over characters, words or lines; 0 if there are none."""
    # Terminate each text with a newline so words and lines don't span document boundaries.
    terminated_texts = [(text or "") + "\n" for text in texts.to_pylist()]
    char_offsets = lengths_to_offsets(np.fromiter(map(len, terminated_texts), np.int64))
    code_points = np.frombuffer(
        "".join(terminated_texts).encode("utf-32-le"), np.uint32
    )
    classes = np.concatenate(
        [
            class_table.take(code_points[offset : offset + SLICE_BYTES], mode="clip")
            for offset in _slice_offsets(code_points)
        ]
    )
    is_visible = classes < _SPACE
    starts, ends = word_bounds(is_visible)
    word_hashes = _hash_words(code_points, is_visible, starts, ends)
    lengths = ends - starts
    word_offsets = np.searchsorted(starts, char_offsets)
    n_chars = np.diff(char_offsets) - 1
    n_words = np.diff(word_offsets)
    word_text_ids = np.repeat(np.arange(len(terminated_texts)), n_words)

    def sum_by_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(terminated_texts))

    def max_by_text(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(terminated_texts), np.int64)
        np.maximum.at(maxima, text_ids, values)
        return maxima

    def average_over_words(
        weights: np.ndarray, text_ids: np.ndarray = word_text_ids
    ) -> np.ndarray:
        return sum_by_text(text_ids, weights) / np.maximum(n_words, 1)

    stats = {"n_chars": n_chars, "n_words": n_words}
    for bit, name in enumerate(CHAR_CLASSES):
        count = np.add.reduceat(
            classes == 1 << bit, char_offsets[:-1], dtype=np.int32
        ) - (name == "newline")
        stats[f"{name}_chars"] = count / np.maximum(n_chars, 1)

    word_class_masks = np.bitwise_or.reduceat(classes, starts)
    is_sentence_end = classes[ends - 1] == _STOP
    distinct_word_indices, word_counts = _count_distinct_items(
        word_hashes, word_text_ids
    )
    is_trigram = word_text_ids[2:] == word_text_ids[:-2]
    trigram_text_ids = word_text_ids[2:][is_trigram]
    distinct_trigram_indices, trigram_counts = _count_distinct_items(
        (mix64(mix64(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:])[
            is_trigram
        ],
        trigram_text_ids,
    )
    stats |= {
        "word_length": average_over_words(lengths),
        "longest_word": max_by_text(word_text_ids, lengths),
        "short_words": average_over_words(lengths <= 3),
        "letterless_words": average_over_words(
            word_class_masks & (_LOWER | _UPPER) == 0
        ),
        "shouted_words": average_over_words(
            word_class_masks & (_LOWER | _UPPER) == _UPPER
        ),
        "symbol_words": average_over_words(word_class_masks & _SYMBOL != 0),
        "sentence_ends": average_over_words(is_sentence_end),
        "distinct_words": average_over_words(
            word_counts > 0, word_text_ids[distinct_word_indices]
        ),
        "commonest_word": max_by_text(word_text_ids[distinct_word_indices], word_counts)
        / np.maximum(n_words, 1),
        "repeated_trigrams": average_over_words(
            trigram_counts - 1, trigram_text_ids[distinct_trigram_indices]
        ),
    }

    line_offsets = np.unique(
        np.append(0, np.searchsorted(starts, np.flatnonzero(classes == _NEWLINE)))
    )
    line_starts = line_offsets[:-1]
    words_per_line = np.diff(line_offsets)
    position_in_line = (
        np.arange(len(word_hashes)) - np.repeat(line_starts, words_per_line)
    ).astype(np.uint64)
    line_text_ids = word_text_ids[line_starts]
    distinct_line_indices, line_counts = _count_distinct_items(
        np.add.reduceat(mix64(word_hashes + position_in_line), line_starts),
        line_text_ids,
    )
    n_lines = sum_by_text(line_text_ids)
    stats |= {
        "n_lines": n_lines,
        "line_words": n_words / np.maximum(n_lines, 1),
        "finished_lines": sum_by_text(
            line_text_ids, is_sentence_end[line_offsets[1:] - 1]
        )
        / np.maximum(n_lines, 1),
        "repeated_lines": sum_by_text(
            line_text_ids[distinct_line_indices], line_counts - 1
        )
        / np.maximum(n_lines, 1),
        "repeated_line_words": average_over_words(
            (line_counts - 1) * words_per_line[distinct_line_indices],
            line_text_ids[distinct_line_indices],
        ),
    }
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _slice_offsets(values: np.ndarray) -> range:
    return range(0, len(values), SLICE_BYTES)


def _hash_words(
    code_points: np.ndarray,
    is_visible: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Hash words in chunks to limit memory use, since hashing needs several machine words per character."""
    hashes = np.empty(len(starts), np.uint64)
    lengths = ends - starts
    for first, stop in split_ranges_by_size(lengths, SLICE_BYTES):
        chunk = slice(starts[first], ends[stop - 1])
        hashes[first:stop] = hash_words(
            code_points[chunk][is_visible[chunk]] + 1, lengths[first:stop]
        )
    return hashes


def _count_distinct_items(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the occurrence count for each distinct item in each text."""
    keys = hashes ^ mix64(text_ids.astype(np.uint64))
    order = keys.argsort()
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return order[run_starts], np.diff(run_starts, append=len(keys))
