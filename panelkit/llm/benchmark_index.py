"""Search document batches for a bounded block of benchmark items with CGK hash tables, or prefilter for any number."""

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from panelkit.llm.batches import lengths_to_offsets, concat_ranges, split_ranges_by_size
from panelkit.llm.cgk import (
    WORKING_CELLS,
    MatchTolerance,
    WalkHashes,
    find_closest_passages,
)
from panelkit.llm.hashing import hash_words, word_bounds
from panelkit.llm.window_filter import (
    NGRAM_SIZES,
    BloomFilter,
    WindowFilter,
    hash_bigrams,
)

# Length bucket boundaries, in words. Items in the same bucket share their windows. Longer items are indexed in
# equal parts, at least one of which has no more than its proportional share of the edits.
_WINDOW_WORDS = (1, 2, 3, 4, 6, 8, 11, 14, 20, 27, 34, 47, 65)

# Maximum number of n-grams the prefilter is sized for (64 MB). Exceeding it only raises the false positive rate.
_PREFILTER_MAX_NGRAMS = 16_000_000

# Kana and Han characters, each of which counts as a word.
_UNSPACED_SCRIPTS = (
    slice(0x3040, 0x3100),
    slice(0x3400, 0xA000),
    slice(0x20000, 0x323B0),
)


class Match(NamedTuple):
    """The passage of a document closest to one item. Offsets are in code points, with the end exclusive."""

    item_id: object
    start: int
    end: int
    edits: int


class _TokenizedTexts(NamedTuple):
    """The concatenated words of several texts, with the offset of each text's first word and case-folded character."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    first_char: np.ndarray


class _WordTokenizer:
    """Splits text into words (runs of letters, marks and digits), ignoring case and separators."""

    def __init__(self) -> None:
        code_points = range(_UNSPACED_SCRIPTS[-1].stop + 1)
        self._kinds = np.array(
            [unicodedata.category(chr(cp))[0] in "LMN" for cp in code_points], np.uint8
        )
        for script in _UNSPACED_SCRIPTS:
            self._kinds[script] *= 2
        self._folded_lengths = np.array(
            [len(chr(cp).casefold()) for cp in code_points], np.uint8
        )

    def unfolded(self, text: str, offsets: np.ndarray) -> np.ndarray:
        """Map offsets in the case-folded text back to the original text; ``ß`` folds to two characters."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return np.searchsorted(
            lengths_to_offsets(self._folded_lengths.take(code_points, mode="clip")),
            offsets,
        )

    def read(self, texts: Sequence[str]) -> _TokenizedTexts:
        folded = [text.casefold() for text in texts]
        code_points = np.frombuffer("\n".join(folded).encode("utf-32-le"), np.uint32)
        char_classes = self._kinds.take(code_points, mode="clip")
        is_word_char = char_classes != 0
        starts, ends = word_bounds(is_word_char, alone=char_classes == 2)
        first_char = lengths_to_offsets(np.array([len(text) + 1 for text in folded]))
        hashes = hash_words(code_points[is_word_char], ends - starts)
        return _TokenizedTexts(
            hashes, starts, ends, np.searchsorted(starts, first_char), first_char
        )


class _Parts(NamedTuple):
    """The indexed parts of items: each part's item, word offset within the item, global word offset and length."""

    items: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: _TokenizedTexts) -> "_Parts":
        item_lengths = np.diff(words.first_word)
        part_counts = -(-item_lengths // (_WINDOW_WORDS[-1] - 1))
        items = np.repeat(np.arange(len(part_counts)), part_counts)
        part_index = concat_ranges(0, part_counts)
        length = item_lengths[items]
        n_parts = part_counts[items]
        offsets = part_index * length // n_parts
        return cls(
            items,
            offsets,
            words.first_word[items] + offsets,
            (part_index + 1) * length // n_parts - offsets,
        )

    def by_length(self) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        """Yield the inclusive length range and the part indices of each non-empty length bucket."""
        for lower, upper in pairwise(_WINDOW_WORDS):
            part_ids = np.flatnonzero((self.lengths >= lower) & (self.lengths < upper))
            if len(part_ids):
                yield (lower, upper - 1), part_ids


class _WindowTables:
    """Hash tables for the item parts in ``part_ids``, whose lengths lie within the range ``sizes``."""

    def __init__(
        self,
        words: np.ndarray,
        all_parts: _Parts,
        part_ids: np.ndarray,
        sizes: tuple[int, int],
        limit: MatchTolerance,
    ) -> None:
        self._walks = WalkHashes.calibrated(*sizes, limit)
        starts = all_parts.starts
        lengths = all_parts.lengths
        entries = []
        for batch in self._walks.portions(len(part_ids)):
            parts = part_ids[batch]
            keys, max_offsets = self._walks.keys(words, starts[parts])
            in_bounds = max_offsets < lengths[parts]
            entries.append(
                (keys[in_bounds], parts[np.nonzero(in_bounds)[1]].astype(np.int32))
            )
        keys, parts = map(np.concatenate, zip(*entries))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._parts = parts[order]
        self._known_keys = BloomFilter(len(keys))
        self._known_keys.add(keys)
        self._filter = WindowFilter(
            *sizes, limit, BloomFilter(len(NGRAM_SIZES) * int(lengths[part_ids].sum()))
        )
        self._filter.add(words, starts[part_ids], lengths[part_ids])

    def collisions(
        self, words: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window start offsets and the parts they share a hash with, in bounded batches."""
        windows = self._filter.windows(words, bigrams)
        for batch in self._walks.portions(len(windows)):
            keys, _ = self._walks.keys(words, windows[batch])
            tables, columns = np.nonzero(self._known_keys.passes(keys))
            keys = keys[tables, columns]
            starts = windows[batch][columns]
            bucket_starts = np.searchsorted(self._keys, keys)
            counts = np.searchsorted(self._keys, keys, side="right") - bucket_starts
            for low, high in split_ranges_by_size(counts, WORKING_CELLS):
                parts = self._parts[
                    concat_ranges(bucket_starts[low:high], counts[low:high])
                ]
                yield np.repeat(starts[low:high], counts[low:high]), parts


class BenchmarkPrefilter:
    """Rules out, in bounded memory, texts that can't contain any item of a benchmark of about ``n_words`` words."""

    def __init__(self, n_words: int, tolerance: MatchTolerance) -> None:
        self._tolerance = tolerance
        self._reader = _WordTokenizer()
        self._sieve = BloomFilter(
            min(len(NGRAM_SIZES) * n_words, _PREFILTER_MAX_NGRAMS)
        )
        self._filters: dict[tuple[int, int], WindowFilter] = {}

    def add(self, texts: Sequence[str]) -> None:
        """Add a block of benchmark items to the prefilter."""
        words = self._reader.read(texts)
        parts = _Parts.of(words)
        for sizes, part_ids in parts.by_length():
            window_filter = self._filters.setdefault(
                sizes, WindowFilter(*sizes, self._tolerance, self._sieve)
            )
            window_filter.add(
                words.hashes, parts.starts[part_ids], parts.lengths[part_ids]
            )

    def suspects(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an item. There are no false negatives."""
        words = self._reader.read(texts)
        is_candidate = np.zeros(len(texts), bool)
        bigrams = hash_bigrams(words.hashes)
        for window_filter in self._filters.values():
            windows = window_filter.windows(words.hashes, bigrams)
            is_candidate[
                np.searchsorted(words.first_word, windows, side="right") - 1
            ] = True
        return is_candidate


class BenchmarkIndex:
    """Finds document passages that are within ``tolerance`` of a benchmark item."""

    def __init__(
        self, item_ids: Sequence, texts: Sequence[str], tolerance: MatchTolerance
    ) -> None:
        self._item_ids = list(item_ids)
        self._tolerance = tolerance
        self._reader = _WordTokenizer()
        items = self._reader.read(texts)
        self._words = items.hashes
        self._firsts = items.first_word
        self._lengths = np.diff(items.first_word)
        parts = _Parts.of(items)
        self._part_items = parts.items
        self._part_offsets = parts.offsets
        self._tables = [
            _WindowTables(self._words, parts, part_ids, sizes, tolerance)
            for sizes, part_ids in parts.by_length()
        ]

    def search(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return each text's closest passage to every item it contains. Ties go to the earliest passage."""
        words = self._reader.read(texts)
        closest: dict[tuple[int, int], tuple[int, int, int]] = {}
        for candidates in self._candidates(words) if len(words.hashes) else ():
            for row, item, *passage in self._verified(words, candidates):
                closest[row, item] = min(
                    tuple(passage), closest.get((row, item), tuple(passage))
                )

        matches: list[list[Match]] = [[] for _ in texts]
        for row, group in groupby(
            sorted(key + passage for key, passage in closest.items()), itemgetter(0)
        ):
            _, items, edits, start_words, end_words = np.array(list(group)).T
            spans = (
                np.stack([words.starts[start_words], words.ends[end_words - 1]])
                - words.first_char[row]
            )
            if words.first_char[row + 1] - words.first_char[row] - 1 != len(texts[row]):
                spans = self._reader.unfolded(texts[row], spans)
            matches[row] = list(
                map(
                    Match,
                    (self._item_ids[item] for item in items),
                    *spans.tolist(),
                    edits.tolist(),
                )
            )
        return matches

    def _margin(self, length: int | np.ndarray) -> int | np.ndarray:
        """Return how far, in words, a match may start from the position estimated from a hash collision."""
        return 2 * self._tolerance.edits(length) + 4

    def _candidates(self, words: _TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield batches of distinct (text, item, anchor) rows.

        The anchor is the item's estimated start word, rounded down to a multiple of its margin within the text.
        """
        bigrams, buffer = hash_bigrams(words.hashes), []
        for tables in self._tables:
            for starts, parts in tables.collisions(words.hashes, bigrams):
                starts, parts = np.divmod(
                    np.unique(starts * len(self._part_items) + parts),
                    len(self._part_items),
                )
                rows = np.searchsorted(words.first_word, starts, side="right") - 1
                items = self._part_items[parts]
                anchors = starts - self._part_offsets[parts]
                anchors -= (anchors - words.first_word[rows]) % self._margin(
                    self._lengths[items]
                )
                buffer.append(np.stack([rows, items, anchors], axis=1))
                if sum(map(len, buffer)) > WORKING_CELLS:
                    yield np.unique(np.concatenate(buffer), axis=0)
                    buffer = []
        if buffer:
            yield np.unique(np.concatenate(buffer), axis=0)

    def _verified(
        self, words: _TokenizedTexts, candidates: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield (text, item, edits, start word, exclusive end word) for candidates confirmed by exact edit distance."""
        lengths = self._lengths[candidates[:, 1]]
        for length in np.unique(lengths).tolist():
            margin, group = self._margin(length), candidates[lengths == length]
            offsets = np.arange(-margin, length + 2 * margin)
            for batch in np.array_split(
                group, min(len(group), len(group) * len(offsets) // WORKING_CELLS + 1)
            ):
                rows, items, anchors = batch.T
                lower, upper, positions = (
                    words.first_word[rows],
                    words.first_word[rows + 1],
                    anchors[:, None] + offsets,
                )
                in_text = (positions >= lower[:, None]) & (positions < upper[:, None])
                edits, starts, ends = find_closest_passages(
                    self._words[self._firsts[items][:, None] + np.arange(length)],
                    words.hashes.take(positions, mode="clip") * in_text,
                )
                starts, ends = (
                    np.clip(anchors - margin + bound, lower, upper)
                    for bound in (starts, ends)
                )
                results = np.stack([rows, items, edits, starts, ends], axis=1)
                yield from results[edits <= self._tolerance.edits(length)].tolist()
