"""Encode documents into their n-best SentencePiece segmentations, and decode ids back into text.

A text's lattice splits into short segments that no piece crosses, and each distinct segment is scored once per
batch. A document's n-best paths differ from its best path only in the n - 1 segments with the smallest score gap to
their second-best path, so A* searches only those, and the alternatives are stored as small edits to the best path.
"""

from collections.abc import Callable
from functools import lru_cache, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, concat, get, reverse, size
from sentencepiece import SentencePieceProcessor

from panelkit.errors import InputError
from panelkit.llm.batches import (
    SLICE_BYTES,
    binary_array,
    byte_lengths,
    lengths_to_offsets,
    concat_ranges,
    split_ranges_by_size,
    make_text_udf,
    utf8_buffers,
)
from panelkit.llm.frames import text_or_empty, with_struct_fields
from panelkit.llm.piece_lattice import (
    NO_SECOND_PATH,
    SCORE_UNIT,
    TERMINATOR,
    BestPaths,
    Path,
    PieceLattice,
)
from panelkit.llm.vocabularies import read_tokenizer_file

_SPACE_MARK = "▁"

# Larger batches contain more duplicate segments, which are scored only once. This size uses about 100 MB of memory.
_ENCODE_BATCH_BYTES = 2 * SLICE_BYTES

# Segments up to this many bytes use vectorized scoring; longer ones are scored individually.
_SHORT_SEGMENT_LENGTH = 48

_IDS_TYPE = pa.list_(pa.int32())
_EDITS_TYPE = pa.list_(
    pa.struct([("at", pa.int32()), ("removed", pa.int32()), ("ids", _IDS_TYPE)])
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", _EDITS_TYPE)])
)
_OUTPUT_FIELDS = [
    pa.field("n_tokens", pa.int64()),
    pa.field("token_ids", _IDS_TYPE),
    pa.field("score", pa.float64()),
    pa.field("alternatives", _ALTERNATIVES_TYPE),
    pa.field("round_trip", pa.bool_()),
    pa.field("library_ids", _IDS_TYPE),
]


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    *,
    n_best: int = 4,
    with_library_ids: bool = False,
    text: str = "text",
) -> DataFrame:
    """Append the best segmentation (``n_tokens``, ``token_ids``, ``score``) and the next best as ``alternatives``.

    There are up to ``n_best`` - 1 alternatives, each with a ``score`` and the ``edits`` that :func:`alternative_ids`
    applies. ``round_trip`` is true if ``token_ids`` decodes to the original text. Scores are log-probabilities, and
    ties prefer longer pieces at the end of a word.

    A BPE model stores only ranks, which are converted to probabilities using Zipf's law. Its most likely segmentation
    can differ from the result of its greedy merges, so ``with_library_ids`` also appends ``library_ids``, the exact
    output of the SentencePiece library.

    Null text is treated as empty: no ids, score 0, no alternatives. Rows are encoded independently and without
    truncation, so duplicates are preserved and empty input returns no rows. Existing columns with the same names as
    the output columns are replaced.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    codec = PieceCodec(load_processor(model_file))
    output_type = pa.struct(_OUTPUT_FIELDS if with_library_ids else _OUTPUT_FIELDS[:-1])
    encode_udf = make_text_udf(
        lambda texts: codec.encode(texts, n_best, with_library_ids),
        output_type,
        _ENCODE_BATCH_BYTES,
    )
    return with_struct_fields(docs, encode_udf(text_or_empty(text)))


def alternative_ids(rank: int) -> Column:
    """Rebuild the token ids of alternative ``rank`` (1-based) from :func:`encode_pieces` output; null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["removed"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    return aggregate(
        reverse(get("alternatives", rank - 1)["edits"]), col("token_ids"), apply_edit
    )


def decode_pieces(
    encoded: DataFrame, model_file: str, *, ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """Decode the token id arrays in ``ids`` into the column ``text``, replacing it if it exists.

    A null array is treated as empty, and control ids produce no text. Null or out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    codec = PieceCodec(load_processor(model_file))

    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded_batches = (
            codec.decode(id_lists[start:stop]).to_pylist()
            for start, stop in split_ranges_by_size(sizes, SLICE_BYTES)
        )
        return pa.array(
            [
                raw.decode(errors="replace")
                for batch in decoded_batches
                for raw in batch
            ],
            pa.string(),
        )

    return encoded.withColumn(
        text, arrow_udf(decode, "string")(col(ids).cast("array<long>"))
    )


def load_processor(model_file: str) -> SentencePieceProcessor:
    """Load a lossless SentencePiece model. Raise ``InputError`` if it normalizes text or has no byte fallback."""
    processor = SentencePieceProcessor(model_proto=read_tokenizer_file(model_file))
    probe = " Ａ  é\tﬁ "
    if processor.decode(processor.encode(probe)) != probe or not processor.is_byte(
        processor.piece_to_id("<0xFF>")
    ):
        raise InputError(
            f"{model_file} normalizes text or has no byte fallback, so its ids don't give the text back"
        )
    return processor


class PieceCodec:
    """Encodes and decodes Arrow arrays using a SentencePiece model's vocabulary."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_to_id = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        log_probs = _to_log_probabilities(
            np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        )
        scores = np.full(len(piece_ids), log_probs.min())
        scores[normal_ids] = log_probs
        self.lattice = PieceLattice(
            piece_to_id, byte_ids, np.rint(scores / SCORE_UNIT).astype(np.int64)
        )

        self._unknown = processor.unk_id()
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        id_to_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in piece_ids],
            pa.large_binary(),
        )
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        self._processor = processor
        self._fence = min(set("\t\n\uffff").difference(*piece_to_id))

    def encode(
        self, texts: pa.Array, n_best: int, with_library_ids: bool = False
    ) -> pa.Array:
        """Encode ``texts`` into a struct array of the columns that :func:`encode_pieces` appends."""
        prefixed = pa.array(
            [self._prefix + text if text else "" for text in texts.to_pylist()],
            pa.large_string(),
        )
        data, text_starts = utf8_buffers(prefixed)
        segment_starts = self.lattice.stretch_starts(data, text_starts)
        segments, segment_codes, best_paths = self._score_distinct(
            binary_array(data, segment_starts)
        )

        segment_offsets = np.searchsorted(segment_starts, text_starts)
        token_offsets = lengths_to_offsets(best_paths.counts[segment_codes])
        ids = _gather_ids_by_text(
            best_paths.ids, best_paths.counts, segment_codes, segment_offsets
        )
        scores = np.diff(
            lengths_to_offsets(best_paths.scores[segment_codes])[segment_offsets]
        )

        get_paths = lru_cache(maxsize=None)(
            lambda code: self.lattice.n_best(segments[code].as_py().decode(), n_best)
        )
        alternatives = [
            _find_alternative_paths(
                score,
                segment_codes[start:stop],
                token_offsets[start:stop],
                best_paths.regrets,
                get_paths,
                n_best,
            )
            for score, start, stop in zip(
                scores.tolist(), segment_offsets, segment_offsets[1:]
            )
        ]
        columns = [
            pa.array(np.diff(token_offsets[segment_offsets])),
            ids,
            pa.array(scores * SCORE_UNIT),
            pa.array(alternatives, _ALTERNATIVES_TYPE),
            pc.equal(self.decode(ids), texts.cast(pa.large_binary())),
        ]
        if with_library_ids:
            columns.append(
                self._library_ids(texts, segments, segment_codes, segment_offsets)
            )
        return pa.StructArray.from_arrays(
            columns, fields=_OUTPUT_FIELDS[: len(columns)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, offsets = utf8_buffers(self._spellings.take(ids))
        decoded = binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        unprefixed = pc.binary_replace_slice(decoded, 0, len(self._prefix), "")
        return pc.if_else(pc.starts_with(decoded, self._prefix), unprefixed, decoded)

    def _library_ids(
        self,
        texts: pa.Array,
        segments: pa.Array,
        segment_codes: np.ndarray,
        segment_offsets: np.ndarray,
    ) -> pa.Array:
        """Return the ids that the SentencePiece library produces for each text.

        Merges never cross segments, so each segment is encoded separately, prefixed with a sentinel character that
        occurs in no piece. The library treats a literal space marker as a space, which shifts segment boundaries,
        so texts containing one are encoded whole.
        """
        encode = partial(self._processor.encode, num_threads=1)
        n_sentinel_ids = len(encode(self._fence))
        paths = pa.array(
            encode(
                [
                    self._fence + segment
                    for segment in segments.cast(pa.large_string()).to_pylist()
                ]
            ),
            _IDS_TYPE,
        )
        paths = pc.list_slice(paths, n_sentinel_ids)
        ids = _gather_ids_by_text(
            paths.flatten().to_numpy(),
            pc.list_value_length(paths).to_numpy(),
            segment_codes,
            segment_offsets,
        )
        marker_rows = pc.indices_nonzero(pc.match_substring(texts, _SPACE_MARK))
        row_indices = np.arange(len(texts))
        row_indices[marker_rows.to_numpy()] = len(texts) + np.arange(len(marker_rows))
        return pa.concat_arrays(
            [ids, pa.array(encode(texts.take(marker_rows).to_pylist()), _IDS_TYPE)]
        ).take(row_indices)

    def _score_distinct(
        self, segments: pa.Array
    ) -> tuple[pa.Array, np.ndarray, BestPaths]:
        """Return the distinct segments, each input segment's index into them (its code), and their best paths."""
        dict_encoded = segments.dictionary_encode()
        is_long = byte_lengths(dict_encoded.dictionary) > _SHORT_SEGMENT_LENGTH
        order = np.argsort(is_long, kind="stable")
        distinct = dict_encoded.dictionary.take(order)
        n_short = len(order) - int(is_long.sum())

        empty, terminator = (
            pa.scalar(value, distinct.type) for value in (b"", bytes([TERMINATOR]))
        )
        terminated = pc.binary_join_element_wise(distinct[:n_short], empty, terminator)
        results = [self.lattice.best_paths(*utf8_buffers(terminated))]
        for segment in distinct[n_short:].to_pylist():
            best_path, *other_paths = self.lattice.n_best(segment.decode(), 2)
            score_gap = (
                best_path.score - other_paths[0].score
                if other_paths
                else NO_SECOND_PATH
            )
            results.append(
                (
                    np.array(best_path.ids, np.int32),
                    [len(best_path.ids)],
                    [best_path.score],
                    [score_gap],
                )
            )
        segment_codes = np.argsort(order, kind="stable")[
            dict_encoded.indices.to_numpy()
        ]
        return distinct, segment_codes, BestPaths(*map(np.concatenate, zip(*results)))


def _gather_ids_by_text(
    ids: np.ndarray,
    counts: np.ndarray,
    segment_codes: np.ndarray,
    segment_offsets: np.ndarray,
) -> pa.Array:
    """Build each text's id list from the flattened ``ids`` and token ``counts`` of the distinct segments."""
    flat_ids = ids[
        concat_ranges(lengths_to_offsets(counts)[segment_codes], counts[segment_codes])
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts[segment_codes])[segment_offsets].astype(np.int32),
        flat_ids,
        _IDS_TYPE,
    )


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert integer BPE rank scores to log-probabilities using Zipf's law; return unigram scores unchanged."""
    if (scores != np.rint(scores)).any():
        return scores
    frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(frequencies / frequencies.sum())


def _find_alternative_paths(
    best_score: int,
    segment_codes: np.ndarray,
    token_offsets: np.ndarray,
    score_gaps: np.ndarray,
    get_paths: Callable[[int], list[Path]],
    n_best: int,
) -> list[tuple[float, tuple]]:
    """Return the next-best paths of the text made up of ``segment_codes``, as ``(score, edits)`` pairs."""
    if n_best == 1 or not len(segment_codes):
        return []
    sort_keys = score_gaps[segment_codes] * len(segment_codes) + np.arange(
        len(segment_codes)
    )
    min_gap_positions = np.partition(
        sort_keys, min(n_best - 1, len(segment_codes)) - 1
    )[: n_best - 1] % len(segment_codes)
    candidates = [(best_score, ())]
    for position in sorted(min_gap_positions.tolist()):
        best_path, *other_paths = get_paths(int(segment_codes[position]))
        edit_offset = int(token_offsets[position] - token_offsets[0])
        candidates += [
            (
                total + path.score - best_path.score,
                (*edits, (edit_offset, len(best_path.ids), path.ids)),
            )
            for total, edits in candidates
            for path in other_paths
        ]
        candidates = sorted(candidates, key=itemgetter(0), reverse=True)[:n_best]
    return [(total * SCORE_UNIT, edits) for total, edits in candidates[1:]]
