"""Tests for n-best segmentation using exhaustive enumeration, the SentencePiece library and round trips."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from panelkit import InputError
from panelkit.llm import queries
from panelkit.llm.pieces import (
    PieceCodec,
    alternative_ids,
    decode_pieces,
    encode_pieces,
    load_processor,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
    with_conflicting_columns,
)

FRAGMENTS = [" the", "ing", "  ", "aaaaaaa", "<s>", "▁"]

# Synthetic unigram vocabulary.
SCORES = {
    piece: -1 - random.Random(piece).random() * 4
    for piece in [
        "▁",
        "a",
        "b",
        "é",
        "▁a",
        "▁b",
        "ab",
        "ba",
        "aa",
        "bé",
        "aba",
        "▁ab",
        "abab",
        "a▁b",
        "▁▁",
    ]
}


def build_unigram_model(byte_fallback=True) -> bytes:
    """Serialize the synthetic vocabulary as a SentencePiece model protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in SCORES.items()),
    ]
    if byte_fallback:
        pieces += [
            *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
            encode_field(2, b"\x98\x02\x01"),
        ]
    return b"".join(pieces) + encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )


def segmentations(row):
    """Return (score, token IDs) pairs for a row's best path and its alternatives."""
    paths = [(row["score"], row["token_ids"])]
    for alternative in row["alternatives"]:
        ids = list(row["token_ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["at"] : edit["at"] + edit["removed"]] = edit["ids"]
        paths.append((alternative["score"], ids))
    return paths


def score_all_segmentations(text):
    """Return the score of every segmentation of ``text`` under the synthetic vocabulary."""
    if not text:
        return [0]
    prefix_matches = [
        (piece, score) for piece, score in SCORES.items() if text.startswith(piece)
    ]
    return [
        score + suffix_score
        for piece, score in prefix_matches
        for suffix_score in score_all_segmentations(text[len(piece) :])
    ]


@pytest.fixture(scope="module")
def library(tokenizer_folder):
    return load_processor(str(tokenizer_folder / queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def codec(library):
    return PieceCodec(library)


@pytest.mark.parametrize("n_best", [1, 2, 7])
def test_n_best_matches_exhaustive_search(n_best):
    rng = random.Random(n_best)
    unigram = SentencePieceProcessor(model_proto=build_unigram_model())
    texts = ["".join(rng.choices("aaabbé ", k=rng.randint(1, 13))) for _ in range(300)]
    for text, row in zip(
        texts, PieceCodec(unigram).encode(pa.array(texts), n_best).to_pylist()
    ):
        scores, paths = zip(*segmentations(row))
        expected = sorted(
            score_all_segmentations(f" {text}".replace(" ", "▁")), reverse=True
        )[:n_best]
        assert scores == pytest.approx(expected, abs=1e-4)
        assert scores == pytest.approx(
            [sum(map(unigram.get_score, ids)) for ids in paths], abs=1e-4
        )
        assert len(set(map(tuple, paths))) == len(paths) and set(
            unigram.decode(list(paths))
        ) == {text}


def test_scores_match_sentencepiece_on_long_unbroken_spans():
    rng = random.Random(0)
    unigram = SentencePieceProcessor(model_proto=build_unigram_model())
    texts = [
        "".join(rng.choices(["a", "ab", " "], [20, 20, 1], k=100)) for _ in range(20)
    ]
    for text, row in zip(
        texts, PieceCodec(unigram).encode(pa.array(texts), 5).to_pylist()
    ):
        expected = [
            sum(map(unigram.get_score, ids))
            for ids in unigram.nbest_encode_as_ids(text, 5)
        ]
        assert [score for score, _ in segmentations(row)] == pytest.approx(
            expected, abs=1e-3
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=8).map("".join)
)
def test_pruned_search_matches_full_lattice_search(codec, library, text):
    (row,) = codec.encode(pa.array([text]), 4, with_library_ids=True).to_pylist()
    assert row["library_ids"] == library.encode(text)
    scores, paths = zip(*segmentations(row))
    expected_paths = codec.lattice.n_best(f" {text}" if text else "", 4)
    assert scores == pytest.approx(
        [path.score / 1e6 for path in expected_paths]
    ) and paths[0] == list(expected_paths[0].ids)
    assert row["round_trip"] and all(
        library.decode(ids) == text for ids in paths if ids
    )


def test_sample_corpus_decodes_with_sentencepiece(
    spark, corpus_folder, sample_texts, library
):
    rows = (
        queries.piece_encodings(spark, corpus_folder)
        .withColumn("last", alternative_ids(3))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(sample_texts)
    for row in rows:
        paths = [ids for _, ids in segmentations(row)]
        assert set(library.decode(paths, num_threads=1)) == {
            sample_texts[row["doc_id"]]
        }
        assert row["round_trip"] and row["n_tokens"] == len(paths[0])
        assert row["library_ids"] == library.encode(sample_texts[row["doc_id"]])
        assert row["last"] == (paths[3] if len(paths) == 4 else None)
    n_library_tokens = sum(len(row["library_ids"]) for row in rows)
    assert sum(row["n_tokens"] for row in rows) == pytest.approx(
        n_library_tokens, rel=0.05
    )


def test_handles_edge_case_texts_duplicates_conflicting_columns_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a b",
        "a" * 20_000,
        " ".join(generate_words(0, 100_000)),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "score", "token_ids"
    )
    decoded_df = decode_pieces(
        encode_pieces(docs_df, queries.PIECE_MODEL).drop("text"), queries.PIECE_MODEL
    )
    assert [
        row.text for row in collect_sorted_by_id(decoded_df.select("doc_id", "text"))
    ] == [text or "" for text in texts]
    assert encode_pieces(docs_df.limit(0), queries.PIECE_MODEL).collect() == []


def test_decodes_null_special_and_invalid_token_ids(spark, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, lead_byte_id],
        [word_id, None],
        [word_id, 2**40],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "n int, token_ids array<long>"
    )
    decoded_df = decode_pieces(encoded_df, queries.PIECE_MODEL)
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == [
        "",
        "",
        "the",
        "the\ufffd",
        "the ⁇ ",
        "the ⁇ ",
    ]


def test_rejects_model_without_byte_fallback(tmp_path):
    (tmp_path / "lossy.model").write_bytes(build_unigram_model(byte_fallback=False))
    with pytest.raises(InputError, match="byte fallback"):
        load_processor(str(tmp_path / "lossy.model"))
