"""Test that token counts match those of the `tokenizers` library."""

import json
import random
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from panelkit import InputError
from panelkit.llm import queries
from panelkit.llm.token_counts import (
    FAST_PATH_CHARACTERS,
    TokenCounter,
    count_tokens,
    find_single_token_strings,
    read_tokenizer_definition,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
    with_conflicting_columns,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "'LL",
    "'",
    " ",
    "  ",
    "\n",
    "the",
    "12",
]


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def counter_and_library(request, tokenizer_folder):
    path = str(tokenizer_folder / request.param)
    return TokenCounter(read_tokenizer_definition(path)), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def library(tokenizer_folder):
    return Tokenizer.from_file(str(tokenizer_folder / queries.WORD_TOKENIZER))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=10).map("".join)
)
def test_counts_match_library_for_arbitrary_text(counter_and_library, text):
    counter, tokenizer = counter_and_library
    assert counter.count(text) == reference_token_count(tokenizer, text)


def test_counts_match_library_for_all_fast_path_characters(counter_and_library):
    counter, tokenizer = counter_and_library
    fast_path_chars = re.findall(
        f"[{FAST_PATH_CHARACTERS}]", "".join(map(chr, range(0x20000)))
    )
    texts = [f"A{char}b {char}{char} 1{char}.'{char}" for char in fast_path_chars]
    assert list(map(counter.count, texts)) == list(
        map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    )


def test_counts_match_library_for_long_mixed_script_text(counter_and_library):
    counter, tokenizer = counter_and_library
    fragments = [
        *FRAGMENTS[3:],
        *generate_words(1, 40),
        "α",
        "ΟΔΟΣ",
        "e\u0301",
        "\u0301",
        "\u180e",
        "\x1f",
        "\xa0",
        "\t",
        "\r\n",
    ]
    text = "".join(random.Random(1).choices(fragments, k=60_000))
    assert counter.count(text) == reference_token_count(tokenizer, text)


def test_memory_is_bounded_for_long_text_with_one_rare_character(counter_and_library):
    counter, tokenizer = counter_and_library
    text = "α" + " some words" * 300_000
    tracemalloc.start()
    count = counter.count(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == reference_token_count(tokenizer, "α") + 600_000 and peak < len(text)


def test_single_token_strings_exclude_vocabulary_entries_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_strings(tokenizer) == {"a", "b", "c", "ab", "bc"}


def test_counts_match_library_for_sample_corpus(
    spark, corpus_folder, sample_texts, library
):
    counts = {
        doc_id: reference_token_count(library, text)
        for doc_id, text in sorted(sample_texts.items())
    }
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert (
        list(
            map(
                tuple,
                collect_sorted_by_id(
                    queries.document_token_counts(spark, corpus_folder)
                ),
            )
        )
        == expected
    )


def test_edge_case_texts_duplicates_conflicting_columns_and_empty_tables(
    spark, library
):
    texts = [*EDGE_CASE_TEXTS, "a b", "a b", " ".join(generate_words(0, 100_000))]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "n_tokens", "over_limit", "fields"
    )
    rows = collect_sorted_by_id(count_tokens(docs, queries.WORD_TOKENIZER, limit=2))
    counts = [reference_token_count(library, text) for text in texts]
    assert [(row.n_tokens, row.over_limit, row.fields) for row in rows] == [
        (n, n > 2, "mine") for n in counts
    ]
    assert count_tokens(docs.limit(0), queries.WORD_TOKENIZER).collect() == []


def test_missing_and_unsupported_tokenizers_raise_input_error(tmp_path):
    with pytest.raises(InputError, match="no tokenizer file"):
        read_tokenizer_definition(str(tmp_path / "absent.json"))
    (tmp_path / "other.json").write_text(
        json.dumps({"model": {"type": "WordPiece"}, "pre_tokenizer": None})
    )
    with pytest.raises(InputError, match="byte-level BPE"):
        read_tokenizer_definition(str(tmp_path / "other.json"))
