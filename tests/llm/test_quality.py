"""Tests for quality ledger metrics against a pure-Python reference, and for filter policies and ablations."""

import unicodedata
from collections import Counter

import pytest

from panelkit.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)

CLEAN = " ".join(generate_words(0, 80))

# Synthetic low-quality texts, keyed by the rule each one fails.
JUNK = {
    "too_few_words": " ".join(generate_words(1, 49)),
    "repeated_phrases": " ".join(generate_words(2, 30) * 2),
    "symbol_heavy": " | ".join(generate_words(3, 60)),
    "duplicate_lines": "\n".join(sorted(generate_words(4, 30) * 3)),
    "short_words": " ".join(map(chr, range(0x4E00, 0x4E40))),
    "long_words": " ".join(word * 6 for word in generate_words(5, 60)),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "shouting": CLEAN.upper(),
}


def compute_expected_metrics(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    categories = [unicodedata.category(character) for character in text]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_letters": sum(category[0] in "LM" for category in categories),
        "n_capitals": categories.count("Lu"),
    }


def assert_metrics_match(row, text):
    expected = compute_expected_metrics(text)
    assert {name: row[name] for name in expected} == expected


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    long_text = " ".join(generate_words(6, 100_000) + generate_words(6, 20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a a a a",
        "a b c A b c",
        "x\n \nx\n \nx \nx",
        "a b\nc d a b c",
        long_text,
        *JUNK.values(),
    ]
    for row, text in zip(
        collect_sorted_by_id(quality.build_ledger(make_documents(spark, texts))),
        texts,
        strict=True,
    ):
        assert_metrics_match(row, text)


def test_sample_corpus_ledger_matches_reference_and_labels(
    spark, corpus_folder, sample_texts
):
    ledger_df = queries.quality_ledger(spark, corpus_folder)
    rows = ledger_df.collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert_metrics_match(row, sample_texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)

    labelled_df = ledger_df.filter("NOT base_failed").join(
        queries.read_corpus_table(spark, corpus_folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in labelled_df.collect())
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_each_rule_has_its_own_bit_and_policies_are_bitmasks(spark):
    ledger_df = quality.build_ledger(
        make_documents(spark, [*JUNK.values(), CLEAN])
    ).drop("text")
    prose_rows, base_rows = (
        collect_sorted_by_id(quality.apply_policy(ledger_df, policy))
        for policy in (quality.PROSE_POLICY, quality.BASE_POLICY)
    )
    assert [row.failure_bits for row in prose_rows] == [1, 2, 4, 8, 16, 32, 64, 128, 0]
    assert [row.failed_rules for row in prose_rows] == [*([name] for name in JUNK), []]
    assert [row.kept for row in prose_rows] == [False] * 8 + [True]
    assert [(row.policy, row.kept) for row in base_rows] == [("v1", False)] * 2 + [
        ("v1", True)
    ] * 7


def test_ablations_report_rows_kept_when_each_rule_is_toggled(spark):
    texts = [
        CLEAN,
        CLEAN,
        JUNK["shouting"],
        JUNK["too_few_words"],
        JUNK["too_few_words"].upper(),
    ]
    ablations_df = quality.ablate(quality.build_ledger(make_documents(spark, texts)))
    actual = {(row.policy, row.rule): tuple(row)[2:] for row in ablations_df.collect()}
    assert actual["v2", "shouting"] == (True, 2, 2, 3)
    assert actual["v2", "too_few_words"] == (True, 2, 2, 3)
    assert actual["v1", "too_few_words"] == (True, 2, 3, 5)
    assert actual["v1", "shouting"] == (False, 2, 3, 2)


def test_stored_ledger_omits_text_and_supports_new_policies(
    spark, corpus_folder, tmp_path
):
    docs_df = queries.read_corpus_table(spark, corpus_folder, "documents")
    ledger_df = quality.store_ledger(docs_df, str(tmp_path / "ledger"))
    assert "text" not in spark.read.parquet(str(tmp_path / "ledger")).columns
    lenient_policy = quality.Policy(
        "v3", tuple(set(quality.PROSE_POLICY.rules) - {"symbol_heavy"})
    )
    ablation = (
        queries.quality_ablations(spark, corpus_folder)
        .filter("policy = 'v2' AND rule = 'symbol_heavy'")
        .first()
    )
    assert (
        ablation.n_kept
        < ablation.n_kept_if_switched
        == quality.apply_policy(ledger_df, lenient_policy).filter("kept").count()
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [CLEAN, None]),
        "words",
        "lines",
        "fields",
        "N_Words",
        "kept",
        "row",
        "a.b",
    )
    filtered_df = quality.drop_low_quality(docs_df.union(docs_df))
    assert filtered_df.collect() == [collect_sorted_by_id(docs_df)[0]] * 2
    row = collect_sorted_by_id(quality.build_ledger(docs_df))[0]
    assert (row.words, row.lines, row.fields, row.n_words) == (
        "mine",
        "mine",
        "mine",
        80,
    )
    assert quality.ablate(quality.build_ledger(make_documents(spark, []))).count() == 0


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="unknown quality rules"):
        quality.Policy("v9", ("too_many_words",))


def test_filter_writes_ledger_reusable_with_other_policies(spark, tmp_path):
    docs_df = with_conflicting_columns(
        make_documents(spark, [CLEAN, None, *JUNK.values()]),
        "row",
        "failure_bits",
        "n_words",
    )
    docs_df = docs_df.union(docs_df)
    path = str(tmp_path / "ledger")
    assert (
        collect_sorted_by_id(quality.drop_low_quality(docs_df, ledger_path=path))
        == collect_sorted_by_id(docs_df)[:2]
    )
    ledger_df = spark.read.parquet(path)
    base_rows = collect_sorted_by_id(
        quality.filter_by_policy(ledger_df, quality.BASE_POLICY)
    )
    assert len(base_rows) > 2 and base_rows == collect_sorted_by_id(
        quality.drop_low_quality(docs_df, quality.BASE_POLICY)
    )
    assert {row.policy: row.n_kept for row in quality.ablate(ledger_df).collect()} == {
        "v1": len(base_rows),
        "v2": 2,
    }
