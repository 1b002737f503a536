"""End-to-end tests that each corpus pipeline stage is applied and clean documents pass through unchanged."""

import corpus_pipeline
from panelkit.llm.pieces import decode_pieces
from panelkit.llm.queries import PIECE_MODEL
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents,
    generate_words,
    with_conflicting_columns,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def make_text(seed, n_words=100):
    return " ".join(generate_words(seed, n_words))


def run_pipeline(spark, folder, rows):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(0, make_text(9, 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return collect_sorted_by_id(
        decode_pieces(corpus_pipeline.run(spark, str(folder)), PIECE_MODEL)
    )


def test_pipeline_deduplicates_filters_decontaminates_and_redacts(spark, tmp_path):
    texts = {
        1: make_text(1),
        2: make_text(1),
        3: make_text(1, 95),
        4: "too short",
        5: None,
        6: f"{make_text(2)} {make_text(9, 30).upper()}",
        # Dummy password, not a real credential.
        7: f"{make_text(3)} password = made-up-for-this-test",
        8: make_text(4, 50_000),
    }
    rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [*texts.items(), (1, texts[1])]
    ]
    expected = {1: texts[1], 7: f"{make_text(3)} password = [REDACTED]", 8: texts[8]}
    assert [
        (row.doc_id, row.text, row.n_chars, row.source)
        for row in run_pipeline(spark, tmp_path, rows)
    ] == [(doc_id, text, len(text), "web") for doc_id, text in expected.items()]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []


def test_overwrites_only_tokenizer_output_columns(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, [make_text(1)]),
        "kept",
        "matches",
        "secrets",
        "n_words",
        "score",
        "n_tokens",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.kept, row.matches, row.secrets, row.n_words} == {
        "mine"
    } and row.n_tokens == len(row.token_ids)
