"""Queries that run the corpus operators with production settings over the full tables in a data folder."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from panelkit.llm import quality
from panelkit.llm.decontamination import find_contamination
from panelkit.llm.frames import text_or_empty
from panelkit.llm.html_text import extract_main_text
from panelkit.llm.minhash import SimilarityConfig
from panelkit.llm.near_duplicates import group_near_duplicates
from panelkit.llm.pieces import encode_pieces
from panelkit.llm.quality_model import fit_quality_model, is_held_out
from panelkit.llm.secret_scan import PATTERN_KINDS, find_secrets
from panelkit.llm.sharding import assign_shards, text_size
from panelkit.llm.token_counts import count_tokens
from panelkit.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from panelkit.workspace import make_unique_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of query ``name``, independently of its Spark plan."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with the match locations."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark)
    return contamination.select(
        "doc_id", "contaminated", size("matches").alias("n_items"), "matches"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's best-matching URL rule and whether the page is allowed."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    token_counts = count_tokens(
        read_corpus_table(spark, folder, "documents"), tokenizer_file, limit=2048
    )
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold."""
    return group_near_duplicates(
        read_corpus_table(spark, folder, "documents"), SimilarityConfig(percent=85)
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those matches, and all findings as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        read_corpus_table(spark, folder, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def piece_encodings(
    spark: SparkSession, folder: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's top four segmentations, a round-trip check of the best, and SentencePiece's own ids."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(docs, model_file, n_best=4, with_library_ids=True).drop("text")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and failure bits, with its results under the base and prose policies."""
    ledger = _materialize_ledger(spark, folder)
    results = quality.apply_policy(ledger, quality.PROSE_POLICY).withColumn(
        "base_failed", quality.BASE_POLICY.rejects()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def quality_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents that would pass each policy with any single rule toggled, using the stored ledger."""
    return quality.ablate(_materialize_ledger(spark, folder))


def shard_assignments(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot.

    Shards are balanced by byte size, so adding a shard reassigns rows and ``grown_shard`` is always null.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs, shards).select(
        "doc_id",
        text_size().alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a classifier trained without the labels of the ``held_out`` fold."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter(~is_held_out()))
    return model.score(docs, threshold=0.3).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _materialize_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return quality.store_ledger(
        read_corpus_table(spark, folder, "documents"),
        make_unique_path(spark, "quality-ledger"),
    )
