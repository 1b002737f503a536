"""Quality classifier tests: statistics and trees match reference implementations, and held-out accuracy is high."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when, xxhash64

from panelkit.llm.boosted_trees import Boosting, fit_forest
from panelkit.llm.quality_model import (
    QualityModel,
    evaluate_scores,
    fit_quality_model,
    is_held_out,
)
from panelkit.llm.queries import quality_scores, read_corpus_table
from panelkit.llm.text_statistics import (
    STATISTICS,
    build_char_class_table,
    compute_text_statistics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import physical_plan

LABELS = "doc_id long, quality int"


def make_synthetic_corpus(spark, size: int = 60):
    """Return documents and labels that alternate between synthetic prose (good) and garbled text (bad)."""
    texts = [
        ("$$$ " if doc_id % 2 else " ").join(generate_words(doc_id, 30 + doc_id)) + "."
        for doc_id in range(size)
    ]
    return make_documents(spark, texts), spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(size)], LABELS
    )


def reference_statistics(text: str) -> dict[str, float]:
    words = text.split()
    lines = [tuple(line.split()) for line in text.split("\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    word_level_counts = {
        "word_length": sum(map(len, words)),
        "short_words": sum(len(word) <= 3 for word in words),
        "sentence_ends": sum(word[-1] in ".!?" for word in words),
        "distinct_words": len(set(words)),
        "commonest_word": max(Counter(words).values(), default=0),
        "repeated_trigrams": len(trigrams) - len(set(trigrams)),
        "repeated_line_words": len(words) - sum(map(len, set(lines))),
    }
    return {
        name: count / max(len(words), 1) for name, count in word_level_counts.items()
    } | {
        "n_chars": len(text),
        "n_words": len(words),
        "n_lines": len(lines),
        "longest_word": max(map(len, words), default=0),
        "upper_chars": sum(map(str.isupper, text)) / max(len(text), 1),
        "newline_chars": text.count("\n") / max(len(text), 1),
        "finished_lines": sum(line[-1][-1] in ".!?" for line in lines)
        / max(len(lines), 1),
        "repeated_lines": (len(lines) - len(set(lines))) / max(len(lines), 1),
    }


def test_batch_statistics_match_per_text_reference(sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\nb a\n\na b\nA b.",
        " ".join(generate_words(1, 400_000)),
        *list(sample_texts.values())[:200],
    ]
    char_classes = build_char_class_table()
    for text, row in zip(texts, compute_text_statistics(pa.array(texts), char_classes)):
        expected = reference_statistics(text or "")
        assert {
            name: row[STATISTICS.index(name)] for name in expected
        } == pytest.approx(expected, rel=1e-6)
    assert not compute_text_statistics(pa.array(["", None]), char_classes).any()


def test_root_split_maximizes_gain():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 20, (300, 4)).astype(np.float32)
    labels = (rng.random(300) < np.where(features[:, 2] > 12, 0.9, 0.2)).astype(float)
    forest = fit_forest(
        features, labels, Boosting(n_trees=1, depth=1, learning_rate=1, l2_penalty=1)
    )
    prior = 1 / (1 + np.exp(-forest.prior))

    def leaf_weight(mask: np.ndarray) -> float:
        return (labels[mask] - prior).sum() / (mask.sum() * prior * (1 - prior) + 1)

    def split_gain(split: tuple) -> float:
        is_right = features[:, split[0]] > split[1]
        return sum(
            leaf_weight(mask) * (labels[mask] - prior).sum()
            for mask in (is_right, ~is_right)
        )

    feature, threshold = max(
        ((feature, value + 0.5) for feature in range(4) for value in range(19)),
        key=split_gain,
    )
    assert (forest.feature[0, 0], forest.threshold[0, 0]) == (feature, threshold)
    is_right = features[:, feature] > threshold
    assert forest.leaf[0] == pytest.approx(
        [leaf_weight(~is_right), leaf_weight(is_right)]
    )


def test_forest_learns_interaction_and_matches_row_wise_traversal():
    features = np.random.default_rng(2).normal(size=(3000, 5)).astype(np.float32)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 3] > -0.2)).astype(float)
    forest = fit_forest(features[:2000], labels[:2000])
    probabilities = forest.probabilities(features[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.97

    def traverse_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= forest.feature.shape[1]:
            return forest.leaf[tree, node - forest.feature.shape[1]]
        goes_right = row[forest.feature[tree, node]] > forest.threshold[tree, node]
        return traverse_tree(row, tree, 2 * node + (2 if goes_right else 1))

    margins = [
        sum(traverse_tree(row, tree) for tree in range(len(forest.leaf)))
        for row in features[2000:2050]
    ]
    assert probabilities[:50] == pytest.approx(
        1 / (1 + np.exp(-forest.prior - np.array(margins)))
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    folder = str(sample_data / "sf0.1")
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    scores = quality_scores(spark, folder)
    metrics = evaluate_scores(scores.filter("held_out"), labels).first()
    assert metrics.n_docs > 500 and metrics.accuracy > 0.97 and metrics.recall > 0.98
    assert "Exchange" not in physical_plan(scores)

    with_conflicting_columns(docs.repartition(3), "lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_by_id(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_by_id(scores)


def test_training_sample_uses_ids_with_smallest_hashes(spark):
    docs, labels = make_synthetic_corpus(spark, 400)
    sampled_labels = labels.orderBy(xxhash64("doc_id")).limit(40)
    assert (
        fit_quality_model(docs, labels, max_rows=40).to_json()
        == fit_quality_model(docs, sampled_labels).to_json()
    )


def test_training_ignores_null_and_duplicate_rows(spark):
    docs, labels = make_synthetic_corpus(spark)
    dirty_labels = labels.union(labels).union(
        spark.createDataFrame([(None, 1), (3, None), (999, 0)], LABELS)
    )
    dirty_docs = with_conflicting_columns(
        docs.union(docs), "quality", "target", "statistics"
    )
    assert (
        fit_quality_model(dirty_docs, dirty_labels).to_json()
        == fit_quality_model(docs, labels).to_json()
    )


def test_deserialized_model_scores_edge_case_long_and_duplicate_texts(spark):
    model = fit_quality_model(*make_synthetic_corpus(spark))
    good_text = " ".join(generate_words(99, 50)) + "."
    bad_text = "$$$ ".join(generate_words(98, 200_000))
    texts = [good_text, good_text, bad_text, *EDGE_CASE_TEXTS]
    random.Random(1).shuffle(texts)
    docs = with_conflicting_columns(
        make_documents(spark, texts), "score", "Predicted", "fields"
    )
    scored = QualityModel.from_json(model.to_json()).score(docs)
    assert scored.columns == ["doc_id", "text", "fields", "score", "predicted"]
    rows = collect_sorted_by_id(scored)
    assert rows == collect_sorted_by_id(model.score(docs)) and all(
        0 <= row.score <= 1 for row in rows
    )
    scores = {row.text: row.score for row in rows}
    assert (
        scores[good_text] > 0.9 > 0.1 > scores[bad_text] and scores[None] == scores[""]
    )


def test_score_is_one_half_without_training_labels(spark):
    model = fit_quality_model(
        make_documents(spark, []), spark.createDataFrame([], LABELS)
    )
    assert model.score(make_documents(spark, ["anything"])).first().score == 0.5
    assert model.score(make_documents(spark, [])).count() == 0


def test_training_ignores_non_binary_labels(spark):
    docs, labels = make_synthetic_corpus(spark)
    invalid_labels = spark.createDataFrame(
        [(0, "-1"), (1, "7"), (2, "unsure")], "doc_id long, quality string"
    )
    string_labels = labels.withColumn("quality", col("quality").cast("string")).union(
        invalid_labels
    )
    assert (
        fit_quality_model(docs, string_labels).to_json()
        == fit_quality_model(docs, labels).to_json()
    )


def test_log_loss_includes_fully_confident_wrong_prediction(spark):
    scored = spark.createDataFrame(
        [(1, 1.0, 1), (2, 1.0, 1), (3, 0.0, 0)],
        "doc_id long, score double, predicted int",
    )
    metrics = evaluate_scores(
        scored, spark.createDataFrame([(1, 1), (2, 0), (3, -1)], LABELS)
    ).first()
    assert metrics == pytest.approx((2, 0.5, 0.5, 1.0, -np.log(1e-15) / 2))
