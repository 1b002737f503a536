"""Train a text quality classifier on labelled documents, and score a corpus in one pass without a shuffle.

The model is a boosted tree ensemble (:mod:`panelkit.llm.boosted_trees`) whose only features are text statistics
(:mod:`panelkit.llm.text_statistics`). It is a few kilobytes in size and is serialized in the task closure.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    crc32,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from panelkit.llm.batches import make_text_udf
from panelkit.llm.boosted_trees import Boosting, Forest, fit_forest
from panelkit.llm.frames import (
    materialize_ids,
    record,
    text_or_empty,
    with_struct_fields,
)
from panelkit.llm.text_statistics import (
    STATISTICS,
    build_char_class_table,
    compute_text_statistics,
)
from panelkit.workspace import materialize_with_metrics

# Maximum number of training documents. Their features, 100 bytes per document, are collected to the driver.
MAX_TRAINING_ROWS = 50_000

FOLDS = 5

# Lower bound on label probabilities in the log loss, so a wrong score of exactly 0 or 1 has a large but finite loss.
_PROBABILITY_EPSILON = 1e-15


def is_held_out() -> Column:
    """Return a predicate matching rows whose ``doc_id`` is in the test fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier."""

    forest: Forest

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, the probability that ``text`` is high quality, and ``predicted``, the 0/1 class.

        ``predicted`` is 1 when ``score`` is at least ``threshold``. Texts are not truncated, and null text is treated
        as empty. Identical texts, including duplicate rows, get identical scores. Existing columns with the output
        names are replaced and all others are preserved. Empty input returns no rows.
        """
        forest = self.forest
        class_table = build_char_class_table()

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                forest.probabilities(compute_text_statistics(texts, class_table))
            )

        scored = with_struct_fields(
            docs,
            record(
                score=make_text_udf(predict_probabilities, pa.float64())(
                    text_or_empty("text")
                )
            ),
        )
        return with_struct_fields(
            scored, record(predicted=(col("score") >= threshold).cast("int"))
        )

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be stored alongside the corpus it filtered."""
        arrays = {
            name: np.nan_to_num(values).tolist()
            for name, values in self.forest._asdict().items()
        }
        return json.dumps({"statistics": STATISTICS, **arrays})

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        """Deserialize a model from the output of :meth:`to_json`."""
        payload = json.loads(text)
        if tuple(payload.pop("statistics")) != STATISTICS:
            raise ValueError("the model was fitted on other statistics")
        return cls(
            Forest(
                payload.pop("prior"),
                **{name: np.array(values) for name, values in payload.items()},
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    boosting: Boosting = Boosting(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a model to the ``text`` of the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    If more than ``max_rows`` ids are labelled, those with the smallest hashes are sampled, so the model is independent
    of row order and partitioning. Rows with a null id or any other label are dropped. Rows are deduplicated, and an id
    with both labels gets a target of 0.5. Other columns are ignored. Without labels, every score is 0.5.
    """
    targets = _select_valid_labels(labels, label)
    targets = targets.groupBy("doc_id").agg(
        ((F.min("target") + F.max("target")) / 2).alias("target")
    )
    targets, metrics = materialize_with_metrics(targets, rows=count("*"))
    # Downsample to slightly more than max_rows first, so the top-k step doesn't collect max_rows ids from every task.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled = targets.filter(
        sample_key * metrics["rows"] <= max_rows + 8 * max_rows**0.5 + 8
    )
    sample, _ = materialize_ids(
        downsampled.orderBy(sample_key, "doc_id").limit(max_rows)
    )

    class_table = build_char_class_table()

    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in compute_text_statistics(texts, class_table)],
            pa.binary(),
        )

    statistics = make_text_udf(pack_features, pa.binary())(text_or_empty("text")).alias(
        "statistics"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("doc_id", statistics, "target")
        .distinct()
    )
    training_table = (
        examples.orderBy(sample_key, *examples.columns).limit(max_rows).toArrow()
    )
    features = np.frombuffer(
        b"".join(training_table["statistics"].to_pylist()), np.float32
    ).reshape(-1, len(STATISTICS))
    return QualityModel(
        fit_forest(features, training_table["target"].to_numpy(), boosting)
    )


def evaluate_scores(
    scored: DataFrame, labels: DataFrame, label: str = "quality"
) -> DataFrame:
    """Return one row with the count, accuracy, precision, recall and log loss of the scored documents with labels."""
    is_positive = col("target") == 1
    is_predicted_positive = col("predicted") == 1
    label_probability = when(is_positive, col("score")).otherwise(1 - col("score"))
    return (
        scored.select("doc_id", "score", "predicted")
        .join(_select_valid_labels(labels, label).distinct(), "doc_id")
        .agg(
            count("*").alias("n_docs"),
            avg((is_positive == is_predicted_positive).cast("int")).alias("accuracy"),
            avg(when(is_predicted_positive, col("target"))).alias("precision"),
            avg(when(is_positive, col("predicted"))).alias("recall"),
            avg(-log(greatest(label_probability, lit(_PROBABILITY_EPSILON)))).alias(
                "log_loss"
            ),
        )
    )


def _select_valid_labels(labels: DataFrame, label: str) -> DataFrame:
    """Select ``doc_id`` and the label, as ``target``, from rows with a non-null id and a label of 0 or 1."""
    targets = labels.select("doc_id", col(label).try_cast("double").alias("target"))
    return targets.filter("doc_id IS NOT NULL AND target IN (0, 1)")
