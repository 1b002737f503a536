"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve the
input schema. Null or empty texts fail the first stage's word count rule, duplicate rows are dropped by the second, and
empty input produces empty output. Deduplication keeps the smallest id, and texts are never truncated. Extra columns
pass through, unless their names collide with a column added by the last stage, such as ``score`` or ``n_tokens``, in
which case they are overwritten.

Train on ``library_ids``, the tokenizer's own encoding, whenever the model will be used with that tokenizer.
``token_ids`` and its alternatives are the best paths of the piece lattice, which usually differ from it for BPE models.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from panelkit import build_session
from panelkit.llm.decontamination import drop_contaminated
from panelkit.llm.frames import stored
from panelkit.llm.near_duplicates import drop_near_duplicates
from panelkit.llm.pieces import encode_pieces
from panelkit.llm.quality import drop_low_quality
from panelkit.llm.queries import PIECE_MODEL, read_corpus_table
from panelkit.llm.secret_scan import redact_secrets
from panelkit.workspace import make_unique_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. The full ledger is saved to the shared directory for other policies."""
    return drop_low_quality(docs, ledger_path=make_unique_path(spark, "quality-ledger"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if the column is present."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best segmentations and the tokenizer library's encoding."""
    return encode_pieces(docs, PIECE_MODEL, with_library_ids=True).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
