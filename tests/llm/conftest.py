"""Shared sample corpus and tokenizer fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus_folder) -> dict[int, str]:
    """Return the sample texts keyed by document ID."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
