"""Small synthetic corpora and test helpers."""

import random
import re

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panelkit.llm.queries import get_reference_sql

# Inputs that commonly break text parsers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "  Two  spaces\r\nand\ta NUL \x00 here ",
    "İstanbul ΟΔΟΣ Straße e\u0301 ﬁ \u00a0\u2028\x1f\x85 ▁mark",
    "日本語のテキスト、数字１２３ 🙂👩\u200d💻 \U0010ffff",
    "x" * 3000,
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(n_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ID."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in names})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def assert_matches_statement(
    actual_df: DataFrame, folder: str, table: str, query_name: str
) -> None:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        connection.execute(get_reference_sql(query_name)).fetchall()
    )
