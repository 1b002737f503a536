"""Find documents that contain a benchmark item, verbatim or lightly edited.

Every item-sized window of a document is embedded by CGK random walks, and sampled positions of the embeddings are
looked up in hash tables of the items. The number of walks is calibrated to the target recall, and each collision is
verified by exact edit distance. The benchmark is the query set: it is sent to the tasks in blocks of bounded size,
and with a single block the documents aren't shuffled at all. With several, a first pass prefilters the corpus
against the whole benchmark, and only the remaining candidate documents are searched for each block.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from panelkit.llm.batches import split_ranges_by_size, make_text_udf
from panelkit.llm.benchmark_index import BenchmarkIndex, BenchmarkPrefilter
from panelkit.llm.cgk import MatchTolerance
from panelkit.llm.frames import (
    record,
    stored,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from panelkit.operators.reshape import union_all

# Characters of benchmark text per block. The index for one block takes about 45 MB.
BLOCK_CHARS = 8_000_000

# Items are hashed into about this many buckets per block, and the buckets are then packed into blocks.
_BUCKETS_PER_BLOCK = 64

# A low estimate, used to size the prefilter.
_CHARS_PER_WORD = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``matches`` and ``contaminated`` columns. ``benchmark`` must have the columns ``item_id`` and ``text``.

    For each item found in a document, ``matches`` has its ``item_id`` and the ``start``, exclusive ``end`` and
    word ``edits`` of the closest passage, sorted by ``item_id``. Case, punctuation and spacing are ignored. A
    benchmark of more than ``block_chars`` characters takes two passes over the documents, however large it is.

    Null texts and texts without words match nothing, on either side. Documents and items are never truncated.
    Duplicate documents are kept, and items are deduplicated. Empty ``docs`` produces no rows, and an empty benchmark
    produces no matches. Existing columns with the same names as the new ones are overwritten.
    """
    items = benchmark.select("item_id", text_or_empty("text").alias("text")).distinct()
    blocks = _split_into_blocks(items, block_chars)
    doc_text = text_or_empty(text)
    key = unique_column_name(docs, "row_key")
    matches_col = unique_column_name(docs, "earlier_matches")
    if len(blocks) == 1:
        matches = _make_search_udf(blocks[0], tolerance)(doc_text)
    else:
        row_key = sha2(
            concat_ws(" ", col(doc_id).cast("string"), sha2(doc_text, 256)), 256
        )
        is_candidate = _make_prefilter_udf(
            blocks, len(blocks) * block_chars // _CHARS_PER_WORD, tolerance
        )(doc_text)
        candidates = stored(
            docs.where(is_candidate).select(row_key.alias(key), doc_text.alias("text")),
            "suspects",
        )
        matches_df = union_all(
            stored(
                candidates.select(
                    key,
                    explode(_make_search_udf(block, tolerance)("text")).alias("match"),
                ),
                "matches",
            )
            for block in blocks
        )
        matches_df = stored(
            matches_df.groupBy(key).agg(collect_set("match").alias(matches_col)),
            "matches",
        )
        docs = docs.withColumn(key, row_key).join(matches_df, key, "left")
        matches = coalesce(matches_col, array())
    result = with_struct_fields(docs, record(matches=sort_array(matches))).drop(
        key, matches_col
    )
    return result.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving all columns unchanged."""
    rows = docs.select(
        struct("*").alias("row"), col(doc_id).alias("doc_id"), col(text).alias("text")
    )
    return (
        find_contamination(rows, benchmark, tolerance)
        .where("NOT contaminated")
        .select("row.*")
    )


def _split_into_blocks(items: DataFrame, block_chars: int) -> list[DataFrame]:
    """Split the items into one or more blocks, sized by their actual character counts."""
    char_count = coalesce(F.sum(length("text") + 1), lit(0))
    total_chars = items.agg(char_count).first()[0]
    if total_chars <= block_chars:
        return [items]
    items = stored(items, "benchmark")
    bucket = pmod(
        xxhash64("item_id", "text"),
        lit(_BUCKETS_PER_BLOCK * (total_chars // block_chars + 1)),
    )
    buckets, sizes = zip(*sorted(items.groupBy(bucket).agg(char_count).collect()))
    bucket_ranges = split_ranges_by_size(np.array(sizes), block_chars)
    return [
        items.where(bucket.between(buckets[start], buckets[stop - 1]))
        for start, stop in bucket_ranges
    ]


def _make_prefilter_udf(
    blocks: Sequence[DataFrame], n_words: int, tolerance: MatchTolerance
) -> Callable[[Column], Column]:
    """Build a UDF that flags texts that may contain an item from any block. Blocks are collected one at a time."""
    prefilter = BenchmarkPrefilter(n_words, tolerance)
    for block in blocks:
        prefilter.add([row.text for row in block.select("text").collect()])
    return make_text_udf(
        lambda texts: pa.array(prefilter.suspects(texts.to_pylist())), pa.bool_()
    )


def _make_search_udf(
    block: DataFrame, tolerance: MatchTolerance
) -> Callable[[Column | str], Column]:
    """Build a UDF that searches texts for the items in one block."""
    rows = block.collect()
    index = BenchmarkIndex(
        [row.item_id for row in rows], [row.text for row in rows], tolerance
    )
    id_field = ("item_id", to_arrow_type(block.schema["item_id"].dataType))
    return_type = pa.list_(
        pa.struct(
            [
                id_field,
                ("start", pa.int32()),
                ("end", pa.int32()),
                ("edits", pa.int32()),
            ]
        )
    )
    return make_text_udf(
        lambda texts: pa.array(index.search(texts.to_pylist()), return_type),
        return_type,
    )
