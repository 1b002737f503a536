"""Group near-duplicate documents using a multi-index Hamming join on b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Split each signature into enough chunks that two signatures within the distance threshold match in at least
   one chunk, up to the allowed mismatches. Each combination of mismatches yields a key, so such a pair shares a key.
3. Bucket documents by key. Overlapping buckets are merged into a candidate group (``family``), so each text is
   shuffled about once rather than once per key. Groups too large for one task are split into blocks.
4. In each task, filter by signature distance, verify edges on the full shingle sets, and emit only a spanning forest.
5. In multi-block groups, replicate documents to the other blocks. Members of the group's largest component can
   skip replication, as can members of other large components that :mod:`panelkit.llm.rival_groups` proves to be
   dissimilar. This keeps the work linear for large clusters of near duplicates.

Within a block, build-side rows (residents) are held in memory and stream-side rows (visitors) are compared with
them. Candidate pairs are never materialized as rows, and no candidates are dropped by a cap.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    when,
    xxhash64,
)

from panelkit.llm.batches import (
    SLICE_BYTES,
    iter_batches,
    byte_lengths,
    split_ranges_by_size,
    make_text_udf,
)
from panelkit.llm.components import connected_components
from panelkit.llm.frames import (
    materialize_ids,
    literal_array,
    stored,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from panelkit.llm.minhash import (
    ComparisonBlock,
    SimilarityConfig,
    Sketch,
    build_shingle_sets,
    compute_signatures,
)
from panelkit.llm.rival_groups import MAX_RIVALS, find_cross_group_candidates
from panelkit.operators.hot_keys import spread
from panelkit.workspace import materialize, materialize_with_metrics

# Upper bound on the average number of shingles per block. Uses about 60 MB of task memory.
BLOCK_SHINGLES = 1_000_000

# Per-document overhead, in shingles, so that the number of documents per block is bounded too.
_DOCUMENT_WEIGHT = 250

# The first pass replicates a sample of each group to all of its blocks to connect their components.
# The expected sample size is this count or this fraction of a block, whichever is larger.
_SCOUTS, _SCOUT_SHARE = 32, 0.125

# Members of components smaller than this never skip replication.
_LARGE_COMPONENT = 16

# Approximate maximum ratio of stream-side to build-side rows for a block in one task.
_SHIFT = 4

_SKETCH_TYPE = pa.struct(
    [("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())]
)
_LINKS_SCHEMA = pa.schema([("node", pa.int64()), ("component", pa.int64())])


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    ``component_id`` is the smallest id in the connected component of near duplicates, and that document is
    kept. ``block_shingles`` affects task memory but never the result.

    Rows with a null text, no words or a null id match nothing and are kept. Duplicate input rows are duplicated
    in the output. Different texts with the same id are all compared, which can merge their components.
    Texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col(doc_id).cast("long").alias("node"), text_or_empty(text).alias("text")
    )
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity=similarity), _SKETCH_TYPE
    )
    sketches = materialize(
        with_struct_fields(texts, sketch_udf("text"))
        .drop("text")
        .withColumn(
            "digest",
            when(col("node").isNotNull() & (col("n_shingles") > 0), col("digest")),
        )
    )
    distinct = sketches.filter("digest IS NOT NULL").groupBy(
        "digest", "n_shingles", "signature"
    )
    distinct = materialize(spread(distinct.agg(F.min("node").alias("node")), "node"))

    groups = _assign_candidate_groups(_build_index_keys(distinct, similarity)).join(
        distinct.select("node", "n_shingles"), "node"
    )
    components = _components(_assign_blocks(groups, block_shingles), texts, similarity)

    canonical_ids = distinct.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("lead")
    )
    component = coalesce("lead", "node")
    return sketches.join(canonical_ids, "digest", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`group_near_duplicates` with all columns, deduplicating repeated rows."""
    keep_flags = (
        materialize(
            group_near_duplicates(docs, similarity, doc_id=doc_id, text=text).select(
                "doc_id", "kept"
            )
        )
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    )
    duplicates = materialize(keep_flags.filter("NOT kept OR rows > 1"))
    join_key = unique_column_name(docs, "listed")
    join_condition = col(doc_id).cast("long") == col(join_key)
    dropped_or_repeated_ids, _ = materialize_ids(
        duplicates.select(col("doc_id").alias(join_key))
    )
    repeated_ids, n_repeated = materialize_ids(
        duplicates.filter("kept").select(col("doc_id").alias(join_key))
    )
    unique_docs = docs.join(dropped_or_repeated_ids, join_condition, "left_anti")
    if not n_repeated:
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_ids, join_condition, "left_semi").dropDuplicates(
            [doc_id, text]
        )
    )


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    sets = build_shingle_sets(texts, similarity.shingle_words)
    rows = zip(
        map(len, sets),
        map(xxhash.xxh3_128_digest, sets),
        map(bytes, compute_signatures(sets, similarity)),
    )
    return pa.array(list(rows), _SKETCH_TYPE)


def _build_index_keys(distinct: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one ``key`` per ``node`` and probe by hashing the signature bytes that the probe requires to match."""
    range_indices = range(similarity.chunk_errors + 1)
    probes = [
        [
            value
            for start, stop in probe
            for value in (2 * start + 1, 2 * (stop - start))
        ]
        for probe in similarity.probes()
    ]
    probe = col("probe")
    key_parts = (
        substring("signature", probe[2 * i], probe[2 * i + 1]) for i in range_indices
    )
    exploded = distinct.select(
        "node", "signature", explode(literal_array(probes, "array<int>")).alias("probe")
    )
    return exploded.select(xxhash64(probe, *key_parts).alias("key"), "node")


def _assign_candidate_groups(keys: DataFrame) -> DataFrame:
    """Return (``family``, ``node``) rows such that any two nodes that share a key also share a candidate group.

    Each bucket is assigned whole to one group, identified by the smallest id in any overlapping bucket. The small
    side of each join is materialized first, so both sides are plain shuffles and Spark can split skewed keys.
    """
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("family"), count("*").alias("size")
    )
    members = materialize(
        keys.join(materialize(buckets.filter("size > 1").drop("size")), "key")
    )
    node_groups = members.groupBy("node").agg(F.min("family").alias("family"))
    members = members.drop("family")
    bucket_groups = materialize(
        members.join(node_groups, "node")
        .groupBy("key")
        .agg(F.min("family").alias("family"))
    )
    return members.join(bucket_groups, "key").select("family", "node").distinct()


def _assign_blocks(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Hash each group member to a ``block`` and add the group's ``blocks`` and ``members`` counts."""
    groups = materialize(groups)
    n_blocks = ceil(F.sum(col("n_shingles") + _DOCUMENT_WEIGHT) / block_shingles)
    sizes = groups.groupBy("family").agg(
        least(n_blocks, count("*")).alias("blocks"), count("*").alias("members")
    )
    sized_groups = groups.drop("n_shingles").join(materialize(sizes), "family")
    return sized_groups.withColumn("block", pmod(xxhash64("node"), "blocks"))


def _components(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute connected components over the verified edges of all groups, given block assignments ``seats``."""
    seats, metrics = materialize_with_metrics(
        seats, in_split_families=count_if(col("blocks") > 1)
    )
    candidate_ids, _ = materialize_ids(seats.select("node").distinct())
    texts = stored(
        texts.join(candidate_ids, "node", "left_semi").distinct(), "candidate-texts"
    )

    def find_edges(
        build_side: DataFrame, stream_side: DataFrame, among_residents: bool
    ) -> DataFrame:
        columns = ("family", "block", "node", "component")
        block_rows = build_side.select(*columns, lit(False).alias("visits"))
        block_rows = block_rows.union(stream_side.select(*columns, lit(True)))
        partitioned = spread(block_rows.join(texts, "node"), "family", "block")
        ordered = partitioned.sortWithinPartitions("family", "block", "visits")
        compare = partial(
            _compare_blocks, similarity=similarity, among_residents=among_residents
        )
        return ordered.mapInArrow(
            lambda batches: iter_batches(compare(batches), _LINKS_SCHEMA),
            "node long, component long",
        )

    singletons = seats.withColumn("component", col("node"))
    sample_size = greatest(lit(_SCOUTS), _SCOUT_SHARE * col("members") / col("blocks"))
    sample = singletons.filter(
        pmod(xxhash64("node", "family"), "members") < sample_size
    )
    components = connected_components(
        find_edges(
            singletons,
            _replicate_to_blocks(sample, col("blocks")),
            among_residents=True,
        )
    )
    if not metrics["in_split_families"]:
        return components

    multi_block = seats.filter("blocks > 1").join(components, "node", "left")
    multi_block = _with_skip_replication_flag(
        materialize(multi_block.withColumn("component", coalesce("component", "node"))),
        texts,
        similarity,
    )
    build_side, stream_side = _second_meetings(materialize(multi_block))
    return connected_components(
        components.union(find_edges(build_side, stream_side, among_residents=False))
    )


def _with_skip_replication_flag(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add the ``stays`` flag for rows that can skip replication. No two flagged rows can link different components."""
    rank = row_number().over(
        Window.partitionBy("family").orderBy(desc("count"), "component")
    )
    sizes = (
        seats.groupBy("family", "component")
        .count()
        .filter(col("count") >= _LARGE_COMPONENT)
    )
    large_components = sizes.withColumn("rank", rank).filter(col("rank") <= MAX_RIVALS)
    n_large = count("*").over(Window.partitionBy("family")).alias("rivals")
    large_components, _ = materialize_ids(
        large_components.select(
            "family", "component", (col("rank") - 1).alias("bit"), n_large
        )
    )
    seats = seats.join(large_components, ["family", "component"], "left")
    if large_components.filter("rivals > 1").isEmpty():
        return seats.withColumn("stays", isnotnull("bit"))
    candidates = find_cross_group_candidates(
        seats.filter("rivals > 1").join(texts, "node"), similarity
    )
    seats = seats.join(
        candidates.withColumn("is_unsettled", lit(True)), ["family", "node"], "left"
    )
    return seats.withColumn(
        "stays", expr("bit <=> 0 OR bit IS NOT NULL AND is_unsettled IS NULL")
    )


def _second_meetings(seats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the build and stream sides for the second comparison pass.

    They cover every cross-block pair in a group, unless both rows have ``stays`` set. Blocks with a large stream
    side are salted: the build side is replicated per salt, and each replica receives a share of the stream side.
    """
    counts = seats.groupBy("family", "members").agg(count_if("stays").alias("majority"))
    majorities, _ = materialize_ids(
        counts.filter("2 * majority > members").drop("members")
    )
    replicated_fraction = 1 - coalesce("majority", lit(0)) / col("members")
    seats = seats.join(majorities, "family", "left").withColumn(
        "shifts", ceil(replicated_fraction * col("blocks") / _SHIFT)
    )
    seats = seats.filter("shifts > 0")

    def salt_blocks(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn("shift", salt).withColumn(
            "block", col("block") * col("shifts") + col("shift")
        )

    # Unless a majority can skip replication, all rows are replicated, so each pair only needs one direction.
    block_limit = when(col("majority").isNull(), col("block")).otherwise(col("blocks"))
    return (
        salt_blocks(seats, explode(sequence(lit(0), col("shifts") - 1))),
        salt_blocks(
            _replicate_to_blocks(
                seats.filter("majority IS NULL OR NOT stays"), block_limit
            ),
            pmod(F.hash("node"), "shifts"),
        ),
    )


def _replicate_to_blocks(df: DataFrame, block_limit: Column) -> DataFrame:
    """Replicate each row to every ``block`` below ``block_limit`` except its own."""
    other_blocks = F.filter(
        sequence(lit(0), block_limit),
        lambda block: (block < block_limit) & (block != col("block")),
    )
    return spread(df.filter("blocks > 1"), "node").withColumn(
        "block", explode(other_blocks)
    )


def _compare_blocks(
    batches: Iterable[pa.RecordBatch],
    similarity: SimilarityConfig,
    among_residents: bool,
) -> Iterator[tuple[int, int]]:
    """Yield the edges in each block of a partition. Build-side rows come first and are buffered; the rest stream."""
    max_distance = similarity.max_distance
    for _, block_rows in groupby(
        _iter_sketch_rows(batches, similarity), itemgetter(0, 1)
    ):
        block = None
        for is_stream_side, rows in groupby(block_rows, itemgetter(2)):
            sketches = map(itemgetter(3), rows)
            if not is_stream_side:
                block = ComparisonBlock(list(sketches), similarity, max_distance)
                if among_residents:
                    block.link_residents()
                    yield from block.take_merges()
            elif block:
                for sketch in sketches:
                    block.link_visitor(sketch)
                    yield from block.take_merges()


def _iter_sketch_rows(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield ``family``, ``block``, ``visits`` and a :class:`Sketch` for each row with at least one word."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            byte_lengths(batch["text"]), SLICE_BYTES
        ):
            batch_slice = batch[start:stop]
            sets = build_shingle_sets(batch_slice["text"], similarity.shingle_words)
            sketches = map(
                Sketch,
                batch_slice["component"].to_pylist(),
                sets,
                compute_signatures(sets, similarity),
            )
            rows = zip(
                *(
                    batch_slice[name].to_pylist()
                    for name in ("family", "block", "visits")
                ),
                sketches,
            )
            yield from (row for row in rows if len(row[3].shingles))
