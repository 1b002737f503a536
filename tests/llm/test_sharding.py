"""Test that shards are balanced, contiguous and deterministic, even when one text makes up a third of the corpus."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

from pyspark.sql.functions import col, expr, lit

from panelkit.llm import queries
from panelkit.llm.sharding import _sort_key, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
)


def shard_sizes(rows, size_fn=lambda row: len((row.text or "").encode()) + 1):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += size_fn(row)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def make_numbered_documents(spark, n_rows, text_expr):
    return spark.range(n_rows).select(
        col("id").alias("doc_id"), expr(text_expr).alias("text")
    )


def test_sample_corpus_shards_are_balanced(spark, corpus_folder, sample_texts):
    rows = queries.shard_assignments(spark, corpus_folder).collect()
    expected = {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sample_texts.items()
    }
    assert len(rows) == len(expected) and {tuple(row)[:4] for row in rows} == expected
    sizes = shard_sizes(rows, lambda row: row.size)
    max_deviation = max(0.04 * sizes.total() / 8, max(row.size for row in rows))
    assert sorted(sizes) == list(range(8)) and all(
        abs(size - sizes.total() / 8) <= max_deviation for size in sizes.values()
    )


def test_sample_corpus_text_is_shuffled_to_shards(spark, corpus_folder):
    plan = (
        queries.shard_assignments(spark, corpus_folder)
        ._jdf.queryExecution()
        .sparkPlan()
    )
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    assert "text" in list(plan.schema().fieldNames())
    assert {"size", "text_crc32"}.isdisjoint(plan.schema().fieldNames())


def test_shards_meet_tight_tolerance_in_one_shuffle_regardless_of_partitioning(spark):
    docs = make_numbered_documents(
        spark, 30_000, "concat(id, repeat('x', int(id % 20)))"
    )
    sharded = assign_shards(docs, 5, tolerance=0.0002)
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    rows = collect_sorted_by_id(sharded)
    sizes = shard_sizes(rows)
    assert all(abs(size * 5 / sizes.total() - 1) <= 0.0004 for size in sizes.values())
    assert (
        collect_sorted_by_id(assign_shards(docs.repartition(3), 5, tolerance=0.0002))
        == rows
    )


def test_zero_tolerance_boundaries_match_global_sort_and_prefix_sum(spark):
    docs = make_numbered_documents(
        spark, 20_000, "concat(id, repeat('x', int(id % 97)))"
    )
    sorted_rows = docs.orderBy(_sort_key(col("text"), col("doc_id"))).collect()
    prefix_sums = [0, *accumulate(len(row.text) + 1 for row in sorted_rows)]
    boundaries = [
        min(
            range(len(prefix_sums)),
            key=lambda i: abs(prefix_sums[i] - shard * prefix_sums[-1] / 7),
        )
        for shard in range(8)
    ]
    expected = [
        (row.doc_id, shard, slot)
        for shard, (start, stop) in enumerate(pairwise(boundaries))
        for slot, row in enumerate(sorted_rows[start:stop])
    ]
    assert collect_sorted_by_id(
        assign_shards(docs, 7, tolerance=0).drop("text")
    ) == sorted(expected)


def test_only_oversized_duplicate_groups_are_split_across_shards(spark):
    rows = assign_shards(
        make_numbered_documents(
            spark, 9000, "if(id % 3 = 0, 'copy', string(1000 + id div 6))"
        ),
        8,
    ).collect()
    sizes = shard_sizes(rows)
    assert all(abs(size * 8 / sizes.total() - 1) <= 0.04 for size in sizes.values())
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == ["copy"]


def test_edge_case_rows_conflicting_columns_and_empty_tables(spark):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "y" * 2_000_000])
    docs = with_conflicting_columns(
        docs.union(docs).union(docs.withColumn("doc_id", lit(None))),
        "piece",
        "key",
        "shard",
    )
    rows = assign_shards(docs, 40).collect()
    assert len(rows) == 27 and {(row.piece, row.key) for row in rows} == {
        ("mine", "mine")
    }
    assert set(shard_sizes(rows)) <= set(range(40))
    assert assign_shards(make_documents(spark, []), 8).collect() == []


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharded = assign_shards(make_numbered_documents(spark, 300, "string(id)"), 3)
    write_shards(sharded, str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert collect_sorted_by_id(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded.columns)
    ) == collect_sorted_by_id(sharded)
