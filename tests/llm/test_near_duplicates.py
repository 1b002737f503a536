"""Tests for near-duplicate clustering against an all-pairs reference, and for the Hamming index recall guarantee."""

import random
import string
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm import frames, near_duplicates, queries
from panelkit.llm.components import connected_components
from panelkit.llm.minhash import (
    SimilarityConfig,
    build_shingle_sets,
    compute_signatures,
)
from panelkit.llm.near_duplicates import (
    _compare_blocks,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    collect_sorted_by_id,
    make_documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(texts, threshold_percent):
    word_lists = [split_words((text or "").translate(LOWER)) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and labels[i] != labels[j]
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def mutate_words(words, n_changes, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"w{rng.randrange(10**6)}"
    return words


def test_sample_corpus_clusters_match_sql(spark, corpus_folder):
    clusters_df = queries.near_duplicate_groups(spark, corpus_folder)
    assert_matches_statement(
        clusters_df, corpus_folder, "documents", "near_duplicate_groups"
    )


def test_edge_case_texts_and_pairs_near_threshold_match_brute_force(spark):
    words = generate_words(1, 24)
    long_doc_words = generate_words(2, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nC",
        "a b c",
        "É b c",
        "é b c",
        "a b c d e",
        "a a a a a a",
        "a a a a a",
    ]
    texts += map(
        " ".join,
        [
            words,
            words[:21],
            generate_words(3, 24),
            generate_words(3, 20),
            long_doc_words,
            long_doc_words[100:],
        ],
    )
    expected = brute_force_clusters(texts, 85)
    assert [row[3] for row in expected[-6:]] == [True, False, True, True, True, False]
    assert (
        list(
            map(
                tuple,
                collect_sorted_by_id(
                    group_near_duplicates(
                        make_documents(spark, texts), SimilarityConfig(85)
                    )
                ),
            )
        )
        == expected
    )


def test_splitting_candidate_groups_into_blocks_preserves_clusters(spark):
    rng = random.Random(5)
    dense_group = [
        mutate_words(generate_words(1, 120), rng.choice([1, 1, 1, 2, 3]), rng)
        for _ in range(150)
    ]
    sparse_group = [mutate_words(generate_words(2, 120), 2, rng) for _ in range(80)]
    sparse_group += [
        mutate_words(words, 1, rng) for words in sparse_group[:40] + dense_group[:60]
    ]
    chain = [generate_words(3, 400)[start : start + 100] for start in range(0, 300, 6)]
    texts = list(map(" ".join, dense_group + sparse_group + chain))
    rng.shuffle(texts)
    clusters_df = group_near_duplicates(
        make_documents(spark, texts), block_shingles=4000
    )
    assert list(map(tuple, collect_sorted_by_id(clusters_df))) == brute_force_clusters(
        texts, 80
    )


def make_near_duplicate_variants(n_groups: int) -> list[list[str]]:
    """Return variants of one text with a pairwise Jaccard similarity of 83%."""
    words = generate_words(1, 224)
    edit_positions = [(10 + 40 * group, 30 + 40 * group) for group in range(n_groups)]
    return [
        [f"v{i}" if i in positions else word for i, word in enumerate(words)]
        for positions in edit_positions
    ]


@pytest.mark.parametrize("n_groups, n_docs", [(2, 600), (5, 1200)])
def test_clusters_just_below_threshold_shuffle_no_text_in_second_pass(
    spark, monkeypatch, n_groups, n_docs
):
    original_second_pass = near_duplicates._second_meetings
    shuffled_row_counts = []

    def spy_second_pass(assignments_df):
        home_df, replicated_df = original_second_pass(assignments_df)
        shuffled_row_counts.append(home_df.count() + replicated_df.count())
        return home_df, replicated_df

    monkeypatch.setattr(near_duplicates, "_second_meetings", spy_second_pass)
    variants = make_near_duplicate_variants(n_groups)
    texts = [
        " ".join([*variants[doc_id % n_groups], f"copy{doc_id}"])
        for doc_id in range(n_docs)
    ]
    clusters_df = group_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(85), block_shingles=25_000
    )
    assert [row.component_id for row in collect_sorted_by_id(clusters_df)] == [
        doc_id % n_groups for doc_id in range(n_docs)
    ]
    assert shuffled_row_counts == [0]


def test_finds_single_edge_between_similar_clusters(spark):
    variants = make_near_duplicate_variants(3)
    suffix = generate_words(2, 30)
    texts = [[*variants[doc_id % 3], f"copy{doc_id}"] for doc_id in range(450)] + [
        variants[1] + suffix,
        variants[2] + suffix,
    ]
    texts = list(map(" ".join, texts))
    expected = brute_force_clusters(texts, 85)
    assert {row[2] for row in expected} == {0, 1}
    clusters_df = group_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(85), block_shingles=15_000
    )
    assert list(map(tuple, collect_sorted_by_id(clusters_df))) == expected


@pytest.mark.parametrize("resident, first, second", list(permutations(range(3))))
def test_block_member_connects_dissimilar_replicated_docs_in_any_id_order(
    spark, resident, first, second
):
    words = generate_words(1, 124)
    text_by_node = {
        resident: " ".join(words[6:110]),
        first: " ".join(words[:104]),
        second: " ".join(words[12:116]),
    }
    assert all(
        is_kept
        for *_, is_kept in brute_force_clusters(
            [text_by_node[first], text_by_node[second]], 85
        )
    )
    rows = [
        dict(family=0, block=0, component=node, visits=node != resident, text=text)
        for node, text in text_by_node.items()
    ]
    edges = list(
        _compare_blocks(
            [pa.RecordBatch.from_pylist(rows)],
            SimilarityConfig(85),
            among_residents=False,
        )
    )
    component_by_node = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = [
        label
        for _, _, label, _ in brute_force_clusters(
            [text_by_node[node] for node in range(3)], 85
        )
    ]
    assert (
        [component_by_node.get(node, node) for node in range(3)]
        == expected
        == [0, 0, 0]
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(85),
        SimilarityConfig(80, chunk_errors=2),
        SimilarityConfig(90, chunk_errors=0),
    ],
)
def test_signatures_within_max_distance_always_share_a_probe(similarity):
    probes = [
        {position for start, stop in probe for position in range(start, stop)}
        for probe in similarity.probes()
    ]
    rng = random.Random(0)
    distance = similarity.max_distance
    evenly_spaced_errors = [
        similarity.hashes * error // distance for error in range(distance)
    ]
    for errors in [
        evenly_spaced_errors,
        *(rng.sample(range(similarity.hashes), distance) for _ in range(500)),
    ]:
        assert any(probe.isdisjoint(errors) for probe in probes)


def test_signature_distances_follow_binomial_distribution():
    similarity = SimilarityConfig(80)
    texts = [
        " ".join(generate_words(seed, length))
        for seed in range(1000)
        for length in (54, 44)
    ]
    signatures = compute_signatures(build_shingle_sets(pa.array(texts), 5), similarity)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * 96, abs=0.5)
    assert distances.std() == pytest.approx(np.sqrt(0.16 * 96), rel=0.1)
    assert distances.max() <= similarity.max_distance


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain_nodes = random.Random(2).sample(range(1, 200), 199)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
    ]
    component_by_node = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert component_by_node == dict.fromkeys(range(2, 200), 1) | dict.fromkeys(
        [*range(1001, 1400), 1500], 1000
    )


def test_keeps_one_row_per_cluster_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    text = " ".join(generate_words(1, 60))
    similar_text = " ".join(generate_words(1, 58))
    rows = [
        (3, text),
        (3, text),
        (4, similar_text),
        (4, similar_text),
        (5, text),
        (None, text),
        (6, None),
        (7, "other"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "node",
        "kept",
        "listed",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "3",
        "6",
        "7",
        "None",
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
