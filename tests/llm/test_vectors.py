"""Test embedding deduplication and top-k search against brute-force pairwise inner products."""

import math

import numpy as np
import pytest

from payloom.llm.embedding_dedup import group_similar_vectors
from payloom.llm.hnsw import HnswIndex
from payloom.llm.queries import (
    NEAREST_EMBEDDINGS_SQL,
    SIMILAR_EMBEDDINGS_SQL,
    nearest_embeddings,
    similar_embeddings,
)
from payloom.llm.top_k import aggregate_sorted_lists, top_inner_products
from tests.comparison import assert_rows
from tests.llm.corpora import assert_matches_sql, reference_components

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [1.0, math.nan]),
    (-4, [-math.inf, 1.0]),
]


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id, query in quantized.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, candidate))
            for vec_id, candidate in quantized.items()
        }
        ranked = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked[:k], 1)
        )


def test_hnsw_recall_increases_with_beam_width():
    rng = np.random.default_rng(0)
    vectors = normalize(rng.normal(size=(5000, 32)))
    queries = normalize(rng.normal(size=(200, 32)))
    index = HnswIndex.build(vectors)
    restored_index = HnswIndex.of_node_links(vectors, index.node_links())
    assert [len(links) for links in restored_index.layers] == [19, 312, 5000]
    assert all(map(np.array_equal, restored_index.layers, index.layers))
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :10, None]
    results = [
        restored_index.search(queries, beam_width)[0][:, None, :10]
        for beam_width in (10, 100)
    ]
    narrow_recall, wide_recall = (
        (ground_truth == nodes).any(axis=2).mean() for nodes in results
    )
    assert narrow_recall < wide_recall and wide_recall > 0.95


@pytest.mark.usefixtures("cluster_plans")
def test_groups_pairs_chains_exact_duplicates_and_large_cluster(embeddings):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.normal(size=(1200, 48)))
    cluster = base_vectors[0] + rng.normal(size=(900, 48)) * rng.uniform(
        0.005, 0.05, size=(900, 1)
    )
    borderline = base_vectors[1:400] + rng.normal(size=(399, 48)) * 0.047
    angles = np.arange(0.1, 4, 0.25)[:, None]
    chain = base_vectors[400] * np.cos(angles) + base_vectors[401] * np.sin(angles)
    vectors = rng.permutation(
        np.concatenate(
            [base_vectors, cluster, borderline, chain, [base_vectors[2]] * 40]
        )
    )
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    result = group_similar_vectors(
        embeddings(list(enumerate(vectors.tolist()))), min_shards=3
    )
    assert result.first().audit_recall >= 0.99
    assert_rows(
        result.drop("audit_recall"),
        [
            (node, int(adjacency[node].sum()), root, root == node)
            for node, root in components.items()
        ],
    )


def test_invalid_and_degenerate_vectors_have_no_matches(embeddings):
    unmatched = [
        *INVALID_VECTORS,
        (-5, [0.0, 0.0]),
        (-6, [0.0, -0.0]),
        (-7, []),
        (-8, [-1.0]),
    ]
    similar = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-302]),
        (2, [1e-300, 1e-302]),
        (3, [2.0]),
        (None, [1.0, 0.0]),
    ]
    assert_rows(
        group_similar_vectors(embeddings(unmatched + similar)).drop("audit_recall"),
        [(vec_id, 0, vec_id, True) for vec_id, _ in unmatched]
        + [(n, 2, 1, n == 1) for n in (1, 2, 3)],
    )


def test_sorted_list_scan_stops_early_once_top_k_is_final():
    vectors = np.floor(np.random.default_rng(2).normal(size=(1000, 8)) * 10)
    vectors[[7, 500]] = 900
    top_indices, depths = aggregate_sorted_lists(np.ones((1, 8)), vectors, 2)
    assert (top_indices.tolist(), depths.tolist()) == ([[7, 500]], [500])


@pytest.mark.parametrize(
    "spread", [0.005, 1.0, 1e6], ids=["many ties", "usual", "beyond doubles"]
)
def test_top_scores_are_exact_across_shards_and_blocks(embeddings, spread):
    vectors = np.random.default_rng(3).normal(size=(150, 4)) * spread
    rows = [
        *enumerate(vectors.tolist()),
        *((200 + i, vectors[0].tolist()) for i in range(70)),
    ]
    rows += [(300, [0.0] * 4), (301, [spread]), (302, [])]
    df = embeddings([*rows, rows[1], *INVALID_VECTORS, (None, [spread] * 4)])
    assert_rows(
        top_inner_products(df, df, 5, shard_rows=60, block_rows=100),
        reference_top_k(rows, 5),
    )


def test_fewer_than_k_candidates(embeddings):
    df = embeddings([(1, [0.5]), (2, [-0.001])])
    assert_rows(top_inner_products(df, df, 5), [(1, 1, 2, -128), (2, 1, 1, -128)])


def test_empty_tables(embeddings):
    assert group_similar_vectors(embeddings([])).collect() == []
    assert (
        top_inner_products(embeddings([(1, [1.0])]), embeddings([]), 5).collect() == []
    )
    assert (
        top_inner_products(embeddings([]), embeddings([(1, [1.0])]), 5).collect() == []
    )


def test_queries_on_sample_data(spark, small_tables):
    assert_matches_sql(
        similar_embeddings(spark, small_tables), SIMILAR_EMBEDDINGS_SQL, small_tables
    )
    assert_matches_sql(
        nearest_embeddings(spark, small_tables), NEAREST_EMBEDDINGS_SQL, small_tables
    )
