"""Cluster near-duplicate embeddings by cosine similarity, using one HNSW index per shard.

Identical vectors are deduplicated before being hash-partitioned into shards, so duplicates cannot cause skew.
Each pair of shards is processed in one task, where each shard's vectors query the other's index. The beam
width is doubled until a recall check against brute force passes, and candidates are verified in float64.
Tasks emit a link count and a single edge per vector rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from payloom.llm.arrays import UnionFind, RaggedArray, splitmix64
from payloom.llm.batches import (
    Columns,
    group_round_robin,
    hash_to_group,
    apply_per_group,
    apply_per_cogroup,
)
from payloom.llm.hnsw import HnswIndex
from payloom.llm.vectors import finite_vectors, to_padded_matrices
from payloom.operators.components import connected_components
from payloom.operators.joins import lookup
from payloom.sources.scratch import Workspace, materialize

_INITIAL_BEAM_WIDTH = 16

# Recall is measured on this many real queries, plus as many synthetic probes just above the threshold.
_RECALL_SAMPLE_SIZE = 256

# The index uses float32, so candidates up to this far below the threshold are also verified.
_ROUNDING_TOLERANCE = 1e-4

# Maximum number of cosine similarities held in memory at once.
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class _SearchHits:
    """Candidate matches from querying one shard's index with another shard's vectors."""

    queries: np.ndarray
    nodes: np.ndarray
    # Mask of saturated queries: every beam entry was a hit, so more matches may exist.
    crowded: np.ndarray
    recall: float


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    min_recall: float = 0.99,
    shard_rows: int = 50_000,
    min_shards: int = 4,
) -> DataFrame:
    """Link vectors with cosine similarity >= `threshold` and group them into connected components.

    Returns one row per `vec_id` with `n_links` (number of directly linked vectors), `component_id` (minimum id
    in the component), `kept` (whether this is that id) and `audit_recall` (lowest measured recall). There are no
    false positives. Each search direction must meet `min_recall`, and a link is lost only if both miss it.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Rows with a null
    id are dropped, duplicate ids count once, and shorter vectors are zero-padded. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    is_nonzero = F.exists("vector", lambda x: x != 0)
    with Workspace(embeddings.sparkSession) as workspace:
        vectors_df = workspace.store(finite_vectors(embeddings))
        grouped_df = (
            vectors_df.filter(is_nonzero)
            .groupBy("vector")
            .agg(F.min("vec_id"), F.count("*"))
        )
        distinct_df, count = workspace.store_measured(
            grouped_df.toDF("vector", "node", "copies"), F.count("*")
        )

        n_shards = max(min_shards, math.ceil(count / shard_rows))
        shards = group_round_robin(
            distinct_df.withColumn("shard", hash_to_group(n_shards, "node")),
            "shard",
            n_shards,
        )
        schema = "shard int, place int, node long, copies long, vector array<double>, links array<int>"
        index_df = workspace.store(apply_per_group(shards, _index_shard, schema))
        links_df = _query_shards(index_df, n_shards, threshold, min_recall)
        links_df, recall = workspace.store_measured(
            links_df, F.coalesce(F.min("recall"), F.lit(1.0))
        )

        roots_df = connected_components(links_df.select("node", "linked_to"))
        counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes_df = workspace.store(
            distinct_df.drop("vector")
            .join(counts_df, "node", "left")
            .join(roots_df, "node", "left")
        )
        # Only exact duplicates need the vector as a join key. Every other vector is its own node.
        members_df = lookup(
            vectors_df, distinct_df.filter("copies > 1").drop("copies"), ["vector"]
        )
        members_df = workspace.store(
            members_df.select("vec_id", F.coalesce("node", "vec_id").alias("node"))
        )
        component_id = F.coalesce("root", "node")
        return materialize(
            lookup(members_df, nodes_df, ["node"]).select(
                "vec_id",
                (
                    F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
                ).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
                F.lit(recall).alias("audit_recall"),
            )
        )


def _index_shard(shard: pa.Table) -> Columns:
    shard = shard.take(
        np.argsort(splitmix64(shard["node"].to_numpy().astype(np.uint64)))
    )
    graph = HnswIndex.build(_l2_normalize(*to_padded_matrices(shard["vector"])))
    columns = {name: shard[name] for name in shard.column_names}
    return {
        **columns,
        "place": np.arange(len(shard), dtype=np.int32),
        "links": graph.node_links().to_lists(),
    }


def _query_shards(
    index_df: DataFrame, n_shards: int, threshold: float, min_recall: float
) -> DataFrame:
    """Cogroup each shard with itself and every later shard, and find the links in each pair (tile)."""
    shard_id = F.col("shard")
    other_id = F.col("other")

    def group_by_tile(
        partner_ids: Column, first: Column, second: Column
    ) -> GroupedData:
        tile_id = (F.shiftright(second * (second + 1), 1) + first).alias("tile")
        replicated_df = index_df.withColumn("other", F.explode(partner_ids)).select(
            *index_df.columns, tile_id
        )
        return group_round_robin(replicated_df, "tile", n_shards * (n_shards + 1) // 2)

    return apply_per_cogroup(
        group_by_tile(F.sequence(shard_id, F.lit(n_shards - 1)), shard_id, other_id),
        group_by_tile(F.sequence(F.lit(0), shard_id), other_id, shard_id),
        partial(_link_shard_pair, threshold=threshold, min_recall=min_recall),
        "node long, n_links long, linked_to long, recall double",
    )


def _link_shard_pair(
    first: pa.Table, second: pa.Table, threshold: float, min_recall: float
) -> Columns:
    """Return the link count and local component root of each node linked across a pair of shards."""
    if not len(first) or not len(second):
        return {"node": [], "n_links": [], "linked_to": [], "recall": []}
    first = first.sort_by("place")
    second = second.sort_by("place")
    is_same_shard = first["shard"][0] == second["shard"][0]
    left, right = map(
        _l2_normalize, to_padded_matrices(first["vector"], second["vector"])
    )

    def search_shard(
        queries: np.ndarray, vectors: np.ndarray, shard: pa.Table
    ) -> _SearchHits:
        graph = HnswIndex.of_node_links(vectors, RaggedArray.of_lists(shard["links"]))
        return _search_with_recall_check(graph, queries, threshold, min_recall)

    forward = search_shard(left, right, second)
    reverse = forward if is_same_shard else search_shard(right, left, first)
    combined = first if is_same_shard else pa.concat_tables([first, second])
    copy_counts = combined["copies"].to_numpy()
    union_find = UnionFind(len(combined))
    n_links = np.zeros(len(combined), np.int64)
    for left_idx, right_idx in _iter_verified_pairs(
        left, right, forward, reverse, threshold
    ):
        right_idx = right_idx + (len(combined) - len(second))
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
        np.add.at(n_links, left_idx, copy_counts[right_idx])
        np.add.at(n_links, right_idx, copy_counts[left_idx])
        union_find.join(left_idx, right_idx)
    # Always emit the first node so that a tile with no links still reports its recall.
    nodes = combined["node"].to_numpy()
    output_idx = np.union1d(np.flatnonzero(n_links), [0])
    return {
        "node": nodes[output_idx],
        "n_links": n_links[output_idx],
        "linked_to": nodes[union_find.roots[output_idx]],
        "recall": np.full(len(output_idx), min(forward.recall, reverse.recall)),
    }


def _search_with_recall_check(
    graph: HnswIndex, queries: np.ndarray, threshold: float, min_recall: float
) -> _SearchHits:
    """Search with the smallest beam width that passes both recall checks, falling back to a full scan."""
    samples = (
        queries[:_RECALL_SAMPLE_SIZE],
        _generate_probe_queries(graph.vectors, threshold),
    )
    ground_truth = [
        sample.astype(np.float32) @ graph.vectors.T >= threshold for sample in samples
    ]
    beam = _INITIAL_BEAM_WIDTH
    while (
        recall := min(
            map(partial(_measure_recall, graph, beam, threshold), samples, ground_truth)
        )
    ) < min_recall:
        if beam >= len(graph.vectors):
            empty = np.empty(0, np.int64)
            return _SearchHits(empty, empty, np.ones(len(queries), bool), recall=1.0)
        beam *= 2
    query_idx = []
    nodes = []
    batch_size = max(1, _MAX_MATRIX_CELLS // beam)
    for start in range(0, len(queries), batch_size):
        candidates, similarities = graph.search(
            queries[start : start + batch_size], beam
        )
        is_hit = similarities >= threshold - _ROUNDING_TOLERANCE
        query_idx.append(np.nonzero(is_hit)[0] + start)
        nodes.append(candidates[is_hit])
    query_idx = np.concatenate(query_idx)
    return _SearchHits(
        query_idx,
        np.concatenate(nodes),
        np.bincount(query_idx, minlength=len(queries)) == beam,
        recall,
    )


def _measure_recall(
    graph: HnswIndex,
    beam: int,
    threshold: float,
    queries: np.ndarray,
    truth: np.ndarray,
) -> float:
    """Measure recall at this beam width. Saturated queries are excluded because they get a full scan."""
    nodes, similarities = graph.search(queries, beam)
    is_hit = similarities >= threshold - _ROUNDING_TOLERANCE
    n_found = (np.take_along_axis(truth, nodes, axis=1) & is_hit)[~is_hit[:, -1]].sum()
    n_expected = truth[~is_hit[:, -1]].sum()
    return float(n_found / n_expected) if n_expected else 1.0


def _generate_probe_queries(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Generate queries that barely match a random node, as real links are often too few to measure recall."""
    rng = np.random.default_rng(0)
    targets = vectors[rng.integers(len(vectors), size=_RECALL_SAMPLE_SIZE)].astype(
        np.float64
    )
    noise = rng.normal(size=targets.shape)
    noise = _l2_normalize(
        noise - (noise * targets).sum(axis=1, keepdims=True) * targets
    )
    cosine = min(1.0, threshold + _ROUNDING_TOLERANCE)
    return _l2_normalize(cosine * targets + math.sqrt(1 - cosine**2) * noise)


def _iter_verified_pairs(
    left: np.ndarray,
    right: np.ndarray,
    forward: _SearchHits,
    reverse: _SearchHits,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of distinct matching (left, right) indices, using brute force for saturated queries."""
    pairs = np.union1d(
        forward.queries << 32 | forward.nodes, reverse.nodes << 32 | reverse.queries
    )
    batch_size = max(1, _MAX_MATRIX_CELLS // left.shape[1])
    for start in range(0, len(pairs), batch_size):
        left_idx, right_idx = np.divmod(pairs[start : start + batch_size], 1 << 32)
        is_match = (left[left_idx] * right[right_idx]).sum(axis=1) >= threshold
        is_match &= ~forward.crowded[left_idx] & ~reverse.crowded[right_idx]
        yield left_idx[is_match], right_idx[is_match]
    for rows, columns in (
        (forward.crowded, np.ones(len(right), bool)),
        (~forward.crowded, reverse.crowded),
    ):
        rows = np.flatnonzero(rows)
        columns = np.flatnonzero(columns)
        right_block = right[columns].T
        batch_size = max(1, _MAX_MATRIX_CELLS // max(1, len(columns)))
        for start in range(0, len(rows), batch_size):
            left_idx, right_idx = np.nonzero(
                left[rows[start : start + batch_size]] @ right_block >= threshold
            )
            yield rows[left_idx + start], columns[right_idx]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize to unit length, first scaling by a power of two so squares don't overflow or underflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
