"""Exact top-k search by inner product, with no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Candidates are split into shards and queries into blocks, and each (block, shard) tile runs in one task.
Within a tile, each dimension is a list of the shard's components sorted by descending magnitude, which all
queries scan in lockstep. The last entry read bounds the magnitude of the unread entries, giving lower and
upper bounds on each score. A query terminates once no candidate outside its top k has an upper bound that
reaches the k-th lower bound, and only then are its k exact scores computed. The per-shard results are
merged into the global top k.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.llm.batches import (
    Columns,
    group_round_robin,
    hash_to_group,
    apply_per_cogroup,
)
from payloom.llm.vectors import finite_vectors, to_padded_matrices

# Maximum number of queries that share one set of active (not yet pruned) candidates.
_QUERY_BATCH_SIZE = 64


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    scale: float = 256,
    exclude_own_id: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` top candidates per query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantized to floor(scale * x), and the
    score is the exact inner product. A score that overflows a long raises an error. Ties go to the smaller id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated
    by id, and shorter vectors are zero-padded. Other columns are ignored. The result is empty if either
    input is empty.
    """
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    block_offset = hash_to_group(num_blocks, "vec_id") * num_shards
    shard_id = hash_to_group(num_shards, "vec_id")
    block_tiles = F.sequence(block_offset, block_offset + (num_shards - 1))
    shard_tiles = F.sequence(
        shard_id, F.lit(num_blocks * num_shards - 1), F.lit(num_shards)
    )
    grouped_queries, grouped_candidates = (
        group_round_robin(
            finite_vectors(df).dropna().withColumn("tile", F.explode(tiles)),
            "tile",
            num_blocks * num_shards,
        )
        for df, tiles in ((queries, block_tiles), (candidates, shard_tiles))
    )
    search = partial(_search_tile, k=k + exclude_own_id, scale=scale)
    matches = apply_per_cogroup(
        grouped_queries,
        grouped_candidates,
        search,
        "query_id long, vec_id long, score long",
    )
    if exclude_own_id:
        matches = matches.filter("query_id != vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def aggregate_sorted_lists(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` row indices and its scan depth. Ties go to the lower index."""
    num_vectors = len(vectors)
    dimensions = np.arange(vectors.shape[1])
    sorted_indices = np.argsort(-np.abs(vectors), axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, sorted_indices, axis=0)
    seen_values = np.zeros_like(vectors)
    unseen_mask = np.ones_like(vectors)
    # Scale scores by the shard size so that subtracting the row index only breaks ties.
    weights = queries * num_vectors
    top_indices = np.empty((len(queries), k), np.int64)
    depths = np.empty(len(queries), np.int64)
    batches = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / _QUERY_BATCH_SIZE)
    )
    pending = [(batch, np.arange(num_vectors)) for batch in batches]

    for start, stop in _scan_ranges(num_vectors):
        seen_values[sorted_indices[start:stop], dimensions] = sorted_values[start:stop]
        unseen_mask[sorted_indices[start:stop], dimensions] = 0
        unseen_bounds = np.abs(sorted_values[stop - 1])
        current, pending = pending, []
        for batch, active_indices in current:
            partial_scores = (
                weights[batch] @ seen_values[active_indices].T - active_indices
            )
            error_bounds = (np.abs(weights[batch]) * unseen_bounds) @ unseen_mask[
                active_indices
            ].T
            kth_lower_bound = np.partition(partial_scores - error_bounds, -k, axis=1)[
                :, -k, None
            ]
            candidate_mask = partial_scores + error_bounds >= kth_lower_bound
            done = candidate_mask.sum(axis=1) == k
            top_indices[batch[done]] = active_indices[
                np.nonzero(candidate_mask[done])[1]
            ].reshape(-1, k)
            depths[batch[done]] = stop
            if not done.all():
                pending.append(
                    (batch[~done], active_indices[candidate_mask[~done].any(axis=0)])
                )
        if not pending:
            break
    return top_indices, depths


def _scan_ranges(size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges that each cover half the remaining entries, since bounds only tighten near the end."""
    start = 0
    while start < size:
        stop = (start + size + 1) // 2
        yield start, stop
        start = stop


def _search_tile(block: pa.Table, shard: pa.Table, k: int, scale: float) -> Columns:
    k = min(k, len(shard))
    if not k or not len(block):
        return {"query_id": [], "vec_id": [], "score": []}
    shard = shard.sort_by("vec_id")
    queries, vectors = (
        np.floor(scale * matrix)
        for matrix in to_padded_matrices(block["vector"], shard["vector"])
    )
    # Doubles are fast but only exact up to 2^53, so fall back to Python integers for larger scores.
    if (np.abs(queries).sum(axis=1).max() * np.abs(vectors).max() + 1) * len(
        vectors
    ) >= 2**52:
        queries, vectors = map(np.frompyfunc(int, 1, 1), (queries, vectors))
    top_indices, _ = aggregate_sorted_lists(queries, vectors, k)
    scores = np.column_stack(
        [(queries * vectors[indices]).sum(axis=1) for indices in top_indices.T]
    )
    return {
        "query_id": np.repeat(block["vec_id"].to_numpy(), k),
        "vec_id": shard["vec_id"].to_numpy()[top_indices.ravel()],
        "score": scores.ravel().astype(np.int64),
    }
