"""Corpus-wide totals for keys too numerous to store as rows, such as one key per few bytes of text.

Rows are partitioned into blocks. Each block pre-aggregates its keys and sends one packet to every shard of
the key space, with eight bytes per distinct key. Each shard merges its packets and returns totals only for
keys that occur more than once. Even a hot key therefore costs just one record per block.

Within a shard, keys are identified by 32 bits. The rare keys that collide are summed together, consistently
across blocks: a total may be overestimated but never underestimated, and is the same wherever the key occurs.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payloom.llm.arrays import lookup_sorted, run_bounds
from payloom.llm.batches import (
    Columns,
    group_round_robin,
    apply_per_group,
    apply_per_cogroup,
)
from payloom.llm.packets import Route, get_receiver, choose_route

# Sentinel total for a key that occurs only once in the corpus.
SINGLETON = -1

# Maps each key to its corpus-wide total modulo 2^31, or to SINGLETON.
TotalsLookup = Callable[[np.ndarray], np.ndarray]

# Record layout: 32 bits of the key, a 31-bit total, and a 1-bit flag set if the key is repeated.
_LOW_HALF, _AMOUNT = (1 << 32) - 1, (1 << 31) - 1


def with_corpus_totals(
    df: DataFrame,
    n_blocks: int,
    extract_occurrences: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    compute: Callable[[pa.Table, TotalsLookup], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each block, passing it a lookup of the corpus-wide totals of the block's keys.

    `df` must have a `block` column with values below `n_blocks`. `extract_occurrences` returns a block's keys,
    as 64-bit hashes, and the amount each occurrence adds to its key's total.
    """
    route = choose_route(n_blocks)

    def aggregate_block(block: pa.Table) -> Columns:
        keys, amounts = extract_occurrences(block)
        addresses = _shard_addresses(keys, n_blocks)
        order = np.argsort(addresses)
        bounds = run_bounds(addresses[order])
        addresses = addresses[order[bounds[:-1]]]
        sums = np.add.reduceat(amounts[order].astype(np.uint64), bounds[:-1])
        records = (addresses << 32) | ((sums & _AMOUNT) << 1) | (np.diff(bounds) > 1)
        return route.pack(block["block"][0].as_py(), addresses >> 32, records)

    def compute_with_totals(block: pa.Table, responses: pa.Table) -> Columns:
        shard_ids, records = route.unpack(responses)
        addresses = (shard_ids << 32) | (records >> 32)
        totals = _unpack_amounts(records).astype(np.int64)
        return compute(
            block,
            lambda keys: lookup_sorted(
                addresses, totals, _shard_addresses(keys, n_blocks), SINGLETON
            ),
        )

    grouped = group_round_robin(df, "block", n_blocks)
    block_totals = apply_per_group(grouped, aggregate_block, route.schema)
    corpus_totals = apply_per_group(
        route.deliver(block_totals),
        partial(_aggregate_shard_totals, route=route),
        route.schema,
    )
    return apply_per_cogroup(
        grouped, route.deliver(corpus_totals), compute_with_totals, schema
    )


def _aggregate_shard_totals(reports: pa.Table, route: Route) -> Columns:
    """Merge one shard's partial sums and send each block the totals of its repeated keys."""
    block_ids, records = route.unpack(reports)
    order = np.argsort(records)
    sorted_records = records[order]
    bounds = run_bounds(sorted_records >> 32)
    first_records = sorted_records[bounds[:-1]]
    counts = np.diff(bounds)
    totals = np.add.reduceat(_unpack_amounts(sorted_records), bounds[:-1]) & _AMOUNT
    responses = np.empty_like(records)
    responses[order] = np.repeat(
        (first_records >> 32 << 32)
        | (totals << 1)
        | (first_records & 1)
        | (counts > 1),
        counts,
    )
    is_repeated = (responses & 1).astype(bool)
    return route.pack(
        get_receiver(reports), block_ids[is_repeated], responses[is_repeated]
    )


def _shard_addresses(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each key's shard ID into the upper 32 bits and its ID within that shard into the lower 32."""
    return ((keys >> 32) * n_shards >> 32 << 32) | (keys & _LOW_HALF)


def _unpack_amounts(records: np.ndarray) -> np.ndarray:
    return (records >> 1) & _AMOUNT
