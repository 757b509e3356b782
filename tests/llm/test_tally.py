"""Test corpus-wide totals against an in-memory count, with both direct and relayed packet routing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payloom.llm import packets
from payloom.llm.arrays import splitmix64
from payloom.llm.batches import hash_to_group
from payloom.llm.queries import near_copies, repeated_bytes
from payloom.llm.tally import SINGLETON, with_corpus_totals
from tests.comparison import assert_rows


def compute_corpus_totals(df, num_blocks):
    def hash_keys(block):
        return splitmix64(block["key"].to_numpy().astype(np.uint64))

    return with_corpus_totals(
        df.withColumn("block", hash_to_group(num_blocks, "id")),
        num_blocks,
        lambda block: (hash_keys(block), np.full(len(block), 3)),
        lambda block, lookup_totals: {
            "id": block["id"],
            "total": lookup_totals(hash_keys(block)),
        },
        "id long, total long",
    )


@pytest.mark.parametrize(
    "blocks, most_direct", [(1, 1), (23, 23), (23, 1), (16, 1), (2, 1)]
)
def test_totals_with_skewed_key(spark, monkeypatch, blocks, most_direct):
    monkeypatch.setattr(packets, "MOST_DIRECT_GROUPS", most_direct)
    keys = [0 if row_id % 3 == 0 else row_id % 2000 for row_id in range(3000)]
    df = spark.range(3000).withColumn("key", F.expr("if(id % 3 = 0, 0, id % 2000)"))
    counts = Counter(keys)
    expected = [
        (row_id, 3 * counts[key] if counts[key] > 1 else SINGLETON)
        for row_id, key in enumerate(keys)
    ]
    assert_rows(compute_corpus_totals(df, blocks), expected)


@pytest.mark.parametrize("size", [0, 40])
def test_relayed_routing_without_duplicate_keys(spark, monkeypatch, size):
    monkeypatch.setattr(packets, "MOST_DIRECT_GROUPS", 1)
    df = spark.range(size).withColumn("key", F.col("id"))
    assert_rows(
        compute_corpus_totals(df, 7), [(row_id, SINGLETON) for row_id in range(size)]
    )


def test_packets_batch_many_records_with_millions_of_groups():
    num_groups = 6_000_000
    records = np.arange(1 << 20, dtype=np.uint64)
    destinations = np.sort(splitmix64(records) % num_groups)
    packet_table = pa.table(
        packets.choose_route(num_groups).pack(num_groups - 1, destinations, records)
    )
    assert len(records) / len(packet_table) > 400


@pytest.mark.parametrize("query", [near_copies, repeated_bytes])
def test_relayed_routing_matches_direct_routing(
    spark, monkeypatch, medium_tables, query
):
    direct_rows = query(spark, medium_tables).collect()
    monkeypatch.setattr(packets, "MOST_DIRECT_GROUPS", 0)
    assert_rows(query(spark, medium_tables), direct_rows)
