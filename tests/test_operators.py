"""Tests for generic operators against brute-force references and under skew (one key has a third of the rows)."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from payloom.audit.identities import match_similar_names
from payloom.operators.asof import with_next_event
from payloom.operators.components import connected_components
from payloom.operators.joins import join_requests, lookup, skew_safe_lookup
from payloom.operators.latest import Precedence
from payloom.operators.ordered import exact_percentiles, running_total_by_range
from payloom.operators.similarity import find_similar_texts
from payloom.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    estimate_decoded_bytes,
    hot_key_condition,
    hot_values,
    in_one_shuffle,
    is_estimated_small,
)
from payloom.session import settings
from tests.comparison import assert_rows, largest_task_rows, physical_plan
from tests.sample_data import employee

SKEWED_ROWS = 24_000


@pytest.fixture
def uncoalesced(spark, cluster_plans):
    """Use eight shuffle partitions without AQE coalescing, to simulate large tables on a cluster."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1000", **shuffle_conf}):
        yield


def make_skewed_rows(spark, hot_key, name="id"):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 900 + 1)
    return spark.range(SKEWED_ROWS, numPartitions=8).select(
        key.alias("key"), F.col("id").alias(name)
    )


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_small_dimension_is_broadcast(spark):
    assert "BroadcastHashJoin" in physical_plan(
        lookup(make_skewed_rows(spark, 0), spark.range(9).toDF("key"), ["key"])
    )


def test_large_dimension_is_not_broadcast(spark):
    large_dimension = spark.range(10**12).toDF("key").filter("key < 9")
    assert "Broadcast" not in physical_plan(
        lookup(make_skewed_rows(spark, 0), large_dimension, ["key"])
    )


def test_compressible_dimension_is_not_broadcast_and_hot_key_is_distributed(
    spark, warehouse
):
    names = make_skewed_rows(spark, 0).select("key", F.lit("n" * 3000).alias("name"))
    dimension = warehouse.replace("names", names)
    facts = spark.range(10**12).toDF("key").filter("key < 9")
    assert (
        is_estimated_small(dimension)
        and estimate_decoded_bytes(dimension) > 3000 * SKEWED_ROWS
    )
    assert "Broadcast" not in physical_plan(
        lookup(facts, dimension, ["key"], keyed_like=dimension)
    )
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "1000", "spark.sql.files.minPartitionNum": "8"}
    ):
        joined_df = skew_safe_lookup(spark.range(1).toDF("key"), dimension, "key")
        assert largest_task_share(joined_df) < 1 / 4


def test_decoded_size_counts_nested_values(spark):
    text = F.lit("x" * 1000)
    df = spark.range(10).select(F.array(F.struct(text)), F.create_map("id", text))
    assert 20_000 < estimate_decoded_bytes(df) < 22_000


def test_decoded_size_is_estimated_in_parallel(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "measuring")
    try:
        assert estimate_decoded_bytes(spark.range(100, numPartitions=5)) == 1600
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("measuring"))
    assert (
        max(
            tracker.getStageInfo(stage).numTasks
            for job in jobs
            for stage in job.stageIds
        )
        == 5
    )


@pytest.mark.usefixtures("uncoalesced")
def test_detects_only_hot_values(spark):
    assert hot_values(make_skewed_rows(spark, 0), F.col("key")) == [0]


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_matches_plain_join(spark, how, hot_key):
    facts = make_skewed_rows(spark, hot_key)
    dimension = spark.range(700).select(
        (F.col("id") % 500).alias("key"), F.col("id").alias("record")
    )
    assert_rows(
        lookup(facts, dimension, ["key"], how), facts.join(dimension, "key", how)
    )


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_distributed_across_tasks(spark, hot_key):
    facts = make_skewed_rows(spark, hot_key)
    dimension = spark.range(900).select("id", "id").toDF("key", "record")
    assert largest_task_share(facts.join(dimension, "key", "left")) > 1 / 3
    assert largest_task_share(lookup(facts, dimension, ["key"])) < 1 / 4


@pytest.mark.usefixtures("uncoalesced")
def test_hot_dimension_key_is_distributed_across_tasks(spark):
    facts = spark.range(-2, 1000).select(F.nullif("id", F.lit(-1)).alias("key"), "id")
    dimension = make_skewed_rows(spark, 0, name="record")
    joined_df = skew_safe_lookup(facts, dimension, "key")
    assert_rows(joined_df, facts.join(dimension, "key", "left"))
    assert largest_task_share(joined_df) < 1 / 4


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("broadcast_bytes", ["-1", "2400"])
def test_duplicate_keys_in_single_dimension_partition_are_distributed(
    spark, broadcast_bytes
):
    facts = spark.range(20).select((F.col("id") % 2).alias("key"), "id")
    dimension = spark.range(SKEWED_ROWS, numPartitions=1).select(
        (F.col("id") % 1).alias("key")
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        joined_df = skew_safe_lookup(facts, dimension, "key")
    assert_rows(joined_df.groupBy("key").count(), [(0, 10 * SKEWED_ROWS), (1, 10)])
    assert largest_task_share(joined_df) < 1 / 2


@pytest.mark.usefixtures("uncoalesced")
def test_bitmap_prefilter_preserves_all_join_matches(spark):
    facts = spark.range(-1, 50_000).select(F.nullif("id", F.lit(-1)).alias("key"), "id")
    with settings(spark, {BROADCAST_BYTES_SETTING: "2400"}):
        joined_df = join_requests(
            facts, make_skewed_rows(spark, 0, name="request"), "key"
        )
        matched_df = lookup(
            facts,
            make_skewed_rows(spark, None, name="request"),
            ["key"],
            "left_semi",
            null_safe=True,
        )
    assert all("bit_or" in physical_plan(df) for df in (joined_df, matched_df))
    assert_rows(
        joined_df, facts.join(make_skewed_rows(spark, 0, name="request"), "key")
    )
    assert_rows(
        matched_df.select("id"),
        [(-1,), *((key,) for key in range(1, 901) if key % 3 != 1)],
    )


def test_deduplication_keeps_whole_rows_and_breaks_ties_nulls_last(frames):
    df = frames.of(
        "note string, key string, stamp int",
        [
            ("z", "a", 1),
            (None, "a", 2),
            ("x", "b", 1),
            ("y", "b", 1),
            (None, "b", 1),
            ("w", "c", None),
        ],
    )
    latest_df = Precedence("key", first=("stamp",)).winners(df)
    assert_rows(latest_df, [(None, "a", 2), ("y", "b", 1), ("w", "c", None)])


@pytest.mark.usefixtures("uncoalesced")
def test_running_total_over_string_ranges(frames):
    rng = random.Random(0)
    words = sorted(
        {
            "".join(rng.choices("aB9é￮\U0001d508", k=rng.randrange(6)))
            for _ in range(2000)
        }
    )
    amounts = [rng.randrange(-50, 100) for _ in words]
    df = frames.of("word string, amount bigint", list(zip(words, amounts, strict=True)))
    totals = running_total_by_range(df, [], "word", "amount")
    assert largest_task_share(totals) < 1 / 4
    assert_rows(
        totals.select("word", "running", "group_total"),
        [
            (word, running, sum(amounts))
            for word, running in zip(words, accumulate(amounts), strict=True)
        ],
    )


def test_running_total_plan_does_not_grow_with_partition_count(spark):
    def get_plan_size(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            df = spark.range(5000).selectExpr("string(id) AS word", "id")
            return len(physical_plan(running_total_by_range(df, [], "word", "id")))

    assert get_plan_size("2000") < 1.1 * get_plan_size("2")


def test_exact_percentiles_match_numpy(frames):
    rng = random.Random(0)
    percents = [0, 10, 33, 50, 99, 100]
    cents = {
        "one value": [7],
        "far apart": [-999_999_999_999, 999_999_999_999],
        "mostly ties": [500_000] * 90 + [0, 1, 500_001],
        None: [
            rng.randrange(-(10**exponent), 10**exponent)
            for exponent in range(1, 10)
            for _ in range(100)
        ],
    }
    rows = [
        (group, Decimal(value) / 100)
        for group, values in cents.items()
        for value in values
    ]
    amounts = frames.of(
        "team string, amount decimal(12,2)", [*rows, ("no amounts", None), (None, None)]
    )
    result_df = exact_percentiles(
        amounts, ["team"], "amount", {f"p{percent}": percent for percent in percents}
    )
    assert_rows(
        result_df.withColumns(
            {f"p{percent}": F.col(f"p{percent}").cast("double") for percent in percents}
        ),
        [
            (group, len(values), *np.percentile(values, percents) / 100)
            for group, values in cents.items()
        ],
    )


@pytest.mark.parametrize(
    "hot_from", ["1", "150", "100000"], ids=["all hot", "one hot", "none hot"]
)
def test_next_event_is_earliest_strictly_later_event(spark, frames, hot_from):
    rng = random.Random(0)
    start = datetime(2025, 3, 9, 1, 58)
    timestamps = [start + timedelta(seconds=20 * step) for step in range(40)]
    rows = [
        (row_id, rng.choice("aaabcd"), rng.choice(timestamps), rng.random() < 0.3)
        for row_id in range(400)
    ]
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_from}):
        result_df = with_next_event(
            frames.of("number int, key string, at timestamp_ntz, paid boolean", rows),
            ["key"],
            "at",
            asks=~F.col("paid"),
            is_event=F.col("paid"),
            details=["number"],
        )

    def find_next_event(query_key, query_ts):
        later_events = [
            (ts, row_id)
            for row_id, key, ts, paid in rows
            if paid and key == query_key and ts > query_ts
        ]
        return min(later_events, default=None)

    expected = [
        (row_id, find_next_event(key, ts)) for row_id, key, ts, paid in rows if not paid
    ]
    assert_rows(result_df.select("number", "next"), expected)


def test_connected_components_on_chain_star_and_random_graphs(frames):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((599, leaf) for leaf in range(300, 599)),
        (700, 700),
        (701, None),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    components = defaultdict(set)
    for src, dst in (edge for edge in edges if None not in edge):
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    assert_rows(
        connected_components(frames.of("one int, other int", edges)),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


@pytest.mark.parametrize(
    ("max_edits", "crowded"), [(1, 1000), (2, 1000), (2, 3), (3, 20)]
)
def test_finds_all_pairs_within_edit_distance(frames, max_edits, crowded):
    rng = random.Random(max_edits)
    suffixes = {
        "".join(rng.choices("ab\U0001d508", k=rng.randrange(8))) for _ in range(120)
    }
    texts = sorted(suffixes | {f"ana {suffix}" for suffix in suffixes})
    df = frames.of(
        "block int, name string",
        [*((1, text) for text in texts * 2), (2, "a"), (1, None)],
    )
    result_df = find_similar_texts(df, ["block"], "name", max_edits, crowded)
    pairs = ((*pair, edit_distance(*pair)) for pair in combinations(texts, 2))
    assert_rows(
        result_df.select(
            F.least("text_a", "text_b"), F.greatest("text_a", "text_b"), "distance"
        ),
        [pair for pair in pairs if pair[2] <= max_edits],
    )


@pytest.mark.usefixtures("uncoalesced")
def test_common_name_pairs_are_distributed_across_tasks(frames):
    employees = [
        employee(str(i), last_name="Vell" if i else "Vel") for i in range(2500)
    ]
    pairs = match_similar_names(frames.employees(*employees), 2)
    assert pairs.count() == 2500 * 2499 // 2
    assert largest_task_share(pairs) < 1 / 3


def stored_keys(spark, frames, folder, keys):
    """Write the byte strings to Parquet as string column `key` and read the table back."""
    df = frames.of("key binary", [(key,) for key in keys])
    df.select(F.col("key").cast("string")).write.parquet(f"{folder}/keys")
    return spark.read.parquet(f"{folder}/keys")


# The invalid UTF-8 keys are synthetic test data.
@pytest.mark.parametrize("hot", [[b"pool"], [None], [b"", None], [b"pool", b"\xff"]])
def test_hot_key_condition_matches_only_hot_string_keys(
    spark, frames, tmp_path, task_rows, hot
):
    cold_keys = [key for key in (b"E1", b"", None, b"\xfe") if key not in hot]
    df = stored_keys(spark, frames, tmp_path, hot * 3 * task_rows + cold_keys)
    counts = df.groupBy(hot_key_condition(df, ["key"])).count()
    assert_rows(counts, [(True, len(hot) * 3 * task_rows), (False, len(cold_keys))])


def test_hot_key_filter_is_pushed_down_to_scan(spark, frames, tmp_path, task_rows):
    df = stored_keys(spark, frames, tmp_path, [b"pool"] * 3 * task_rows + [b"E1", None])
    assert "EqualTo(key,pool)" in physical_plan(
        df.filter(hot_key_condition(df, ["key"]))
    )


def test_partition_sizing_reuses_hot_key_scan(
    spark, frames, tmp_path, monkeypatch, task_rows
):
    df = stored_keys(
        spark, frames, tmp_path, [b"E%d" % i for i in range(12 * task_rows)]
    )
    monkeypatch.setattr(
        type(df), "count", lambda _: pytest.fail("Counting took a scan of its own")
    )
    grouped_df = in_one_shuffle(df, "key", lambda subset: subset.groupBy("key").count())
    assert largest_task_rows(grouped_df) < 2 * task_rows


@pytest.mark.usefixtures("cluster_plans")
def test_large_table_plan_handles_empty_input(spark, frames, tmp_path):
    df = stored_keys(spark, frames, tmp_path, [b"E1"]).filter("key = 'E2'")
    assert_rows(
        in_one_shuffle(df, "key", lambda subset: subset.groupBy("key").count()), []
    )
