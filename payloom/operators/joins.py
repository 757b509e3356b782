"""Join and union helpers, including skew-safe and null-safe equi-joins."""

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import all_of, null_to_false
from payloom.operators.skew import (
    broadcast_limit,
    hot_value_weights,
    hot_values,
    is_small,
    prevent_broadcast,
)
from payloom.session import shuffle_partitions

_SALT = "_salt"

# Each bitmap row holds a 64-bit word and its index.
_BITMAP_ROW_BYTES = 24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on shared key columns and an optional extra condition, keeping the left side's key columns.

    With `null_safe`, null keys match each other, as they do in a `groupBy`.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    equal = F.equal_null if null_safe else operator.eq
    join_condition = all_of(
        equal(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with `join_on`, handling skew from hot or null join keys in the facts.

    A dimension within the broadcast limit is broadcast. Otherwise both sides are shuffled and hot keys
    are salted: their fact rows are spread over as many tasks as needed, and only their dimension rows are
    replicated. A semi-join filters out most unmatched facts before the shuffle.

    `how` is "left", "inner", "left_semi" or "left_anti". The dimension must have few rows per key, and key
    types must match on both sides. If the facts are expensive to compute, pass a cheaper DataFrame as
    `keyed_like` to use for hot key detection.
    """
    if is_small(dimension):
        dimension = F.broadcast(dimension)
    else:
        salt_count = _salt_counts(facts if keyed_like is None else keyed_like, keys)
        facts = (
            prefilter_by_bitmap(facts, dimension, keys) if how == "left_semi" else facts
        )
        dimension = prevent_broadcast(dimension)
        if salt_count is not None:
            facts, dimension = _salt_join_inputs(facts, dimension, salt_count)
            keys = [*keys, _SALT]
    return join_on(
        facts, dimension, keys, how, null_safe=null_safe, condition=condition
    ).drop(_SALT)


def skew_safe_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Run a left `lookup` against a dimension that may have hot keys of its own.

    For those keys the join sides are swapped: dimension rows are distributed and fact rows are replicated.
    Each of those dimension rows matches many facts, so they are repartitioned first, even if they fit in a
    single input split.
    """
    if is_small(dimension):
        return join_on(facts, F.broadcast(dimension), [key], "left")
    hot_keys = hot_values(dimension, F.col(key))
    if not hot_keys:
        return lookup(facts, dimension, [key], keyed_like=keyed_like)
    is_hot = null_to_false(F.col(key).isin(hot_keys))
    non_hot_joined = lookup(
        facts.filter(~is_hot), dimension.filter(~is_hot), [key], keyed_like=keyed_like
    )
    spark = facts.sparkSession
    hot_dim = dimension.filter(is_hot)
    repartitioned = hot_dim.repartition(
        max(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    )
    return non_hot_joined.unionByName(
        lookup(repartitioned, facts.filter(is_hot), [key], "inner", keyed_like=hot_dim)
    )


def join_requests(facts: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Inner join facts to stored requests that match few of the facts but may contain hot keys."""
    if is_small(requests):
        return join_on(facts, F.broadcast(requests), [key])
    candidates = prefilter_by_bitmap(facts, requests, [key])
    flagged = requests.withColumn("_asked", F.lit(True))
    return (
        skew_safe_lookup(candidates, flagged, key, keyed_like=facts)
        .filter("_asked")
        .drop("_asked")
    )


def with_match_flag(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    flag_col: str,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` for whether each fact's key exists in the dimension, without duplicating rows."""
    dimension_keys = dimension.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup(facts, dimension_keys, [key], keyed_like=keyed_like).fillna(
        False, [flag_col]
    )


def prefilter_by_bitmap(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter facts to possible matches using a bitmap of hashed dimension keys, capped at the broadcast limit."""
    num_words = broadcast_limit(facts) // _BITMAP_ROW_BYTES
    if num_words < 1:
        return facts
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = dimension.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return facts.join(F.broadcast(bitmap), is_set, "left_semi")


def _salt_counts(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets per key, tiered by powers of four, or None if no key is hot."""
    key_hash = F.xxhash64(*keys)
    max_salts = shuffle_partitions(facts.sparkSession)
    tiers = defaultdict(list)
    for hot_hash, weight in hot_value_weights(facts, key_hash).items():
        tiers[min(max_salts, 4 ** (1 + math.floor(math.log(weight, 4))))].append(
            hot_hash
        )
    cases = [
        F.when(key_hash.isin(hashes), salt_count)
        for salt_count, hashes in tiers.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def _salt_join_inputs(
    facts: DataFrame, dimension: DataFrame, salt_count: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt by input partition id, which spreads even identical rows and is stable across task retries."""
    return (
        facts.withColumn(_SALT, F.spark_partition_id() % salt_count),
        dimension.withColumn(_SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))),
    )
