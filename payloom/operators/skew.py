"""Size estimation and hot key detection for choosing join and window strategies.

These checks affect only the query plan, never the results. Three session settings tune them:

`spark.payloom.broadcastBytes`
    The maximum size of a broadcast input, measured as the decoded size of the columns used.
`spark.payloom.hotKeyRows`
    The minimum row count for a key to be considered hot.
`spark.payloom.taskRows`
    The target number of rows per task when grouping or sorting a large table.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from payloom.session import shuffle_partitions
from payloom.sources.scratch import observed_row_count, observe_row_count

BROADCAST_BYTES_SETTING = "spark.payloom.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.payloom.hotKeyRows"
TASK_ROWS_SETTING = "spark.payloom.taskRows"

DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_HOT_KEY_ROWS = 50_000
DEFAULT_TASK_ROWS = 250_000

# Any key outside the top MAX_HOT_KEYS accounts for under 0.01% of rows and uses the regular plan.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50

# Fixed size in bytes per row and per field, excluding variable-length and nested data.
_WORD_BYTES = 8


def broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def is_estimated_small(rows: DataFrame) -> bool:
    """Check Spark's size estimate against the broadcast limit. It uses file size and can be very inaccurate."""
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= broadcast_limit(rows)


def is_small(rows: DataFrame) -> bool:
    """Check whether the decoded size fits the broadcast limit. Scans only if Spark's estimate fits."""
    return is_estimated_small(rows) and estimate_decoded_bytes(rows) <= broadcast_limit(
        rows
    )


def estimate_decoded_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size in a single scan. Intended for inputs that are likely to be small."""
    renamed_df = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    sizes = [
        _decoded_size(F.col(field.name), field.dataType) for field in renamed_df.schema
    ]
    return (
        renamed_df.agg(F.sum(sum(sizes, F.lit(_WORD_BYTES).cast("long")))).collect()[0][
            0
        ]
        or 0
    )


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if Spark's size estimate could cause a large input to be broadcast."""
    return rows.hint("merge") if is_estimated_small(rows) else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input fits the broadcast limit, and prevent broadcasting otherwise."""
    return F.broadcast(rows) if is_small(rows) else prevent_broadcast(rows)


def hot_value_weights(rows: DataFrame, column: Column) -> dict:
    """Map each non-null hot value to its row count as a multiple of the hot key threshold.

    Values and weights are estimated by sampling the column in a single scan.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    top_values = (
        rows.select(column.alias("value"))
        .sample(fraction, seed=0)
        .dropna()
        .groupBy("value")
        .agg((F.count("*") / (threshold * fraction)).alias("weight"))
        .filter("weight >= 1")
        .orderBy(F.desc("weight"))
        .take(MAX_HOT_KEYS)
    )
    return {row.value: row.weight for row in top_values}


def hot_values(rows: DataFrame, column: Column) -> list:
    """Return the non-null hot values of a column, most frequent first."""
    return list(hot_value_weights(rows, column))


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot values of `keys`, or None if there are none.

    Null is treated as a regular key, and the predicate never evaluates to null. A single string key is compared
    by value so that scans can skip non-matching pages. Other keys, and invalid UTF-8, are compared by hash.
    """
    if len(keys) == 1 and rows.schema[keys[0]].dataType == StringType():
        key = F.col(keys[0])
        values = [value for (value,) in hot_values(rows, F.struct(key))]
        if not values:
            return None
        strings = [value for value in values if value is not None]
        if not any("\N{REPLACEMENT CHARACTER}" in string for string in strings):
            return (
                key.isNull() | key.isin(strings)
                if None in values
                else key.isNotNull() & key.isin(strings)
            )
    key_hash = F.xxhash64(*keys)
    hot_hashes = hot_values(rows, key_hash)
    return key_hash.isin(hot_hashes) if hot_hashes else None


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply equivalent per-key transformations to hot and non-hot keys, and union the results.

    `ordinary` may shuffle all rows of a key into one task, as a window does. `hot` must not. Hot keys
    are detected in `keyed_like` if provided, and otherwise in `rows`.
    """
    is_hot = hot_key_condition(rows if keyed_like is None else keyed_like, keys)
    if is_hot is None:
        return ordinary(rows)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def task_count(rows: DataFrame, row_count: int | None = None) -> int:
    """Return the number of tasks needed to bound the rows per task without leaving cores idle."""
    spark = rows.sparkSession
    row_count = rows.count() if row_count is None else row_count
    min_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(
        min_tasks, min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )


def in_one_shuffle(
    rows: DataFrame,
    key: str,
    work: Callable[[DataFrame], DataFrame],
    tasks: int | None = None,
    *,
    hot: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply `work`, shuffling most rows only once. All its groupings, windows and joins must include `key`.

    Spark would reshuffle for each coarser grouping, and partial aggregation does not help when a task sees
    each key about once, so the non-hot keys of a large table are repartitioned up front. Hot keys keep
    Spark's default plan, which reduces them at each aggregation. Separating the two requires extra
    scans, so this is only worthwhile if it avoids a second shuffle or sort of nearly all rows.

    `tasks` defaults to a value based on the row count. Spark would size partitions by compressed bytes,
    but the hash tables and sort buffers of several operators in one task need many times that much memory.
    If the first step of `work` barely reduces a hot key, pass as `hot` an equivalent that partitions it further.
    """
    if is_estimated_small(rows):
        return work(rows)
    # Collect the row count during the hot key detection scan.
    keys_df, observation = (
        (rows, None) if tasks else observe_row_count(rows.select(key))
    )

    def repartition_and_apply(df: DataFrame) -> DataFrame:
        return work(
            df.repartition(
                tasks or task_count(rows, observed_row_count(observation)), key
            )
        )

    return split_hot_keys(
        rows, [key], ordinary=repartition_and_apply, hot=hot or work, keyed_like=keys_df
    )


def _decoded_size(column: Column, data_type: DataType) -> Column | int:
    match data_type:
        case StringType() | BinaryType():
            payload_size = F.octet_length(column)
        case StructType():
            payload_size = sum(
                (
                    _decoded_size(column[field.name], field.dataType)
                    for field in data_type
                ),
                F.lit(0),
            )
        case ArrayType():
            sizes = F.transform(
                column, lambda item: F.lit(_decoded_size(item, data_type.elementType))
            )
            payload_size = F.aggregate(
                sizes, F.lit(0).cast("long"), lambda acc, size: acc + size
            )
        case MapType():
            keys_size = _decoded_size(F.map_keys(column), ArrayType(data_type.keyType))
            payload_size = keys_size + _decoded_size(
                F.map_values(column), ArrayType(data_type.valueType)
            )
        case _:
            return _WORD_BYTES
    return F.coalesce(payload_size, F.lit(0)) + _WORD_BYTES
