"""Forward as-of join: match each row to the next event for its key without joining to all later events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.times import minute_bucket
from payloom.operators.joins import lookup
from payloom.operators.skew import split_hot_keys
from payloom.sources.scratch import materialize


def with_next_event(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    asks: Column,
    is_event: Column,
    details: Sequence[str]
) -> DataFrame:
    """Return the rows matching `asks`, each with the earliest strictly later event for the same key.

    The added column `next` is a struct of the event's time and `details`, or null if there is no later
    event. `details` also break ties. Keys and times must be non-null, and `asks` and `is_event` must be
    mutually exclusive.
    """
    timeline = df.filter(asks | is_event).withColumns(
        {"_asks": asks, "_event": F.when(is_event, F.struct(time_col, *details))}
    )
    matched = split_hot_keys(
        timeline,
        keys,
        ordinary=lambda subset: _search_by_key(subset, keys, time_col),
        hot=lambda subset: _search_by_minute(subset, keys, time_col),
    )
    return matched.drop("_asks", "_event")


def _next_event_over_window(
    partition_cols: Sequence[str], *order_cols: Column
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.min("_event").over(window)


def _search_by_key(
    timeline: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Scan each key in descending time order. Events sort last on ties, so equal times never match."""
    latest_first = (F.desc(time_col), F.isnotnull("_event"))
    return timeline.withColumn(
        "next", _next_event_over_window(keys, *latest_first)
    ).filter("_asks")


def _search_by_minute(
    timeline: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Search each (key, minute) bucket independently, seeded with the earliest event from later buckets."""
    timeline = materialize(timeline)
    aggregations = (F.min("_event").alias("_event"), F.max("_asks").alias("_asks"))
    by_timestamp = (
        timeline.groupBy(*keys, time_col)
        .agg(*aggregations)
        .withColumn("_minute", minute_bucket(time_col))
    )
    seed_events = (
        by_timestamp.groupBy(*keys, "_minute")
        .agg(*aggregations)
        .withColumn("_event", _next_event_over_window(keys, F.desc("_minute")))
        .filter("_asks AND _event IS NOT NULL")
        .drop("_asks")
    )
    next_events = (
        by_timestamp.unionByName(seed_events, allowMissingColumns=True)
        .withColumn(
            "next",
            _next_event_over_window([*keys, "_minute"], F.desc_nulls_first(time_col)),
        )
        .filter("_asks")
        .select(*keys, time_col, "next")
    )
    return lookup(timeline.filter("_asks"), next_events, [*keys, time_col])
