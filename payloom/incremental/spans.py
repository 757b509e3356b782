"""Split an archive of daily loads into time ranges for batching, and find undelivered rows."""

from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import checksum
from payloom.functions.times import time_literal
from payloom.operators.joins import lookup
from payloom.schemas import LOADED_AT
from payloom.sources.scratch import materialize


@dataclass(frozen=True)
class LoadTimeRange:
    """A range of load timestamps from `start` (inclusive) to `stop` (exclusive)."""

    start: datetime
    stop: datetime

    def __str__(self) -> str:
        return f"{self.start:%Y-%m-%d %H:%M} to {self.stop:%Y-%m-%d %H:%M}"

    def contains_row(self) -> Column:
        loaded_at = F.col(LOADED_AT)
        return (loaded_at >= time_literal(self.start)) & (
            loaded_at < time_literal(self.stop)
        )


def split_load_time_ranges(loads: DataFrame, count: int) -> list[LoadTimeRange]:
    """Return up to `count` equal-length time ranges covering all loads, in chronological order."""
    if count < 1:
        raise ValueError("count must be at least 1")
    earliest, latest = loads.select(F.min(LOADED_AT), F.max(LOADED_AT)).first()
    if earliest is None:
        return []
    duration = latest - earliest + datetime.resolution
    boundaries = sorted(
        {earliest + duration * step // count for step in range(count + 1)}
    )
    return [LoadTimeRange(start, stop) for start, stop in pairwise(boundaries)]


def find_undelivered_rows(loads: DataFrame, delivered: DataFrame) -> DataFrame:
    """Materialize and return the rows of `loads` missing from `delivered`, preserving duplicates.

    Only loads whose row count or checksum differs are compared row by row.
    """

    def summarize_loads(df: DataFrame) -> DataFrame:
        return df.groupBy(LOADED_AT).agg(F.count("*"), checksum(loads.columns))

    mismatched_loads = materialize(
        summarize_loads(loads).exceptAll(summarize_loads(delivered)).select(LOADED_AT)
    )
    expected, actual = (
        lookup(df, mismatched_loads, [LOADED_AT], "left_semi")
        for df in (loads, delivered)
    )
    return materialize(expected.exceptAll(actual.select(*loads.columns)))
