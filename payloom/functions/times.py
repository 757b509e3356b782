"""Arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.functions.columns import ColumnOrName, as_column, integer_divide


def time_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` would interpret the datetime in the system time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval literal with whole-second precision."""
    return F.make_dt_interval(days=F.lit(duration.days), secs=F.lit(duration.seconds))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to a later `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def minute_bucket(timestamp: ColumnOrName) -> Column:
    """Return the index of the timestamp's one-minute bucket. Indexes increase with time."""
    return integer_divide(seconds_between(time_literal(datetime.min), timestamp), 60)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`; negative if `end` is earlier."""
    return F.datediff(F.to_date(end), F.to_date(start))
