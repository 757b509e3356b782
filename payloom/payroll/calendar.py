"""The pay calendar: 30-day periods, each paid five days after its end."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.codes import REGULAR_PERIOD_PREFIX, format_id
from payloom.models.staging import StagedTables
from payloom.operators.joins import lookup
from payloom.schemas import LOADED_AT

PERIOD_DAYS = 30
PAY_DELAY_DAYS = 5
FIRST_PERIOD_START = date(2024, 1, 1)

_PERIOD_ID_DIGITS = 4
_NUMBERED_ID = rf"\A{REGULAR_PERIOD_PREFIX}([0-9]+)\z"


def is_past_pay_date() -> Column:
    """Return a predicate matching calendar rows whose pay date is before their load date."""
    return F.col("pay_date") < F.to_date(LOADED_AT)


def period_spans(periods: DataFrame) -> DataFrame:
    """Return the earliest period_start and latest period_end for each period ID."""
    return periods.groupBy("period_id").agg(
        F.min("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
    )


def with_period_start(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add period_start, dropping rows without one. Duplicate period IDs do not cause join fan-out."""
    period_starts = (
        period_spans(periods).filter("period_start IS NOT NULL").drop("period_end")
    )
    return lookup(df, period_starts, ["period_id"], "inner")


def covered_days(periods: DataFrame) -> DataFrame:
    """Explode each distinct period into one row per `day` from its start to its end, inclusive."""
    return (
        periods.filter("period_start <= period_end")
        .select("period_id", "period_start", "period_end")
        .distinct()
        .select(
            "period_id",
            "period_start",
            F.explode(F.sequence("period_start", "period_end")).alias("day"),
        )
    )


def next_periods(
    periods: DataFrame, count: int = 12, default_start: date = FIRST_PERIOD_START
) -> DataFrame:
    """Generate the next `count` periods with sequential IDs. An empty calendar starts at `default_start`."""
    if count < 1:
        raise ValueError("count must be at least 1")
    period_number = F.nullif(
        F.regexp_extract("period_id", _NUMBERED_ID, 1), F.lit("")
    ).cast("decimal(37,0)")
    offset = F.col("step")
    start = F.date_add("next_start", offset * PERIOD_DAYS)
    end = F.date_add(start, PERIOD_DAYS - 1)
    period_id = format_id(
        REGULAR_PERIOD_PREFIX, F.col("last_number") + offset + 1, _PERIOD_ID_DIGITS
    )
    return (
        periods.agg(
            F.coalesce(F.date_add(F.max("period_end"), 1), F.lit(default_start)).alias(
                "next_start"
            ),
            F.zeroifnull(F.max(period_number)).alias("last_number"),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
        .select(
            period_id.alias("period_id"),
            start.alias("period_start"),
            end.alias("period_end"),
            F.date_add(end, PAY_DELAY_DAYS).alias("pay_date"),
            F.year(start).alias("period_year"),
            F.month(start).alias("period_month"),
        )
    )


def pay_calendar_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the next twelve pay periods after the loaded calendar."""
    return next_periods(StagedTables(spark, data_dir).periods)
