"""Forecast gross payroll with a linear trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.codes import is_regular_period
from payloom.functions.money import ratio, sum_amount_or_zero
from payloom.models.enriched import with_attributes
from payloom.models.staging import StagedTables, filter_successful
from payloom.payroll.calendar import PERIOD_DAYS, is_past_pay_date

_GROUP_KEYS = ["country_code", "department"]


def get_closed_periods(periods: DataFrame) -> DataFrame:
    """Return regular periods past their pay date, with the start date in epoch days as `day`."""
    return (
        periods.filter(is_regular_period())
        .groupBy("period_id")
        .agg(
            F.unix_date(F.min("period_start")).alias("day"),
            F.bool_or(is_past_pay_date()).alias("closed"),
        )
        .filter("closed AND day IS NOT NULL")
        .drop("closed")
    )


def forecast_gross(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame, horizon: int = 3
) -> DataFrame:
    """Forecast gross pay per country and department for the next `horizon` periods.

    Fits a least-squares trend to the closed periods, treating those without payments as 0. The mean and
    variance of the start dates are shared by all groups, so each group needs only two sums and no rows
    for empty periods. Returns no rows if the closed periods have fewer than two distinct start dates.
    """
    closed_periods = get_closed_periods(periods)
    calendar_stats = F.struct(
        F.count("*").alias("points"),
        F.avg("day").alias("middle"),
        F.regr_sxx("day", "day").alias("spread"),
        F.max("day").alias("latest"),
    )
    centred_day = F.col("day") - F.col("axis.middle")
    trends = (
        with_attributes(
            filter_successful(transactions), employees, periods, _GROUP_KEYS
        )
        .groupBy(*_GROUP_KEYS, "period_id")
        .agg(sum_amount_or_zero("gross_pay_usd").alias("gross"))
        .join(closed_periods, "period_id")
        .withColumn(
            "axis",
            closed_periods.select("day").distinct().select(calendar_stats).scalar(),
        )
        .groupBy(*_GROUP_KEYS, "axis")
        .agg(
            ratio(F.sum("gross"), "axis.points").alias("level"),
            ratio(F.sum(F.col("gross") * centred_day), "axis.spread").alias("slope"),
        )
        .filter("slope IS NOT NULL")
    )
    return (
        trends.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("day", F.col("axis.latest") + F.col("step") * PERIOD_DAYS)
        .select(
            *_GROUP_KEYS,
            F.date_from_unix_date("day").alias("period_start"),
            (F.col("level") + F.col("slope") * centred_day).alias("forecast_gross_usd"),
        )
    )


def payroll_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast gross payroll for the three periods after the last closed period."""
    staged = StagedTables(spark, data_dir)
    return forecast_gross(staged.transactions, staged.employees, staged.periods)
