"""Treasury reports: funding requirements, pending payment aging and payment timeliness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.codes import PENDING, STATUSES, has_status
from payloom.functions.money import sum_amount_or_zero
from payloom.functions.times import days_between
from payloom.incremental.upsert import current_transactions
from payloom.models.enriched import with_attributes
from payloom.models.staging import StagedTables, filter_successful
from payloom.schemas import LOADED_AT


def funding_needs(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Aggregate fact table row counts and net pay by pay date and payout currency, pivoted by status."""
    status_filters = {status.lower(): has_status(status) for status in STATUSES}
    counts = [
        F.count_if(cond).alias(f"{name}_count") for name, cond in status_filters.items()
    ]
    sums = [
        sum_amount_or_zero("net_pay_usd", cond).alias(f"{name}_net_usd")
        for name, cond in status_filters.items()
    ]
    return (
        with_attributes(transactions, employees, periods, ["pay_date"])
        .groupBy("pay_date", "currency_code")
        .agg(
            F.count("*").alias("transaction_count"),
            *counts,
            (F.count("*") - F.count_if(has_status(*STATUSES))).alias("other_count"),
            *sums,
        )
        .withColumn(
            "success_rate", F.col("processed_count") / F.col("transaction_count")
        )
    )


def age_pending(transactions: DataFrame, report_date: Column) -> DataFrame:
    """Aggregate currently pending transactions by currency and age band as of `report_date`."""
    age = F.col("age")
    age_band = (
        F.when(age.isNull(), "unknown")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        transactions.filter(has_status(PENDING))
        .withColumn("age", days_between("processed_at", report_date))
        .groupBy("currency_code", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("employee_id").alias("employee_count"),
            sum_amount_or_zero("net_pay_usd").alias("pending_net_usd"),
        )
    )


def measure_timeliness(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute late counts, on-time rate and days late for successful payments by country and pay date."""
    delay = F.col("delay")
    is_late = delay > 0
    return (
        with_attributes(
            filter_successful(transactions),
            employees,
            periods,
            ["country_code", "pay_date"],
        )
        .withColumn("delay", days_between("pay_date", "processed_at"))
        .groupBy("country_code", "pay_date")
        .agg(
            F.count(delay).alias("transaction_count"),
            F.count_if(is_late).alias("late_count"),
            F.count_distinct(F.when(is_late, F.col("employee_id"))).alias(
                "late_employees"
            ),
            F.avg((~is_late).cast("int")).alias("on_time_rate"),
            F.avg(F.when(is_late, delay)).alias("avg_days_late"),
            F.max(F.when(is_late, delay)).alias("max_days_late"),
        )
        .filter("transaction_count > 0")
    )


def funding_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report processed, pending and failed payments in the full load by pay date and currency."""
    staged = StagedTables(spark, data_dir)
    return funding_needs(staged.transactions, staged.employees, staged.periods)


def pending_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aging for payments still pending after all loads, as of the latest load date."""
    staged = StagedTables(spark, data_dir)
    all_loads = staged.raw("pay_transactions").unionByName(
        staged.raw("transaction_loads")
    )
    transactions = current_transactions(staged.transaction_records)
    return age_pending(
        transactions, all_loads.select(F.to_date(F.max(LOADED_AT))).scalar()
    )


def payment_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timeliness of successful payments in the full load."""
    staged = StagedTables(spark, data_dir)
    return measure_timeliness(staged.transactions, staged.employees, staged.periods)
