"""Completeness checks for duplicate payments, missed payments and failed payment recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.codes import (
    FAILED,
    PENDING,
    PROCESSED,
    has_status,
    is_regular_period,
)
from payloom.functions.money import TOTAL_TYPE
from payloom.functions.times import seconds_between
from payloom.models.staging import StagedTables, filter_successful
from payloom.operators.asof import with_next_event
from payloom.operators.joins import union_all
from payloom.payroll.calendar import is_past_pay_date
from payloom.session import shuffle_partitions

_EMPLOYEE_PERIOD_KEYS = ["employee_id", "period_id"]


def find_duplicate_payments(transactions: DataFrame) -> DataFrame:
    """Find identical positive net amounts paid for the same employee and period under different transaction IDs."""
    return (
        filter_successful(transactions)
        .dropna(subset=_EMPLOYEE_PERIOD_KEYS)
        .filter("net_pay_usd > 0")
        .groupBy(*_EMPLOYEE_PERIOD_KEYS, "net_pay_usd")
        .agg(
            F.count_distinct("transaction_id").alias("payment_count"),
            F.min("processed_at").alias("first_processed_at"),
            F.max("processed_at").alias("last_processed_at"),
        )
        .filter("payment_count > 1")
        .withColumn(
            "excess_usd",
            (F.col("net_pay_usd") * (F.col("payment_count") - 1)).cast(TOTAL_TYPE),
        )
    )


def get_due_employee_periods(employees: DataFrame, periods: DataFrame) -> DataFrame:
    """Pair each active employee with every regular period since their hire whose pay date has passed.

    The calendar grows by only about 12 periods a year, so due periods are attached to each employee as an array.
    """
    due_calendar = (
        periods.filter(is_regular_period() & is_past_pay_date())
        .groupBy("period_id")
        .agg(F.max("period_end").alias("period_end"))
        .agg(F.collect_list(F.struct("period_id", "period_end")))
    )
    return (
        employees.filter("is_active")
        .groupBy("employee_id")
        .agg(F.min("hire_date").alias("hire_date"))
        # Spark would otherwise size partitions by the employee rows, not the much larger exploded output.
        .repartition(shuffle_partitions(employees.sparkSession))
        .withColumn("due_calendar", due_calendar.scalar())
        .select("employee_id", "hire_date", F.inline("due_calendar"))
        .filter("hire_date <= period_end")
        .select(*_EMPLOYEE_PERIOD_KEYS)
    )


def find_missed_payments(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Find due employee periods with no successful payment, and count their pending and failed attempts."""
    due_periods = get_due_employee_periods(employees, periods).withColumn(
        "owed", F.lit(True)
    )
    return (
        union_all([transactions.select(*_EMPLOYEE_PERIOD_KEYS, "status"), due_periods])
        .groupBy(*_EMPLOYEE_PERIOD_KEYS)
        .agg(
            F.bool_or("owed").alias("owed"),
            F.count_if(has_status(PROCESSED)).alias("paid_rows"),
            F.count_if(has_status(PENDING)).alias("pending_rows"),
            F.count_if(has_status(FAILED)).alias("failed_rows"),
        )
        .filter("owed AND paid_rows = 0")
        .drop("owed", "paid_rows")
    )


def match_recoveries(transactions: DataFrame) -> DataFrame:
    """Match each failed payment to the next successful one for the same employee and period, if any."""
    attempts = transactions.select(
        "transaction_id", *_EMPLOYEE_PERIOD_KEYS, "processed_at", "status"
    ).dropna()
    failures = with_next_event(
        attempts,
        _EMPLOYEE_PERIOD_KEYS,
        "processed_at",
        asks=has_status(FAILED),
        is_event=has_status(PROCESSED),
        details=["transaction_id"],
    )
    return failures.select(
        "transaction_id",
        *_EMPLOYEE_PERIOD_KEYS,
        F.col("processed_at").alias("failed_at"),
        F.col("next.transaction_id").alias("recovery_id"),
        F.col("next.processed_at").alias("recovered_at"),
        seconds_between("processed_at", "next.processed_at").alias("wait_seconds"),
    ).distinct()


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate payments in the full load and the amount overpaid."""
    return find_duplicate_payments(StagedTables(spark, data_dir).transactions)


def missed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active employees in the full load who were not paid for a due period."""
    staged = StagedTables(spark, data_dir)
    return find_missed_payments(staged.transactions, staged.employees, staged.periods)


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed payment in the full load was recovered, and the time to recovery."""
    return match_recoveries(StagedTables(spark, data_dir).transactions)
