"""Audit and change reports for the daily loads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.codes import PROCESSED
from payloom.functions.columns import names_of_true_conditions
from payloom.functions.money import sum_amount_or_zero
from payloom.functions.times import days_between
from payloom.incremental.current_rows import (
    LATEST_EMPLOYEE,
    LATEST_TRANSACTION,
    column_change_flags,
)
from payloom.models.staging import StagedTables
from payloom.operators.skew import in_one_shuffle
from payloom.schemas import LOADED_AT

LATE_AFTER_DAYS = 7

_COMPARED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "country_code",
    "department",
    "hire_date",
    "salary_usd",
    "is_active",
)


def diff_employees(full_load: DataFrame, daily_loads: DataFrame) -> DataFrame:
    """Return employees whose latest record is new or differs from the full load, with the changed columns."""
    is_added = F.isnull("old")
    changed_columns = F.when(is_added, F.array()).otherwise(
        names_of_true_conditions(column_change_flags(_COMPARED_COLUMNS))
    )
    return (
        LATEST_EMPLOYEE.side_by_side(old=full_load, new=daily_loads)
        .filter("new IS NOT NULL")
        .select(
            "employee_id",
            F.when(is_added, "added").otherwise("changed").alias("change_type"),
            changed_columns.alias("changed_columns"),
            (F.col("new.salary_usd") - F.col("old.salary_usd")).alias(
                "salary_change_usd"
            ),
        )
        .filter("change_type = 'added' OR size(changed_columns) > 0")
    )


def _paid_contribution(version: Column) -> Column:
    """Return a transaction version's contribution to the paid totals, or null if it is not processed."""
    period_id = version["period_id"]
    net = F.zeroifnull(version["net_pay_usd"])
    return F.when(
        version["status"] == PROCESSED,
        F.struct(period_id.alias("period_id"), net.alias("net")),
    )


def restate_totals(full_load: DataFrame, daily_loads: DataFrame) -> DataFrame:
    """Compare paid transaction counts and net pay per period before and after the daily loads."""
    is_paid_in_both = F.isnotnull("before") & F.isnotnull("after")
    entries = (
        LATEST_TRANSACTION.side_by_side(old=full_load, new=daily_loads)
        .withColumns(
            {
                "before": _paid_contribution(F.col("old")),
                "after": _paid_contribution(F.greatest("old", "new")),
            }
        )
        .withColumns(
            {
                "stayed": is_paid_in_both
                & F.equal_null("before.period_id", "after.period_id"),
                "differs": F.col("before.net") != F.col("after.net"),
            }
        )
        .unpivot(["stayed", "differs"], ["before", "after"], "state", "entry")
        .filter("entry IS NOT NULL")
    )
    is_before = F.col("state") == "before"
    is_after = F.col("state") == "after"
    is_same_period = F.col("stayed")
    return (
        entries.groupBy("entry.period_id")
        .agg(
            F.count_if(is_before).alias("count_before"),
            F.count_if(is_after).alias("count_after"),
            F.count_if(is_after & ~is_same_period).alias("added_count"),
            F.count_if(is_before & ~is_same_period).alias("removed_count"),
            F.count_if(is_after & is_same_period & F.col("differs")).alias(
                "changed_count"
            ),
            sum_amount_or_zero("entry.net", is_before).alias("net_before_usd"),
            sum_amount_or_zero("entry.net", is_after).alias("net_after_usd"),
        )
        .withColumn("net_change_usd", F.col("net_after_usd") - F.col("net_before_usd"))
    )


def audit_loads(full_load: DataFrame, daily_loads: DataFrame) -> DataFrame:
    """Compute row counts, new ID counts and late-arrival metrics for each daily load of raw transactions."""
    delay_days = days_between("processed_at", LOADED_AT)
    load_stats = daily_loads.groupBy(LOADED_AT).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("transaction_id")).alias("null_id_rows"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        F.count_if(delay_days > LATE_AFTER_DAYS).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    new_id_counts = (
        full_load.withColumn("known", F.lit(True))
        .unionByName(daily_loads.withColumn("known", F.lit(False)))
        .groupBy("transaction_id")
        .agg(F.bool_or("known").alias("known"), F.min(LOADED_AT).alias(LOADED_AT))
        .filter("NOT known")
        .groupBy(LOADED_AT)
        .agg(F.count("transaction_id").alias("new_ids"))
    )
    return load_stats.join(new_id_counts, LOADED_AT, "left").select(
        LOADED_AT,
        "row_count",
        "null_id_rows",
        "distinct_ids",
        F.zeroifnull("new_ids").alias("new_ids"),
        "late_rows",
        "max_delay_days",
    )


def _get_status_transitions(records: DataFrame) -> DataFrame:
    """Return each transaction's status transitions between consecutive loads.

    Records are deduplicated to one row per transaction and load before the window is applied.
    """
    transaction_window = Window.partitionBy("transaction_id").orderBy(LOADED_AT)
    return (
        records.groupBy("transaction_id", LOADED_AT)
        .agg(F.max(F.struct("processed_at", "status"))["status"].alias("to_status"))
        .withColumns(
            {
                "from_status": F.lag("to_status").over(transaction_window),
                "days": days_between(
                    F.lag(LOADED_AT).over(transaction_window), LOADED_AT
                ),
            }
        )
        .filter("days IS NOT NULL")
    )


def count_transitions(records: DataFrame) -> DataFrame:
    """Compute the count and duration of status transitions between consecutive loads."""
    return (
        in_one_shuffle(records, "transaction_id", _get_status_transitions)
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("transaction_id").alias("transaction_count"),
            F.avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )


def employee_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees added or changed by the daily loads since the full load."""
    staged = StagedTables(spark, data_dir)
    return diff_employees(staged.employees, staged.employee_loads)


def totals_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows, settlements and corrections restate each period's paid totals."""
    staged = StagedTables(spark, data_dir)
    return restate_totals(staged.transactions, staged.transaction_loads)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audit metrics for each daily transaction load."""
    staged = StagedTables(spark, data_dir)
    return audit_loads(staged.raw("pay_transactions"), staged.raw("transaction_loads"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction status transitions since the full load."""
    staged = StagedTables(spark, data_dir)
    return count_transitions(staged.transaction_records)
