"""Headcount, retention and pay spell reports. Windows run on data pre-aggregated by period or month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.codes import is_regular_period
from payloom.functions.columns import alias_columns
from payloom.functions.money import sum_amount_or_zero
from payloom.models.staging import StagedTables, filter_successful
from payloom.models.subtotals import paid_subtotals
from payloom.operators.skew import broadcast_if_small
from payloom.payroll.calendar import PERIOD_DAYS, with_period_start

_TRAILING_MONTHS = {"headcount": 1, "headcount_3m": 3, "headcount_12m": 12}


def trailing_headcounts(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count distinct employees paid in the trailing 1, 3 and 12 months, by country and month.

    Each paid month covers an employee only until their next paid month. Employees are therefore counted
    once per trailing window, and the counts can be summed without deduplicating IDs.
    """
    group_keys = ["country_code", "period_year", "period_month"]
    max_months = max(_TRAILING_MONTHS.values())
    month_index = F.col("month_no")
    month_offset = F.col("months_on")
    next_paid_month = F.lead(month_index).over(
        Window.partitionBy("employee_id", "country_code").orderBy(month_index)
    )
    coverage_counts = (
        paid_subtotals(transactions, employees, periods, group_keys)
        .dropna(subset=["employee_id", "period_year", "period_month"])
        .withColumn(
            "month_no", F.col("period_year").cast("bigint") * 12 + F.col("period_month")
        )
        .withColumn(
            "stands_for", F.least(next_paid_month - month_index, F.lit(max_months))
        )
        .groupBy(*group_keys, month_index, "stands_for")
        .agg(F.count("*").alias("people"))
    )
    headcounts = {
        name: F.sum(
            F.when(
                month_offset < F.least("stands_for", F.lit(num_months)), F.col("people")
            )
        )
        for name, num_months in _TRAILING_MONTHS.items()
    }
    # The set is empty for months without payments, so inline() emits no row for them.
    month_labels = F.collect_set(
        F.when(month_offset == 0, F.struct("period_year", "period_month"))
    )
    return (
        coverage_counts.withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), F.lit(max_months - 1)))
        )
        .groupBy("country_code", month_index + month_offset)
        .agg(month_labels.alias("labels"), *alias_columns(headcounts))
        .select("country_code", F.inline("labels"), *headcounts)
    )


def cohort_retention(transactions: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the share of each quarterly hire cohort with a successful payment in each quarter since hire."""
    cohort_members = (
        employees.groupBy("employee_id")
        .agg(F.trunc(F.min("hire_date"), "quarter").alias("hire_quarter"))
        .filter("hire_quarter IS NOT NULL")
    )
    cohort_sizes = cohort_members.groupBy("hire_quarter").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        filter_successful(transactions)
        .select(
            "employee_id",
            F.trunc(F.to_date("processed_at"), "quarter").alias("paid_quarter"),
        )
        .distinct()
        .join(broadcast_if_small(cohort_members), "employee_id")
        .filter("paid_quarter >= hire_quarter")
        .groupBy("hire_quarter", "paid_quarter")
        .agg(F.count("*").alias("paid_employees"))
        .join(cohort_sizes, "hire_quarter")
        .select(
            "hire_quarter",
            "paid_quarter",
            (F.months_between("paid_quarter", "hire_quarter") / 3)
            .cast("int")
            .alias("quarters_since_hire"),
            "cohort_size",
            "paid_employees",
            (F.col("paid_employees") / F.col("cohort_size")).alias("retention"),
        )
    )


def find_pay_spells(transactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Group each employee's consecutive paid regular periods into chronologically numbered spells."""
    payments = filter_successful(transactions).filter(
        F.isnotnull("employee_id") & is_regular_period()
    )
    employee_window = Window.partitionBy("employee_id").orderBy("period_start")
    days_since_prev = F.datediff(
        "period_start", F.lag("period_start").over(employee_window)
    )
    return (
        with_period_start(payments, periods)
        .groupBy("employee_id", "period_start")
        .agg(F.sum("net_pay_usd").alias("net"))
        .withColumn("after_break", days_since_prev > PERIOD_DAYS)
        .withColumn(
            "spell_no",
            (F.count_if("after_break").over(employee_window) + 1).cast("int"),
        )
        .groupBy("employee_id", "spell_no")
        .agg(
            F.min("period_start").alias("first_start"),
            F.max("period_start").alias("last_start"),
            F.count("*").alias("period_count"),
            sum_amount_or_zero("net").alias("total_net_usd"),
        )
    )


def rolling_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 1-, 3- and 12-month paid headcount by country for the full load."""
    staged = StagedTables(spark, data_dir)
    return trailing_headcounts(staged.transactions, staged.employees, staged.periods)


def hire_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many employees in each quarterly hire cohort were still paid in each later quarter."""
    staged = StagedTables(spark, data_dir)
    return cohort_retention(staged.transactions, staged.employees)


def pay_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's pay history in the full load, split into spells at gaps between paid periods."""
    staged = StagedTables(spark, data_dir)
    return find_pay_spells(staged.transactions, staged.periods)
