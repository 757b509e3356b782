"""Payroll cost reports: cube totals, a period-over-period bridge and monthly accruals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.columns import alias_columns
from payloom.functions.money import TOTAL_TYPE, prorate, sum_amount, sum_amount_or_zero
from payloom.models.enriched import with_attributes
from payloom.models.staging import StagedTables, filter_successful
from payloom.models.subtotals import paid_subtotals
from payloom.operators.skew import broadcast_if_small
from payloom.payroll.calendar import PERIOD_DAYS, period_spans, with_period_start

_CUBE_DIMENSIONS = ("period_year", "country_code", "department")


def cube_totals(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute exact headcount and pay for every grouping set of year, country and department.

    `rollup_level` is a bitmask of the rolled-up dimensions (year = 4, country = 2, department = 1) that
    distinguishes totals from null keys. Payments are pre-aggregated per employee before the cube.
    """
    measures = {
        "headcount": F.count_distinct("employee_id"),
        "transaction_count": F.sum("payments"),
        "total_gross_usd": sum_amount("gross"),
        "total_net_usd": sum_amount("net"),
    }
    return (
        paid_subtotals(transactions, employees, periods, _CUBE_DIMENSIONS)
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"), *alias_columns(measures)
        )
        .select("rollup_level", *_CUBE_DIMENSIONS, *measures)
    )


def bridge_periods(transactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Break down the period-over-period change in gross pay into joiners, leavers, increases and decreases.

    Each employee's period total is exploded into two rows: `later` in its own period and `earlier` in the next.
    """
    payments = filter_successful(transactions).filter("employee_id IS NOT NULL")
    gross, day_offset, curr_gross, prev_gross = map(
        F.col, ("gross", "days_on", "later", "earlier")
    )
    period_comparison = (
        with_period_start(payments, periods)
        .groupBy("employee_id", "period_start")
        .agg(F.sum("gross_pay_usd").alias("gross"))
        .filter(gross.isNotNull())
        .repartition("employee_id")
        .withColumn("days_on", F.explode(F.lit([0, PERIOD_DAYS])))
        .groupBy(
            "employee_id", F.date_add("period_start", day_offset).alias("period_start")
        )
        .agg(
            F.max(F.when(day_offset == 0, gross)).alias("later"),
            F.max(F.when(day_offset > 0, gross)).alias("earlier"),
        )
    )
    return (
        period_comparison.groupBy("period_start")
        .agg(
            sum_amount(prev_gross).alias("previous_gross_usd"),
            sum_amount(curr_gross).alias("gross_usd"),
            F.count_if(prev_gross.isNull()).alias("joiner_count"),
            F.count_if(curr_gross.isNull()).alias("leaver_count"),
            sum_amount_or_zero(curr_gross, where=prev_gross.isNull()).alias(
                "joiner_usd"
            ),
            sum_amount_or_zero(prev_gross, where=curr_gross.isNull()).alias(
                "leaver_usd"
            ),
            sum_amount_or_zero(
                curr_gross - prev_gross, where=curr_gross > prev_gross
            ).alias("increase_usd"),
            sum_amount_or_zero(
                prev_gross - curr_gross, where=curr_gross < prev_gross
            ).alias("decrease_usd"),
        )
        .dropna(subset=["previous_gross_usd", "gross_usd"])
    )


def _split_periods_by_month(periods: DataFrame) -> DataFrame:
    """Explode each period by calendar month, with its cumulative days before and through each month."""
    month_starts = F.sequence(
        F.trunc("period_start", "month"), "period_end", F.expr("INTERVAL 1 MONTH")
    )
    overlap_end = F.least(F.last_day("month_start"), "period_end")
    return (
        period_spans(periods)
        .filter("period_start <= period_end")
        .withColumn("month_start", F.explode(month_starts))
        .select(
            "period_id",
            "month_start",
            F.greatest(F.datediff("month_start", "period_start"), F.lit(0)).alias(
                "days_before"
            ),
            (F.datediff(overlap_end, "period_start") + 1).alias("days_through"),
            (F.datediff("period_end", "period_start") + 1).alias("period_days"),
        )
    )


def accrue_by_month(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Prorate each period's gross pay per country and department across calendar months by day count.

    Monthly amounts are differences of cumulative accruals, so they sum exactly to the total despite rounding.
    """
    group_keys = ["country_code", "department"]
    end_accrual, start_accrual = (
        prorate("gross", days, "period_days")
        for days in ("days_through", "days_before")
    )
    return (
        with_attributes(filter_successful(transactions), employees, periods, group_keys)
        .groupBy("period_id", *group_keys)
        .agg(sum_amount_or_zero("gross_pay_usd").alias("gross"))
        .join(broadcast_if_small(_split_periods_by_month(periods)), "period_id")
        .select(
            "period_id",
            *group_keys,
            "month_start",
            (F.col("days_through") - F.col("days_before")).alias("day_count"),
            (end_accrual - start_accrual).cast(TOTAL_TYPE).alias("accrued_gross_usd"),
        )
    )


def payroll_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report full-load headcount and pay at all eight cube levels, which summing the marts cannot produce."""
    staged = StagedTables(spark, data_dir)
    return cube_totals(staged.transactions, staged.employees, staged.periods)


def period_cost_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drivers of period-over-period changes in gross payroll for the full load."""
    staged = StagedTables(spark, data_dir)
    return bridge_periods(staged.transactions, staged.periods)


def monthly_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full load's gross pay accrued by calendar month, for the month-end close."""
    staged = StagedTables(spark, data_dir)
    return accrue_by_month(staged.transactions, staged.employees, staged.periods)
