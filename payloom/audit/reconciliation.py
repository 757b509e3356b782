"""Reconciliation of totals between the two marts, and between transactions and the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.codes import PROCESSED, has_status
from payloom.functions.columns import any_of
from payloom.functions.money import is_unbalanced, sum_amount, sum_amount_or_zero
from payloom.models.marts import COUNTRY_TOTALS, PAYROLL_SUMMARY
from payloom.models.staging import StagedTables
from payloom.models.subtotals import paid_subtotals
from payloom.operators.joins import lookup
from payloom.operators.skew import broadcast_if_small
from payloom.schemas import AMOUNT_COLUMNS


def reconcile_marts(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compare the marts' deductions and headcount by country and year, counting rows that cause discrepancies.

    Each mart's measures are computed from the same subtotals, so payments are scanned only once.
    """
    monthly_measures = PAYROLL_SUMMARY.measures()
    yearly_measures = COUNTRY_TOTALS.measures()
    reported = monthly_measures["total_deductions_usd"]
    derived = yearly_measures["total_deductions_usd"]
    subtotals = paid_subtotals(
        transactions,
        employees,
        periods,
        PAYROLL_SUMMARY.keys,
        incomplete=F.count_if(any_of(map(F.isnull, AMOUNT_COLUMNS))),
        unbalanced=F.count_if(is_unbalanced()),
    )
    return subtotals.groupBy(*COUNTRY_TOTALS.keys).agg(
        reported.alias("summary_deductions_usd"),
        derived.alias("derived_deductions_usd"),
        (derived - reported).alias("gap_usd"),
        monthly_measures["headcount"].alias("summed_headcount"),
        F.count_distinct("employee_id").alias("total_employees"),
        F.sum("incomplete").alias("incomplete_rows"),
        F.sum("unbalanced").alias("unbalanced_rows"),
    )


def measure_fanout(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Group transactions by employee and period match counts, and total the gross pay overstated by fan-out.

    Match counts are multiplied, so the fanned-out rows are never materialized.
    """
    period_counts = periods.groupBy("period_id").agg(
        F.count("*").alias("period_matches")
    )
    employee_counts = employees.groupBy("employee_id").agg(
        F.count("*").alias("employee_matches")
    )
    fanout_factor = F.greatest("employee_matches", F.lit(1)) * F.greatest(
        "period_matches", F.lit(1)
    )
    return (
        lookup(transactions, period_counts, ["period_id"])
        .groupBy("employee_id", "period_matches")
        .agg(
            F.count("*").alias("payments"),
            sum_amount_or_zero("gross_pay_usd", has_status(PROCESSED)).alias(
                "paid_gross"
            ),
        )
        .join(broadcast_if_small(employee_counts), "employee_id", "left")
        .fillna(0, ["employee_matches", "period_matches"])
        .groupBy("employee_matches", "period_matches")
        .agg(
            F.sum("payments").alias("transaction_rows"),
            F.sum(F.col("payments") * fanout_factor).alias("enriched_rows"),
            sum_amount(F.col("paid_gross") * (fanout_factor - 1)).alias(
                "overstated_gross_usd"
            ),
        )
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly and yearly marts for the full load."""
    staged = StagedTables(spark, data_dir)
    return reconcile_marts(staged.transactions, staged.employees, staged.periods)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate and missing join keys in the full load affect fact table rows and gross pay."""
    staged = StagedTables(spark, data_dir)
    return measure_fanout(staged.transactions, staged.employees, staged.periods)
