"""Pay rule audits for calculation errors, ineligible payments and period cut-off mismatches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.codes import payout_currency
from payloom.functions.columns import any_of, null_to_false
from payloom.functions.money import CENT, is_unbalanced, sum_amount
from payloom.functions.times import days_between
from payloom.models.enriched import with_attributes
from payloom.models.staging import StagedTables, filter_successful
from payloom.operators.joins import lookup
from payloom.payroll.calculation import (
    HIGHEST_DEDUCTION_RATE,
    LOWEST_DEDUCTION_RATE,
    PAYMENTS_PER_YEAR,
)
from payloom.payroll.calendar import covered_days, period_spans
from payloom.schemas import LOADED_AT

TOLERANCE_USD = CENT
RECENT_DAYS = 30


def _flag_violations(
    payments: DataFrame, amount_col: str, **rules: Column
) -> DataFrame:
    """Return payments that violate any rule, with one flag per rule. A null result is not a violation."""
    flags = (
        null_to_false(is_violated).alias(rule) for rule, is_violated in rules.items()
    )
    return payments.select(
        "transaction_id", "employee_id", "period_id", amount_col, *flags
    ).filter(any_of(rules))


def find_rule_breaches(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return fact table rows with an incorrect gross pay, deduction rate, balance or payout currency."""
    gross = F.col("gross_pay_usd")
    deductions = F.col("deductions_usd")
    # Compare annual amounts, because salary / 12 is rarely a terminating decimal.
    annual_diff = F.abs(gross * PAYMENTS_PER_YEAR - F.col("annual_salary_usd"))
    min_deductions = gross * LOWEST_DEDUCTION_RATE - TOLERANCE_USD
    max_deductions = gross * HIGHEST_DEDUCTION_RATE + TOLERANCE_USD
    is_currency_mismatch = F.col("currency_code") != payout_currency("country_code")
    return _flag_violations(
        with_attributes(
            transactions, employees, periods, ["annual_salary_usd", "country_code"]
        ),
        "gross_pay_usd",
        wrong_gross=annual_diff > TOLERANCE_USD * PAYMENTS_PER_YEAR,
        wrong_rate=(gross > 0) & ~deductions.between(min_deductions, max_deductions),
        unbalanced=is_unbalanced(),
        wrong_currency=F.isnotnull("country_code") & is_currency_mismatch,
    )


def find_ineligible_payments(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return successful payments for periods ending before the hire date, or recently made to inactive staff.

    Conflicting employee records are resolved leniently: the earliest hire date is used, and an
    employee is inactive only if every record says so.
    """
    employment_status = employees.groupBy("employee_id").agg(
        F.min("hire_date").alias("hire_date"),
        F.every(F.col("is_active").eqNullSafe(False)).alias("inactive"),
    )
    payments = lookup(
        filter_successful(transactions), employment_status, ["employee_id"], "inner"
    )
    return _flag_violations(
        lookup(payments, period_spans(periods), ["period_id"], keyed_like=transactions),
        "net_pay_usd",
        before_hire=F.col("period_end") < F.col("hire_date"),
        recent_inactive=F.col("inactive")
        & (days_between("processed_at", LOADED_AT) <= RECENT_DAYS),
    )


def compare_booking_periods(transactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate successful payments by booked period and processing period.

    Each calendar day is first mapped to the latest-starting period that covers it. This turns a range
    join into an equi-join and prevents fan-out from overlapping periods.
    """
    latest_start_first = F.struct(-F.unix_date("period_start"), "period_id")
    period_by_day = (
        covered_days(periods)
        .groupBy("day")
        .agg(F.min_by("period_id", latest_start_first).alias("processed_period_id"))
    )
    return (
        filter_successful(transactions)
        .groupBy(
            F.col("period_id").alias("booked_period_id"),
            F.to_date("processed_at").alias("day"),
        )
        .agg(F.count("*").alias("payments"), F.sum("net_pay_usd").alias("net"))
        .join(period_by_day, "day", "left")
        .groupBy("booked_period_id", "processed_period_id")
        .agg(
            F.sum("payments").alias("transaction_count"),
            sum_amount("net").alias("total_net_usd"),
        )
    )


def pay_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions in the full load that violate the pay rules."""
    staged = StagedTables(spark, data_dir)
    return find_rule_breaches(staged.transactions, staged.employees, staged.periods)


def ineligible_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments in the full load to employees who were not yet hired or are inactive."""
    staged = StagedTables(spark, data_dir)
    return find_ineligible_payments(
        staged.transactions, staged.employees, staged.periods
    )


def period_cutoff_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cut-off test on the full load, comparing booked and processing periods."""
    staged = StagedTables(spark, data_dir)
    return compare_booking_periods(staged.transactions, staged.periods)
