"""Validate pay requests before a payroll run and reconcile them with payments afterwards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.columns import null_to_false, names_of_true_conditions
from payloom.functions.money import CENT, sum_amount, sum_amount_or_zero
from payloom.incremental.upsert import current_transactions
from payloom.models.staging import StagedTables, filter_successful
from payloom.operators.joins import (
    with_match_flag,
    lookup,
    prefilter_by_bitmap,
    union_all,
)
from payloom.payroll.calculation import (
    HIGHEST_DEDUCTION_RATE,
    LOWEST_DEDUCTION_RATE,
    calculate_pay,
    with_exact_rate,
)

_EMPLOYEE_PERIOD_KEY = ["employee_id", "period_id"]


def find_request_problems(
    requests: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return requests that the pay calculation would drop or leave incomplete, or that need manual review.

    Requests after the first for an employee and period are flagged as `repeated`.
    """
    employee_status = employees.groupBy("employee_id").agg(
        F.count("salary_usd").alias("salaries"),
        F.every(F.col("is_active").eqNullSafe(False)).alias("inactive"),
    )
    first_requests = requests.groupBy(*_EMPLOYEE_PERIOD_KEY).agg(
        F.min("request_no").alias("first_request_no")
    )
    is_rate_in_range = F.col("deduction_rate").between(
        LOWEST_DEDUCTION_RATE, HIGHEST_DEDUCTION_RATE
    )
    problem_conditions = {
        "unknown_employee": F.isnull("salaries"),
        "no_salary": F.col("salaries") == 0,
        "inactive_employee": F.col("inactive"),
        "unknown_period": ~F.col("known_period"),
        "bad_rate": ~null_to_false(is_rate_in_range),
        "repeated": F.col("request_no") > F.col("first_request_no"),
    }
    with_status = lookup(with_exact_rate(requests), employee_status, ["employee_id"])
    with_period_flag = with_match_flag(
        with_status, periods, "period_id", "known_period", keyed_like=requests
    )
    return (
        lookup(
            with_period_flag, first_requests, _EMPLOYEE_PERIOD_KEY, keyed_like=requests
        )
        .select(
            "request_no",
            *_EMPLOYEE_PERIOD_KEY,
            names_of_true_conditions(problem_conditions).alias("problems")
        )
        .filter("size(problems) > 0")
    )


def compare_with_paid(
    calculated_pay: DataFrame, latest_transactions: DataFrame
) -> DataFrame:
    """Reconcile requested and paid gross amounts for each employee and period with a calculated payment.

    The outcome is 'unpaid', 'unpriced' (the employee has no salary), 'underpaid', 'overpaid' or
    'settled'. The source may round half cents differently, so the tolerance is one cent per request.
    """
    requested = calculated_pay.select(
        *_EMPLOYEE_PERIOD_KEY, F.col("gross_pay_usd").alias("requested")
    )
    # Most historical payments match no request. Prefilter to avoid aggregating rows that are dropped later.
    candidates = prefilter_by_bitmap(
        filter_successful(latest_transactions).dropna(subset=_EMPLOYEE_PERIOD_KEY),
        requested,
        _EMPLOYEE_PERIOD_KEY,
    )
    paid = candidates.select(
        *_EMPLOYEE_PERIOD_KEY, "transaction_id", F.col("gross_pay_usd").alias("paid")
    )
    difference = F.col("difference_usd")
    tolerance = F.col("request_count") * CENT
    outcome = (
        F.when(F.col("payment_count") == 0, "unpaid")
        .when(difference.isNull(), "unpriced")
        .when(difference < -tolerance, "underpaid")
        .when(difference > tolerance, "overpaid")
        .otherwise("settled")
    )
    return (
        union_all([requested, paid])
        .groupBy(*_EMPLOYEE_PERIOD_KEY)
        .agg(
            F.count_if(F.isnull("transaction_id")).alias("request_count"),
            F.count("transaction_id").alias("payment_count"),
            sum_amount("requested").alias("requested_gross_usd"),
            sum_amount_or_zero("paid").alias("paid_gross_usd"),
        )
        .filter("request_count > 0")
        .withColumn(
            "difference_usd", F.col("paid_gross_usd") - F.col("requested_gross_usd")
        )
        .withColumn("outcome", outcome)
    )


def pay_request_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay requests to correct before pay is calculated, with their failed validation checks."""
    staged = StagedTables(spark, data_dir)
    return find_request_problems(
        staged.raw("pay_requests"), staged.employees, staged.periods
    )


def requested_versus_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each employee received the requested pay in full and only once, as of the latest load."""
    staged = StagedTables(spark, data_dir)
    calculated_pay = calculate_pay(staged.raw("pay_requests"), staged.employees)
    return compare_with_paid(
        calculated_pay, current_transactions(staged.transaction_records)
    )
