"""Calculate payments from salaries using exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.codes import format_id, payout_currency
from payloom.functions.money import AMOUNT_TYPE, nan_to_null
from payloom.models.staging import StagedTables
from payloom.operators.joins import lookup

PAYMENTS_PER_YEAR = 12

# Expected range of deductions as a fraction of gross pay.
LOWEST_DEDUCTION_RATE = Decimal("0.15")
HIGHEST_DEDUCTION_RATE = Decimal("0.30")

_RATE = "decimal(14,4)"
_TRANSACTION_PREFIX = "TXN"
_TRANSACTION_ID_DIGITS = 7


def with_exact_rate(requests: DataFrame) -> DataFrame:
    """Cast deduction_rate to a decimal with scale 4, converting NaN to null."""
    return requests.withColumn(
        "deduction_rate", nan_to_null("deduction_rate").cast(_RATE)
    )


def calculate_pay(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one transaction per request for a known employee, with gross, deductions, net and currency.

    If an employee has multiple records, the one with the highest salary is used.
    """
    pay_terms = (
        employees.groupBy("employee_id")
        .agg(F.max(F.struct("salary_usd", "country_code")).alias("record"))
        .select(
            "employee_id",
            (F.col("record.salary_usd") / PAYMENTS_PER_YEAR)
            .cast(AMOUNT_TYPE)
            .alias("gross_pay_usd"),
            payout_currency("record.country_code").alias("currency_code"),
        )
    )
    gross = F.col("gross_pay_usd")
    deductions = (gross * F.col("deduction_rate")).cast(AMOUNT_TYPE)
    return lookup(
        with_exact_rate(requests), pay_terms, ["employee_id"], "inner"
    ).select(
        format_id(_TRANSACTION_PREFIX, "request_no", _TRANSACTION_ID_DIGITS).alias(
            "transaction_id"
        ),
        "employee_id",
        "period_id",
        gross,
        deductions.alias("deductions_usd"),
        (gross - deductions).cast(AMOUNT_TYPE).alias("net_pay_usd"),
        "currency_code",
    )


def pay_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the transactions for all open pay requests."""
    staged = StagedTables(spark, data_dir)
    return calculate_pay(staged.raw("pay_requests"), staged.employees)
