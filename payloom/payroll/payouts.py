"""Group calculated payments into size-limited bank batches with control totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.columns import integer_divide
from payloom.functions.money import sum_amount_or_zero
from payloom.models.staging import StagedTables
from payloom.operators.joins import lookup
from payloom.operators.ordered import running_total_by_range
from payloom.payroll.calculation import calculate_pay
from payloom.sources.scratch import materialize
from payloom.sources.warehouse import Warehouse

PAYOUT_LINES_TABLE = "payouts/lines"
DEFAULT_BATCH_SIZE = 1000

_PAYOUT_KEY = ["currency_code", "pay_date"]
_EMPLOYEE_PERIOD_KEY = ["employee_id", "period_id"]


def assign_batches(
    calculated_pay: DataFrame, periods: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Assign each calculated payment its pay date and either a `batch_no` or a `held_reason`.

    Batches are numbered from 1 per currency and pay date, and filled in transaction ID order so that reruns
    are deterministic. If a period has multiple pay dates, the earliest is used.

    A payment can be held for `no_amount`, `nothing_to_pay` or `no_pay_date`. Payments after the first
    request for an employee and period are held as `repeated`, pending manual release or cancellation.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    # IDs are zero-padded request numbers. Sort by length first, since a longer ID is a later request.
    request_order = F.struct(
        F.length("transaction_id").alias("digits"), "transaction_id"
    )
    held_reason = (
        F.when(F.isnull("net_pay_usd"), "no_amount")
        .when(F.col("net_pay_usd") <= 0, "nothing_to_pay")
        .when(F.isnull("pay_date"), "no_pay_date")
        .when(request_order > F.col("first_request"), "repeated")
    )
    payments = materialize(
        calculated_pay.select(
            "transaction_id", *_EMPLOYEE_PERIOD_KEY, "currency_code", "net_pay_usd"
        )
    )
    first_requests = payments.groupBy(*_EMPLOYEE_PERIOD_KEY).agg(
        F.min(request_order).alias("first_request")
    )
    pay_dates = periods.groupBy("period_id").agg(F.min("pay_date").alias("pay_date"))
    joined_df = lookup(
        lookup(payments, first_requests, _EMPLOYEE_PERIOD_KEY),
        pay_dates,
        ["period_id"],
        keyed_like=payments,
    )
    detail_columns = ["transaction_id", "employee_id", "net_pay_usd"]
    payout_lines = joined_df.select(
        *_PAYOUT_KEY, *detail_columns, held_reason.alias("held_reason")
    )
    flagged_lines = payout_lines.withColumn(
        "payable", F.isnull("held_reason").cast("int")
    )
    batch_no = F.when(
        F.isnull("held_reason"), integer_divide(F.col("running") - 1, batch_size) + 1
    )
    numbered_lines = running_total_by_range(
        flagged_lines, _PAYOUT_KEY, "transaction_id", "payable"
    )
    return numbered_lines.select(*payout_lines.columns, batch_no.alias("batch_no"))


def control_totals(payout_lines: DataFrame) -> DataFrame:
    """Compute the control totals a bank uses to verify each batch is complete, plus totals for held payments.

    The batched and held totals sum to the calculated pay.
    """
    return payout_lines.groupBy(*_PAYOUT_KEY, "batch_no", "held_reason").agg(
        F.count("*").alias("payment_count"),
        sum_amount_or_zero("net_pay_usd").alias("total_net_usd"),
        F.min("transaction_id").alias("first_transaction_id"),
        F.max("transaction_id").alias("last_transaction_id"),
    )


def payout_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write held payments and bank batches of up to 1,000 payments, and return their control totals."""
    staged = StagedTables(spark, data_dir)
    payout_lines = assign_batches(
        calculate_pay(staged.raw("pay_requests"), staged.employees), staged.periods
    )
    return control_totals(
        Warehouse(spark, output_dir).replace(PAYOUT_LINES_TABLE, payout_lines)
    )
