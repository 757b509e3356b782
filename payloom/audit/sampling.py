"""Monetary-unit sampling: every dollar paid has the same chance of being audited."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.columns import integer_divide
from payloom.functions.money import TOTAL_TYPE, sum_amount
from payloom.models.staging import StagedTables, filter_successful
from payloom.operators.ordered import running_total_by_range

DEFAULT_INTERVAL_USD = 250_000


def draw_audit_sample(
    transactions: DataFrame, interval_usd: int = DEFAULT_INTERVAL_USD
) -> DataFrame:
    """Select payments where the running total of net pay, ordered by ID, crosses a multiple of the interval.

    The sample is deterministic.
    """
    amounts = (
        filter_successful(transactions)
        .filter("net_pay_usd > 0")
        .groupBy("transaction_id")
        .agg(sum_amount("net_pay_usd").alias("amount_usd"))
    )
    running_total = F.col("running")
    previous_total = F.col("running") - F.col("amount_usd")
    hits = _count_intervals(running_total, interval_usd) - _count_intervals(
        previous_total, interval_usd
    )
    return (
        running_total_by_range(amounts, [], "transaction_id", "amount_usd")
        .select(
            "transaction_id",
            "amount_usd",
            running_total.cast(TOTAL_TYPE).alias("running_usd"),
            hits.alias("hits"),
        )
        .filter("hits > 0")
    )


def _count_intervals(amount: Column, interval_usd: int) -> Column:
    """Count the complete sampling intervals in an amount.

    Truncating cents does not change the result, and integer division is much faster than decimal division.
    """
    return integer_divide(amount.cast("bigint"), interval_usd)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an audit sample from the full load, with one hit per 250,000 USD paid."""
    return draw_audit_sample(StagedTables(spark, data_dir).transactions)
