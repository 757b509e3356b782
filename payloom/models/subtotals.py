"""Pay pre-aggregated by employee and group, used by the marts and headcount reports.

With one row per employee and group, headcount needs only a plain count rather than a distinct count.
Partial aggregation also reduces a hot key, such as an account with a third of all payments, to a few rows
before the first shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import alias_columns
from payloom.models.staging import filter_successful
from payloom.operators.joins import skew_safe_lookup
from payloom.operators.skew import broadcast_if_small


def _additive_measures() -> dict[str, Column]:
    return {
        "payments": F.count("*"),
        "gross": F.sum("gross_pay_usd"),
        "deductions": F.sum("deductions_usd"),
        "net": F.sum("net_pay_usd"),
        "payments_with_net": F.count("net_pay_usd"),
    }


def employee_subtotals(
    payments: DataFrame, keys: Sequence[str], **extra_measures: Column
) -> DataFrame:
    """Aggregate payments by employee id (including null) and `keys`. `extra_measures` must be additive.

    Spark prunes any measures that are not used downstream.
    """
    return payments.groupBy("employee_id", *keys).agg(
        *alias_columns(_additive_measures() | extra_measures),
        F.min("net_pay_usd").alias("least_net"),
        F.max("net_pay_usd").alias("greatest_net"),
    )


def paid_subtotals(
    transactions: DataFrame,
    employees: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    **extra_measures: Column
) -> DataFrame:
    """Compute `employee_subtotals` for successful transactions without building the fact table.

    `keys` are employee and period attributes. Payments are aggregated before the employee join, so that
    join has no hot key. Additive measures are multiplied by the number of matching employee records to
    reproduce the join fan-out that duplicates cause in the fact table.
    """
    period_keys = [key for key in keys if key in periods.columns]
    employee_keys = [key for key in keys if key not in period_keys]
    period_dim = periods.select("period_id", *period_keys)
    payments = skew_safe_lookup(
        filter_successful(transactions), period_dim, "period_id"
    )
    record_counts = employees.groupBy("employee_id", *employee_keys).agg(
        F.count("*").alias("records")
    )
    fanout = F.coalesce("records", F.lit(1))
    return (
        employee_subtotals(payments, period_keys, **extra_measures)
        .join(broadcast_if_small(record_counts), "employee_id", "left")
        .withColumns(
            {
                name: F.col(name) * fanout
                for name in [*_additive_measures(), *extra_measures]
            }
        )
        .drop("records")
    )
