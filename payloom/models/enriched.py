"""The fact table: transactions enriched with employee and pay period attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payloom.functions.codes import PROCESSED, has_status
from payloom.functions.columns import null_to_false
from payloom.models.staging import StagedTables
from payloom.operators.joins import skew_safe_lookup
from payloom.schemas import AMOUNT_COLUMNS
from payloom.sources.warehouse import Warehouse

ENRICHED_TABLE = "intermediate/int_payroll_enriched"

_EMPLOYEE_ATTRIBUTES = ("full_name", "country_code", "department", "annual_salary_usd")
_PERIOD_ATTRIBUTES = ("period_year", "period_month", "pay_date")


def with_attributes(
    transactions: DataFrame,
    employees: DataFrame,
    periods: DataFrame,
    attributes: Sequence[str],
) -> DataFrame:
    """Left join the requested employee and period attributes onto the transactions.

    Unmatched transactions get null attributes, and duplicate ids in either dimension produce one row per
    match. Selecting fewer attributes lets a larger employee table fit within the broadcast limit.
    """
    employee_dim = employees.withColumnRenamed(
        "salary_usd", "annual_salary_usd"
    ).select(
        "employee_id", *(name for name in attributes if name not in _PERIOD_ATTRIBUTES)
    )
    period_dim = periods.select(
        "period_id", *(name for name in attributes if name in _PERIOD_ATTRIBUTES)
    )
    with_employees = skew_safe_lookup(transactions, employee_dim, "employee_id")
    return skew_safe_lookup(
        with_employees, period_dim, "period_id", keyed_like=transactions
    )


def enrich(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Build the full fact table. `is_successful` is false, never null, for an unknown status."""
    facts = with_attributes(
        transactions, employees, periods, _EMPLOYEE_ATTRIBUTES + _PERIOD_ATTRIBUTES
    )
    return facts.select(
        "transaction_id",
        "employee_id",
        *_EMPLOYEE_ATTRIBUTES,
        "period_id",
        *_PERIOD_ATTRIBUTES,
        *AMOUNT_COLUMNS,
        "currency_code",
        "status",
        "processed_at",
        null_to_false(has_status(PROCESSED)).alias("is_successful"),
    )


def store_enriched(warehouse: Warehouse, enriched: DataFrame) -> DataFrame:
    """Overwrite the fact table, partitioned by year to allow partition pruning."""
    return warehouse.replace(ENRICHED_TABLE, enriched, partition_by=["period_year"])


def int_payroll_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the fact table from the full load."""
    staged = StagedTables(spark, data_dir)
    enriched = enrich(staged.transactions, staged.employees, staged.periods)
    return store_enriched(Warehouse(spark, output_dir), enriched)
