"""Staging models: cast raw columns to their final types and normalize the case of codes.

Rows with a null primary key are dropped. Nothing is trimmed or deduplicated, so that the data quality
tests see what the source sent. A value that cannot be cast fails the job that reads it.

Every job uses these models, so the column expressions are cached.
"""

from collections.abc import Mapping
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.casts import strict_cast
from payloom.functions.codes import PROCESSED, has_status
from payloom.functions.columns import ColumnOrName
from payloom.functions.money import to_amount
from payloom.schemas import AMOUNT_COLUMNS, LOADED_AT
from payloom.sources.tables import read_table


@cache
def _employee_columns() -> tuple[ColumnOrName, ...]:
    return (
        "employee_id",
        "first_name",
        "last_name",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        F.lower("email").alias("email"),
        F.upper("country_code").alias("country_code"),
        "department",
        strict_cast("hire_date", "date").alias("hire_date"),
        to_amount("salary_usd").alias("salary_usd"),
        strict_cast("is_active", "boolean").alias("is_active"),
        strict_cast("created_at", "timestamp_ntz").alias("created_at"),
        LOADED_AT,
    )


@cache
def _period_columns() -> tuple[ColumnOrName, ...]:
    return (
        "period_id",
        *(
            strict_cast(name, "date").alias(name)
            for name in ("period_start", "period_end", "pay_date")
        ),
        *(
            strict_cast(name, "int").alias(name)
            for name in ("period_year", "period_month")
        ),
        LOADED_AT,
    )


@cache
def _transaction_columns() -> tuple[ColumnOrName, ...]:
    return (
        "transaction_id",
        "employee_id",
        "period_id",
        *(to_amount(name).alias(name) for name in AMOUNT_COLUMNS),
        *(F.upper(name).alias(name) for name in ("currency_code", "status")),
        strict_cast("processed_at", "timestamp_ntz").alias("processed_at"),
        LOADED_AT,
    )


def stage_employees(loaded: DataFrame) -> DataFrame:
    """Stage employee records and add `full_name`, which is null if the first or last name is null."""
    return loaded.filter(F.isnotnull("employee_id")).select(*_employee_columns())


def stage_pay_periods(loaded: DataFrame) -> DataFrame:
    """Stage pay periods. Year and month come from the source and are not derived from the dates."""
    return loaded.filter(F.isnotnull("period_id")).select(*_period_columns())


def stage_transactions(loaded: DataFrame) -> DataFrame:
    """Stage pay transactions from a batch or streaming DataFrame. Amounts stay in USD."""
    return loaded.filter(F.isnotnull("transaction_id")).select(*_transaction_columns())


# View name -> (source dataset, staging function).
STAGING_VIEWS = {
    "stg_employees": ("employees", stage_employees),
    "stg_pay_periods": ("pay_periods", stage_pay_periods),
    "stg_transactions": ("transactions", stage_transactions),
}


def filter_successful(transactions: DataFrame) -> DataFrame:
    """Return the staged transactions that were processed successfully."""
    return transactions.filter(has_status(PROCESSED))


class StagedTables:
    """Lazily reads and stages the source tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    @cached_property
    def employees(self) -> DataFrame:
        return stage_employees(self.raw("employees"))

    @cached_property
    def periods(self) -> DataFrame:
        return stage_pay_periods(self.raw("pay_periods"))

    @cached_property
    def transactions(self) -> DataFrame:
        return stage_transactions(self.raw("pay_transactions"))

    @cached_property
    def employee_loads(self) -> DataFrame:
        return stage_employees(self.raw("employee_loads"))

    @cached_property
    def transaction_loads(self) -> DataFrame:
        return stage_transactions(self.raw("transaction_loads"))

    @property
    def employee_records(self) -> DataFrame:
        """Every version of every employee: the full load and all daily loads."""
        return self.employees.unionByName(self.employee_loads)

    @property
    def transaction_records(self) -> DataFrame:
        """Every version of every transaction: the full load and all daily loads."""
        return self.transactions.unionByName(self.transaction_loads)

    @property
    def raw_transaction_records(self) -> DataFrame:
        """Raw transactions from the full load and all daily loads, including rows with a null id."""
        return self.raw("pay_transactions").unionByName(self.raw("transaction_loads"))


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view of the DataFrame, and return the DataFrame."""
    df.createOrReplaceTempView(name)
    return df


def register_staging_views(loaded: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the three staging views over the loaded datasets, and return them keyed by view name."""
    return {
        view: register_view(view, stage(loaded[dataset]))
        for view, (dataset, stage) in STAGING_VIEWS.items()
    }


def stg_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged employees from the full load and register the view `stg_employees`."""
    return register_view("stg_employees", StagedTables(spark, data_dir).employees)


def stg_pay_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged pay periods and register the view `stg_pay_periods`."""
    return register_view("stg_pay_periods", StagedTables(spark, data_dir).periods)


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions from the full load and register the view `stg_transactions`."""
    return register_view("stg_transactions", StagedTables(spark, data_dir).transactions)
