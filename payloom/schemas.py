"""Payroll source datasets and their raw schemas.

Dates and timestamps are loaded as strings and monetary amounts as doubles, exactly as received. The
staging models cast them to their final types.
"""

from collections.abc import Mapping
from dataclasses import dataclass

LOADED_AT = "_loaded_at"
AMOUNT_COLUMNS = ("gross_pay_usd", "deductions_usd", "net_pay_usd")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from column names and types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Dataset:
    """A source dataset: its file name, columns, and the Parquet tables for its full and daily loads."""

    name: str
    table: str
    columns: Mapping[str, str]
    loads_table: str | None = None

    @property
    def loaded_schema(self) -> str:
        """The DDL schema including the load timestamp column."""
        return to_ddl({**self.columns, LOADED_AT: "timestamp_ntz"})


EMPLOYEES = Dataset(
    name="employees",
    table="employees",
    columns={
        "employee_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "country_code": "string",
        "department": "string",
        "hire_date": "string",
        "salary_usd": "double",
        "is_active": "boolean",
        "created_at": "string",
    },
    loads_table="employee_loads",
)

PAY_PERIODS = Dataset(
    name="pay_periods",
    table="pay_periods",
    columns={
        "period_id": "string",
        "period_start": "string",
        "period_end": "string",
        "pay_date": "string",
        "period_year": "bigint",
        "period_month": "bigint",
    },
)

TRANSACTIONS = Dataset(
    name="transactions",
    table="pay_transactions",
    columns={
        "transaction_id": "string",
        "employee_id": "string",
        "period_id": "string",
        "gross_pay_usd": "double",
        "deductions_usd": "double",
        "net_pay_usd": "double",
        "currency_code": "string",
        "status": "string",
        "processed_at": "string",
    },
    loads_table="transaction_loads",
)

DATASETS = (EMPLOYEES, PAY_PERIODS, TRANSACTIONS)

TABLE_SCHEMAS = {
    **{dataset.table: dataset.loaded_schema for dataset in DATASETS},
    **{
        dataset.loads_table: dataset.loaded_schema
        for dataset in DATASETS
        if dataset.loads_table
    },
    "pay_requests": "request_no bigint, employee_id string, period_id string, deduction_rate double",
    "inbound_files": "file_id bigint, delivery_id bigint, dataset string, content string",
    "exchange_rates": "currency_code string, rate_date string, units_per_usd double, "
    f"{LOADED_AT} timestamp_ntz",
}
