"""Purge former employees' names and emails after the retention period, keeping all rows and pay amounts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.casts import strict_cast
from payloom.incremental.history import TRACKED_COLUMNS
from payloom.models.enriched import ENRICHED_TABLE, enrich, store_enriched
from payloom.models.staging import StagedTables
from payloom.operators.joins import with_match_flag, lookup, union_all
from payloom.payroll.statements import STATEMENTS_TABLE
from payloom.schemas import LOADED_AT
from payloom.session import run_concurrently
from payloom.sources.scratch import materialize
from payloom.sources.warehouse import Warehouse

ARCHIVE_TABLE = "archive/employees"
ERASED_TABLE = "archive/erased_ids"

DEFAULT_RETENTION_DAYS = 365

PERSONAL_COLUMNS = ("first_name", "last_name", "full_name", "email")

# Warehouse tables that contain PII, mapped to their partition columns.
PERSONAL_TABLES = {
    ARCHIVE_TABLE: (),
    ENRICHED_TABLE: ("period_year",),
    STATEMENTS_TABLE: ("period_year",),
    "staging/employees": (),
    "screened/stg_employees": ("area",),
}


def find_employees_to_purge(
    archive: DataFrame, payments: DataFrame, retention_days: int
) -> DataFrame:
    """Return the ids of currently inactive employees with no loaded payment in the retention period.

    Payments of any status count. The retention period ends at the archive's latest load.
    """
    cutoff = archive.select(
        F.date_sub(F.to_date(F.max(LOADED_AT)), retention_days)
    ).scalar()
    recent_payments = payments.filter(
        F.to_date(strict_cast("processed_at", "timestamp_ntz")) >= cutoff
    )
    return (
        archive.groupBy("employee_id")
        .agg(F.max(F.struct(LOADED_AT, *TRACKED_COLUMNS)).alias("current"))
        .filter("NOT current.is_active")
        .join(
            recent_payments.select("employee_id").distinct(), "employee_id", "left_anti"
        )
        .select("employee_id")
    )


def purge(
    warehouse: Warehouse,
    payments: DataFrame,
    retention_days: int = DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Null out the PII of employees past retention in all existing `PERSONAL_TABLES` and return their ids.

    Each table is replaced twice because the first replacement leaves the old rows in the table's standby
    directory. An interrupted purge leaves every table intact and is safe to rerun. `ERASED_TABLE` records
    the ids from all purges with their row count per table.
    """
    purge_ids = materialize(
        find_employees_to_purge(warehouse.read(ARCHIVE_TABLE), payments, retention_days)
    )

    def purge_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        pii_cols = [column for column in PERSONAL_COLUMNS if column in df.columns]
        flagged = with_match_flag(df, purge_ids, "employee_id", "erased")
        purged = flagged.withColumns(
            {column: F.when(~F.col("erased"), F.col(column)) for column in pii_cols}
        )
        stored = purged.drop("erased")
        for _ in range(2):
            stored = warehouse.replace(name, stored, PERSONAL_TABLES[name])
        by_employee = lookup(stored, purge_ids, ["employee_id"], "left_semi").groupBy(
            "employee_id"
        )
        return by_employee.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )

    table_names = filter(warehouse.has, PERSONAL_TABLES)
    audit_dfs = run_concurrently(
        warehouse.spark, *(partial(purge_table, name) for name in table_names)
    )
    if warehouse.has(ERASED_TABLE):
        audit_dfs.append(
            warehouse.read(ERASED_TABLE).join(purge_ids, "employee_id", "left_anti")
        )
    warehouse.replace(ERASED_TABLE, union_all(audit_dfs))
    return purge_ids


def personal_data_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_days: int = DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Write the fact table and an archive of all employee records, purge both, and return the archive."""
    staged = StagedTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        lambda: store_enriched(
            warehouse, enrich(staged.transactions, staged.employees, staged.periods)
        ),
        lambda: warehouse.replace(ARCHIVE_TABLE, staged.employee_records),
    )
    purged_ids = purge(warehouse, staged.raw_transaction_records, retention_days)
    return with_match_flag(
        warehouse.read(ARCHIVE_TABLE), purged_ids, "employee_id", "erased"
    )
