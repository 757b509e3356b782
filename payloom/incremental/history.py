"""SCD Type 2 history of employee attributes, and point-in-time joins of payments to that history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.incremental.current_rows import MergeOnReadTable
from payloom.incremental.load_job import IncrementalLoadJob
from payloom.incremental.tiers import TieredTable
from payloom.incremental.upsert import current_transactions
from payloom.models.staging import StagedTables, filter_successful
from payloom.operators.joins import lookup
from payloom.operators.latest import Precedence
from payloom.schemas import LOADED_AT

TRACKED_COLUMNS = ("country_code", "department", "salary_usd", "is_active")


def terms_by_load(records: DataFrame) -> DataFrame:
    """Deduplicate to one row per employee and load, keeping the greatest struct of tracked values."""
    return (
        records.groupBy("employee_id", LOADED_AT)
        .agg(F.max(F.struct(*TRACKED_COLUMNS)).alias("terms"))
        .select("employee_id", LOADED_AT, "terms.*")
    )


def employee_versions(records: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per interval in which an employee's tracked values were unchanged.

    Records are deduplicated first, so the windows process only one row per employee and load.
    """
    attributes = F.struct(*TRACKED_COLUMNS)
    load_window = Window.partitionBy("employee_id").orderBy(LOADED_AT)
    return (
        terms_by_load(records)
        .withColumn(
            "unchanged", F.equal_null(attributes, F.lag(attributes).over(load_window))
        )
        .filter("NOT unchanged")
        .select(
            "employee_id",
            F.row_number().over(load_window).alias("version"),
            *TRACKED_COLUMNS,
            F.col(LOADED_AT).alias("valid_from"),
            F.lead(LOADED_AT).over(load_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


class EmployeeHistory(IncrementalLoadJob):
    """Maintains `employee_versions` as a stored table, recomputing only the employees in each batch.

    Each employee's versions are stored in one row, so a batch can upsert it without rewriting the others.
    The snapshots from every load are also retained, so a late-arriving load can split an existing version.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._terms = TieredTable(self.state, "terms_by_load", combine=terms_by_load)
        self._histories = MergeOnReadTable(
            self.state, "history", Precedence("employee_id", first=("revision",))
        )

    def apply(self, employees: DataFrame) -> None:
        snapshots, _ = self._terms.append(terms_by_load(employees))
        if self._histories.exists():
            affected_ids = snapshots.select("employee_id").distinct()
            snapshots = lookup(
                self._terms.read(),
                affected_ids,
                ["employee_id"],
                "left_semi",
                keyed_like=snapshots,
            )
        versions = employee_versions(snapshots)
        version_struct = F.struct(*versions.drop("employee_id").columns)
        histories = versions.groupBy("employee_id").agg(
            F.collect_list(version_struct).alias("versions")
        )
        self._histories.merge(
            histories.withColumn("revision", F.lit(self.state.version))
        )

    def result(self) -> DataFrame:
        return self._histories.read().select("employee_id", F.inline("versions"))


def join_employee_versions_as_of(
    payments: DataFrame, versions: DataFrame, keyed_like: DataFrame | None = None
) -> DataFrame:
    """Join each payment to the employee version valid at `processed_at`, returning one row per payment.

    A payment that predates the history matches the first version.
    """
    employee_dim = versions.withColumnRenamed("salary_usd", "annual_salary_usd").drop(
        "is_active", "is_current"
    )
    processed_at = F.col("processed_at")
    has_started = (F.col("version") == 1) | (F.col("valid_from") <= processed_at)
    has_not_ended = F.isnull("valid_to") | (processed_at < F.col("valid_to"))
    is_valid = processed_at.isNotNull() & has_started & has_not_ended
    return lookup(
        payments,
        employee_dim,
        ["employee_id"],
        condition=is_valid,
        keyed_like=keyed_like,
    ).select(
        "transaction_id",
        "employee_id",
        "processed_at",
        "gross_pay_usd",
        "version",
        "country_code",
        "department",
        "annual_salary_usd",
    )


def employee_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the stored history of country, department, salary and active flag."""
    staged = StagedTables(spark, data_dir)
    job = EmployeeHistory(spark, output_dir)
    job.start(employees=staged.employees)
    job.catch_up(employees=staged.employee_loads)
    return job.result()


def payments_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every successful payment with the country, department and salary as of its processing time."""
    staged = StagedTables(spark, data_dir)
    payments = filter_successful(current_transactions(staged.transaction_records))
    versions = employee_versions(staged.employee_records)
    return join_employee_versions_as_of(
        payments, versions, keyed_like=staged.transactions
    )
