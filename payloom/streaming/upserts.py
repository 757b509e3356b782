"""Streaming upsert jobs that keep the latest version of each record."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payloom.incremental.country_ledger import CountryLedger
from payloom.incremental.current_rows import (
    LATEST_EMPLOYEE,
    LATEST_TRANSACTION,
    MergeOnReadTable,
)
from payloom.incremental.live_marts import compute_payment_deltas
from payloom.models.staging import (
    StagedTables,
    stage_employees,
    stage_transactions,
    filter_successful,
)
from payloom.schemas import EMPLOYEES
from payloom.session import run_concurrently
from payloom.sources.job_state import JobState
from payloom.streaming.inbox import InboxJob


class EmployeeUpsert(InboxJob):
    """Maintains the latest record for each employee, initialized from a staged full load."""

    dataset = EMPLOYEES

    def __init__(
        self,
        spark: SparkSession,
        employees: DataFrame,
        output_dir: str | None = None,
        inbox: str | None = None,
    ):
        super().__init__(spark, output_dir, inbox)
        if not self._table(self.state).exists():
            with self.state.transaction():
                self._table(self.state).merge(employees)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        merge = self._table(self.state).merge
        return {
            "employees": self.commit_batches(
                stage_employees(stream_df), "append", merge
            )
        }

    def result(self) -> DataFrame:
        return self._table(self.committed()).read()

    @staticmethod
    def _table(state: JobState) -> MergeOnReadTable:
        return MergeOnReadTable(state, "employees", LATEST_EMPLOYEE)


class LiveCountryTotals(InboxJob):
    """Incrementally maintains the yearly mart from the latest version of each streamed transaction.

    Each new version is applied as a delta against the previous one. The employee and period dimensions
    are fixed on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        employees: DataFrame,
        periods: DataFrame,
        output_dir: str | None = None,
        inbox: str | None = None,
    ):
        super().__init__(spark, output_dir, inbox)
        self._totals = CountryLedger(self.state)
        if not self._totals.is_open():
            with self.state.transaction():
                self._totals.open(employees, periods)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "country_totals": self.commit_batches(
                stage_transactions(stream_df), "append", self._apply
            )
        }

    def result(self) -> DataFrame:
        return CountryLedger(self.committed()).read()

    def _apply(self, batch_df: DataFrame) -> None:
        transactions = MergeOnReadTable(self.state, "transactions", LATEST_TRANSACTION)
        if transactions.exists():
            apply_deltas = partial(
                self._totals.book, compute_payment_deltas(transactions, batch_df)
            )
            run_concurrently(
                self.spark, apply_deltas, partial(transactions.merge, batch_df)
            )
        else:
            transactions.merge(batch_df)
            self._totals.book(
                filter_successful(transactions.read()).withColumn("sign", F.lit(1))
            )


def stream_employee_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily employee loads into the table of current employees."""
    staged = StagedTables(spark, data_dir)
    job = EmployeeUpsert(spark, staged.employees, output_dir=output_dir)
    return job.backfill(staged.raw("employee_loads"))


def stream_country_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily transaction loads into the yearly country mart."""
    staged = StagedTables(spark, data_dir)
    job = LiveCountryTotals(
        spark, staged.employees, staged.periods, output_dir=output_dir
    )
    return job.backfill(staged.raw("transaction_loads"))
