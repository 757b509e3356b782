"""Upsert daily loads to maintain the latest version of every transaction."""

from pyspark.sql import DataFrame, SparkSession

from payloom.incremental.current_rows import LATEST_TRANSACTION, MergeOnReadTable
from payloom.incremental.load_job import IncrementalLoadJob
from payloom.models.staging import StagedTables


def current_transactions(records: DataFrame) -> DataFrame:
    """Return the latest row per transaction ID by load time, then processing time, preserving its nulls."""
    return LATEST_TRANSACTION.winners(records)


class TransactionUpsert(IncrementalLoadJob):
    """Maintains `current_transactions` as a stored table. Rows are inserted or updated, never deleted."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._table = MergeOnReadTable(self.state, "transactions", LATEST_TRANSACTION)

    def apply(self, transactions: DataFrame) -> None:
        self._table.merge(transactions)

    def result(self) -> DataFrame:
        return self._table.read()


def transactions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert pending daily transaction loads into the stored table and return it."""
    staged = StagedTables(spark, data_dir)
    job = TransactionUpsert(spark, output_dir)
    job.start(transactions=staged.transactions)
    job.catch_up(batches, transactions=staged.transaction_loads)
    return job.result()
