"""Streaming jobs that append cleaned, deduplicated or enriched transactions to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payloom.incremental.tiers import TieredTable
from payloom.models.enriched import enrich
from payloom.models.staging import StagedTables, stage_transactions
from payloom.schemas import TRANSACTIONS
from payloom.sources.tables import read_table
from payloom.streaming.inbox import InboxJob, LargeStateJob


class TransactionIngest(InboxJob):
    """Appends the staged rows of each file exactly once."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "transactions": self.append_to(
                "transactions", stage_transactions(stream_df)
            )
        }

    def result(self) -> DataFrame:
        return self.read_appended("transactions", stage_transactions)


class ResendFilter(LargeStateJob):
    """Appends the first occurrence of each record and drops duplicates, however late they arrive.

    Streaming `dropDuplicates` would shuffle every copy of a record to one task, whereas an aggregation
    combines them map-side first. A record is new if all its occurrences so far are in the same batch.
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # In a streaming query this is the batch timestamp, which Spark logs and reuses on replay.
        timestamped_df = stage_transactions(stream_df).withColumn(
            "batch_time", F.current_timestamp()
        )
        new_records = (
            timestamped_df.groupBy(*TRANSACTIONS.columns)
            .agg(
                F.min("batch_time").alias("first_seen"),
                F.max("batch_time").alias("last_seen"),
            )
            .filter("first_seen = last_seen")
            .select(*TRANSACTIONS.columns)
        )
        append = TieredTable(self.state, "records").append
        return {"records": self.commit_batches(new_records, "update", append)}

    def result(self) -> DataFrame:
        return self.committed().read("records")


class Enrichment(InboxJob):
    """Joins incoming transactions to static staged employees and periods, and appends to the fact table.

    The join is planned per batch, so it can use broadcasting or salting based on that batch's data sizes.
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
        self._employees = employees
        self._periods = periods

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "enriched": self.commit_batches(
                stage_transactions(stream_df), "append", self._append
            )
        }

    def result(self) -> DataFrame:
        return self.committed().read("enriched")

    def _append(self, batch_df: DataFrame) -> None:
        TieredTable(self.state, "enriched").append(
            enrich(batch_df, self._employees, self._periods)
        )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily transaction loads into a table of staged transactions."""
    return TransactionIngest(spark, output_dir).backfill(
        read_table(spark, data_dir, "transaction_loads")
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily transaction loads into a table of deduplicated records."""
    return ResendFilter(spark, output_dir).backfill(
        read_table(spark, data_dir, "transaction_loads")
    )


def stream_enrich(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily transaction loads into a fact table."""
    staged = StagedTables(spark, data_dir)
    job = Enrichment(spark, staged.employees, staged.periods, output_dir=output_dir)
    return job.backfill(staged.raw("transaction_loads"))
