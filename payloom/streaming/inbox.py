"""Base classes for streaming jobs, providing a Parquet file source, checkpointing and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from payloom.incremental.spans import split_load_time_ranges, find_undelivered_rows
from payloom.schemas import TRANSACTIONS, Dataset
from payloom.session import settings
from payloom.sources.filesystem import Location
from payloom.sources.job_state import JobState

_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark ignores files modified more than a week before the newest file.
_ANY_FILE_AGE = "36500d"


class InboxJob(ABC):
    """A streaming job that processes each inbox file once and resumes from its checkpoints on restart.

    No job sets a watermark: corrections can arrive years late, and results must not depend on file
    arrival order. Files must appear in the inbox atomically, as they do with Spark's own writers.
    """

    dataset: ClassVar[Dataset] = TRANSACTIONS

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        inbox: str | None = None,
    ):
        self.spark = spark
        self.state = JobState(spark, output_dir)
        self.inbox = inbox or self.path("inbox")

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's writers from the input stream, keyed by output name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def state_settings(self) -> dict[str, str]:
        """Return Spark settings for the state store, applied only to this job's queries."""
        return {}

    def path(self, name: str) -> str:
        return f"{self.state.folder}/{name}"

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval `every` (e.g. "1 minute"), or `availableNow` if omitted."""
        Location(self.spark, self.inbox).make_folder()
        reader = self.spark.readStream.schema(self.dataset.loaded_schema).option(
            "maxFileAge", _ANY_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with settings(self.spark, self.state_settings()):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self.path(f"checkpoints/{name}")
                )
                for name, writer in self.writers(reader.parquet(self.inbox)).items()
            ]

    def run(self, every: str | None = None, files_per_batch: int | None = None) -> None:
        """Start the queries and wait for them to terminate. If one fails, stop the others."""
        queries = self.start(every, files_per_batch)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def backfill(self, loads: DataFrame, instalments: int = 2) -> DataFrame:
        """Backfill archived rows that are missing from the inbox, one load-time range per run.

        For a previously delivered load, only new rows are added. Returns the job's result.
        """
        if Location(self.spark, self.inbox).usage().files:
            loads = find_undelivered_rows(
                loads, self.spark.read.schema(loads.schema).parquet(self.inbox)
            )
        chunks = [
            loads.filter(span.contains_row())
            for span in split_load_time_ranges(loads, instalments)
        ]
        # If there are no loads, write one empty file so the job still creates its empty output tables.
        for chunk in chunks or [loads]:
            chunk.write.mode("append").parquet(self.inbox)
            self.run()
        return self.result()

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Build a writer that appends to a Parquet table. The sink's metadata log skips replayed batches."""
        return df.writeStream.format("parquet").option("path", self.path(name))

    def read_appended(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a table written by `append_to`, deriving its schema by applying `transform` to empty input."""
        empty_df = self.spark.read.schema(self.dataset.loaded_schema).parquet()
        return self.spark.read.schema(transform(empty_df).schema).parquet(
            self.path(name)
        )

    def commit_batches(
        self,
        df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame], object],
    ) -> DataStreamWriter:
        """Build a writer that commits each batch's job state changes atomically with its batch ID."""

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            self.state.reload()
            if batch_id <= self.state.progress.get("batch_id", -1):
                # Spark commits its state store only when the batch is fully consumed, even on a replay.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.state.transaction():
                process_batch(batch_df)
                self.state.progress["batch_id"] = batch_id

        return df.writeStream.outputMode(output_mode).foreachBatch(process_batch_once)

    def committed(self) -> JobState:
        """Return the last committed state, which can be read while a batch is in progress."""
        return JobState(self.spark, self.state.folder)


class LargeStateJob(InboxJob):
    """A job with per-transaction state, kept off-heap in RocksDB with changelog checkpointing by default."""

    def state_settings(self) -> dict[str, str]:
        has_custom_provider = self.spark.conf.get(_PROVIDER_SETTING, None) is not None
        return {} if has_custom_provider else _ROCKSDB_SETTINGS
