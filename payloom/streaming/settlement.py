"""Track each pending payment until it succeeds, fails or becomes overdue."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payloom.functions.codes import FAILED, PENDING, PROCESSED, has_status
from payloom.functions.times import interval
from payloom.incremental.current_rows import MergeOnReadTable
from payloom.models.staging import stage_transactions
from payloom.operators.joins import union_all
from payloom.operators.latest import Precedence
from payloom.schemas import LOADED_AT
from payloom.sources.job_state import JobState
from payloom.sources.tables import read_table
from payloom.streaming.inbox import LargeStateJob

TIME_TO_SETTLE = timedelta(hours=168)

_LATEST_FINDING = Precedence("transaction_id", first=("revision",))


def _deadline() -> Column:
    return F.col("pending_since") + interval(TIME_TO_SETTLE)


def _settled_within_deadline(settlement: Column) -> Column:
    return (settlement["settled_at"] > F.col("pending_since")) & (
        settlement["settled_at"] <= _deadline()
    )


class PendingSettlement(LargeStateJob):
    """Maintains one row per payment that was ever pending, with its settlement outcome and time.

    The state store holds each transaction's first pending timestamp and its settlement events (at most
    two per load). State is kept for every ID because the pending row may arrive last. Overdue status is
    derived at read time from the latest load timestamp, so open payments do not need to be rewritten.
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        loaded_at = F.col(LOADED_AT)
        settlement = F.struct(
            loaded_at.alias("settled_at"), has_status(FAILED).alias("failed")
        )
        payment_states = (
            stage_transactions(stream_df)
            .groupBy("transaction_id")
            .agg(
                F.min(F.when(has_status(PENDING), loaded_at)).alias("pending_since"),
                F.collect_set(F.when(has_status(PROCESSED, FAILED), settlement)).alias(
                    "settlements"
                ),
                F.max(loaded_at).alias("latest_load"),
            )
            .withColumn(
                "settlement",
                F.array_min(F.filter("settlements", _settled_within_deadline)),
            )
            .select("transaction_id", "pending_since", "settlement.*", "latest_load")
        )
        return {
            "settlements": self.commit_batches(payment_states, "update", self._record)
        }

    def result(self) -> DataFrame:
        state = self.committed()
        outcome = (
            F.when(F.col("failed"), "failed")
            .when(F.isnotnull("settled_at"), "processed")
            .when(state.read("clock").scalar() > _deadline(), "overdue")
            .otherwise("open")
        )
        payments = self._findings(state).read()
        return payments.select(
            "transaction_id", "pending_since", "settled_at", outcome.alias("outcome")
        )

    def _record(self, batch_df: DataFrame) -> None:
        state = self.state
        batch_df.persist()
        try:
            payments = batch_df.filter("pending_since IS NOT NULL").drop("latest_load")
            self._findings(state).merge(
                payments.withColumn("revision", F.lit(state.version))
            )
            load_times = union_all(
                [batch_df.select("latest_load"), *state.read_if_stored("clock")]
            )
            state.replace(
                "clock", load_times.agg(F.max("latest_load").alias("latest_load"))
            )
        finally:
            batch_df.unpersist()

    @staticmethod
    def _findings(state: JobState) -> MergeOnReadTable:
        return MergeOnReadTable(state, "findings", _LATEST_FINDING)


def stream_pending_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily transaction loads into a table of pending payments and their outcomes."""
    return PendingSettlement(spark, output_dir).backfill(
        read_table(spark, data_dir, "transaction_loads")
    )
