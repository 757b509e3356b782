"""Streaming jobs that aggregate payment activity by event time.

The state store holds one small row per currency and time slot, regardless of payment volume.
Windows and sessions are built from these pre-aggregates, so high-volume currencies do not cause task skew.
"""

from abc import abstractmethod
from datetime import timedelta
from math import isqrt
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payloom.functions.codes import FAILED, PROCESSED, has_status
from payloom.functions.columns import null_to_false
from payloom.functions.money import sum_amount, sum_amount_or_zero
from payloom.functions.times import interval
from payloom.incremental.tiers import TieredTable
from payloom.models.staging import stage_transactions
from payloom.schemas import LOADED_AT
from payloom.session import shuffle_partitions
from payloom.sources.job_state import JobState
from payloom.sources.tables import read_table
from payloom.streaming.inbox import InboxJob

MAX_LATENESS = timedelta(hours=168)
WINDOW_LENGTH = timedelta(hours=6)
WINDOW_STEP = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)


def _is_timely() -> Column:
    return null_to_false(
        F.col("processed_at") >= F.col(LOADED_AT) - interval(MAX_LATENESS)
    )


def _sliding_windows(time_col: str, length: timedelta, step: timedelta) -> Column:
    return F.window(
        time_col,
        f"{length.total_seconds():.0f} seconds",
        f"{step.total_seconds():.0f} seconds",
    )


def late_or_untimed(loaded: DataFrame) -> DataFrame:
    """Return staged rows that arrived too late or have no event time, with a `reason` column."""
    reason = F.when(F.isnull("processed_at"), "untimed").otherwise("late")
    return stage_transactions(loaded).filter(~_is_timely()).withColumn("reason", reason)


def _latest_slot_totals(slots: DataFrame) -> DataFrame:
    """Return the latest totals per currency and slot. Payment counts only grow, so the highest is the latest."""
    latest_totals = F.max_by(F.struct(*slots.columns), "payments").alias("tally")
    return slots.groupBy("currency_code", "slot").agg(latest_totals).select("tally.*")


def _stored_slots(state: JobState) -> TieredTable:
    return TieredTable(state, "slots", combine=_latest_slot_totals)


class ActivityJob(InboxJob):
    """Aggregates payments by currency and time slot. Each batch writes only the totals it updates.

    Lateness is measured against each row's load timestamp rather than stream progress, so it does not
    depend on arrival order.
    """

    slot_length: ClassVar[timedelta]

    @abstractmethod
    def summarise(self, slots: DataFrame) -> DataFrame:
        """Compute the job's result from the totals of all slots."""

    def state_settings(self) -> dict[str, str]:
        """Use fewer shuffle partitions, since the state is small and each partition writes files per batch."""
        return {
            "spark.sql.shuffle.partitions": str(isqrt(shuffle_partitions(self.spark)))
        }

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        slots = (
            stage_transactions(stream_df)
            .filter(_is_timely())
            .groupBy(
                "currency_code",
                _sliding_windows("processed_at", self.slot_length, self.slot_length),
            )
            .agg(
                F.min("processed_at").alias("first_at"),
                F.max("processed_at").alias("last_at"),
                F.count("*").alias("payments"),
                F.count_if(has_status(FAILED)).alias("failures"),
                sum_amount_or_zero("net_pay_usd", has_status(FAILED)).alias(
                    "failed_net"
                ),
                sum_amount_or_zero("net_pay_usd", has_status(PROCESSED)).alias(
                    "processed_net"
                ),
            )
            .withColumnRenamed("window", "slot")
        )
        return {
            "slots": self.commit_batches(
                slots, "update", _stored_slots(self.state).append
            ),
            "set_aside": self.append_to("set_aside", late_or_untimed(stream_df)),
        }

    def result(self) -> DataFrame:
        return self.summarise(
            _latest_slot_totals(_stored_slots(self.committed()).read())
        )

    def set_aside(self) -> DataFrame:
        """Read the rows excluded for arriving too late or having no event time."""
        return self.read_appended("set_aside", late_or_untimed)


class FailureWindows(ActivityJob):
    """Computes volume and failure rate per currency over six-hour windows that slide hourly."""

    slot_length = WINDOW_STEP

    def summarise(self, slots: DataFrame) -> DataFrame:
        bounds = (
            F.col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return (
            slots.groupBy(
                _sliding_windows("first_at", WINDOW_LENGTH, WINDOW_STEP),
                "currency_code",
            )
            .agg(
                F.sum("payments").alias("transaction_count"),
                F.sum("failures").alias("failed_count"),
                sum_amount("failed_net").alias("failed_net_usd"),
                (F.sum("failures") / F.sum("payments")).alias("failure_rate"),
            )
            .select(*bounds, "*")
            .drop("window")
        )


class PaymentRuns(ActivityJob):
    """Sessionizes payments by currency, starting a new session after a gap of more than 30 minutes.

    Slots are no longer than the gap, so a session never splits within one. A late row can merge two sessions.
    """

    slot_length = SESSION_GAP

    def summarise(self, slots: DataFrame) -> DataFrame:
        currency_window = Window.partitionBy("currency_code").orderBy("first_at")
        gap = F.col("first_at") - F.lag("last_at").over(currency_window)
        return (
            slots.withColumn("after_pause", gap > interval(SESSION_GAP))
            .withColumn("run_no", F.count_if("after_pause").over(currency_window))
            .groupBy("currency_code", "run_no")
            .agg(
                F.min("first_at").alias("run_start"),
                F.max("last_at").alias("run_end"),
                F.sum("payments").alias("transaction_count"),
                F.sum("failures").alias("failed_count"),
                sum_amount("processed_net").alias("processed_net_usd"),
            )
            .drop("run_no")
        )


def stream_failure_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily transaction loads into sliding windows of volume and failure rate."""
    return FailureWindows(spark, output_dir).backfill(
        read_table(spark, data_dir, "transaction_loads")
    )


def stream_payment_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily transaction loads into a table of payout runs."""
    return PaymentRuns(spark, output_dir).backfill(
        read_table(spark, data_dir, "transaction_loads")
    )
