"""Streaming data quality checks for each transaction load."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payloom.functions.codes import STATUSES
from payloom.functions.money import nan_to_null
from payloom.incremental.tiers import TieredTable
from payloom.models.staging import StagedTables
from payloom.operators.joins import with_match_flag, union_all
from payloom.schemas import LOADED_AT
from payloom.streaming.inbox import InboxJob

log = logging.getLogger(__name__)

_TESTS = (
    "duplicate_ids",
    "null_employee_rows",
    "orphan_rows",
    "bad_status_values",
    "null_net_rows",
)
_ROW_TESTS = ("null_employee_rows", "orphan_rows", "null_net_rows")


def collect_evidence(raw_df: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute row-level inputs for the checks. Rows without a transaction ID are counted but not checked."""
    has_id = F.isnotnull("transaction_id")
    status = F.upper("status")
    return with_match_flag(raw_df, employees, "employee_id", "known").select(
        LOADED_AT,
        "transaction_id",
        F.when(has_id & ~status.isin(*STATUSES), status).alias("bad_status"),
        (has_id & F.isnull("employee_id")).alias("null_employee_rows"),
        (has_id & F.isnotnull("employee_id") & ~F.col("known")).alias("orphan_rows"),
        (has_id & F.isnull(nan_to_null("net_pay_usd"))).alias("null_net_rows"),
    )


def evaluate_loads(check_inputs: DataFrame) -> DataFrame:
    """Return one row per load with the failure count for each check and an overall `passed` flag."""
    counts_by_id = check_inputs.groupBy(LOADED_AT, "transaction_id").agg(
        F.count("*").alias("copies"),
        *(F.count_if(check).alias(check) for check in _ROW_TESTS),
    )
    bad_statuses = check_inputs.select(LOADED_AT, "bad_status").dropna().distinct()
    rows_per_id = F.col("copies")
    has_id = F.isnotnull("transaction_id")
    return (
        union_all([counts_by_id, bad_statuses])
        .groupBy(LOADED_AT)
        .agg(
            F.sum(rows_per_id).alias("row_count"),
            F.sum(F.when(has_id, 0).otherwise(rows_per_id)).alias("dropped_rows"),
            F.count_if(has_id & (rows_per_id > 1)).alias("duplicate_ids"),
            F.count("bad_status").alias("bad_status_values"),
            *(F.sum(check).alias(check) for check in _ROW_TESTS),
        )
        .select(
            LOADED_AT,
            "row_count",
            "dropped_rows",
            *_TESTS,
            (F.greatest(*_TESTS) == 0).alias("passed"),
        )
    )


class QualityMonitor(InboxJob):
    """Maintains a pass/fail result per load. Failures are logged without stopping the stream.

    A load may span batches, so the check inputs are stored, partitioned by load date. Each batch
    re-evaluates the loads on its dates without reading other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        employees: DataFrame,
        output_dir: str | None = None,
        inbox: str | None = None,
    ):
        super().__init__(spark, output_dir, inbox)
        self._employees = employees

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"verdicts": self.commit_batches(stream_df, "append", self._assess)}

    def result(self) -> DataFrame:
        return self.committed().read("verdicts")

    def _assess(self, batch_df: DataFrame) -> None:
        state = self.state
        load_date = F.to_date(LOADED_AT).cast("string")
        check_inputs = TieredTable(state, "evidence", part=load_date)
        _, dates = check_inputs.append(collect_evidence(batch_df, self._employees))
        results = evaluate_loads(check_inputs.read(dates))
        is_affected = load_date.isin(dates)
        if state.has("verdicts"):
            results = results.unionByName(state.read("verdicts").filter(~is_affected))
        state.replace("verdicts", results)
        if (
            failed_count := state.read("verdicts")
            .filter(is_affected & ~F.col("passed"))
            .count()
        ):
            log.warning(
                "%d of the loads from %s to %s fail their tests",
                failed_count,
                min(dates),
                max(dates),
            )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily transaction loads through the data quality checks."""
    staged = StagedTables(spark, data_dir)
    job = QualityMonitor(spark, staged.employees, output_dir=output_dir)
    return job.backfill(staged.raw("transaction_loads"))
