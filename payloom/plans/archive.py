"""Archive raw transactions and compact the small files from daily loads into partitions by payment month."""

import logging
import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payloom.functions.casts import try_iso_time
from payloom.functions.columns import checksum
from payloom.functions.money import to_amount, sum_amount_or_zero
from payloom.incremental.spans import find_undelivered_rows
from payloom.models.staging import StagedTables
from payloom.operators.joins import lookup, union_all
from payloom.schemas import LOADED_AT
from payloom.session import shuffle_partitions
from payloom.sources.job_state import PART, JobState
from payloom.sources.tables import small_table

log = logging.getLogger(__name__)

DEFAULT_ROWS_PER_FILE = 1_000_000

DAILY, MONTHLY = "daily", "monthly"


class CompactionError(Exception):
    """Raised when the compacted data does not match the input. The original files remain in use."""


class TransactionArchive:
    """Stores every loaded transaction row unchanged, in either the daily or the monthly job state table."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.state = JobState(spark, folder)

    def add(self, incoming_df: DataFrame) -> None:
        """Append rows that are not yet archived, partitioned by load timestamp."""
        with self.state.transaction() as state:
            new_rows = (
                find_undelivered_rows(incoming_df, self.read())
                if self._tables()
                else incoming_df
            )
            load_partition = F.regexp_replace(
                F.col(LOADED_AT).cast("string"), "[ :]", "_"
            )
            state.exchange(
                DAILY, new_rows.withColumn(PART, load_partition).hint("rebalance", PART)
            )

    def compact(self, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> list[str]:
        """Compact the daily files into monthly partitions, and return the months that were rewritten.

        The new files replace the old ones in a single commit, after row counts and checksums are verified.
        """
        if rows_per_file < 1:
            raise ValueError("rows_per_file must be at least 1")
        with self.state.transaction() as state:
            if state.has(MONTHLY) and not state.has(DAILY):
                return []
            affected_months_df = state.read(DAILY).select(_month_label()).distinct()
            months = sorted(month for (month,) in affected_months_df.collect())
            old_dirs = state.folders(MONTHLY, months)
            rows = union_all(
                [
                    state.read(DAILY),
                    *([state.read(MONTHLY, old_dirs)] if old_dirs else []),
                ]
            )
            totals_before = _monthly_control_totals(rows)
            new_dirs = state.exchange(
                MONTHLY,
                _in_files(rows, totals_before, rows_per_file),
                old_dirs,
                rows_per_file,
            )
            if (
                totals_after := _monthly_control_totals(state.read(MONTHLY, new_dirs))
            ) != totals_before:
                raise CompactionError(
                    f"The months held {totals_before} before and {totals_after} after"
                )
            state.forget(DAILY)
        log.info("Compacted %d months", len(months))
        return months

    def read(self) -> DataFrame:
        if not self._tables():
            raise FileNotFoundError(
                f"No archive has been stored under {self.state.folder}"
            )
        return union_all(self._tables())

    def read_month(self, month_start: str) -> DataFrame:
        """Read a single compacted monthly partition, such as '2026-03-01' or 'none'."""
        return self.state.read(MONTHLY, self.state.folders(MONTHLY, [month_start]))

    def describe_months(self) -> DataFrame:
        """Return total net pay and counts of rows, distinct transactions, loads and files per compacted month."""
        rows = self.state.read(MONTHLY)
        month = _month_start().alias("month_start")
        file = F.col("_metadata.file_path").alias("file")
        per_file_and_load = rows.groupBy(month, file, LOADED_AT).agg(
            F.count("*").alias("rows"),
            sum_amount_or_zero(to_amount("net_pay_usd")).alias("net"),
        )
        id_counts = rows.groupBy(month).agg(
            F.count_distinct("transaction_id").alias("ids")
        )
        return (
            union_all([per_file_and_load, id_counts])
            .groupBy("month_start")
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum("ids").alias("transaction_count"),
                F.count_distinct(LOADED_AT).alias("load_count"),
                sum_amount_or_zero("net").alias("total_net_usd"),
                F.count_distinct("file").alias("file_count"),
            )
        )

    def _tables(self) -> list[DataFrame]:
        return [*self.state.read_if_stored(DAILY), *self.state.read_if_stored(MONTHLY)]


def _month_start() -> Column:
    """Truncate processed_at to the month. Null if missing or unparseable; such rows are still archived."""
    return F.trunc(F.to_date(try_iso_time("processed_at")), "month")


def _month_label() -> Column:
    return F.coalesce(_month_start().cast("string"), F.lit("none")).alias(PART)


def _monthly_control_totals(rows: DataFrame) -> list[Row]:
    return sorted(
        rows.groupBy(_month_label()).agg(F.count("*"), checksum(rows.columns)).collect()
    )


def _in_files(rows: DataFrame, tally: list[Row], rows_per_file: int) -> DataFrame:
    """Repartition each month into one salt bucket per target file. An oversized bucket produces an extra file."""
    bucket_counts = [
        (month, math.ceil(count / rows_per_file)) for month, count, _ in tally
    ]
    bucket_counts = small_table(
        rows.sparkSession, bucket_counts, f"{PART} string, shares bigint"
    )
    salt = F.xxhash64(*rows.columns, F.spark_partition_id())
    salted_df = rows.select("*", _month_label(), salt.alias("draw"))
    bucketed_df = lookup(salted_df, bucket_counts, [PART]).withColumn(
        "draw", F.pmod("draw", "shares")
    )
    return bucketed_df.repartition(
        shuffle_partitions(rows.sparkSession), PART, "draw"
    ).drop("draw", "shares")


def compact_transaction_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Archive all loaded transactions by load, compact them by payment month, and return monthly statistics."""
    archive = TransactionArchive(spark, output_dir)
    archive.add(StagedTables(spark, data_dir).raw_transaction_records)
    archive.compact(rows_per_file)
    return archive.describe_months()
