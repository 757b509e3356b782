"""Apply daily loads to stored tables in batches, tracking which loads have been applied."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.incremental.spans import split_load_time_ranges
from payloom.incremental.tiers import TieredTable
from payloom.operators.joins import lookup, union_all
from payloom.schemas import LOADED_AT
from payloom.session import run_concurrently
from payloom.sources.job_state import JobState
from payloom.sources.scratch import Workspace

log = logging.getLogger(__name__)

_LOAD_COLUMNS = ["source", LOADED_AT, "row_count"]


class IncrementalLoadJob(ABC):
    """Base class for jobs that initialize their tables from a full load and then apply daily loads.

    Each batch updates the tables and the list of applied loads in one commit. An interrupted job
    leaves the last committed state readable and resumes from it on the next run.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.state = JobState(spark, output_dir)
        self._applied = TieredTable(self.state, "applied_loads")

    @abstractmethod
    def apply(self, **batch: DataFrame) -> None:
        """Apply staged rows, keyed by source name. Runs within a transaction and must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored table that the job maintains."""

    def start(self, **full_load: DataFrame) -> None:
        """Initialize the state from the full load, unless already initialized."""
        if not self.state.progress.get("started"):
            with self.state.transaction():
                self.apply(**full_load)
                self.state.progress["started"] = True

    def catch_up(self, batches: int = 1, **loads: DataFrame) -> int:
        """Apply loads that are new or have gained rows in up to `batches` commits. Return the commit count.

        `loads` maps source names to archives of daily loads. A late-arriving load is also applied,
        without reprocessing the newer loads that arrived before it.
        """
        pending = _build_load_manifest(loads)
        if self._applied.exists():
            pending = pending.join(self.applied_loads(), _LOAD_COLUMNS, "left_anti")
        with Workspace(self.state.spark) as work:
            pending = work.store(pending)
            time_ranges = split_load_time_ranges(pending, batches)
            for time_range in time_ranges:
                self._apply_loads(loads, pending.filter(time_range.contains_row()))
                log.info("Applied the pending loads from %s", time_range)
        return len(time_ranges)

    def applied_loads(self) -> DataFrame:
        """Return the source, load timestamp and row count of each daily load applied so far."""
        return self._applied.read()

    def _apply_loads(self, loads: Mapping[str, DataFrame], pending: DataFrame) -> None:
        """Materialize the pending loads once and apply them, skipping archive files that predate them all."""
        spark = self.state.spark
        min_modified_at = pending.agg(F.min("oldest_file")).collect()[0][0]

        def extract_pending(source: str) -> DataFrame:
            recent_rows = loads[source].filter(
                _file_modified_at(loads[source]) >= min_modified_at
            )
            load_timestamps = pending.filter(F.col("source") == source).select(
                LOADED_AT
            )
            return work.store(
                lookup(recent_rows, load_timestamps, [LOADED_AT], "left_semi")
            )

        with Workspace(spark) as work, self.state.transaction():
            batch = dict(
                zip(
                    loads,
                    run_concurrently(
                        spark, *(partial(extract_pending, source) for source in loads)
                    ),
                )
            )
            mark_applied = partial(self._applied.append, pending.select(_LOAD_COLUMNS))
            run_concurrently(spark, partial(self.apply, **batch), mark_applied)


def _build_load_manifest(loads: Mapping[str, DataFrame]) -> DataFrame:
    load_metadata = (
        df.select(
            F.lit(source).alias("source"),
            LOADED_AT,
            _file_modified_at(df).alias("written_at"),
        )
        for source, df in loads.items()
    )
    measures = F.count("*").alias("row_count"), F.min("written_at").alias("oldest_file")
    return union_all(load_metadata).groupBy("source", LOADED_AT).agg(*measures)


def _file_modified_at(df: DataFrame) -> Column:
    """Return each row's file modification time in epoch microseconds, or zero without file metadata."""
    try:
        return F.unix_micros(df.metadataColumn("_metadata")["file_modification_time"])
    except AnalysisException:
        return F.lit(0).cast("long")
