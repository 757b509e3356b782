"""A merge-on-read table with the latest row per key, whose update cost scales with the changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import any_of
from payloom.incremental.tiers import TieredTable
from payloom.operators.joins import union_all
from payloom.operators.latest import Precedence
from payloom.operators.skew import is_small, is_estimated_small, task_count
from payloom.schemas import LOADED_AT
from payloom.session import shuffle_partitions
from payloom.sources.job_state import JobState

LATEST_TRANSACTION = Precedence("transaction_id", first=(LOADED_AT, "processed_at"))
LATEST_EMPLOYEE = Precedence("employee_id", first=(LOADED_AT,))

# Compact the delta rows into the base table once they exceed this fraction of its size.
COMPACTION_RATIO = 0.2


def column_change_flags(columns: Sequence[str]) -> dict[str, Column]:
    """Return a null-safe flag per column for whether it differs between the `old` and `new` structs."""
    return {
        column: ~F.equal_null(f"old.{column}", f"new.{column}") for column in columns
    }


class MergeOnReadTable:
    """One row per key, stored in job state as a large base table (`_settled`) plus small deltas (`_recent`).

    Corrections can go back years, so a daily load touches every partition under any layout, and
    overwriting those partitions would rewrite the table. A merge only appends the batch's latest rows to
    the deltas, which override the base. The base is bucketed by key, so merges and reads never shuffle it.
    """

    def __init__(self, state: JobState, name: str, precedence: Precedence):
        self._state = state
        self._settled = f"{name}_settled"
        self._recent = f"{name}_recent"
        self._settled_through = f"{name}_settled_through"
        self._precedence = precedence
        self._tiers = TieredTable(state, self._recent, combine=precedence.winners)
        self._key = precedence.key
        self._stamp = precedence.first[0]

    def exists(self) -> bool:
        return self._state.has(self._settled)

    def read(self) -> DataFrame:
        base = self._state.read(self._settled)
        if not self._state.has(self._recent):
            return base
        deltas = self._state.read(self._recent)
        unchanged = base.join(
            _as_build_side(deltas.select(self._key)), self._key, "left_anti"
        )
        return unchanged.unionByName(self._precedence.winners(deltas)).select(
            *base.columns
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert `updates`, keeping the highest-precedence version of each key. Call within a transaction."""
        state = self._state
        deduplicate = self._precedence.winners
        if not self.exists():
            num_buckets = _bucket_count(updates)
            self._settle(deduplicate(updates, num_buckets), num_buckets)
            return
        delta_bytes, base_bytes = (
            state.size_bytes(state.folders(name))
            for name in (self._recent, self._settled)
        )
        if delta_bytes > COMPACTION_RATIO * base_bytes:
            stored_rows = union_all(map(state.read, (self._settled, self._recent)))
            self._settle(self.read(), _bucket_count(stored_rows))
        self._tiers.append(
            deduplicate(union_all([updates, *self._settled_rivals(updates)]))
        )

    def changes(self, updates: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
        """Return the key and `old` and `new` structs where merging `updates` would change `tracked_columns`.

        `old` is null for a new key. Redelivered rows and stale versions produce no changes.
        """
        stored_tables = [
            self._state.read(self._settled),
            *self._state.read_if_stored(self._recent),
        ]
        existing_rows = self._with_keys_of(stored_tables, updates)
        return (
            self._precedence.side_by_side(existing_rows, updates)
            .withColumn("new", F.greatest("old", "new"))
            .filter(
                F.isnull("old") | any_of(column_change_flags(tracked_columns).values())
            )
        )

    def _settle(self, df: DataFrame, num_buckets: int) -> None:
        """Overwrite the base table with `df`, clear the deltas and record the high watermark."""
        state = self._state
        max_timestamp = F.max(self._stamp).cast("string")
        watermark = state.replace_bucketed(
            self._settled, df, self._key, num_buckets, measure=max_timestamp
        )
        state.forget(self._recent)
        state.progress[self._settled_through] = watermark

    def _settled_rivals(self, updates: DataFrame) -> list[DataFrame]:
        """Return base rows that may supersede late-arriving `updates`. In-order loads skip the base scan."""
        watermark = F.lit(self._state.progress[self._settled_through]).cast(
            updates.schema[self._stamp].dataType
        )
        late_rows = updates.filter(F.col(self._stamp) <= watermark)
        return (
            []
            if late_rows.isEmpty()
            else [self._with_keys_of([self._state.read(self._settled)], late_rows)]
        )

    def _with_keys_of(
        self, tables: Sequence[DataFrame], updates: DataFrame
    ) -> DataFrame:
        keys = _as_build_side(updates.select(self._key).distinct())
        return union_all(table.join(keys, self._key, "left_semi") for table in tables)


def _bucket_count(df: DataFrame) -> int:
    """Scale the bucket count with `df`. Use at least the shuffle partition count, or joins would shuffle it."""
    min_buckets = shuffle_partitions(df.sparkSession)
    return min_buckets if is_estimated_small(df) else max(min_buckets, task_count(df))


def _as_build_side(keys: DataFrame) -> DataFrame:
    """Broadcast `keys` if small; otherwise hint a shuffle hash join to avoid sorting the base table."""
    return F.broadcast(keys) if is_small(keys) else keys.hint("shuffle_hash")
