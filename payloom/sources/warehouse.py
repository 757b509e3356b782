"""Named Parquet tables that are overwritten atomically and stay readable during writes.

Each table alternates between two directories. A new version is written to the inactive directory and then
published by a small commit file. A failed or interrupted write leaves the table unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.sources.filesystem import CommitLog
from payloom.sources.scratch import scratch_folder

# Values of the `area` partition column written by `replace_screened`.
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


class Warehouse:
    """Tables under one root directory. Each table supports only one writer at a time.

    The root defaults to a scratch directory that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.commits(name).latest())

    def folder(self, name: str) -> str:
        """Return the path of the current version, a plain Parquet directory that any tool can read."""
        return f"{self.path(name)}/{self._current(name)['folder']}"

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and return the new version. `df` may be derived from the table itself."""
        commit_log = self.commits(name)
        previous = commit_log.latest()
        commit = {
            "folder": "b" if previous.get("folder") == "a" else "a",
            "schema": df.schema.jsonValue(),
        }
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="static", compression="zstd"
        )
        writer.partitionBy(*partition_by).parquet(
            f"{self.path(name)}/{commit['folder']}"
        )
        commit_log.add(commit, after=previous)
        return self._open(name, commit)

    def replace_screened(
        self, name: str, df: DataFrame, is_accepted: Column
    ) -> DataFrame:
        """Overwrite the table, partitioning rows into `area=accepted` and `area=quarantine`."""
        routed_df = df.withColumn(
            "area", F.when(is_accepted, ACCEPTED).otherwise(QUARANTINE)
        )
        return self.replace(name, routed_df, partition_by=["area"])

    def read(self, name: str) -> DataFrame:
        """Read the table with its committed schema. The result stays readable through the next overwrite."""
        return self._open(name, self._current(name))

    def annotate(self, name: str, metadata: dict) -> None:
        """Attach JSON metadata to the current table version. The next overwrite discards it."""
        commit = self._current(name)
        self.commits(name).add(commit | {"notes": metadata}, after=commit)

    def notes(self, name: str) -> dict:
        return self._current(name).get("notes", {})

    def commits(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.path(name)}/_commits")

    def _current(self, name: str) -> dict:
        if not (commit := self.commits(name).latest()):
            raise FileNotFoundError(f"No complete table at {self.path(name)}")
        return commit

    def _open(self, name: str, commit: dict) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        df = self.spark.read.schema(schema).parquet(
            f"{self.path(name)}/{commit['folder']}"
        )
        return df.select(*schema.names)


def filter_area(df: DataFrame, area: str) -> DataFrame:
    """Return the accepted or quarantined rows of a table partitioned by `area`, pruning the other partition."""
    return df.filter(F.col("area") == area).drop("area")
