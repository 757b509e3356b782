"""Scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from contextlib import ExitStack
from typing import Any, Self
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payloom.sources.filesystem import TemporaryFolder

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may do without that setting."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")


def scratch_folder(spark: SparkSession) -> str:
    """Return a new, empty directory in shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, shared_folder(spark)).path


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation whose "rows" metric holds the row count after a write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def observed_row_count(observation: Observation) -> int | None:
    """Return the count recorded by `observe_row_count`.

    Returns None if Spark dropped the metric, which happens when a downstream shuffle is empty.
    """
    try:
        return observation.get.get("rows")
    except Py4JJavaError:
        return None


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates lineage in a way that survives executor loss, and gives downstream joins the actual
    data size instead of an estimate.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count, computed in the same pass."""
    observed_df, observation = observe_row_count(df)
    return materialize(observed_df), observation.get["rows"]


class Workspace(ExitStack):
    """Context manager that keeps intermediate tables in shared storage and deletes them on exit.

    Use `materialize` for results that must outlive the `with` block.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark
        self._folder = TemporaryFolder(spark, shared_folder(spark))

    def __enter__(self) -> Self:
        self.callback(self._folder.discard)
        if self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
            self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            self.callback(self._spark.conf.unset, _SHUFFLE_CLEANUP_SETTING)
        return self

    def store(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to the workspace and read it back."""
        path = f"{self._folder.path}/{uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def store_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Store the DataFrame and return it with an aggregate metric, computed in the same pass."""
        observation = Observation()
        return (
            self.store(df.observe(observation, metric.alias("measure"))),
            observation.get["measure"],
        )
