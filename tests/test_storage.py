"""Tests for table storage, job state and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from payloom.sources.filesystem import Location
from payloom.sources.scratch import Workspace, materialize_with_count, shared_folder


def fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        shared_folder(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session({}))


def test_materialize_writes_to_shared_dir(spark):
    df, count = materialize_with_count(spark.range(5))
    assert count == df.count() == 5
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


def test_replace_drops_existing_partitions(frames, warehouse):
    schema = "year int, note string"
    warehouse.replace(
        "notes",
        frames.of(schema, [(2024, "old"), (None, "old")]),
        partition_by=["year"],
    )
    replaced_df = warehouse.replace(
        "notes", frames.of(schema, []), partition_by=["year"]
    )
    assert replaced_df.columns == ["year", "note"]
    assert replaced_df.collect() == []


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df, _ = materialize_with_count(spark.range(5))
    with Workspace(spark) as workspace:
        scratch_df, total = workspace.store_measured(external_df, F.sum("id"))
        files = scratch_df.inputFiles()
    assert total == 10
    assert not any(Location(spark, file).exists() for file in files)
    assert external_df.count() == 5


def test_replace_is_atomic_and_open_reader_keeps_its_snapshot(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "numbers",
            snapshot_df.select(F.raise_error("lost").cast("long").alias("id")),
        )
    assert warehouse.read("numbers").count() == 3
    warehouse.replace("numbers", snapshot_df.filter("id > 0"))
    assert (
        snapshot_df.count(),
        spark.read.parquet(warehouse.folder("numbers")).count(),
    ) == (3, 2)


def test_uncommitted_table_is_not_readable(spark, warehouse):
    spark.range(3).write.parquet(warehouse.path("numbers"))
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")
