"""Lightweight file operations on any file system configured for Spark: HDFS, object stores or local disk."""

import json
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class Usage(NamedTuple):
    files: int
    size_bytes: int


class Location:
    """A file or directory path. Used only for listings and small JSON records, never for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The absolute path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, or None."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def usage(self) -> Usage:
        """Return the count and total size of the data files, excluding hidden entries such as `_SUCCESS`."""
        if not self.exists():
            return Usage(0, 0)
        total = self._files.getContentSummary(self._hadoop_path)
        hidden = [
            self._files.getContentSummary(entry.getPath())
            for entry in self._matches("[_.]*")
        ]
        return Usage(
            total.getFileCount() - sum(summary.getFileCount() for summary in hidden),
            total.getLength() - sum(summary.getLength() for summary in hidden),
        )

    def read_json(self) -> Any:
        stream = self._files.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Atomically create a JSON file. Raise `FileExistsError` if it already exists."""
        temp_path = self._hadoop_path.getParent().suffix(f"/.draft-{uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._hadoop_path):
            raise FileExistsError(f"Another run has already written {self.path}")

    def _matches(self, pattern: str) -> Any:
        return self._files.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or []


class CommitLog(Location):
    """A directory of versioned JSON records, where the latest version is the current state."""

    _known = 0

    def latest(self) -> dict:
        """Return the latest record with its `version`, or an empty dict if there is none.

        The version is cached to avoid listing the directory again.
        """
        version = self._known or int(
            (self.last_name("*.json") or "0").removesuffix(".json")
        )
        while version and self._record(version + 1).exists():
            version += 1
        self._known = version
        return self._record(version).read_json() if version else {}

    def add(self, record: dict, after: dict) -> None:
        """Commit a record as the next version. Fail if another run has committed since `after`."""
        version = after.get("version", 0) + 1
        self._record(version).create_json({**record, "version": version})

    def _record(self, version: int) -> Location:
        return self / f"{version:010d}.json"


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/payloom-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._hadoop_path)

    def discard(self) -> None:
        self._files.delete(self._hadoop_path, True)
        self._files.cancelDeleteOnExit(self._hadoop_path)
