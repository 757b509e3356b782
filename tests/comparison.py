"""Helpers for comparing a DataFrame with expected rows or a DuckDB query over the same tables."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.schemas import TABLE_SCHEMAS

_DUCKDB_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def plain(value):
    """Normalize a value for comparison: rows, structs and arrays become tuples, and NaN becomes a string."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sorted_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(plain, rows), key=sort_key)


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = _sorted_rows(actual.collect())
    expected_rows = _sorted_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert (
            matches
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} rows found, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows found, {len(expected_rows)} expected"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def _spark_type_name(duckdb_type: str) -> str:
    name = duckdb_type.lower()
    if name.endswith("[]"):
        return f"array<{_spark_type_name(name.removesuffix('[]'))}>"
    if struct_match := re.fullmatch(r"struct\((.*)\)", name):
        fields = (field.split(" ") for field in struct_match[1].split(", "))
        return f"struct<{','.join(f'{field}:{_spark_type_name(dtype)}' for field, dtype in fields)}>"
    return _DUCKDB_TYPE_NAMES.get(name, name)


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB statement."""
    with connect(data_dir) as connection:
        expected_schema = connection.sql(f"DESCRIBE {statement}").fetchall()
        assert actual.dtypes == [
            (name, _spark_type_name(dtype)) for name, dtype, *_ in expected_schema
        ]
        assert_rows(actual, connection.sql(statement).fetchall())


def physical_plan(rows: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def largest_task_rows(rows: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = [
        row.task for row in rows.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(Counter(partition_ids).values())
