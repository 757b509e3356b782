"""Factory for building small DataFrames from inline test data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payloom.models.staging import (
    stage_employees,
    stage_pay_periods,
    stage_transactions,
)
from payloom.schemas import TABLE_SCHEMAS
from payloom.sources.tables import small_table
from tests.sample_data import arrow_table


class Frames:
    def __init__(self, spark: SparkSession):
        self._spark = spark

    def of(self, schema: str, rows: Sequence[Sequence]) -> DataFrame:
        return small_table(self._spark, rows, schema)

    def raw(self, table: str, rows: Sequence[dict]) -> DataFrame:
        return self._spark.createDataFrame(
            arrow_table(table, rows), TABLE_SCHEMAS[table]
        )

    def employees(self, *rows: dict) -> DataFrame:
        return stage_employees(self.raw("employees", rows))

    def periods(self, *rows: dict) -> DataFrame:
        return stage_pay_periods(self.raw("pay_periods", rows))

    def transactions(self, *rows: dict) -> DataFrame:
        return stage_transactions(self.raw("pay_transactions", rows))

    def requests(self, *rows: dict) -> DataFrame:
        return self.raw("pay_requests", rows)

    def files(self, dataset: str, *contents: str) -> DataFrame:
        """Build an `inbound_files` DataFrame for a single delivery, with file IDs starting at 1."""
        rows = [
            (file_id, 1, dataset, content)
            for file_id, content in enumerate(contents, 1)
        ]
        return self.of(TABLE_SCHEMAS["inbound_files"], rows)
