"""Full load: overwrite the three staging tables with the raw CSV datasets plus a load timestamp."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from payloom.functions.casts import try_iso_time
from payloom.functions.columns import any_of
from payloom.functions.money import overflows_amount
from payloom.functions.times import time_literal
from payloom.models.staging import register_staging_views
from payloom.quality.profile import profile_tables
from payloom.schemas import (
    AMOUNT_COLUMNS,
    DATASETS,
    LOADED_AT,
    TABLE_SCHEMAS,
    TRANSACTIONS,
    Dataset,
)
from payloom.session import run_concurrently
from payloom.sources.csv_files import read_dataset
from payloom.sources.scratch import observe_row_count
from payloom.sources.tables import small_table
from payloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_UNCASTABLE_ROW = "untypable_row"


def _table(dataset: Dataset) -> str:
    return f"staging/{dataset.name}"


def _uncastable_row() -> Column:
    """Return an aggregate that picks one row `stage_transactions` cannot cast, or null if there is none."""
    has_invalid_timestamp = F.isnotnull("processed_at") & F.isnull(
        try_iso_time("processed_at")
    )
    is_uncastable = F.isnotnull("transaction_id") & any_of(
        [has_invalid_timestamp, *map(overflows_amount, AMOUNT_COLUMNS)]
    )
    return F.min(F.when(is_uncastable, F.struct(*TRANSACTIONS.columns)))


def load_datasets(warehouse: Warehouse, input_dir: str) -> dict[str, int]:
    """Overwrite the staging tables with the datasets in `input_dir`, and return the row count per table.

    The staging views are re-registered so that queries keep working and see the new data. Uncastable
    transactions are still loaded, and one is recorded in the table metadata to save the build a scan.
    """

    def load_dataset(dataset: Dataset) -> tuple[str, int]:
        raw_df = read_dataset(warehouse.spark, input_dir, dataset)
        timestamped_df, count_observation = observe_row_count(
            raw_df.withColumn(LOADED_AT, time_literal(datetime.now(UTC)))
        )
        if dataset is TRANSACTIONS:
            cast_observation = Observation()
            warehouse.replace(
                _table(dataset),
                timestamped_df.observe(
                    cast_observation, _uncastable_row().alias(_UNCASTABLE_ROW)
                ),
            )
            warehouse.annotate(_table(dataset), cast_observation.get)
        else:
            warehouse.replace(_table(dataset), timestamped_df)
        row_count = count_observation.get["rows"]
        log.info("Stored %d rows in %s", row_count, warehouse.path(_table(dataset)))
        return dataset.name, row_count

    row_counts = dict(
        run_concurrently(
            warehouse.spark, *(partial(load_dataset, dataset) for dataset in DATASETS)
        )
    )
    register_staging_views(staging_tables(warehouse))
    return row_counts


def staging_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the staging tables from the latest load, keyed by dataset name."""
    return {dataset.name: warehouse.read(_table(dataset)) for dataset in DATASETS}


def read_uncastable_transaction(warehouse: Warehouse) -> DataFrame | None:
    """Return the row the latest load recorded as failing `stage_transactions`, or an empty DataFrame if none.

    Returns None if the metadata is missing, for example when the table was rewritten after the load.
    """
    metadata = warehouse.notes(_table(TRANSACTIONS))
    if _UNCASTABLE_ROW not in metadata:
        return None
    uncastable_rows = [[*row, None]] if (row := metadata[_UNCASTABLE_ROW]) else []
    return small_table(
        warehouse.spark, uncastable_rows, TABLE_SCHEMAS[TRANSACTIONS.table]
    )


def describe_staging_tables(warehouse: Warehouse) -> DataFrame:
    """Profile the latest load, returning row, null and distinct counts per table and column."""
    return profile_tables(staging_tables(warehouse)).select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count"
    )
