"""Export the source tables as CSV datasets for the load job."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payloom.schemas import DATASETS, EMPLOYEES, Dataset
from payloom.session import run_concurrently
from payloom.sources.csv_files import dataset_path, read_dataset, write_dataset
from payloom.sources.scratch import scratch_folder
from payloom.sources.tables import read_table

log = logging.getLogger(__name__)


def export_datasets(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, int]:
    """Write employees, pay periods and transactions as CSV, and return the row count per dataset."""

    def export_dataset(dataset: Dataset) -> tuple[str, int]:
        row_count = write_dataset(
            read_table(spark, data_dir, dataset.table), output_dir, dataset
        )
        log.info("Wrote %d rows to %s", row_count, dataset_path(output_dir, dataset))
        return dataset.name, row_count

    return dict(
        run_concurrently(
            spark, *(partial(export_dataset, dataset) for dataset in DATASETS)
        )
    )


def export_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three datasets, and return the employees read back from the exported files."""
    output_dir = output_dir or scratch_folder(spark)
    export_datasets(spark, data_dir, output_dir)
    return read_dataset(spark, output_dir, EMPLOYEES, markers_are_null=False)
