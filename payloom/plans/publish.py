"""Quality-gated publishing: quarantine invalid rows and publish the mart from valid rows only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.models.marts import COUNTRY_TOTALS
from payloom.models.staging import StagedTables
from payloom.quality.checks import Check, Models, with_broken_tests
from payloom.quality.suite import (
    DECLARED_CHECKS,
    build_models_for_checks,
    report_checks,
)
from payloom.sources.job_state import JobState
from payloom.sources.warehouse import ACCEPTED, QUARANTINE, Warehouse, filter_area


class PublishRefusedError(Exception):
    """Raised when data quality checks fail. The published mart is left unchanged."""


def quarantine_invalid_rows(
    warehouse: Warehouse, models: Models, checks: Sequence[Check] = DECLARED_CHECKS
) -> Models:
    """Write each model to `area=accepted` and `area=quarantine` partitions and return the accepted rows.

    Models are validated in the given order against the accepted rows of earlier models, so payments to a
    quarantined employee are also quarantined. All rows that share a duplicate id are quarantined.
    """
    accepted_models = dict(models)
    for model in models:
        checked_df = with_broken_tests(model, accepted_models, checks)
        stored_df = warehouse.replace_screened(
            f"screened/{model}", checked_df, F.size("broken_tests") == 0
        )
        accepted_models[model] = filter_area(stored_df, ACCEPTED).drop("broken_tests")
    return accepted_models


def read_quarantined(warehouse: Warehouse, model: str) -> DataFrame:
    """Read a model's quarantined rows from the latest validation, including their `broken_tests`."""
    return filter_area(warehouse.read(f"screened/{model}"), QUARANTINE)


def publish(
    warehouse: Warehouse,
    models: Models,
    periods: DataFrame,
    checks: Sequence[Check] = DECLARED_CHECKS,
) -> None:
    """Replace the published country totals, or raise `PublishRefusedError` if `models` fail any check."""
    if failed := [
        result for result in report_checks(models, checks) if not result["passed"]
    ]:
        raise PublishRefusedError(
            f"Nothing was published, because tests failed: {failed}"
        )
    totals = COUNTRY_TOTALS.from_staged(
        models["stg_transactions"], models["stg_employees"], periods
    )
    with _publish_state(warehouse).transaction() as state:
        state.replace(COUNTRY_TOTALS.name, totals)


def read_published_totals(warehouse: Warehouse) -> DataFrame:
    """Read the most recently published country totals."""
    return _publish_state(warehouse).read(COUNTRY_TOTALS.name)


def _publish_state(warehouse: Warehouse) -> JobState:
    return JobState(warehouse.spark, warehouse.path("published"))


def gated_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that fail the declared checks and publish country totals from the accepted rows."""
    warehouse = Warehouse(spark, output_dir)
    accepted_models = quarantine_invalid_rows(
        warehouse, build_models_for_checks(spark, data_dir)
    )
    publish(warehouse, accepted_models, StagedTables(spark, data_dir).periods)
    return read_published_totals(warehouse)
