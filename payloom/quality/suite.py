"""Data quality checks that staged payroll data must pass."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payloom.functions.codes import COUNTRY_CODES, STATUSES
from payloom.models.staging import StagedTables
from payloom.quality.checks import (
    AcceptedValues,
    Check,
    Models,
    NotNull,
    Relationships,
    Unique,
    run_checks,
)

log = logging.getLogger(__name__)

DECLARED_CHECKS: tuple[Check, ...] = (
    Unique("stg_employees", "employee_id"),
    NotNull("stg_employees", "employee_id"),
    Unique("stg_employees", "email"),
    NotNull("stg_employees", "email"),
    NotNull("stg_employees", "country_code"),
    AcceptedValues("stg_employees", "country_code", COUNTRY_CODES),
    NotNull("stg_employees", "salary_usd"),
    Unique("stg_transactions", "transaction_id"),
    NotNull("stg_transactions", "transaction_id"),
    NotNull("stg_transactions", "employee_id"),
    Relationships("stg_transactions", "employee_id", "stg_employees", "employee_id"),
    AcceptedValues("stg_transactions", "status", STATUSES),
    NotNull("stg_transactions", "net_pay_usd"),
)


def build_models_for_checks(spark: SparkSession, data_dir: str) -> Models:
    """Build the staging models required by the declared checks from the full load."""
    staged = StagedTables(spark, data_dir)
    return {"stg_employees": staged.employees, "stg_transactions": staged.transactions}


def report_checks(
    models: Models, checks: Sequence[Check] = DECLARED_CHECKS
) -> list[dict]:
    """Run all checks, log each outcome, and return one record per check."""
    results = sorted(run_checks(models, checks).collect())
    for model, column, test, failures, passed in results:
        level, outcome = (
            (logging.INFO, "PASS") if passed else (logging.WARNING, f"FAIL {failures}")
        )
        log.log(level, "%s %s.%s: %s", test, model, column, outcome)
    return [result.asDict() for result in results]


def all_passed(results: Sequence[dict]) -> bool:
    return all(result["passed"] for result in results)


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of each declared check on the full load."""
    return run_checks(build_models_for_checks(spark, data_dir), DECLARED_CHECKS)
