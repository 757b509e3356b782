"""Daily refresh job: validate and load the input files, build the models and run data quality checks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from payloom.plans.build import build_all, log_stored
from payloom.plans.load import load_datasets
from payloom.plans.run_log import FAILED, SUCCEEDED, RunLog
from payloom.quality.checks import Check
from payloom.quality.suite import DECLARED_CHECKS, all_passed, report_checks
from payloom.sources.filesystem import Location
from payloom.sources.input_gate import MIN_DATASET_BYTES, require_complete_input
from payloom.sources.warehouse import Warehouse

TASKS = ("check_files", "load", "build")

DEFAULT_RETRIES = 1
DEFAULT_RETRY_DELAY_SECONDS = 60.0


@dataclass(frozen=True)
class RefreshReport:
    run_id: str
    input_bytes: dict[str, int]
    loaded_rows: dict[str, int]
    test_results: list[dict]

    @property
    def passed(self) -> bool:
        return all_passed(self.test_results)


def open_run_log(warehouse: Warehouse, run_id: str) -> RunLog:
    return RunLog(Location(warehouse.spark, warehouse.path(f"runs/{run_id}")))


def failed_task(warehouse: Warehouse, run_id: str) -> str | None:
    """Return the task at which a run failed, or None if no task failed."""
    return open_run_log(warehouse, run_id).failed_task(TASKS)


def refresh(
    warehouse: Warehouse,
    input_dir: str,
    *,
    run_id: str | None = None,
    checks: Sequence[Check] = DECLARED_CHECKS,
    min_bytes: int = MIN_DATASET_BYTES,
    retries: int = DEFAULT_RETRIES,
    retry_delay: float = DEFAULT_RETRY_DELAY_SECONDS,
    on_stored: Callable[[str], None] = log_stored,
) -> RefreshReport:
    """Rebuild the warehouse from the CSV datasets in `input_dir`.

    Each task starts only after the previous one succeeds and overwrites the output of earlier attempts.
    If a task fails, tables it had not finished keep their data from the last successful run. To resume an
    interrupted run, pass the same `run_id`; completed tasks are skipped.

    Failed data quality checks mark the run as failed but do not raise or roll back its tables. They are
    not retried, since the same data would fail again.
    """
    run_id = run_id or datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
    run_log = open_run_log(warehouse, run_id)
    run_task = partial(run_log.run_once, retries=retries, retry_delay=retry_delay)

    def check_files() -> dict[str, int]:
        validation_results = require_complete_input(
            warehouse.spark, input_dir, min_bytes
        )
        return {row.dataset: row.size_bytes for row in validation_results}

    def build_and_check() -> list[dict]:
        return report_checks(build_all(warehouse, on_stored=on_stored), checks)

    input_bytes = run_task("check_files", check_files)
    loaded_rows = run_task("load", partial(load_datasets, warehouse, input_dir))
    test_results = run_task("build", build_and_check)

    report = RefreshReport(run_id, input_bytes, loaded_rows, test_results)
    failed_count = sum(not result["passed"] for result in test_results)
    run_log.record(
        "refresh",
        SUCCEEDED if report.passed else FAILED,
        {"failed_tests": failed_count},
    )
    return report
