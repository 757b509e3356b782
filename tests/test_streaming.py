"""Tests for streaming jobs under restarts, missing checkpoint commits and out-of-order files."""

import random
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from payloom.models.staging import StagedTables
from payloom.streaming.activity import FailureWindows, PaymentRuns
from payloom.streaming.ingest import (
    Enrichment,
    ResendFilter,
    TransactionIngest,
    stream_file_ingest,
)
from payloom.streaming.monitor import QualityMonitor
from payloom.streaming.settlement import PendingSettlement
from payloom.streaming.upserts import EmployeeUpsert, LiveCountryTotals
from tests.comparison import assert_rows
from tests.sample_data import (
    FULL_LOAD,
    arrow_table,
    employee,
    load_timestamp,
    payment,
    period,
)

# Maps each result query name to its job class and the static tables the job requires.
JOBS = {
    "stream_file_ingest": (TransactionIngest, ()),
    "stream_drop_resends": (ResendFilter, ()),
    "stream_enrich": (Enrichment, ("employees", "periods")),
    "stream_employee_upsert": (EmployeeUpsert, ("employees",)),
    "stream_country_totals": (LiveCountryTotals, ("employees", "periods")),
    "stream_failure_windows": (FailureWindows, ()),
    "stream_payment_runs": (PaymentRuns, ()),
    "stream_pending_settlement": (PendingSettlement, ()),
    "stream_quality_monitor": (QualityMonitor, ("employees",)),
}


def deliver(job, table):
    inbox = Path(job.inbox)
    inbox.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, inbox / f"{len(list(inbox.iterdir()))}.parquet")


def deliver_and_run(job, *payments):
    deliver(job, arrow_table("transaction_loads", payments))
    job.run()


def delete_first_commit(job):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commit_files = list(Path(job.path("checkpoints")).glob("*/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def open_job(spark, name, data_dir, folder):
    job_type, static_tables = JOBS[name]
    return job_type(
        spark,
        *(getattr(StagedTables(spark, data_dir), table) for table in static_tables),
        str(folder),
    )


def shuffled_halves(job, data_dir):
    loads = pq.read_table(f"{data_dir}/{job.dataset.loads_table}.parquet")
    indices = random.Random(0).sample(range(len(loads)), len(loads))
    return loads.take(indices[0::2]), loads.take(indices[1::2])


def crash_after_a_batch_is_stored(spark, name, data_dir, folder):
    job = open_job(spark, name, data_dir, folder)
    first_half, second_half = shuffled_halves(job, data_dir)
    deliver(job, first_half)
    job.run()
    delete_first_commit(job)

    restarted_job = open_job(spark, name, data_dir, folder)
    deliver(restarted_job, second_half)
    restarted_job.run()
    return restarted_job.result()


def loads_grow_between_backfills(spark, name, data_dir, folder):
    job = open_job(spark, name, data_dir, folder / "job")
    pq.write_table(
        shuffled_halves(job, data_dir)[0], folder / f"{job.dataset.loads_table}.parquet"
    )
    for source_dir in (str(folder), data_dir):
        job.backfill(
            StagedTables(spark, source_dir).raw(job.dataset.loads_table), instalments=1
        )
    return job.result()


FAILURE_SCENARIOS = (crash_after_a_batch_is_stored, loads_grow_between_backfills)


@pytest.fixture(scope="module")
def results_after(spark, messy_tables, tmp_path_factory) -> dict[tuple, Future]:
    """Return a future per (scenario, job name). Cases run concurrently, as one leaves most cores idle."""
    job_dirs = {
        case: tmp_path_factory.mktemp("job")
        for case in product(FAILURE_SCENARIOS, JOBS)
    }
    with ThreadPoolExecutor(min(spark.sparkContext.defaultParallelism, 8)) as pool:
        return {
            (scenario, name): pool.submit(
                scenario, spark.newSession(), name, messy_tables, folder
            )
            for (scenario, name), folder in job_dirs.items()
        }


def test_backfill_is_idempotent(spark, small_tables, tmp_path):
    first_result = stream_file_ingest(spark, small_tables, str(tmp_path)).collect()
    assert_rows(stream_file_ingest(spark, small_tables, str(tmp_path)), first_result)


def test_state_directory_count_stays_bounded(spark, frames, tmp_path):
    employees = frames.employees(employee())
    totals = LiveCountryTotals(
        spark, employees, frames.periods(period()), str(tmp_path / "totals")
    )
    monitor = QualityMonitor(spark, employees, str(tmp_path / "monitor"))
    for job in (totals, monitor):
        for day in range(6):
            record = payment(str(day), _loaded_at=load_timestamp(day))
            deliver(job, arrow_table("transaction_loads", [record]))
        job.run(files_per_batch=1)
    assert (
        totals.state.read("ledger").count() == len(totals.state.folders("ledger")) <= 3
    )
    assert_rows(
        totals.result().select("total_employees", "total_transactions"), [(1, 6)]
    )
    assert len(monitor.state.folders("evidence", ["2026-08-30"])) == 1


def test_running_job_picks_up_files_as_they_arrive(spark, tmp_path):
    job = TransactionIngest(spark, str(tmp_path / "job"))
    (query,) = job.start(every="100 milliseconds")
    try:
        for count in (1, 2):
            pq.write_table(
                arrow_table("transaction_loads", [payment()]), tmp_path / "draft"
            )
            (tmp_path / "draft").rename(f"{job.inbox}/{count}.parquet")
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.result().count() == count
    finally:
        query.stop()


def test_country_totals_retract_superseded_versions(spark, frames, tmp_path):
    employees = frames.employees(employee())
    calendar = frames.periods(period(1), period(14))
    job = LiveCountryTotals(spark, employees, calendar, str(tmp_path))
    deliver_and_run(job, payment("T1"), payment("T2", net_pay_usd=None))
    assert_rows(job.result(), [("US", 2024, 1, 2, 2000, 800, 800.0, 1200)])
    deliver_and_run(job, payment("T1", status="FAILED", _loaded_at=load_timestamp(1)))
    assert_rows(job.result(), [("US", 2024, 1, 1, 1000, None, None, None)])
    deliver_and_run(
        job,
        payment("T1"),
        payment("T2", period_id="PP0014", _loaded_at=load_timestamp(2)),
    )
    assert_rows(job.result(), [("US", 2025, 1, 1, 1000, 800, 800.0, 200)])


def test_monitor_reports_load_that_fails_checks_in_later_batch(
    spark, frames, tmp_path, caplog
):
    job = QualityMonitor(spark, frames.employees(employee()), str(tmp_path))
    deliver_and_run(job, payment("T1"))
    assert "fail their tests" not in caplog.text
    deliver_and_run(job, payment("T1"), payment("T1", _loaded_at=load_timestamp(1)))
    assert (
        "1 of the loads from 2026-08-25 to 2026-08-26 fail their tests" in caplog.text
    )
    check_results = job.result().select("_loaded_at", "duplicate_ids", "passed")
    assert_rows(
        check_results, [(load_timestamp(0), 1, False), (load_timestamp(1), 0, True)]
    )


def test_late_payment_merges_two_sessions(spark, tmp_path):
    def time_at(minutes):
        return FULL_LOAD + timedelta(minutes=minutes)

    job = PaymentRuns(spark, str(tmp_path))
    deliver_and_run(
        job,
        payment(processed_at=time_at(0).isoformat()),
        payment(processed_at=time_at(60).isoformat()),
    )
    assert job.result().count() == 2
    deliver_and_run(job, payment(processed_at=time_at(30).isoformat(), status="FAILED"))
    assert_rows(job.result(), [("USD", time_at(0), time_at(60), 3, 1, 1600)])


@pytest.mark.parametrize(
    "job_type, counted_times", [(FailureWindows, 6), (PaymentRuns, 1)]
)
def test_batch_writes_only_changed_time_buckets(
    spark, tmp_path, job_type, counted_times
):
    job = job_type(spark, str(tmp_path))
    hourly_payments = [
        payment(processed_at=(FULL_LOAD - timedelta(hours=hours)).isoformat())
        for hours in range(100)
    ]
    deliver_and_run(job, *hourly_payments)
    existing_files = set(tmp_path.glob("data/*/*.parquet"))
    deliver_and_run(job, hourly_payments[50])
    assert (
        sum(
            len(pq.read_table(file))
            for file in set(tmp_path.glob("data/*/*.parquet")) - existing_files
        )
        == 1
    )

    for _ in range(4):
        deliver(job, arrow_table("transaction_loads", [hourly_payments[50]]))
    job.run(files_per_batch=1)
    assert len(job.committed().folders("slots")) < 4
    assert (
        sum(row.transaction_count for row in job.result().collect())
        == 105 * counted_times
    )


def test_rows_with_late_or_null_event_time_are_quarantined(spark, tmp_path):
    job = FailureWindows(spark, str(tmp_path))
    cutoff = FULL_LOAD - timedelta(hours=168)
    deliver_and_run(
        job,
        payment("just in time", processed_at=cutoff.isoformat()),
        payment("too late", processed_at=(cutoff - datetime.resolution).isoformat()),
        payment("no time", processed_at=None),
    )
    quarantined = job.set_aside().select("transaction_id", "reason")
    assert_rows(quarantined, [("too late", "late"), ("no time", "untimed")])
    assert_rows(
        job.result().select("window_start", "transaction_count"),
        [(cutoff - timedelta(hours=hours), 1) for hours in range(6)],
    )


def test_pending_payment_becomes_overdue_and_is_resolved_by_late_update(
    spark, tmp_path
):
    def run_and_get_outcome(row):
        job = PendingSettlement(spark, str(tmp_path))
        deliver_and_run(job, row)
        return job.result().first().outcome

    assert run_and_get_outcome(payment("T1", status="PENDING")) == "open"
    assert run_and_get_outcome(payment("T2", _loaded_at=load_timestamp(8))) == "overdue"
    assert (
        run_and_get_outcome(
            payment("T1", status="FAILED", _loaded_at=load_timestamp(7))
        )
        == "failed"
    )
