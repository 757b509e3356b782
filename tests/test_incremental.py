"""Tests for incremental tables: batching, replays, late-arriving loads and failure recovery."""

import os
import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from payloom.incremental.changes import (
    audit_loads,
    count_transitions,
    diff_employees,
    restate_totals,
)
from payloom.incremental.current_rows import LATEST_EMPLOYEE
from payloom.incremental.history import (
    EmployeeHistory,
    employee_versions,
    join_employee_versions_as_of,
)
from payloom.incremental.live_marts import SummaryRefresh
from payloom.incremental.movements import count_movements
from payloom.incremental.spans import split_load_time_ranges
from payloom.incremental.upsert import TransactionUpsert, current_transactions
from payloom.models.marts import PAYROLL_SUMMARY
from payloom.models.staging import StagedTables
from payloom.sources.scratch import Workspace
from tests.comparison import assert_rows, physical_plan
from tests.sample_data import (
    arrow_table,
    employee,
    load_timestamp,
    payment,
    period,
    write_tables,
)


def loaded_on_day(day, row):
    return row | {"_loaded_at": load_timestamp(day)}


def rows_written(job, table, batch):
    """Apply the batch and return the number of rows it wrote to the table."""
    existing_folders = job.state.folders(table)
    job.catch_up(**batch)
    return job.state.read(
        table, list(set(job.state.folders(table)) - set(existing_folders))
    ).count()


def test_time_ranges_cover_each_load_exactly_once(frames):
    loads = frames.transactions(
        *(loaded_on_day(day, payment()) for day in (1, 2, 2, 9))
    )
    assert [
        loads.filter(span.contains_row()).count()
        for span in split_load_time_ranges(loads, 3)
    ] == [3, 0, 1]
    assert len(split_load_time_ranges(frames.transactions(payment()), 3)) == 1


def test_applies_only_new_late_or_appended_loads(spark, frames, tmp_path):
    job = TransactionUpsert(spark, str(tmp_path))
    loads = [loaded_on_day(5, payment(status="FAILED"))]
    job.start(transactions=frames.transactions(payment()))
    assert job.catch_up(transactions=frames.transactions(*loads)) == 1
    assert job.catch_up(transactions=frames.transactions(*loads)) == 0
    for new_row in (
        loaded_on_day(2, payment(status="PENDING")),
        loaded_on_day(5, payment("T2")),
    ):
        loads.append(new_row)
        assert job.catch_up(transactions=frames.transactions(*loads)) == 1
    assert_rows(
        job.result().select("transaction_id", "status"),
        [("T1", "FAILED"), ("T2", "PROCESSED")],
    )


def test_upsert_skips_unchanged_loads_between_changed_loads(spark, frames, tmp_path):
    job = TransactionUpsert(spark, str(tmp_path))
    loads = [loaded_on_day(day, payment(f"L{day}")) for day in range(1, 101)]
    job.start(
        transactions=frames.transactions(
            *(payment(str(hash(str(i)))) for i in range(9000))
        )
    )
    job.catch_up(transactions=frames.transactions(*loads))
    updated_df = frames.transactions(
        *loads, loaded_on_day(1, payment("early")), loaded_on_day(101, payment("late"))
    )
    rows_in_changed_loads = 3
    assert (
        rows_written(job, "transactions_recent", {"transactions": updated_df})
        == rows_in_changed_loads
    )
    assert job.state.read("transactions_recent").count() == 103
    assert job.result().count() == 9102


def test_batch_skips_files_of_applied_loads(spark, tmp_path, monkeypatch):
    (loads_dir := tmp_path / "transaction_loads.parquet").mkdir()
    job = TransactionUpsert(spark, str(tmp_path / "state"))
    old_file = loads_dir / "old.parquet"
    pq.write_table(
        arrow_table("transaction_loads", [loaded_on_day(1, payment("T1"))]), old_file
    )
    os.utime(old_file, (1, 1))
    job.catch_up(transactions=StagedTables(spark, str(tmp_path)).transaction_loads)

    # Deliberately corrupt the old file after the loads are counted, so any later read of it fails.
    apply_loads = job._apply_loads
    monkeypatch.setattr(
        job,
        "_apply_loads",
        lambda *args: (old_file.write_bytes(b"gone"), apply_loads(*args)),
    )
    pq.write_table(
        arrow_table("transaction_loads", [loaded_on_day(2, payment("T2"))]),
        loads_dir / "new.parquet",
    )
    job.catch_up(transactions=StagedTables(spark, str(tmp_path)).transaction_loads)
    assert job.result().count() == 2


def test_new_version_writes_only_affected_employee_history(spark, frames, tmp_path):
    job = EmployeeHistory(spark, str(tmp_path))
    job.start(employees=frames.employees(*(employee(str(i)) for i in range(100))))
    settled_folders = job.state.folders("history_settled")
    update = loaded_on_day(1, employee("7", salary_usd=1.0))
    assert (
        rows_written(job, "history_recent", {"employees": frames.employees(update)})
        == 1
    )
    assert job.state.folders("history_settled") == settled_folders
    assert job.result().count() == 101


def test_failed_merge_preserves_committed_state_and_resumes(spark, frames, tmp_path):
    def stage_loads(name, last_row):
        rows = [loaded_on_day(1, payment("T2")), loaded_on_day(9, last_row)]
        return StagedTables(
            spark, write_tables(tmp_path / name, transaction_loads=rows)
        ).transaction_loads

    job = TransactionUpsert(spark, str(tmp_path / "state"))
    job.start(transactions=frames.transactions(payment("T1")))
    with pytest.raises(PySparkException, match="Cannot read"):
        job.catch_up(
            2, transactions=stage_loads("broken", payment("T3", processed_at="soon"))
        )

    resumed_job = TransactionUpsert(spark, str(tmp_path / "state"))
    assert_rows(resumed_job.result().select("transaction_id"), [("T1",), ("T2",)])
    assert (
        resumed_job.catch_up(2, transactions=stage_loads("mended", payment("T3"))) == 1
    )
    assert resumed_job.result().count() == 3


def test_resent_record_adds_no_version_but_late_load_splits_version(
    spark, frames, tmp_path
):
    job = EmployeeHistory(spark, str(tmp_path))
    loads = [loaded_on_day(4, employee(last_name="Married"))]
    job.start(employees=frames.employees(employee(), employee("E2")))
    job.catch_up(employees=frames.employees(*loads))
    assert job.result().count() == 2
    job.catch_up(
        employees=frames.employees(*loads, loaded_on_day(2, employee(department=None)))
    )
    assert_rows(
        job.result().select(
            "employee_id",
            "version",
            "department",
            "valid_from",
            "valid_to",
            "is_current",
        ),
        [
            ("E1", 1, "Sales", load_timestamp(0), load_timestamp(2), False),
            ("E1", 2, None, load_timestamp(2), load_timestamp(4), False),
            ("E1", 3, "Sales", load_timestamp(4), None, True),
            ("E2", 1, "Sales", load_timestamp(0), None, True),
        ],
    )


def test_as_of_join_matches_version_valid_at_payment_time(frames):
    versions = employee_versions(
        frames.employees(employee(), loaded_on_day(2, employee(department="HR")))
    )
    payments = frames.transactions(
        payment("before the history"),
        payment("at the change", processed_at=load_timestamp(2).isoformat()),
        payment("untimed", processed_at=None),
    )
    assert_rows(
        join_employee_versions_as_of(payments, versions).select(
            "transaction_id", "version", "department"
        ),
        [
            ("before the history", 1, "Sales"),
            ("at the change", 2, "HR"),
            ("untimed", None, None),
        ],
    )


def test_summary_refresh_rewrites_only_affected_months(spark, frames, tmp_path):
    job = SummaryRefresh(
        spark, frames.periods(period(1), period(3), period(5)), str(tmp_path)
    )
    april_payment = payment("T2", employee_id="E2", period_id="PP0005")
    job.start(
        transactions=frames.transactions(payment(), april_payment),
        employees=frames.employees(employee()),
    )
    (april_partition,) = [
        folder
        for folder in job.state.folders("payroll_summary")
        if folder.endswith("2024_4")
    ]

    rebooked_df = frames.transactions(
        loaded_on_day(1, payment(period_id="PP0003")), loaded_on_day(1, april_payment)
    )
    job.catch_up(transactions=rebooked_df, employees=frames.employees())
    assert_rows(
        job.result().select("period_month", "department"), [(3, "Sales"), (4, None)]
    )
    assert april_partition in job.state.folders("payroll_summary")

    late_employee = frames.employees(loaded_on_day(2, employee("E2", department="HR")))
    job.catch_up(transactions=rebooked_df, employees=late_employee)
    assert_rows(
        job.result().select("period_month", "department"), [(3, "Sales"), (4, "HR")]
    )


def test_month_is_recomputed_only_when_group_loses_min_or_max(
    spark, frames, tmp_path, monkeypatch
):
    job = SummaryRefresh(spark, frames.periods(period(1), period(3)), str(tmp_path))
    recomputed_months = []
    net_pay_by_id = {"low": 1.0, "middle": 2.0, "high": 3.0}
    payments = [
        payment(key, employee_id=key, net_pay_usd=net_pay)
        for key, net_pay in net_pay_by_id.items()
    ]
    payments.append(payment("in march", employee_id="low", period_id="PP0003"))
    job.start(
        transactions=frames.transactions(*payments),
        employees=frames.employees(*map(employee, net_pay_by_id)),
    )
    recompute = job._summed_afresh
    monkeypatch.setattr(
        job,
        "_summed_afresh",
        lambda months: recomputed_months.extend(months) or recompute(months),
    )

    def transfer_to_hr(day, employee_id):
        transferred_df = frames.employees(
            loaded_on_day(day, employee(employee_id, department="HR"))
        )
        job.catch_up(transactions=frames.transactions(), employees=transferred_df)
        return (
            job.result()
            .filter("period_month = 1")
            .select("department", "headcount", "max_net_pay_usd")
        )

    assert_rows(transfer_to_hr(1, "middle"), [("Sales", 2, 3), ("HR", 1, 2)])
    assert recomputed_months == []
    assert_rows(transfer_to_hr(2, "high"), [("Sales", 1, 1), ("HR", 2, 3)])
    assert recomputed_months == ["2024_1"]


def test_full_load_with_hot_key_builds_ledger_in_one_scan(
    spark, frames, tmp_path, monkeypatch, task_rows
):
    periods = frames.periods(period(1), period(1))
    employees = frames.employees(employee())
    hot_key_rows = [payment(f"T{i}") for i in range(3 * task_rows)]
    payments = frames.transactions(
        *hot_key_rows,
        payment("odd", employee_id=None, period_id=None, net_pay_usd=None),
    )
    job = SummaryRefresh(spark, periods, str(tmp_path))
    plans = []
    append = job._ledger.append
    monkeypatch.setattr(
        job._ledger, "append", lambda df: plans.append(physical_plan(df)) or append(df)
    )
    job.start(transactions=payments, employees=employees)
    assert [plan.count("/transactions_settled-") for plan in plans] == [1]
    assert_rows(job.result(), PAYROLL_SUMMARY.from_staged(payments, employees, periods))


def test_corrections_and_transfers_share_one_ledger_scan(
    spark, frames, tmp_path, monkeypatch
):
    periods = frames.periods(period(1), period(3))
    employees = [employee("E1"), employee("E2")]
    keys = [
        (emp_id, period_id)
        for emp_id in ("E1", "E2", None)
        for period_id in ("PP0001", "PP0003", None)
    ]
    rows = [
        payment(str(i), employee_id=emp_id, period_id=period_id)
        for i, (emp_id, period_id) in enumerate(keys * 2)
    ]
    job = SummaryRefresh(spark, periods, str(tmp_path))
    plans = []
    store = Workspace.store
    job.start(
        transactions=frames.transactions(*rows), employees=frames.employees(*employees)
    )

    def record_plan_and_store(workspace, df):
        plans.append(physical_plan(df))
        return store(workspace, df)

    monkeypatch.setattr(Workspace, "store", record_plan_and_store)
    corrections = [
        loaded_on_day(1, row | {"gross_pay_usd": 5.0}) for row in rows[: len(keys) : 2]
    ] * 2
    transfer = loaded_on_day(1, employee("E1", department=None))
    job.catch_up(
        transactions=frames.transactions(*corrections),
        employees=frames.employees(transfer, transfer),
    )
    assert (
        next(plan for plan in plans if "/ledger-" in plan).count("copies:bigint") == 1
    )
    current = current_transactions(
        frames.transactions(*rows, *corrections)
    ), frames.employees(transfer, employees[1])
    assert_rows(job.result(), PAYROLL_SUMMARY.from_staged(*current, periods))


def test_incremental_summary_matches_full_recompute_after_each_batch(
    spark, frames, tmp_path
):
    choice = random.Random(0).choice
    employee_ids = [None, *"abcdefgh"]
    amounts = [None, -1.0, 0.0, 1.0, 1.0, 2.0, 3.0, 5.0]

    def make_payment(day):
        values = {
            "gross_pay_usd": choice(amounts),
            "net_pay_usd": choice(amounts),
            "employee_id": choice(employee_ids),
        }
        values["period_id"] = choice(["PP0001", "PP0002", "PP0003", None])
        values["status"] = choice(["PROCESSED"] * 3 + ["FAILED"])
        return loaded_on_day(day, payment(str(choice(range(60))), **values))

    def make_employee(day):
        return loaded_on_day(
            day,
            employee(choice(employee_ids), department=choice(["Sales", "HR", None])),
        )

    payments = [make_payment(0) for _ in range(80)]
    employees = [make_employee(0) for _ in range(8)]
    for day in range(7):
        relabelled_period = period(3, period_month=3 if day < 5 else 4)
        periods = frames.periods(period(1), period(2), period(2), relabelled_period)
        payments += [make_payment(day) for _ in range(5)]
        employees += [make_employee(day) for _ in range(day % 2)]
        loads = {
            "transactions": frames.transactions(*payments),
            "employees": frames.employees(*employees),
        }
        job = SummaryRefresh(spark, periods, str(tmp_path))
        job.catch_up(**loads)
        current = current_transactions(loads["transactions"]), LATEST_EMPLOYEE.winners(
            loads["employees"]
        )
        assert_rows(job.result(), PAYROLL_SUMMARY.from_staged(*current, periods))


def test_employee_diff_lists_changed_columns(frames):
    full_load = frames.employees(
        employee("same"), employee("raised"), employee("absent")
    )
    loads = frames.employees(
        employee("same"), employee("raised", email=None, salary_usd=12500.0), employee()
    )
    assert_rows(
        diff_employees(full_load, loads),
        [
            ("raised", "changed", ["email", "salary_usd"], 500),
            ("E1", "added", [], None),
        ],
    )


def test_restatement_moves_rebooked_payment_between_periods(frames):
    loads = [
        loaded_on_day(1, payment("T1", period_id="PP0002")),
        loaded_on_day(1, payment("T2", net_pay_usd=None)),
    ]
    assert_rows(
        restate_totals(
            frames.transactions(payment("T1"), payment("T2")),
            frames.transactions(*loads),
        ),
        [
            ("PP0001", 2, 1, 0, 1, 1, 1600, 0, -1600),
            ("PP0002", 0, 1, 1, 0, 0, 0, 800, 800),
        ],
    )


def test_load_audit_counts_new_ids_and_late_rows(frames):
    loads = [
        loaded_on_day(1, payment("known", processed_at="2026-08-19T00:00:00")),
        *[loaded_on_day(1, payment("new", processed_at="2026-08-18T23:59:59"))] * 2,
        loaded_on_day(1, payment(None, processed_at="2026-08-30T00:00:00")),
        loaded_on_day(2, payment("new", processed_at=None)),
    ]
    assert_rows(
        audit_loads(
            *(
                frames.raw("pay_transactions", rows)
                for rows in ([payment("known")], loads)
            )
        ),
        [
            (load_timestamp(1), 4, 1, 2, 1, 2, 8),
            (load_timestamp(2), 1, 0, 1, 0, 0, None),
        ],
    )


def test_counts_status_transitions_between_consecutive_loads(frames):
    statuses = {0: "PENDING", 1: "PENDING", 4: "PENDING", 6: None}
    records = frames.transactions(
        *(
            loaded_on_day(day, payment(status=status))
            for day, status in statuses.items()
        )
    )
    assert_rows(
        count_transitions(records),
        [("PENDING", "PENDING", 2, 1, 2.0, 3), ("PENDING", None, 1, 1, 2.0, 2)],
    )


def test_movements_carry_headcount_forward_each_month(frames):
    records = frames.employees(
        employee("E1"),
        employee("E2"),
        loaded_on_day(10, employee("E1", department="HR", salary_usd=15000.0)),
        loaded_on_day(11, employee("E2", is_active=False)),
        loaded_on_day(70, employee("E3")),
    )
    no_movements = (0, 0, 0, 0, 0, 0)
    assert_rows(
        count_movements(records),
        [
            ("Sales", date(2026, 8, 1), 2, 24000, *no_movements, 2, 24000),
            ("Sales", date(2026, 9, 1), 2, 24000, 0, 1, 0, 1, -2, -24000, 0, 0),
            ("Sales", date(2026, 10, 1), 0, 0, *no_movements, 0, 0),
            ("Sales", date(2026, 11, 1), 0, 0, 1, 0, 0, 0, 1, 12000, 1, 12000),
            ("HR", date(2026, 9, 1), 0, 0, 0, 0, 1, 0, 1, 15000, 1, 15000),
            ("HR", date(2026, 10, 1), 1, 15000, *no_movements, 1, 15000),
            ("HR", date(2026, 11, 1), 1, 15000, *no_movements, 1, 15000),
        ],
    )
