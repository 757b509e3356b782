"""Tests for payroll processing, using hand-calculated expected results."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from payloom.operators.joins import lookup
from payloom.payroll.calculation import calculate_pay, pay_calculation
from payloom.payroll.calendar import next_periods
from payloom.payroll.journal import payroll_journal, post_journal
from payloom.payroll.payouts import assign_batches, control_totals, payout_batches
from payloom.payroll.requests import compare_with_paid, find_request_problems
from payloom.payroll.statements import (
    annual_pay_statements,
    year_to_date,
    yearly_statements,
)
from tests.comparison import assert_rows, largest_task_rows, physical_plan
from tests.sample_data import employee, load_timestamp, pay_request, payment, period


def test_pay_is_calculated_in_exact_cents(frames):
    employees = frames.employees(
        employee(salary_usd=12000.06, country_code="fr"),
        employee(salary_usd=5.0),
        employee("E2", salary_usd=None, country_code="XX"),
    )
    requests = frames.requests(
        pay_request(1, deduction_rate=0.5),
        pay_request(123_456_789, employee_id="E2"),
        pay_request(3, employee_id="nobody"),
    )
    assert_rows(
        calculate_pay(requests, employees).drop("period_id"),
        [
            (
                "TXN0000001",
                "E1",
                Decimal("1000.01"),
                Decimal("500.01"),
                Decimal("500.00"),
                "EUR",
            ),
            ("TXN123456789", "E2", None, None, None, "USD"),
        ],
    )


def test_new_calendar_has_two_periods_in_some_months_and_none_in_others(frames):
    periods = sorted(next_periods(frames.periods()).collect())
    assert periods[0] == (
        "PP0001",
        date(2024, 1, 1),
        date(2024, 1, 30),
        date(2024, 2, 4),
        2024,
        1,
    )
    assert [row.period_month for row in periods] == [
        1,
        1,
        3,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
    ]


def test_calendar_continues_from_max_period_number_and_end_date(frames):
    calendar = frames.periods(
        period(1, period_id="PP9999"), period(2, period_id="OC77777")
    )
    new_periods = next_periods(calendar, count=1)
    assert_rows(
        new_periods.select("period_id", "period_start"), [("PP10000", date(2024, 3, 1))]
    )


def test_reports_validation_errors_per_request(frames):
    requests = frames.requests(
        pay_request(1),
        pay_request(2, deduction_rate=0.3001),
        pay_request(3, employee_id=None, period_id="PP0999"),
        pay_request(4, employee_id="E2"),
    )
    employees = frames.employees(
        employee(), employee("E2", salary_usd=None, is_active=False)
    )
    assert_rows(
        find_request_problems(requests, employees, frames.periods(period())).select(
            "request_no", "problems"
        ),
        [
            (2, ["bad_rate", "repeated"]),
            (3, ["unknown_employee", "unknown_period"]),
            (4, ["no_salary", "inactive_employee"]),
        ],
    )


def test_requested_pay_is_reconciled_with_payments(frames):
    period_ids = ["within a cent", "twice", "short", "only pending", None]
    requests = frames.requests(
        *(
            pay_request(number, period_id=period_id)
            for number, period_id in enumerate(period_ids, 1)
        )
    )
    transactions = frames.transactions(
        payment("T1", period_id="within a cent", gross_pay_usd=999.99),
        payment("T2", period_id="twice"),
        payment("T3", period_id="twice"),
        payment("T4", period_id="short", gross_pay_usd=999.98),
        payment("T5", period_id="only pending", status="PENDING"),
        payment("T6", period_id=None),
    )
    reconciled = compare_with_paid(
        calculate_pay(requests, frames.employees(employee())), transactions
    )
    outcomes = ["settled", "overpaid", "underpaid", "unpaid", "unpaid"]
    assert_rows(
        reconciled.select("period_id", "outcome"),
        zip(period_ids, outcomes, strict=True),
    )


def test_batches_fill_in_id_order_and_unpayable_rows_get_a_hold_reason(frames):
    held = [
        pay_request(6, employee_id="E6", deduction_rate=1.0),
        pay_request(8, deduction_rate=None),
        pay_request(9, period_id="PP0999"),
        pay_request(10_000_000),
    ]
    payable = [pay_request(number, employee_id=f"E{number}") for number in range(1, 6)]
    employees = frames.employees(*(employee(f"E{number}") for number in range(1, 7)))
    calculated = calculate_pay(frames.requests(*payable, *held), employees)
    pay_date = date(2024, 2, 4)
    assert_rows(
        control_totals(
            assign_batches(calculated, frames.periods(period(), period()), batch_size=3)
        ),
        [
            ("USD", pay_date, 1, None, 3, 2400, "TXN0000001", "TXN0000003"),
            ("USD", pay_date, 2, None, 2, 1600, "TXN0000004", "TXN0000005"),
            ("USD", pay_date, None, "nothing_to_pay", 1, 0, "TXN0000006", "TXN0000006"),
            ("USD", pay_date, None, "no_amount", 1, 0, "TXN0000008", "TXN0000008"),
            ("USD", None, None, "no_pay_date", 1, 800, "TXN0000009", "TXN0000009"),
            ("USD", pay_date, None, "repeated", 1, 800, "TXN10000000", "TXN10000000"),
        ],
    )


def test_batched_and_held_payments_sum_to_calculated_pay(spark, messy_tables):
    assert_rows(
        payout_batches(spark, messy_tables).selectExpr(
            "sum(payment_count)", "sum(total_net_usd)"
        ),
        pay_calculation(spark, messy_tables).selectExpr("count(*)", "sum(net_pay_usd)"),
    )


def test_journal_uses_latest_version_and_posts_imbalance_to_suspense(frames):
    records = frames.transactions(
        payment("T1", net_pay_usd=810.0),
        payment("T2", status="PENDING"),
        payment("T3", status="PENDING"),
        payment("T3", status="FAILED", _loaded_at=load_timestamp(1)),
    )
    journal = post_journal(records, frames.employees(employee(), employee()))
    assert_rows(
        journal.select("account", "debit_usd", "credit_usd"),
        [
            ("wage_expense", 2000, 0),
            ("withholdings_payable", 0, 400),
            ("bank", 0, 810),
            ("wages_payable", 0, 800),
            ("suspense", 10, 0),
        ],
    )


def test_every_journal_entry_balances(spark, messy_tables):
    entries = payroll_journal(spark, messy_tables).groupBy(
        "period_id", "country_code", "department"
    )
    balances = entries.agg(
        F.sum(F.col("debit_usd") - F.col("credit_usd")).alias("balance")
    )
    assert {row.balance for row in balances.collect()} == {0}


def test_year_to_date_deduplicates_payments_and_resets_each_year(frames):
    transactions = frames.transactions(
        payment("T1"),
        payment("T1"),
        payment("T2", period_id="PP0003"),
        payment("T3", period_id="PP0014"),
    )
    totals = year_to_date(
        transactions, frames.periods(period(1), period(1), period(3), period(14))
    )
    assert_rows(
        totals.select("period_year", "period_month", "net_usd", "ytd_net_usd"),
        [(2024, 1, 800, 800), (2024, 3, 800, 1600), (2025, 1, 800, 800)],
    )


def test_statements_are_partitioned_by_year(spark, small_tables, warehouse):
    years = {
        row.period_year
        for row in annual_pay_statements(spark, small_tables, warehouse.root).collect()
    }
    table_dir = Path(warehouse.folder("statements/annual"))
    partition_dirs = {path.name for path in table_dir.iterdir() if path.is_dir()}
    assert partition_dirs == {f"period_year={year}" for year in years}
    assert len(years) > 1


def test_yearly_statements_keep_task_size_bounded_for_many_employees(frames, task_rows):
    employee_ids = [f"E{number}" for number in range(12 * task_rows)]
    payments = [payment(emp_id, employee_id=emp_id) for emp_id in employee_ids]
    skewed_payments = [
        payment(f"T{number // 2}", employee_id="agency")
        for number in range(4 * task_rows)
    ]
    employees = frames.employees(*map(employee, [*employee_ids, "agency"]))
    statements = yearly_statements(
        frames.transactions(*payments, *skewed_payments),
        employees,
        frames.periods(period()),
    )
    expected = [
        *((emp_id, 800) for emp_id in employee_ids),
        ("agency", 800 * 2 * task_rows),
    ]
    assert_rows(statements.select("employee_id", "net_usd"), expected)
    assert largest_task_rows(statements) < 2 * task_rows


def test_year_to_date_keeps_task_size_bounded_for_many_employees(frames, task_rows):
    employee_ids = [f"E{number}" for number in range(6 * task_rows)]
    period_ids = ["PP0001", "PP0003"]
    payments = [
        payment(emp_id + period_id, employee_id=emp_id, period_id=period_id)
        for emp_id in employee_ids
        for period_id in period_ids
    ]
    totals = year_to_date(
        frames.transactions(*payments), frames.periods(period(1), period(3))
    )
    expected = [
        (emp_id, month, net)
        for emp_id in employee_ids
        for month, net in [(1, 800), (3, 1600)]
    ]
    assert_rows(totals.select("employee_id", "period_month", "ytd_net_usd"), expected)
    assert largest_task_rows(totals) < 2 * task_rows


def test_semi_join_drops_unmatched_payments_before_aggregation(frames):
    history = [
        payment(f"T{number}", period_id=f"PP{number:04d}") for number in range(1, 500)
    ]
    requests = frames.requests(pay_request(1, period_id="PP0007"))
    calculated = calculate_pay(requests, frames.employees(employee()))
    reconciled = compare_with_paid(calculated, frames.transactions(*history))
    assert "LeftSemi" in physical_plan(reconciled)
    assert_rows(
        reconciled.select("period_id", "payment_count", "outcome"),
        [("PP0007", 1, "settled")],
    )


@pytest.mark.parametrize("report", ["year_to_date", "yearly_statements"])
def test_skewed_payments_are_deduplicated_with_bounded_task_size(
    frames, task_rows, report
):
    skewed_payments = [
        payment(f"T{number}", employee_id="agency") for number in range(12 * task_rows)
    ]
    duplicates = [skewed_payments[0]] * (3 * task_rows) + [skewed_payments[1]]
    conflicting_payments = [row | {"net_pay_usd": 5.0} for row in skewed_payments[:2]]
    transactions = frames.transactions(
        *skewed_payments, *duplicates, *conflicting_payments, payment("T0")
    )
    employees = frames.employees(employee("E1"), employee("agency"))
    periods = frames.periods(period())
    with patch("payloom.payroll.statements.lookup", wraps=lookup) as lookup_spy:
        if report == "year_to_date":
            totals = year_to_date(transactions, periods)
        else:
            totals = yearly_statements(transactions, employees, periods)
    assert_rows(
        totals.select("employee_id", "net_usd"),
        [("E1", 800), ("agency", 800 * len(skewed_payments) + 10)],
    )
    distinct_payments = [call.args[0] for call in lookup_spy.call_args_list]
    assert max(map(largest_task_rows, distinct_payments)) < 2 * task_rows
