"""Boundary tests for the audit controls. All people and addresses are synthetic."""

from datetime import datetime
from decimal import Decimal

from payloom.audit.completeness import (
    find_duplicate_payments,
    find_missed_payments,
    match_recoveries,
)
from payloom.audit.identities import find_similar_employees, group_identities
from payloom.audit.outliers import find_pay_outliers
from payloom.audit.pay_rules import (
    compare_booking_periods,
    find_ineligible_payments,
    find_rule_breaches,
)
from payloom.audit.reconciliation import measure_fanout, reconcile_marts
from payloom.audit.sampling import draw_audit_sample
from tests.comparison import assert_rows
from tests.sample_data import employee, payment, period


def test_redelivered_row_is_not_a_duplicate_payment(frames):
    transactions = frames.transactions(
        *[payment("T1"), payment("T1"), payment("T2")],
        *[payment("T3", period_id="PP0002")] * 2
    )
    result = find_duplicate_payments(transactions)
    assert_rows(
        result.select("period_id", "payment_count", "excess_usd"), [("PP0001", 2, 800)]
    )


def test_missed_payments_only_include_due_regular_periods_since_hire(frames):
    missed = find_missed_payments(
        frames.transactions(
            payment(period_id="PP0002", status="FAILED"), payment(period_id="PP0003")
        ),
        frames.employees(
            employee(hire_date="2024-02-29"), employee("E2", is_active=False)
        ),
        frames.periods(
            period(1),
            period(2),
            period(3),
            period(4),
            period(5, period_id="OC1"),
            period(40),
        ),
    )
    assert_rows(missed, [("E1", "PP0002", 0, 1), ("E1", "PP0004", 0, 0)])


def test_recovery_must_be_strictly_after_failure(frames):
    transactions = frames.transactions(
        payment("failed", status="FAILED"),
        payment("same moment"),
        payment("other period", period_id="PP0002", processed_at="2024-02-04T10:00:01"),
        payment("retry", processed_at="2024-02-04T10:01:30.999"),
    )
    assert_rows(
        match_recoveries(transactions).select(
            "failed_at", "recovery_id", "wait_seconds"
        ),
        [(datetime(2024, 2, 4, 10), "retry", 90)],
    )


def test_gross_and_rate_rules_allow_one_cent_tolerance(frames):
    def make_balanced_payment(transaction_id, deductions):
        return payment(
            transaction_id,
            deductions_usd=deductions,
            net_pay_usd=round(1000 - deductions, 2),
        )

    transactions = frames.transactions(
        make_balanced_payment("a cent low", 149.99),
        make_balanced_payment("a cent high", 300.01),
        make_balanced_payment("two cents high", 300.02),
        payment("a cent more", gross_pay_usd=1000.01),
        payment(
            "two cents more",
            gross_pay_usd=1000.02,
            net_pay_usd=None,
            currency_code="eur",
        ),
    )
    breaches = find_rule_breaches(
        transactions, frames.employees(employee()), frames.periods(period())
    )
    assert_rows(
        breaches.select(
            "transaction_id",
            "wrong_gross",
            "wrong_rate",
            "unbalanced",
            "wrong_currency",
        ),
        [
            ("two cents high", False, True, False, False),
            ("a cent more", False, False, True, False),
            ("two cents more", True, False, False, True),
        ],
    )


def test_payment_is_not_flagged_ineligible_when_employee_records_conflict(frames):
    employees = frames.employees(
        employee("early", hire_date="2024-01-31"),
        employee("gone", is_active=False),
        employee("unclear", is_active=False, hire_date="2024-01-31"),
        employee("unclear", is_active=None),
    )
    payees = ("early", "gone", "unclear")
    recent_ts = "2026-07-26T00:00:00"
    transactions = frames.transactions(
        *(payment(employee_id=key, processed_at=recent_ts) for key in payees)
    )
    result = find_ineligible_payments(transactions, employees, frames.periods(period()))
    assert_rows(
        result.select("employee_id", "before_hire", "recent_inactive"),
        [("early", True, False), ("gone", False, True)],
    )


def test_overlapping_periods_do_not_double_count_payments(frames):
    periods = frames.periods(
        period(2), period(2), period(2, period_id="OC1", period_start="2024-02-01")
    )
    result = compare_booking_periods(frames.transactions(payment()), periods)
    assert_rows(result, [("PP0001", "OC1", 1, 800)])


def test_outlier_must_exceed_five_median_absolute_deviations(frames):
    amounts = [95.0, 99.0, 100.0, 100.0, 100.0, 101.0, 105.01]
    small_sample = [
        payment(employee_id="E2", net_pay_usd=amount)
        for amount in (1.0, 1.0, 1.0, 900.0, None)
    ]
    transactions = frames.transactions(
        *(payment(net_pay_usd=amount) for amount in amounts), *small_sample
    )
    assert_rows(
        find_pay_outliers(transactions), [("T1", "E1", Decimal("105.01"), 100, 1)]
    )


def test_audit_sample_covers_every_multiple_of_sampling_interval(frames):
    amounts = [
        ("T1", 60.0),
        ("T1", 40.0),
        ("T10", 99.99),
        ("T2", 250.01),
        ("T3", -500.0),
    ]
    transactions = frames.transactions(
        *(payment(key, net_pay_usd=amount) for key, amount in amounts)
    )
    assert_rows(
        draw_audit_sample(transactions, interval_usd=100),
        [("T1", 100, 100, 1), ("T2", Decimal("250.01"), 450, 3)],
    )


def test_mart_discrepancy_is_traced_to_source_rows(frames):
    transactions = frames.transactions(
        payment(net_pay_usd=790.0), payment(period_id="PP0003", deductions_usd=None)
    )
    result = reconcile_marts(
        transactions, frames.employees(employee()), frames.periods(period(1), period(3))
    )
    assert_rows(result, [("US", 2024, 200, 410, 210, 2, 1, 1, 1)])


def test_join_fanout_is_product_of_employee_and_period_matches(frames):
    result = measure_fanout(
        frames.transactions(payment(), payment(employee_id=None, status="FAILED")),
        frames.employees(*[employee()] * 3),
        frames.periods(period(), period()),
    )
    assert_rows(result, [(3, 2, 1, 6, 5000), (0, 2, 1, 2, 0)])


def test_long_names_are_compared_without_truncation(frames):
    long_name = "Vell" * 700
    employees = frames.employees(
        employee("E1", last_name=long_name),
        employee("E2", last_name=long_name.upper()),
        employee("E3", last_name=long_name + "ić"),
        employee("E4", last_name=long_name + "son"),
        employee("E5", last_name=long_name, hire_date="2023-05-02"),
    )
    assert_rows(
        find_similar_employees(employees),
        [("E1", "E2", 0), ("E1", "E3", 2), ("E2", "E3", 2)],
    )


def test_identities_are_linked_transitively_by_email_and_name(frames):
    employees = frames.employees(
        employee("E3", email="Shared@payroll.example"),
        employee("E2", email="shared@payroll.example", last_name="Twin"),
        employee("E1", last_name="TWIN"),
        employee("E4", email="N/A", last_name="Twin", hire_date=None),
        employee("E5", email="N/A", last_name="Twin", hire_date=None),
    )
    assert_rows(
        group_identities(employees),
        [
            ("E1", "E1", 3),
            ("E2", "E1", 3),
            ("E3", "E1", 3),
            ("E4", "E4", 1),
            ("E5", "E5", 1),
        ],
    )
