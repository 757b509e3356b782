"""Tests for data quality checks, their detail reports and the quality gate on publishing."""

from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from payloom.plans.publish import (
    PublishRefusedError,
    publish,
    read_published_totals,
    read_quarantined,
    quarantine_invalid_rows,
)
from payloom.quality.calendar_rules import find_calendar_issues
from payloom.quality.checks import Check, Unique, run_checks
from payloom.quality.findings import (
    find_duplicate_values,
    find_missing_values,
    find_orphans,
    find_unaccepted_values,
)
from payloom.quality.profile import profile_tables
from payloom.quality.suite import DECLARED_CHECKS
from tests.comparison import assert_rows
from tests.sample_data import NAN, employee, load_timestamp, payment, period


def make_models(frames, employees=(), transactions=()):
    """Build staging models with one valid employee and payment, plus the given rows."""
    return {
        "stg_employees": frames.employees(employee(), *employees),
        "stg_transactions": frames.transactions(payment(), *transactions),
    }


def failures(models, checks=DECLARED_CHECKS):
    results = run_checks(models, checks).collect()
    assert len(results) == len(checks)
    return {
        f"{row.test}({row.column_name})": row.failures
        for row in results
        if not row.passed
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([employee("E2", country_code="de")], {}),
        (
            [employee(email=f"{username}@payroll.example") for username in "bc"],
            {"unique(employee_id)": 1},
        ),
        ([employee("E2", email="e1@PAYROLL.example")], {"unique(email)": 1}),
        (
            [employee("E2", email=None), employee("E3", email=None)],
            {"not_null(email)": 2},
        ),
        ([employee("E2", country_code=None)], {"not_null(country_code)": 1}),
        (
            [employee(key, country_code="US ") for key in "AB"],
            {"accepted_values(country_code)": 1},
        ),
        ([employee("E2", salary_usd=NAN)], {"not_null(salary_usd)": 1}),
    ],
)
def test_each_employee_violation_fails_only_the_matching_check(frames, rows, expected):
    assert failures(make_models(frames, employees=rows)) == expected


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([payment("T2", status=None), payment(None, status="LOST")], {}),
        ([payment(), payment()], {"unique(transaction_id)": 1}),
        ([payment("T2", employee_id=None)], {"not_null(employee_id)": 1}),
        (
            [payment(key, employee_id="e1") for key in "AB"],
            {"relationships(employee_id)": 2},
        ),
        (
            [payment("T2", status=""), payment("T3", status="lost")],
            {"accepted_values(status)": 2},
        ),
        ([payment("T2", net_pay_usd=None)], {"not_null(net_pay_usd)": 1}),
    ],
)
def test_each_transaction_violation_fails_only_the_matching_check(
    frames, rows, expected
):
    assert failures(make_models(frames, transactions=rows)) == expected


def test_null_ids_fail_checks_if_not_filtered_by_staging(frames):
    models = make_models(frames, [employee("")], [payment("")])
    null_id_models = {name: df.replace("", None) for name, df in models.items()}
    assert failures(null_id_models) == {
        "not_null(employee_id)": 1,
        "not_null(transaction_id)": 1,
    }


def test_supports_additional_models_and_custom_checks(frames):
    @dataclass(frozen=True)
    class Positive(Check):
        test = "positive"
        counts_rows = True

        def is_suspect(self):
            return F.col(self.column) <= 0

    models = make_models(
        frames, transactions=[payment(key, net_pay_usd=-5.0) for key in "AB"]
    )
    models["stg_pay_periods"] = frames.periods(period(), period())
    extra_checks = [
        Unique("stg_pay_periods", "pay_date"),
        Positive("stg_transactions", "net_pay_usd"),
    ]
    assert failures(models, [*DECLARED_CHECKS, *extra_checks]) == {
        "unique(pay_date)": 1,
        "positive(net_pay_usd)": 2,
    }


def test_distinguishes_exact_duplicates_from_conflicting_versions(frames):
    duplicates = [
        payment(_loaded_at=load_timestamp(1)),
        payment("T2"),
        payment("T2"),
        payment("T2", status=None),
    ]
    findings = find_duplicate_values(make_models(frames, transactions=duplicates))
    assert_rows(
        findings.select("value", "row_count", "version_count"),
        [("T1", 2, 1), ("T2", 3, 2)],
    )


def test_null_foreign_key_is_not_an_orphan(frames):
    transactions = frames.transactions(
        payment("T1", employee_id=None), payment("T2", period_id="pp0001")
    )
    orphans = find_orphans(
        transactions, frames.employees(employee(), employee()), frames.periods(period())
    )
    assert_rows(orphans, [("T2", "E1", "pp0001", 800, False, True)])


def test_reports_calendar_issues(frames):
    calendar = frames.periods(
        period(1),
        period(1),
        period(2, pay_date=None),
        period(4, period_month=12),
        period(5, period_end="2024-05-30"),
        period(6),
    )
    assert_rows(
        find_calendar_issues(calendar),
        [
            ("PP0001", "duplicate_id"),
            ("PP0002", "missing_value"),
            ("PP0002", "gap_after"),
            ("PP0004", "wrong_label"),
            ("PP0005", "wrong_length"),
            ("PP0005", "wrong_pay_date"),
            ("PP0005", "overlap"),
            ("PP0006", "overlap"),
        ],
    )


def test_profile_counts_distinct_bigints_beyond_double_precision(frames):
    df = frames.of(
        "word string, big bigint, rate double",
        [("b", 2**53, NAN), ("ää", 2**53 + 1, 0.5)],
    )
    assert_rows(
        profile_tables({"things": df}).drop("table_name", "row_count", "null_count"),
        [
            ("word", 2, None, None, 2, "b", 1),
            ("big", 2, 2.0**53, 2.0**53, None, None, None),
            ("rate", 2, 0.5, 0.5, None, None, None),
        ],
    )


def test_quarantine_cascades_from_employees_to_their_payments(frames, warehouse):
    models = make_models(
        frames,
        [employee("E2", email=None, country_code="XX")],
        [payment("T2", employee_id="E2"), payment("T3"), payment("T3")],
    )
    assert failures(quarantine_invalid_rows(warehouse, models)) == {}
    assert_rows(
        read_quarantined(warehouse, "stg_employees").select(
            "employee_id", "broken_tests"
        ),
        [("E2", ["not_null(email)", "accepted_values(country_code)"])],
    )
    assert_rows(
        read_quarantined(warehouse, "stg_transactions").select(
            "transaction_id", "broken_tests"
        ),
        [("T2", ["relationships(employee_id)"])]
        + [("T3", ["unique(transaction_id)"])] * 2,
    )


def test_rejected_publish_preserves_previous_mart(frames, warehouse):
    calendar = frames.periods(period())
    publish(warehouse, make_models(frames), calendar)
    with pytest.raises(PublishRefusedError):
        publish(warehouse, make_models(frames, transactions=[payment()]), calendar)
    assert read_published_totals(warehouse).first().total_transactions == 1
    publish(warehouse, make_models(frames, transactions=[payment("T2")]), calendar)
    assert read_published_totals(warehouse).first().total_transactions == 2


def test_incomplete_rows_are_reported_with_their_null_columns(frames):
    employees = [
        employee("E2", email=None, salary_usd=NAN),
        employee(email=""),
        employee(None, email=None),
    ]
    assert_rows(
        find_missing_values(
            make_models(frames, employees, [payment("T2", employee_id=None)] * 2)
        ),
        [("stg_employees", "E2", ["email", "salary_usd"])]
        + [("stg_transactions", "T2", ["employee_id"])] * 2,
    )


def test_unaccepted_values_are_counted_uppercased_and_untrimmed(frames):
    employees = [
        employee(country_code=code) for code in ("us", "US ", "xx", "XX", None)
    ]
    assert_rows(
        find_unaccepted_values(
            make_models(frames, employees, [payment(status="")])
        ).drop("model"),
        [("country_code", "US ", 1), ("country_code", "XX", 2), ("status", "", 1)],
    )
