"""Tests for the staging views, fact table and marts against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from payloom.models.enriched import enrich, int_payroll_enriched
from payloom.models.marts import COUNTRY_TOTALS, MARTS, PAYROLL_SUMMARY
from payloom.models.staging import StagedTables, stg_employees
from tests.comparison import assert_rows, physical_plan
from tests.sample_data import FULL_LOAD, NAN, employee, payment, period


def test_employee_staging_casts_types_and_normalises_case_without_trimming(frames):
    record = employee(
        last_name="Vell ",
        email=" A@Payroll.Example",
        country_code="de",
        department="hr",
    )
    assert frames.employees(record).first().asDict() == {
        "employee_id": "E1",
        "first_name": "Ana",
        "last_name": "Vell ",
        "full_name": "Ana Vell ",
        "email": " a@payroll.example",
        "country_code": "DE",
        "department": "hr",
        "hire_date": date(2023, 5, 1),
        "salary_usd": Decimal("12000.00"),
        "is_active": True,
        "created_at": datetime(2023, 4, 20, 9, 30),
        "_loaded_at": FULL_LOAD,
    }


def test_full_name_is_null_when_either_part_is_null(frames):
    staged_df = frames.employees(
        employee(first_name=None), employee(last_name=None), employee(last_name="")
    )
    assert_rows(staged_df.select("full_name"), [(None,), (None,), ("Ana ",)])


def test_drops_only_rows_with_null_primary_key(frames):
    staged_df = frames.transactions(
        payment(None), payment("T1", employee_id=None), payment("T1"), payment("")
    )
    assert_rows(staged_df.select("transaction_id"), [("T1",), ("T1",), ("",)])
    assert frames.employees(employee(None, hire_date="never")).collect() == []
    assert frames.periods(period(period_id=None)).collect() == []


@pytest.mark.parametrize(
    ("sent", "staged"),
    [
        (1.005, "1.01"),
        (2.665, "2.67"),
        (-0.125, "-0.13"),
        (0.004, "0.00"),
        (9999999999.99, "9999999999.99"),
    ],
)
def test_half_cents_round_away_from_zero(frames, sent, staged):
    assert frames.transactions(
        payment(net_pay_usd=sent)
    ).first().net_pay_usd == Decimal(staged)


def test_nan_amount_becomes_null(frames):
    assert frames.transactions(payment(net_pay_usd=NAN)).first().net_pay_usd is None


@pytest.mark.usefixtures("lenient_session")
def test_timestamp_in_dst_gap_is_preserved(frames):
    staged_df = frames.transactions(payment(processed_at="2025-03-09 02:30:00.000001"))
    assert staged_df.first().processed_at == datetime(2025, 3, 9, 2, 30, 0, 1)


@pytest.mark.usefixtures("lenient_session")
@pytest.mark.parametrize(
    ("table", "row"),
    [
        ("employees", employee(hire_date="2023-02-30")),
        ("employees", employee(salary_usd=1e10)),
        ("transactions", payment(gross_pay_usd=float("inf"))),
        ("transactions", payment(processed_at="soon")),
        ("periods", period(period_year=2**31)),
    ],
)
def test_invalid_cast_fails_even_without_ansi_mode(frames, table, row):
    with pytest.raises(PySparkException, match="Cannot read"):
        getattr(frames, table)(row).collect()


def test_staging_model_is_registered_as_view(spark, small_tables):
    assert_rows(
        stg_employees(spark, small_tables), spark.sql("SELECT * FROM stg_employees")
    )


def test_fact_table_keeps_orphans_and_fans_out_on_duplicate_keys(frames):
    facts = enrich(
        frames.transactions(
            payment("T1"), payment("T2", employee_id="e1", period_id=None, status=None)
        ),
        frames.employees(employee(), employee(department="HR")),
        frames.periods(period(), period()),
    )
    assert_rows(
        facts.select("transaction_id", "department", "period_year", "is_successful"),
        [("T1", "Sales", 2024, True)] * 2
        + [("T1", "HR", 2024, True)] * 2
        + [("T2", None, None, False)],
    )


def test_periods_in_same_month_aggregate_to_one_summary_row(frames):
    summary = PAYROLL_SUMMARY.from_staged(
        frames.transactions(
            payment("T1"),
            payment("T2", period_id="PP0002", net_pay_usd=700.0, currency_code="EUR"),
            payment("T3", net_pay_usd=None),
            payment("T4", status="PENDING"),
        ),
        frames.employees(employee(is_active=False)),
        frames.periods(period(1), period(2)),
    )
    assert_rows(
        summary, [(2024, 1, "US", "Sales", 1, 3, 3000, 600, 1500, 750.0, 700, 800)]
    )


def test_yearly_deductions_are_gross_minus_net(frames):
    totals = COUNTRY_TOTALS.from_staged(
        frames.transactions(
            payment(deductions_usd=1.0),
            payment("T2", employee_id=None, net_pay_usd=None),
        ),
        frames.employees(employee()),
        frames.periods(period()),
    )
    assert_rows(
        totals,
        [
            ("US", 2024, 1, 1, 1000, 800, 800.0, 200),
            (None, 2024, 0, 1, 1000, *[None] * 3),
        ],
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_from_enriched_matches_from_staged(spark, messy_tables, mart):
    staged = StagedTables(spark, messy_tables)
    tables = (staged.transactions, staged.employees, staged.periods)
    assert_rows(mart.from_enriched(enrich(*tables)), mart.from_staged(*tables))


def test_yearly_mart_prunes_unused_columns(spark, small_tables):
    staged = StagedTables(spark, small_tables)
    plan = physical_plan(
        COUNTRY_TOTALS.from_staged(
            staged.transactions, staged.employees, staged.periods
        )
    )
    assert "ReadSchema: struct<employee_id:string,country_code:string>" in plan
    assert "IsNotNull(transaction_id)" in plan
    assert "processed_at" not in plan


def test_year_filter_prunes_partitions(spark, small_tables):
    plan = physical_plan(
        int_payroll_enriched(spark, small_tables).filter("period_year = 2025")
    )
    (partition_filters,) = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert "= 2025" in partition_filters
