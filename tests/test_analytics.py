"""Test analytics reports against hand-computed results, and approximations against exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payloom.analytics.cash import age_pending, funding_needs, measure_timeliness
from payloom.analytics.cost import accrue_by_month, bridge_periods, cube_totals
from payloom.analytics.distribution import (
    measure_inequality,
    position_salaries,
    rank_top_earners,
)
from payloom.analytics.revaluation import revalue
from payloom.analytics.sketches import (
    approx_headcount_rollup,
    approx_pay_quantiles,
    find_frequent_payees,
)
from payloom.analytics.workforce import (
    cohort_retention,
    find_pay_spells,
    trailing_headcounts,
)
from payloom.schemas import TABLE_SCHEMAS
from payloom.specs import spec_sql
from tests.comparison import assert_rows, connect
from tests.sample_data import employee, load_timestamp, payment, period


@pytest.fixture(params=["medium_tables", "messy_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def successful_facts(data_dir, columns):
    with connect(data_dir) as connection:
        facts = connection.sql(spec_sql("int_payroll_enriched"))
        return facts.filter("is_successful").project(columns).fetchall()


def test_accrual_rounding_preserves_total(frames):
    accrued = accrue_by_month(
        frames.transactions(payment(gross_pay_usd=-0.05)),
        frames.employees(employee()),
        frames.periods(period(period_start="2024-01-17", period_end="2024-02-15")),
    )
    assert_rows(
        accrued.select("month_start", "day_count", "accrued_gross_usd"),
        [
            (date(2024, 1, 1), 15, Decimal("-0.03")),
            (date(2024, 2, 1), 15, Decimal("-0.02")),
        ],
    )


def test_bridge_reconciles_consecutive_period_totals(frames):
    gross_by_period = {
        "PP0001": {"left": 1.0, "up": 10.0, "down": 100.0},
        "PP0002": {"new": 2.0, "up": 30.0, "down": 60.0},
    }
    transactions = [
        payment(employee_id=payee, period_id=period_id, gross_pay_usd=amount)
        for period_id, amounts in gross_by_period.items()
        for payee, amount in amounts.items()
    ]
    bridge = bridge_periods(
        frames.transactions(*transactions), frames.periods(period(1), period(2))
    )
    assert_rows(bridge, [(date(2024, 1, 31), 111, 92, 1, 1, 2, 1, 20, 40)])


def test_cube_counts_distinct_employees_across_years(frames):
    cube = cube_totals(
        frames.transactions(payment(), payment(period_id="PP0014")),
        frames.employees(employee()),
        frames.periods(period(1), period(14)),
    )
    assert_rows(
        cube.filter("rollup_level = 7").select("headcount", "transaction_count"),
        [(1, 2)],
    )


def test_trailing_window_includes_months_without_payments(frames):
    march_april_payments = [
        payment(employee_id="E2", period_id=key) for key in ("PP0003", "PP0005")
    ]
    headcounts = trailing_headcounts(
        frames.transactions(payment(), *march_april_payments),
        frames.employees(employee("E1"), employee("E2")),
        frames.periods(period(1), period(3), period(5)),
    )
    assert_rows(
        headcounts.drop("country_code", "period_year"),
        [(1, 1, 1, 1), (3, 1, 2, 2), (4, 1, 1, 2)],
    )


def test_skipped_period_ends_pay_spell(frames):
    transactions = frames.transactions(
        *(payment(period_id=f"PP000{number}") for number in (1, 2, 2, 4))
    )
    spells = find_pay_spells(transactions, frames.periods(*map(period, range(1, 5))))
    assert_rows(
        spells.select("spell_no", "period_count", "total_net_usd"),
        [(1, 2, 2400), (2, 1, 800)],
    )


def test_cohort_includes_members_who_were_never_paid(frames):
    retention = cohort_retention(
        frames.transactions(payment()), frames.employees(employee(), employee("E2"))
    )
    assert_rows(retention, [(date(2023, 4, 1), date(2024, 1, 1), 3, 2, 1, 0.5)])


def test_age_band_upper_bounds_are_inclusive(frames):
    times = [
        "2024-04-05T00:00:00",
        "2024-03-01T00:00:00",
        "2024-02-29T23:59:59",
        "2023-12-31T12:00:00",
        None,
    ]
    pending = frames.transactions(
        *(payment(status="PENDING", processed_at=time) for time in times)
    )
    assert_rows(
        age_pending(pending, F.lit(date(2024, 3, 31))).select(
            "age_band", "transaction_count"
        ),
        [("0-30", 2), ("31-60", 1), ("91+", 1), ("unknown", 1)],
    )


def test_payment_on_pay_date_is_on_time(frames):
    times = [
        "2024-02-04T23:59:59",
        "2024-02-01T00:00:00",
        "2024-02-05T00:00:00",
        "2024-02-08T00:00:00",
        None,
    ]
    transactions = frames.transactions(*(payment(processed_at=time) for time in times))
    result = measure_timeliness(
        transactions, frames.employees(employee()), frames.periods(period())
    )
    assert_rows(result, [("US", date(2024, 2, 4), 4, 2, 1, 0.5, 2.5, 4)])


def test_top_earner_share_is_relative_to_country_total(frames):
    payments = [
        payment(employee_id=f"E{number:03d}", net_pay_usd=1.0) for number in range(100)
    ]
    result = rank_top_earners(
        frames.transactions(*payments), frames.employees(), frames.periods(), places=2
    )
    assert_rows(
        result.select("place", "employee_id", "share_of_net"),
        [(1, "E000", 0.01), (2, "E001", 0.01)],
    )


def test_equal_salaries_share_a_rank(frames):
    salaries = {"A": 100.0, "B": 100.0, "C": 300.0, "D": 500.0}
    employees = frames.employees(
        *(employee(key, salary_usd=salary) for key, salary in salaries.items())
    )
    positions = position_salaries(employees)
    assert_rows(
        positions.select(
            "employee_id", "salary_rank", "share_at_or_below", "ratio_to_median"
        ),
        [
            ("A", 3, 0.5, 0.5),
            ("B", 3, 0.5, 0.5),
            ("C", 2, 0.75, 1.5),
            ("D", 1, 1.0, 2.5),
        ],
    )


def test_gini_coefficient_of_positive_totals(frames):
    totals = {"A": 10.0, "B": 10.0, "C": 80.0, "D": -5.0}
    payments = [
        payment(employee_id=key, gross_pay_usd=gross) for key, gross in totals.items()
    ]
    result = measure_inequality(
        frames.transactions(*payments), frames.employees(), frames.periods()
    )
    assert_rows(result, [(None, None, 3, 100, 140 / 300, 0.8)])


def test_frequent_payee_threshold_is_exclusive(frames):
    payees = ["pool"] * 3 + ["edge"] * 2 + [f"E{number}" for number in range(195)]
    result = find_frequent_payees(
        frames.transactions(*(payment(employee_id=payee) for payee in payees))
    )
    assert_rows(result, [("PP0001", "pool", 200, 3)])


def test_approx_headcounts_are_within_tolerance_at_every_grain(spark, tables):
    facts = successful_facts(
        tables, "employee_id, country_code, period_year, period_month"
    )
    payees_by_group = defaultdict(list)
    for employee_id, *keys in (fact for fact in facts if fact[0] is not None):
        for num_keys, grain in enumerate(["all", "country", "year", "month"]):
            payees_by_group[(grain, *keys[:num_keys], *[None] * (3 - num_keys))].append(
                employee_id
            )
    estimates = approx_headcount_rollup(spark, tables).collect()
    assert len(estimates) == len(payees_by_group)
    for *group, transaction_count, approx_headcount in estimates:
        assert transaction_count == len(payees_by_group[tuple(group)])
        assert approx_headcount == pytest.approx(
            len(set(payees_by_group[tuple(group)])), rel=0.03, abs=1
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    amounts_by_country = defaultdict(list)
    for country, amount in successful_facts(tables, "country_code, net_pay_usd"):
        if amount is not None:
            amounts_by_country[country].append(amount)
    estimates = approx_pay_quantiles(spark, tables).collect()
    assert len(estimates) == 7 * len(amounts_by_country)
    for country, percentile, count, amount in estimates:
        sorted_amounts = sorted(amounts_by_country[country])
        assert count == len(sorted_amounts)
        assert amount in sorted_amounts
        assert bisect_left(sorted_amounts, amount) <= (percentile / 100 + 0.005) * count
        assert (
            bisect_right(sorted_amounts, amount) >= (percentile / 100 - 0.005) * count
        )


def test_funding_needs_pivots_by_status(frames):
    statuses = ["processed", "PENDING", None, "LOST"]
    transactions = frames.transactions(
        *(payment(status=status) for status in statuses),
        payment(net_pay_usd=-100.0),
        payment(
            period_id="unknown", currency_code=None, status="FAILED", net_pay_usd=None
        ),
    )
    assert_rows(
        funding_needs(
            transactions, frames.employees(employee()), frames.periods(period())
        ),
        [
            (date(2024, 2, 4), "USD", 5, 2, 1, 0, 2, 700, 800, 0, 0.4),
            (None, None, 1, 0, 0, 1, 0, 0, 0, 0, 0.0),
        ],
    )


def test_revaluation_uses_latest_valid_rate_and_rounds_half_away_from_zero(frames):
    rate_rows = [
        ("eur", "2024-02-02", 0.5, load_timestamp(1)),
        ("EUR", "2024-02-02", 9.0, load_timestamp(0)),
        ("EUR", "2024-02-03", 0.0, load_timestamp(0)),
        ("EUR", "2024-03-01", 2.0, load_timestamp(0)),
    ]
    payments = frames.transactions(
        payment(currency_code="EUR", status="PENDING"),
        payment(
            currency_code="EUR", net_pay_usd=-0.05, processed_at="2030-01-01T00:00:00"
        ),
        payment(currency_code="EUR", processed_at="2024-02-01T23:59:59"),
        payment(currency_code="EUR", status="FAILED"),
    )
    rates = frames.of(TABLE_SCHEMAS["exchange_rates"], rate_rows)
    revalued = revalue(payments, frames.periods(period(), period()), rates)
    clawback_amounts = map(Decimal, ["-0.05", "-0.03", "-0.02", "-0.03"])
    assert_rows(
        revalued.drop("currency_code", "pay_date"),
        [("PENDING", 1, 0, 800, 400, 200, 600), ("PROCESSED", 2, 1, *clawback_amounts)],
    )
