"""Tests for the ML models using brute-force references, held-out payments and synthetic patterns."""

import math
import random
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from payloom.learning.anomalies import payment_anomaly_ranking, rank_anomalies
from payloom.learning.bands import salary_bands
from payloom.learning.expected_salary import compare_with_expected, salary_model
from payloom.learning.failure_risk import (
    QUALITY_TABLE,
    FailureModel,
    payment_failure_model,
    get_labelled_payments,
)
from payloom.learning.forecast import forecast_gross
from payloom.learning.segments import (
    employee_pay_segments,
    segment_employees,
    refine_centroids,
)
from payloom.models.staging import StagedTables
from tests.comparison import assert_rows
from tests.sample_data import employee, payment, period, write_tables


@pytest.fixture(params=["medium_tables", "messy_tables"])
def tables(request) -> str:
    """Provide the sample tables with default plans, and the messy tables with large-table plans."""
    if request.param == "messy_tables":
        request.getfixturevalue("cluster_plans")
    return request.getfixturevalue(request.param)


def reference_salary_bands(salaries):
    salaries = sorted(salaries)
    centroids = [
        salaries[math.ceil(len(salaries) * decile / 10) - 1]
        for decile in (1, 3, 5, 7, 9)
    ]
    for _ in range(20):
        clusters = defaultdict(list)
        for salary in salaries:
            distances = [abs(salary - centroid) for centroid in centroids]
            clusters[distances.index(min(distances))].append(salary)
        for band, values in clusters.items():
            centroids[band] = (sum(values) / len(values)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
    return [
        (band + 1, centroids[band], len(values), min(values), max(values))
        for band, values in clusters.items()
    ]


def assert_least_squares_fit(predictions):
    employees = predictions.toPandas()
    design_matrix = pd.get_dummies(
        employees[["country_code", "department"]], dummy_na=True, dtype=float
    )
    design_matrix["years"] = [
        (day - date(2024, 1, 1)).days / 365 for day in employees.hire_date
    ]
    salaries = employees.salary_usd.astype(float)
    coefficients, *_ = np.linalg.lstsq(design_matrix, np.log(salaries))
    np.testing.assert_allclose(
        employees.expected_salary_usd, np.exp(design_matrix @ coefficients), rtol=1e-8
    )
    np.testing.assert_allclose(
        employees.pay_ratio, salaries / employees.expected_salary_usd
    )


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_five_converged_segments(segmented_df):
    profiles = segmented_df.toPandas()
    features = profiles[["avg_gross_usd", "deduction_share", "failed_share"]]
    nonconstant_features = features.loc[:, features.nunique() > 1]
    points = nonconstant_features / nonconstant_features.std()
    centroids = points.groupby(profiles.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.mean(distances.argmin(axis=1) + 1 == profiles.segment) >= 0.99


def test_salary_bands_match_reference_implementation(spark, tables):
    salaries = defaultdict(list)
    for row in StagedTables(spark, tables).employees.collect():
        if row.is_active and row.country_code is not None and (row.salary_usd or 0) > 0:
            salaries[row.country_code].append(row.salary_usd)
    expected = [
        (country, *band)
        for country, values in salaries.items()
        for band in reference_salary_bands(values)
    ]
    assert_rows(salary_bands(spark, tables), expected)


def test_expected_salaries_match_least_squares_fit(spark, tables):
    assert_least_squares_fit(salary_model(spark, tables))


@pytest.mark.parametrize(
    "records",
    [
        [employee()],
        [employee("E1"), employee("E2", salary_usd=48000.0)],
        [
            employee("E1"),
            employee("E2", country_code=None, department=None, hire_date="2025-01-01"),
        ],
    ],
    ids=["one record", "one hire date", "effects that coincide"],
)
def test_salary_fit_handles_rank_deficient_design_matrix(frames, records):
    assert_least_squares_fit(compare_with_expected(frames.employees(*records)))


def test_salary_fit_handles_many_correlated_categories(frames):
    rng = random.Random(0)

    def make_employee(index):
        country = rng.randrange(12)
        categories = {
            "country_code": str(country),
            "department": str(10 * country + rng.randrange(40)),
        }
        hire_date = str(date(2020 + country // 4, rng.randint(1, 12), 1))
        return employee(
            str(index),
            **categories,
            hire_date=hire_date,
            salary_usd=rng.uniform(1e4, 1e5),
        )

    assert_least_squares_fit(
        compare_with_expected(frames.employees(*map(make_employee, range(2000))))
    )


def test_forecast_treats_unpaid_closed_period_as_zero(frames):
    forecast = forecast_gross(
        frames.transactions(
            *(
                payment(period_id=key)
                for key in ("PP0002", "PP0003", "PP0003", "PP0040")
            )
        ),
        frames.employees(employee()),
        frames.periods(period(1), period(2), period(3), period(40)),
    )
    assert_rows(
        forecast.select("period_start", "forecast_gross_usd"),
        [
            (date(2024, 3, 31), 3000.0),
            (date(2024, 4, 30), 4000.0),
            (date(2024, 5, 30), 5000.0),
        ],
    )


def test_employees_are_assigned_to_nearest_centroid(spark, medium_tables):
    assert_five_converged_segments(employee_pay_segments(spark, medium_tables))


def test_segmentation_recovers_synthetic_clusters(frames):
    rng = random.Random(0)
    clusters = [
        (1000, 0.1, 0),
        (9000, 0.1, 0),
        (1000, 0.5, 0),
        (1000, 0.1, 3),
        (9000, 0.5, 3),
    ]
    payments = [
        payment(
            employee_id=f"{cluster_id}-{member}",
            gross_pay_usd=gross + rng.random(),
            deductions_usd=gross * rate,
            status="failed" if attempt < failures else None,
        )
        for cluster_id, (gross, rate, failures) in enumerate(clusters)
        for member in range(12)
        for attempt in range(4)
    ]
    invalid_payments = [
        payment(employee_id=None),
        payment(gross_pay_usd=0.0),
        payment(deductions_usd=None),
    ]
    segmented_df = segment_employees(frames.transactions(*payments, *invalid_payments))
    assert_five_converged_segments(segmented_df)
    profiles = segmented_df.collect()
    assert len(profiles) == 60
    assert len({(row.employee_id[0], row.segment) for row in profiles}) == 5
    for employee_id, *features, _ in profiles:
        gross, rate, failures = clusters[int(employee_id[0])]
        assert features == pytest.approx([gross, rate, failures / 4], rel=0.001)


def test_extreme_outliers_do_not_cause_empty_segments(frames):
    amounts = [1000 + i / 100 for i in range(60)] + [1e4, 1e6, 1e9]
    payments = [
        payment(employee_id=str(gross), gross_pay_usd=gross, deductions_usd=0.0)
        for gross in amounts
    ]
    segmented_df = segment_employees(frames.transactions(*payments))
    assert {row.segment for row in segmented_df.collect()} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize(("values", "used"), [(range(100), 5), ([0.1, 0.1, 0.1, 7], 2)])
def test_refine_centroids_recovers_from_poor_initialisation(frames, values, used):
    points = frames.of("point array<double>", [([float(value)],) for value in values])
    centroids = np.ravel(refine_centroids(points, [[-1e6], [3.0], [3.0]], 5))
    assert len({np.abs(centroids - value).argmin() for value in values}) == used


def test_failure_model_matches_baseline_with_high_cardinality_currency(
    spark, warehouse, tmp_path
):
    rng = random.Random(0)
    statuses = ["PROCESSED", "FAILED"]
    payments = [
        payment(
            currency_code=str(code),
            processed_at=timestamp,
            status=statuses[rng.random() < failure_rate],
        )
        for code, failure_rate in enumerate(rng.choices([0.02, 0.7], k=3000))
        for timestamp in ["2025-06-01T10:00:00"] * 8 + ["2026-06-01T10:00:00"] * 2
    ]
    payment_failure_model(
        spark,
        write_tables(tmp_path / "tables", pay_transactions=payments),
        warehouse.root,
    )
    auc = {
        row.scorer: row.area_under_roc
        for row in warehouse.read(QUALITY_TABLE).collect()
    }
    assert auc["model"] >= auc["baseline"] - 0.01 > 0.8


def test_failure_model_generalises_to_held_out_payments(
    spark, medium_tables, warehouse
):
    predictions = payment_failure_model(spark, medium_tables, warehouse.root).toPandas()
    auc = {
        row.scorer: row.area_under_roc
        for row in warehouse.read(QUALITY_TABLE).collect()
    }
    assert predictions.failure_probability.between(0, 1).all()
    assert auc["model"] == pytest.approx(
        area_under_roc(predictions.failed, predictions.failure_probability)
    )
    assert auc["model"] >= auc["baseline"] - 0.01


def test_saved_failure_model_captures_time_of_day_effect(frames, warehouse):
    rng = random.Random(0)
    employees = frames.employees(employee())

    def make_payment(hour, failure_rate):
        status = "FAILED" if rng.random() < failure_rate else "PROCESSED"
        return payment(processed_at=f"2025-01-06T{hour:02d}:00:00", status=status)

    def make_labelled_payments():
        rows = [
            make_payment(hour, failure_rate)
            for hour, failure_rate in [(2, 0.5), (12, 0.05)] * 1000
        ]
        return get_labelled_payments(frames.transactions(*rows), employees)

    FailureModel.train(make_labelled_payments()).save(warehouse)
    predictions = (
        FailureModel.load(warehouse).score(make_labelled_payments()).toPandas()
    )
    probability_by_hour = (
        predictions.groupby(predictions.processed_at.dt.hour)
        .failure_probability.mean()
        .to_dict()
    )
    assert probability_by_hour == pytest.approx({2: 0.5, 12: 0.05}, abs=0.04)


@pytest.mark.parametrize(
    "history", [[], [payment("T0")]], ids=["no history", "no failures"]
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, history):
    holdout = [
        payment(
            status=status,
            processed_at="2026-01-01T00:00:00",
            employee_id=None,
            currency_code=None,
        )
        for status in ("FAILED", "PROCESSED", "PENDING")
    ]
    tables = write_tables(tmp_path, pay_transactions=history + holdout)
    first_score, second_score = (
        row.failure_probability
        for row in payment_failure_model(spark, tables).collect()
    )
    assert 0 < first_score == second_score < 1


def test_injected_anomalies_rank_first(frames):
    at_night = {"processed_at": "2024-02-04T03:00:00"}
    bonus = {"gross_pay_usd": 2000.0, "net_pay_usd": 1800.0}
    normal = (
        [payment("usual")] * 600
        + [payment("night", **at_night)] * 50
        + [payment("bonus", **bonus)] * 50
    )
    anomalies = [
        payment(
            "tenfold", gross_pay_usd=10000.0, deductions_usd=2000.0, net_pay_usd=8000.0
        ),
        payment("abroad", currency_code="BRL"),
        payment("months late", processed_at="2024-06-01T10:00:00"),
        payment("bonus at night", **bonus, **at_night),
    ]
    transactions = frames.transactions(*normal, *anomalies)
    ranked_df = rank_anomalies(
        transactions, frames.employees(employee(), employee()), frames.periods(period())
    )
    reasons = {
        row.transaction_id: row.main_reason
        for row in ranked_df.where("anomaly_rank <= 4").collect()
    }
    assert reasons.pop("bonus at night") in ("amount", "deductions", "time_of_day")
    assert reasons == {
        "tenfold": "amount",
        "abroad": "currency",
        "months late": "days_from_pay_date",
    }


def test_large_orphan_payments_rank_first_and_normal_payments_have_null_reason(frames):
    outlier_fields = {
        "gross_pay_usd": 5e6,
        "deductions_usd": 1e6,
        "net_pay_usd": 4e6,
        "currency_code": "XXX",
    }
    transactions = frames.transactions(
        *[payment("usual")] * 200,
        payment(
            "tenfold", gross_pay_usd=10000.0, deductions_usd=2000.0, net_pay_usd=8000.0
        ),
        payment("modest ghost", employee_id="ghost"),
        payment("huge ghost", employee_id="ghost", **outlier_fields),
        payment("huge nobody", employee_id=None, **outlier_fields),
    )
    ranked_df = rank_anomalies(
        transactions, frames.employees(employee()), frames.periods(period())
    )
    assert_rows(
        ranked_df.select("transaction_id", "anomaly_rank", "main_reason").distinct(),
        [
            ("huge ghost", 1, "amount"),
            ("huge nobody", 1, "amount"),
            ("tenfold", 3, "amount"),
            ("modest ghost", 4, "payee"),
            ("usual", 5, None),
        ],
    )


def test_nulls_and_off_cycle_bonuses_are_not_anomalies(frames):
    bonus = {"gross_pay_usd": 4000.0, "deductions_usd": 800.0, "net_pay_usd": 3200.0}
    transactions = frames.transactions(
        *[payment("usual")] * 64,
        payment("incomplete", gross_pay_usd=None, processed_at=None),
        payment("bonus off cycle", period_id="OC1", **bonus),
        payment("bonus in a regular run", **bonus),
    )
    periods = frames.periods(period(), period(period_id="OC1"))
    ranked_df = rank_anomalies(transactions, frames.employees(employee()), periods)
    rarity_score, magnitude_score = (
        6.0,
        4.0,
    )  # A 1-in-64 frequency; two doublings of the usual amount.
    assert_rows(
        ranked_df.where("anomaly_score > 0").select("transaction_id", "anomaly_score"),
        [("bonus in a regular run", rarity_score + magnitude_score)],
    )


def test_each_payment_is_ranked_once_by_score(spark, tables):
    rankings = (
        payment_anomaly_ranking(spark, tables)
        .select("anomaly_score", "anomaly_rank")
        .toPandas()
    )
    assert len(rankings) == StagedTables(spark, tables).transactions.count()
    assert (
        rankings.anomaly_rank
        == rankings.anomaly_score.rank(method="min", ascending=False)
    ).all()
