"""Tests for the daily refresh job: loading, model builds, quality checks, retries and resuming."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from payloom.models.enriched import ENRICHED_TABLE
from payloom.models.marts import COUNTRY_TOTALS, PAYROLL_SUMMARY
from payloom.plans import build, run_log
from payloom.plans.build import build_models, model_catalog, open_models
from payloom.plans.load import describe_staging_tables, load_datasets, staging_tables
from payloom.plans.refresh import failed_task, open_run_log, refresh
from payloom.quality.checks import Unique
from payloom.quality.suite import DECLARED_CHECKS
from payloom.sources.csv_files import UnreadableFileError
from payloom.sources.warehouse import Warehouse
from tests.comparison import assert_rows
from tests.sample_data import (
    clean_payroll,
    employee,
    payment,
    period,
    write_csv_datasets,
    write_tables,
)

CLEAN_TOTALS = [
    ("US", 2024, 1, 2, 2000, 1600, 800.0, 400),
    ("DE", 2024, 1, 1, 1000, 800, 800.0, 200),
]


@pytest.fixture
def clean_files(tmp_path) -> str:
    return write_csv_datasets(tmp_path / "clean", clean_payroll())


@pytest.fixture
def no_trial_scan(cluster_plans, monkeypatch) -> None:
    """Treat tables as large and fail the test on a validation scan that writes no output."""
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda *_: pytest.fail("The transactions were scanned")
    )


def task_outcomes(warehouse, run_id):
    return [
        (entry["task"], entry["outcome"])
        for entry in open_run_log(warehouse, run_id).entries
    ]


def fail_after_fact_table(times):
    remaining_failures = iter(range(times))

    def on_stored(model):
        if (
            model == "int_payroll_enriched"
            and next(remaining_failures, None) is not None
        ):
            raise ConnectionError("cluster lost")

    return on_stored


def test_reload_overwrites_staging_tables_and_views(
    spark, warehouse, clean_files, tmp_path
):
    assert load_datasets(warehouse, clean_files) == {
        "employees": 2,
        "pay_periods": 3,
        "transactions": 4,
    }
    new_files = write_csv_datasets(
        tmp_path / "later", clean_payroll() | {"employees": [employee("E9")] * 3}
    )
    started_at = datetime.now(UTC).replace(tzinfo=None)
    assert load_datasets(warehouse, new_files)["employees"] == 3
    assert_rows(spark.sql("SELECT employee_id FROM stg_employees"), [("E9",)] * 3)
    for table in staging_tables(warehouse).values():
        ((loaded_at,),) = table.select("_loaded_at").distinct().collect()
        assert started_at <= loaded_at <= datetime.now(UTC).replace(tzinfo=None)


def test_refresh_builds_marts_idempotently(warehouse, clean_files):
    for _ in range(2):
        report = refresh(warehouse, clean_files)
        assert report.passed
        assert len(report.test_results) == 13
        assert_rows(warehouse.read(COUNTRY_TOTALS.table), CLEAN_TOTALS)


def test_failed_checks_fail_the_run_but_keep_built_tables(warehouse, tmp_path):
    tables = clean_payroll()
    tables["pay_transactions"].append(payment("T9", status="LOST"))
    report = refresh(
        warehouse, write_csv_datasets(tmp_path / "dirty", tables), run_id="day"
    )
    assert [
        result["test"] for result in report.test_results if not result["passed"]
    ] == ["accepted_values"]
    assert task_outcomes(warehouse, "day")[-1] == ("refresh", "failed")
    assert_rows(warehouse.read(COUNTRY_TOTALS.table), CLEAN_TOTALS)


def test_additional_check_detects_duplicate_periods(warehouse, tmp_path):
    files = write_csv_datasets(
        tmp_path / "repeated", clean_payroll() | {"pay_periods": [period()] * 2}
    )
    report = refresh(
        warehouse,
        files,
        checks=[*DECLARED_CHECKS, Unique("stg_pay_periods", "period_id")],
    )
    assert [
        result["model"] for result in report.test_results if not result["passed"]
    ] == ["stg_pay_periods"]


def test_failed_model_preserves_its_table_and_skips_downstream_models(
    warehouse, clean_files, tmp_path
):
    refresh(warehouse, clean_files)
    tables = clean_payroll() | {"pay_transactions": [payment(processed_at="2024-05")]}
    with pytest.raises(PySparkException, match="Cannot read processed_at"):
        refresh(
            warehouse,
            write_csv_datasets(tmp_path / "broken", tables),
            run_id="day",
            retries=0,
        )
    assert failed_task(warehouse, "day") == "build"
    assert warehouse.read(ENRICHED_TABLE).count() == 4
    assert_rows(warehouse.read(COUNTRY_TOTALS.table), CLEAN_TOTALS)


@pytest.mark.usefixtures("cluster_plans")
def test_partial_timestamp_fails_large_build_before_fact_join(
    warehouse, tmp_path, monkeypatch
):
    # The partial timestamp is synthetic test data.
    tables = clean_payroll() | {"pay_transactions": [payment(processed_at="2024-05")]}
    monkeypatch.setattr(
        build, "enrich", lambda *_: pytest.fail("The facts were joined")
    )
    with pytest.raises(PySparkException, match="Cannot read processed_at"):
        build.build_all(warehouse, write_tables(tmp_path / "broken", **tables))


# The invalid values are synthetic test data.
@pytest.mark.usefixtures("no_trial_scan")
@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("processed_at", "2024-05"),
        ("net_pay_usd", -9_999_999_999.995),
        ("gross_pay_usd", float("inf")),
    ],
)
def test_build_fails_on_loaded_invalid_value_without_validation_scan(
    warehouse, tmp_path, column, value
):
    payments = [
        payment(),
        payment(None, processed_at="soon"),
        *[payment("T2", **{column: value})] * 2,
    ]
    files = write_csv_datasets(
        tmp_path / "broken", clean_payroll() | {"pay_transactions": payments}
    )
    with pytest.raises(PySparkException, match=f"Cannot read {column}"):
        refresh(warehouse, files, run_id="day", retry_delay=0)
    assert task_outcomes(warehouse, "day")[1:] == [
        ("load", "succeeded"),
        *[("build", "failed")] * 2,
    ]
    assert staging_tables(warehouse)["transactions"].count() == 4


def test_build_succeeds_when_table_is_repaired_after_load(warehouse, tmp_path):
    tables = clean_payroll()
    # The partial timestamp is synthetic test data.
    tables["pay_transactions"].append(payment("T9", processed_at="2024-05"))
    load_datasets(warehouse, write_csv_datasets(tmp_path / "broken", tables))
    repaired_df = staging_tables(warehouse)["transactions"].filter(
        "transaction_id != 'T9'"
    )
    warehouse.replace("staging/transactions", repaired_df)
    assert_rows(build.build_all(warehouse)["country_totals"], CLEAN_TOTALS)


@pytest.mark.parametrize(
    "text", ["soon", "2024", "2024-05", "2024-5-1", "2024-05-01 junk", "2024-05-01 10"]
)
def test_staging_rejects_malformed_dates_and_timestamps(frames, text):
    for column in ("hire_date", "created_at"):
        with pytest.raises(PySparkException, match=f"Cannot read {column}"):
            frames.employees(employee(**{column: text})).collect()


# The malformed CSV lines are synthetic test data.
@pytest.mark.parametrize("line", ['"BAD', "T9,E1,PP0001,lots"])
def test_failed_load_preserves_last_good_table(warehouse, clean_files, line):
    load_datasets(warehouse, clean_files)
    with open(f"{clean_files}/transactions.csv", "a") as file:
        print(line, file=file)
    with pytest.raises(
        (PySparkException, UnreadableFileError), match="transactions.csv"
    ):
        refresh(warehouse, clean_files, run_id="day", retry_delay=0)
    assert failed_task(warehouse, "day") == "load"
    assert staging_tables(warehouse)["transactions"].count() == 4


def test_staging_stats_are_reported_per_table_and_column(warehouse, tmp_path):
    records = [
        employee("E1"),
        employee("E1", department="N/A"),
        employee(None, department="HR"),
    ]
    load_datasets(
        warehouse,
        write_csv_datasets(
            tmp_path / "files", clean_payroll() | {"employees": records}
        ),
    )
    column_stats = {
        row[:2]: list(row[2:]) for row in describe_staging_tables(warehouse).collect()
    }
    assert len(column_stats) == 28
    assert column_stats["employees", "employee_id"] == [3, 1, 1]
    assert column_stats["employees", "department"] == [3, 1, 2]
    assert column_stats["transactions", "_loaded_at"] == [4, 0, 1]


def test_built_models_are_reported_and_readable_from_new_session(
    spark, warehouse, tmp_path
):
    tables = write_tables(tmp_path / "tables", **clean_payroll())
    expected = [
        ("stg_employees", "view", 2, 12),
        ("stg_pay_periods", "view", 3, 7),
        ("stg_transactions", "view", 4, 10),
        ("int_payroll_enriched", "table", 4, 17),
        ("payroll_summary", "table", 2, 12),
        ("country_totals", "table", 2, 8),
    ]
    assert_rows(build_models(spark, tables, warehouse.root), expected)

    write_tables(
        tmp_path / "tables", **clean_payroll() | {"employees": [employee()] * 5}
    )
    new_session = spark.newSession()
    open_models(Warehouse(new_session, warehouse.root))
    assert [new_session.table(model).count() for model, *_ in expected] == [
        5,
        3,
        4,
        4,
        2,
        2,
    ]


def test_catalog_lists_columns_null_counts_and_upstream_dependencies(spark, tmp_path):
    tables = write_tables(tmp_path, **clean_payroll() | {"employees": [employee()]})
    catalog = {
        (model, column): metadata
        for model, column, *metadata in model_catalog(spark, tables).collect()
    }
    views = ["stg_employees", "stg_pay_periods", "stg_transactions"]
    assert len(catalog) == 66
    assert catalog["stg_transactions", "processed_at"] == [
        "view",
        "timestamp_ntz",
        ["pay_transactions"],
        4,
        0,
    ]
    assert catalog["int_payroll_enriched", "annual_salary_usd"] == [
        "table",
        "decimal(12,2)",
        views,
        4,
        1,
    ]
    assert catalog["country_totals", "period_year"] == [
        "table",
        "int",
        ["int_payroll_enriched"],
        2,
        0,
    ]


def test_failed_task_is_retried_once_after_a_minute(
    warehouse, clean_files, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(run_log, "sleep", retry_delays.append)
    refresh(
        warehouse, clean_files, run_id="day", on_stored=fail_after_fact_table(times=1)
    )
    assert retry_delays == [60]
    assert task_outcomes(warehouse, "day") == [
        ("check_files", "succeeded"),
        ("load", "succeeded"),
        ("build", "failed"),
        ("build", "succeeded"),
        ("refresh", "succeeded"),
    ]


def test_interrupted_run_resumes_without_reloading(warehouse, clean_files):
    with pytest.raises(ConnectionError):
        refresh(
            warehouse,
            clean_files,
            run_id="day",
            retry_delay=0,
            on_stored=fail_after_fact_table(times=2),
        )
    assert not warehouse.has(PAYROLL_SUMMARY.table)
    first_load = staging_tables(warehouse)["transactions"].collect()

    assert (
        refresh(warehouse, clean_files, run_id="day").loaded_rows["transactions"] == 4
    )
    assert_rows(staging_tables(warehouse)["transactions"], first_load)
    assert warehouse.read(ENRICHED_TABLE).count() == 4
    assert_rows(warehouse.read(COUNTRY_TOTALS.table), CLEAN_TOTALS)


@pytest.mark.usefixtures("no_trial_scan")
def test_build_and_retry_skip_validation_scan_after_valid_load(warehouse, tmp_path):
    # These edge cases are synthetic test data. Staging drops the row with a null ID before casting.
    payments = [
        *[payment("T1")] * 2,
        payment("T2", employee_id=None, net_pay_usd=None, processed_at=None),
        payment("T3", gross_pay_usd=9_999_999_999.994, deductions_usd=float("nan")),
        payment(None, net_pay_usd=1e20, processed_at="soon"),
    ]
    files = write_csv_datasets(
        tmp_path / "odd", clean_payroll() | {"pay_transactions": payments}
    )
    refresh(warehouse, files, retry_delay=0, on_stored=fail_after_fact_table(times=1))
    summary = warehouse.read(PAYROLL_SUMMARY.table).select(
        "headcount", "transaction_count", "total_net_usd"
    )
    assert_rows(summary, [(1, 3, 2400), (0, 1, None)])


@pytest.mark.usefixtures("no_trial_scan")
def test_load_without_transactions_builds_empty_marts(warehouse, tmp_path):
    files = write_csv_datasets(
        tmp_path / "unpaid", clean_payroll() | {"pay_transactions": []}
    )
    assert refresh(warehouse, files, retries=0).loaded_rows["transactions"] == 0
    assert_rows(warehouse.read(PAYROLL_SUMMARY.table), [])


@pytest.mark.usefixtures("cluster_plans")
def test_table_corrupted_after_load_still_fails_before_join(
    warehouse, frames, clean_files, monkeypatch
):
    load_datasets(warehouse, clean_files)
    # The partial timestamp is synthetic test data.
    warehouse.replace(
        "staging/transactions",
        frames.raw("pay_transactions", [payment(processed_at="2024")]),
    )
    monkeypatch.setattr(
        build, "enrich", lambda *_: pytest.fail("The facts were joined")
    )
    with pytest.raises(PySparkException, match="Cannot read processed_at"):
        build.build_all(warehouse)
