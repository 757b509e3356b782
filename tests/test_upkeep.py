"""Tests that PII purges and archive compaction lose no rows, even when interrupted."""

import math
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from payloom.cli import main
from payloom.models.enriched import ENRICHED_TABLE, int_payroll_enriched
from payloom.models.staging import StagedTables
from payloom.plans import archive
from payloom.plans.archive import DAILY, MONTHLY, CompactionError, TransactionArchive
from payloom.plans.purge import ARCHIVE_TABLE, ERASED_TABLE, personal_data_purge
from payloom.sources.filesystem import Location
from tests.comparison import assert_rows
from tests.sample_data import employee, load_timestamp, payment, period, write_tables


@pytest.fixture
def leavers(tmp_path) -> str:
    """Write tables last loaded on 2026-08-26, so employees paid on or after 2025-08-26 are not purged."""
    return write_tables(
        tmp_path / "tables",
        employees=[
            employee("gone", last_name="Secret", email="secret@payroll.example"),
            employee("paid lately", is_active=False),
            employee("back", is_active=False),
            employee("unsure", is_active=None),
        ],
        employee_loads=[
            employee(
                "gone",
                last_name="Secret",
                is_active=False,
                _loaded_at=load_timestamp(1),
            ),
            employee("back", _loaded_at=load_timestamp(1)),
        ],
        pay_periods=[period()],
        pay_transactions=[
            payment("T1", employee_id="gone", processed_at="2025-08-25T23:59:59.9"),
            payment("T2", employee_id="gone", processed_at=None),
            payment("T3", employee_id="back"),
        ],
        transaction_loads=[
            payment(None, employee_id="paid lately", processed_at="2025-08-26 00:00:00")
        ],
    )


def stored_text(directory):
    return str(
        [pq.read_table(file).to_pylist() for file in Path(directory).rglob("*.parquet")]
    ).lower()


def test_purge_erases_only_employees_past_retention_and_leaves_no_warehouse_copy(
    spark, leavers, warehouse
):
    purged = personal_data_purge(spark, leavers, warehouse.root)
    assert purged.count() == 6
    erased = purged.filter("erased OR full_name IS NULL")
    expected = [("gone", None, None, 12000)] * 2
    assert_rows(
        erased.select("employee_id", "first_name", "email", "salary_usd"), expected
    )
    assert_rows(
        warehouse.read(ENRICHED_TABLE).select(
            "transaction_id", "full_name", "net_pay_usd"
        ),
        [("T1", None, 800), ("T2", None, 800), ("T3", "Ana Vell back", 800)],
    )
    assert_rows(
        warehouse.read(ERASED_TABLE),
        [("gone", ARCHIVE_TABLE, 2), ("gone", ENRICHED_TABLE, 2)],
    )
    assert "secret" not in stored_text(warehouse.root)
    assert "secret" in stored_text(leavers)


def test_interrupted_purge_loses_no_rows_and_can_be_rerun(spark, leavers, warehouse):
    int_payroll_enriched(spark, leavers, warehouse.root)
    warehouse.replace(ARCHIVE_TABLE, StagedTables(spark, leavers).employee_records)
    command = ["purge", "--tables", leavers, "--warehouse", warehouse.root]
    with patch.object(Location, "create_json", side_effect=OSError):
        assert main(command) == 1
    for _ in range(2):
        assert [
            warehouse.read(name).count() for name in (ARCHIVE_TABLE, ENRICHED_TABLE)
        ] == [6, 3]
        assert main(command) == 0
        assert "secret" not in stored_text(warehouse.root)
    assert warehouse.read(ERASED_TABLE).count() == 2


def payments_in_month(month, load_day, count):
    processed_at = month and f"2026-{month:02d}-28T10:00:00"
    ids = [None, "twice", "twice", *map(str, range(count))][:count]
    return [
        payment(key, processed_at=processed_at, _loaded_at=load_timestamp(load_day))
        for key in ids
    ]


def read_rows_by_file(store, table):
    files = (
        file
        for directory in store.state.folders(table)
        for file in Path(directory).glob("*.parquet")
    )
    return {file: pq.ParquetFile(file).read().to_pylist() for file in files}


def test_compaction_bounds_file_count_and_rewrites_only_changed_months(
    spark, frames, tmp_path
):
    store = TransactionArchive(spark, str(tmp_path))
    rows = (
        payments_in_month(1, 0, 30)
        + payments_in_month(1, 1, 11)
        + payments_in_month(2, 1, 5)
        + payments_in_month(None, 2, 3)
    )
    store.add(frames.raw("transaction_loads", rows))
    assert {
        len({row["_loaded_at"] for row in file_rows})
        for file_rows in read_rows_by_file(store, DAILY).values()
    } == {1}

    assert main(["compact", "--warehouse", str(tmp_path), "--rows-per-file", "10"]) == 0
    store.state.reload()
    rows_by_file = read_rows_by_file(store, MONTHLY)
    assert all(
        len(file_rows) <= 10 and len({row["processed_at"] for row in file_rows}) == 1
        for file_rows in rows_by_file.values()
    )
    monthly_row_counts = Counter(row["processed_at"] for row in rows)
    for month, file_count in Counter(
        file_rows[0]["processed_at"] for file_rows in rows_by_file.values()
    ).items():
        assert file_count <= 2 * math.ceil(monthly_row_counts[month] / 10)
    assert len(store.read_month("2026-02-01").inputFiles()) == 1

    rows += payments_in_month(2, 1, 2) + payments_in_month(2, 3, 1)
    store.add(frames.raw("transaction_loads", rows))
    assert store.compact(10) == ["2026-02-01"]
    assert len(rows_by_file.keys() - read_rows_by_file(store, MONTHLY).keys()) == 1
    assert store.compact(10) == []
    assert_rows(store.read(), frames.raw("transaction_loads", rows))


def test_compaction_aborts_on_row_loss(spark, frames, tmp_path, monkeypatch):
    store = TransactionArchive(spark, str(tmp_path))
    transactions = frames.raw("transaction_loads", payments_in_month(1, 0, 5))
    store.add(transactions)
    original_in_files = archive._in_files
    monkeypatch.setattr(
        archive, "_in_files", lambda *args: original_in_files(*args).distinct()
    )
    with pytest.raises(CompactionError):
        store.compact()
    assert_rows(TransactionArchive(spark, str(tmp_path)).read(), transactions)
