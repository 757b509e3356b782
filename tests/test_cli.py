"""Tests for the CLI commands and their exit codes."""

import pytest

from payloom.catalog import QUERIES
from payloom.cli import main
from tests.sample_data import clean_payroll, payment, write_csv_datasets, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        QUERIES
    )


def test_pipeline_steps_can_run_individually(tmp_path, capsys):
    tables_dir = write_tables(tmp_path / "tables", **clean_payroll())
    csv_args = ["--csv", str(tmp_path / "csv")]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert main(["validate", *csv_args]) == 1
    assert main(["build", *warehouse_args]) == 1
    assert main(["export", "--tables", tables_dir, *csv_args]) == 0
    assert main(["validate", *csv_args]) == 0
    assert main(["load", *csv_args, *warehouse_args]) == 0
    assert main(["build", *warehouse_args]) == 0
    assert main(["test", *warehouse_args]) == 0
    assert (
        main(["sql", *warehouse_args, "SELECT sum(total_net_usd) FROM payroll_summary"])
        == 0
    )
    assert "2400.00" in capsys.readouterr().out


def test_failed_quality_test_returns_nonzero_exit_code(tmp_path):
    csv_dir = write_csv_datasets(
        tmp_path / "csv", clean_payroll() | {"pay_transactions": [payment()] * 2}
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert main(["refresh", "--csv", csv_dir, *warehouse_args]) == 1
    assert main(["test", *warehouse_args]) == 1


def test_query_saves_result_without_overwriting_existing_output(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", **clean_payroll())
    output_dir = str(tmp_path / "saved")
    assert (
        main(["query", "stg_employees", "--tables", tables_dir, "--save", output_dir])
        == 0
    )
    assert (
        main(
            ["query", "stg_transactions", "--tables", tables_dir, "--save", output_dir]
        )
        == 1
    )
    assert spark.read.parquet(output_dir).count() == 2


def test_stream_processes_each_file_exactly_once(spark, frames, tmp_path):
    path_args = ["--inbox", str(tmp_path / "inbox"), "--warehouse", str(tmp_path)]
    frames.raw("transaction_loads", [payment()]).write.parquet(str(tmp_path / "inbox"))
    assert main(["stream", "enrich", *path_args]) == 1
    assert main(["stream", "ingest", *path_args]) == 0
    assert main(["stream", "ingest", *path_args]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "streams/ingest/transactions")).count() == 1
    )


def test_stream_backfills_from_archived_loads(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", transaction_loads=[payment("T1"), payment("T2")]
    )
    command = [
        "stream",
        "ingest",
        "--inbox",
        str(tmp_path / "inbox"),
        "--warehouse",
        str(tmp_path),
    ]
    assert main([*command, "--backfill", "2"]) == 1
    assert main([*command, "--backfill", "2", "--tables", tables_dir]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "streams/ingest/transactions")).count() == 2
    )
