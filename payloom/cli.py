"""Payroll jobs and queries on Spark. A command ends with status 1 if a step or a quality test fails."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from payloom.catalog import QUERIES
from payloom.models.staging import StagedTables, register_staging_views
from payloom.plans.archive import (
    DEFAULT_ROWS_PER_FILE,
    CompactionError,
    TransactionArchive,
)
from payloom.plans.build import build_all, open_models
from payloom.plans.export import export_datasets
from payloom.plans.load import load_datasets, staging_tables
from payloom.plans.publish import PublishRefusedError
from payloom.plans.purge import DEFAULT_RETENTION_DAYS, purge
from payloom.plans.refresh import DEFAULT_RETRIES, DEFAULT_RETRY_DELAY_SECONDS, refresh
from payloom.quality.suite import all_passed, report_checks
from payloom.session import start_session
from payloom.sources.input_gate import IncompleteInputError, require_complete_input
from payloom.sources.warehouse import Warehouse
from payloom.streaming.activity import FailureWindows, PaymentRuns
from payloom.streaming.ingest import Enrichment, ResendFilter, TransactionIngest
from payloom.streaming.monitor import QualityMonitor
from payloom.streaming.settlement import PendingSettlement
from payloom.streaming.upserts import EmployeeUpsert, LiveCountryTotals

log = logging.getLogger(__name__)

# Each streaming job with the fixed staged tables that it needs.
_STREAMING_JOBS = {
    "ingest": (TransactionIngest, ()),
    "drop-resends": (ResendFilter, ()),
    "enrich": (Enrichment, ("employees", "periods")),
    "employee-upsert": (EmployeeUpsert, ("employees",)),
    "country-totals": (LiveCountryTotals, ("employees", "periods")),
    "failure-windows": (FailureWindows, ()),
    "payment-runs": (PaymentRuns, ()),
    "pending-settlement": (PendingSettlement, ()),
    "quality-monitor": (QualityMonitor, ("employees",)),
}

_FOLDER_OPTIONS = {
    "tables": "folder of the Parquet source tables",
    "csv": "folder of the CSV datasets employees, pay_periods and transactions",
    "warehouse": "folder of the stored tables",
    "inbox": "folder in which Parquet load files arrive",
}

_PRECONDITION_ERRORS = (CompactionError, IncompleteInputError, PublishRefusedError)
_HANDLED_ERRORS = (*_PRECONDITION_ERRORS, PySparkException, OSError, ValueError)


def _export(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Write the source tables as CSV datasets."""
    export_datasets(spark, options.tables, options.csv)
    return True


def _validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check that the three CSV datasets are there and not too small."""
    for verdict in require_complete_input(spark, options.csv):
        log.info(
            "%s has %d bytes in %d files",
            verdict.dataset,
            verdict.size_bytes,
            verdict.file_count,
        )
    return True


def _load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Replace the staging tables with the CSV datasets."""
    load_datasets(Warehouse(spark, options.warehouse), options.csv)
    return True


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build the fact table and the marts from the staging tables, without reloading."""
    build_all(Warehouse(spark, options.warehouse), options.tables)
    return True


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the quality tests on the staging tables."""
    return all_passed(
        report_checks(
            register_staging_views(staging_tables(Warehouse(spark, options.warehouse)))
        )
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the daily job: validate, load, build and test."""
    report = refresh(
        Warehouse(spark, options.warehouse),
        options.csv,
        run_id=options.run_id,
        retries=options.retries,
        retry_delay=options.retry_delay,
    )
    return report.passed


def _purge(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Erase the names and emails of long-departed employees from the stored tables."""
    payments = StagedTables(spark, options.tables).raw_transaction_records
    erased = purge(
        Warehouse(spark, options.warehouse), payments, options.retention_days
    )
    log.info("%d employees are erased", erased.count())
    return True


def _compact(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rewrite the daily files of a stored transaction archive into few files per month."""
    TransactionArchive(spark, options.warehouse).compact(options.rows_per_file)
    return True


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run Spark SQL over the six built models."""
    open_models(Warehouse(spark, options.warehouse))
    return _output_result(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a named query on the source tables."""
    query = QUERIES[options.name]
    stores_tables = "output_dir" in inspect.signature(query).parameters
    if options.warehouse and not stores_tables:
        raise ValueError(
            f"{options.name} stores no tables; use --save to keep its result"
        )
    return _output_result(
        query(spark, options.tables, *([options.warehouse] if stores_tables else [])),
        options,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a streaming job on an inbox, going on from its last checkpoint."""
    job_type, needed = _STREAMING_JOBS[options.job]
    if (needed or options.backfill) and not options.tables:
        raise ValueError(
            f"{options.job} needs --tables for its {' and '.join(needed) or 'backfill'}"
        )
    staged = StagedTables(spark, options.tables)
    fixed = [getattr(staged, table) for table in needed]
    job = job_type(
        spark, *fixed, f"{options.warehouse}/streams/{options.job}", options.inbox
    )
    if options.backfill:
        job.backfill(staged.raw(job.dataset.loads_table), options.backfill)
    job.run(options.every, options.files_per_batch)
    return True


def _output_result(rows: DataFrame, options: argparse.Namespace) -> bool:
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.show(options.rows, truncate=40)
    return True


def _list_queries() -> None:
    width = max(map(len, QUERIES))
    purposes = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    print("\n".join(f"{name:{width}}  {purpose}" for name, purpose in purposes.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name the queries and say what each is for.")

    def command(action, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        for folder in folders:
            added.add_argument(
                f"--{folder}", required=True, help=_FOLDER_OPTIONS[folder]
            )
        return added

    command(_export, "tables", "csv")
    command(_validate, "csv")
    command(_load, "csv", "warehouse")
    command(_build, "warehouse").add_argument(
        "--tables", help="read these source tables instead"
    )
    command(_test, "warehouse")

    daily = command(_refresh, "csv", "warehouse")
    daily.add_argument(
        "--run-id", help="name of the run, such as its date; give it again to resume"
    )
    daily.add_argument(
        "--retries", type=int, default=DEFAULT_RETRIES, help="further attempts per task"
    )
    daily.add_argument(
        "--retry-delay",
        type=float,
        default=DEFAULT_RETRY_DELAY_SECONDS,
        help="in seconds",
    )

    purging = command(_purge, "tables", "warehouse")
    purging.add_argument("--retention-days", type=int, default=DEFAULT_RETENTION_DAYS)
    command(_compact, "warehouse").add_argument(
        "--rows-per-file", type=int, default=DEFAULT_ROWS_PER_FILE
    )

    sql = command(_sql, "warehouse")
    sql.add_argument("statement")
    query = command(_query, "tables")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--warehouse", help="folder in which to keep the tables that the query stores"
    )
    for reporting in (sql, query):
        reporting.add_argument(
            "--save", help="new folder for the whole result, as Parquet"
        )
        reporting.add_argument(
            "--rows", type=int, default=20, help="rows to show without --save"
        )

    stream = command(_stream, "inbox", "warehouse")
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("--tables", help=_FOLDER_OPTIONS["tables"])
    stream.add_argument(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    stream.add_argument(
        "--backfill",
        type=int,
        metavar="N",
        help="first add the archived daily loads, in N instalments",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("payloom").setLevel(logging.INFO)
    try:
        return 0 if options.action(start_session(), options) else 1
    except _HANDLED_ERRORS as error:
        log.error("%s failed: %s", options.command, error)
        return 1
