"""Incremental refresh of the monthly mart, updating only the subtotals that a batch affects.

A ledger holds each employee's successful payments, partitioned by month. A changed payment or a transfer
retracts the employee's old subtotals from their groups and adds the new ones. Minimum and maximum pay are
not additive, so when a group loses either one, that month is recomputed from its own partition
of the ledger.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.columns import alias_columns, any_of, checksum, null_to_false
from payloom.functions.money import ratio, sum_amount
from payloom.incremental.current_rows import (
    LATEST_EMPLOYEE,
    LATEST_TRANSACTION,
    MergeOnReadTable,
)
from payloom.incremental.load_job import IncrementalLoadJob
from payloom.incremental.tiers import TieredTable
from payloom.models.marts import PAYROLL_SUMMARY
from payloom.models.staging import StagedTables, filter_successful
from payloom.operators.joins import join_on, lookup, skew_safe_lookup
from payloom.operators.skew import (
    broadcast_if_small,
    in_one_shuffle,
    is_small,
    task_count,
)
from payloom.schemas import AMOUNT_COLUMNS, LOADED_AT
from payloom.session import run_concurrently
from payloom.sources.job_state import PART
from payloom.sources.scratch import Workspace

_PAYMENT_INPUT_COLUMNS = ("employee_id", "period_id", *AMOUNT_COLUMNS, "status")
_EMPLOYEE_INPUT_COLUMNS = ("country_code", "department")

_MONTH_KEYS = ("period_year", "period_month")
_LEDGER_KEYS = ("employee_id", *_MONTH_KEYS)
_ENTRY_COLUMNS = (*_LEDGER_KEYS, *AMOUNT_COLUMNS)
_MART = PAYROLL_SUMMARY.name
_KEYS = PAYROLL_SUMMARY.keys
_TOTAL_SOURCE_COLUMNS = dict(
    zip(
        ("total_gross_usd", "total_deductions_usd", "total_net_usd"),
        AMOUNT_COLUMNS,
        strict=True,
    )
)


def compute_payment_deltas(
    transactions: MergeOnReadTable, batch: DataFrame
) -> DataFrame:
    """Return the successful payments that merging `batch` would add (`sign` 1) or retract (`sign` -1).

    An updated payment appears twice: once with its old values and once with its new values.
    """
    versions = transactions.changes(batch, _PAYMENT_INPUT_COLUMNS).unpivot(
        [], ["old", "new"], "side", "version"
    )
    sign = F.when(F.col("side") == "new", 1).otherwise(-1)
    return filter_successful(versions.select("version.*", sign.alias("sign")))


class SummaryRefresh(IncrementalLoadJob):
    """Keeps the monthly mart equal to a full recompute over the current transactions and employees.

    An employee's current country and department apply to all their payments, so a transfer affects every
    month in which they were paid. A calendar change triggers a full rebuild on the next batch.
    """

    def __init__(
        self, spark: SparkSession, periods: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self._calendar = periods.select("period_id", *_MONTH_KEYS)
        self._transactions = MergeOnReadTable(
            self.state, "transactions", LATEST_TRANSACTION
        )
        self._employees = MergeOnReadTable(self.state, "employees", LATEST_EMPLOYEE)
        net_by_employee = partial(in_one_shuffle, key="employee_id", work=_net_entries)
        self._ledger = TieredTable(
            self.state, "ledger", _month_label(), net_by_employee, ["employee_id"]
        )
        self._calendar_checksum = str(
            periods.agg(checksum(self._calendar.columns)).collect()[0][0]
        )

    def apply(self, transactions: DataFrame, employees: DataFrame) -> None:
        state = self.state
        employees = employees.select("employee_id", *_EMPLOYEE_INPUT_COLUMNS, LOADED_AT)
        merges = partial(self._transactions.merge, transactions), partial(
            self._employees.merge, employees
        )
        if state.progress.get("calendar") != self._calendar_checksum:
            run_concurrently(state.spark, *merges)
            self._book_all()
            return
        deltas = _net_entries(
            self._entries(compute_payment_deltas(self._transactions, transactions))
        )
        old_employees = self._employees.read()
        changes = self._employees.changes(employees, _EMPLOYEE_INPUT_COLUMNS)
        with Workspace(state.spark) as work:
            (entries, months), (transfers, transfer_count), *_ = run_concurrently(
                state.spark,
                partial(self._ledger.append, deltas),
                partial(
                    work.store_measured,
                    changes.select("employee_id", "new"),
                    F.count("*"),
                ),
                *merges,
            )
            transferred_ids = (
                transfers.select("employee_id") if transfer_count else None
            )
            affected = self._touched(
                entries.select(*_LEDGER_KEYS), months, transferred_ids
            )
            affected, affected_count = work.store_measured(affected, F.count("*"))
            # Each affected entry contributes to two subtotals: the old and the new.
            num_tasks = task_count(affected, 2 * affected_count)
            self._move(
                work,
                _compute_subtotal_deltas(
                    affected, entries, transfers, old_employees, num_tasks
                ),
            )

    def result(self) -> DataFrame:
        return self.state.read(_MART).drop("rows_with_net")

    def _entries(self, payments: DataFrame) -> DataFrame:
        payments_with_month = skew_safe_lookup(payments, self._calendar, "period_id")
        return payments_with_month.select(
            *_ENTRY_COLUMNS, F.col("sign").cast("bigint").alias("copies")
        )

    def _touched(
        self,
        ledger_keys: DataFrame,
        months: Collection[str],
        transferred_ids: DataFrame | None,
    ) -> DataFrame:
        """Return the ledger entries for `ledger_keys`, which fall in `months`, and all for `transferred_ids`.

        A single scan finds both if their keys can be broadcast. Otherwise they are looked up separately,
        since only a semi-join filters out unmatched entries before the shuffle.
        """
        if (
            transferred_ids is not None
            and is_small(ledger_keys)
            and is_small(transferred_ids)
        ):
            change_flags = F.broadcast(
                ledger_keys.distinct().withColumn("changed", F.lit(True))
            )
            transfer_flags = F.broadcast(
                transferred_ids.withColumn("moved", F.lit(True))
            )
            return (
                join_on(
                    self._ledger.read(),
                    change_flags,
                    _LEDGER_KEYS,
                    "left",
                    null_safe=True,
                )
                .join(transfer_flags, "employee_id", "left")
                .filter("changed OR moved")
                .drop("changed", "moved")
            )
        affected = lookup(
            self._ledger.read(months),
            ledger_keys,
            _LEDGER_KEYS,
            "left_semi",
            null_safe=True,
        )
        if transferred_ids is None:
            return affected
        transferred_entries = lookup(
            self._ledger.read(), transferred_ids, ["employee_id"], "left_semi"
        )
        return lookup(
            affected, transferred_ids, ["employee_id"], "left_anti"
        ).unionByName(transferred_entries)

    def _book_all(self) -> None:
        """Rebuild the ledger and mart. There are no retractions yet, so netting is deferred to read time."""
        for table in ("ledger", _MART):
            self.state.forget(table)
        payments = filter_successful(self._transactions.read()).withColumn(
            "sign", F.lit(1)
        )
        _, months = self._ledger.append(self._entries(payments))
        self._store(self._summed_afresh(months), months)
        self.state.progress["calendar"] = self._calendar_checksum

    def _move(self, work: Workspace, deltas: DataFrame) -> None:
        """Update the mart's groups by retracting (`sign` -1) or adding (`sign` 1) subtotals."""
        deltas, months = work.store_measured(
            _roll_up_subtotals(deltas, "sign"), F.collect_set(_month_label())
        )
        stored = self.state.read(_MART, self.state.folders(_MART, months)).withColumn(
            "sign", F.lit(1)
        )
        stale_months_expr = F.collect_set(F.when(F.col("in_doubt"), _month_label()))
        groups, stale_months = work.store_measured(
            _apply_deltas(stored.unionByName(deltas)), stale_months_expr
        )
        valid = groups.drop("in_doubt").filter(~_month_label().isin(stale_months))
        self._store(
            (
                valid.unionByName(self._summed_afresh(stale_months))
                if stale_months
                else valid
            ),
            months,
        )

    def _summed_afresh(self, months: Collection[str]) -> DataFrame:
        employees = broadcast_if_small(self._employees.read().drop(LOADED_AT))

        def aggregate_and_enrich(entries: DataFrame) -> DataFrame:
            return _aggregate_subtotals(_net_entries(entries)).join(
                employees, "employee_id", "left"
            )

        return _roll_up_subtotals(
            in_one_shuffle(
                self._ledger.read(months), "employee_id", aggregate_and_enrich
            )
        )

    def _store(self, groups: DataFrame, months: Collection[str]) -> None:
        self.state.replace_parts(_MART, groups.withColumn(PART, _month_label()), months)


def _month_label() -> Column:
    return F.concat_ws(
        "_",
        *(F.coalesce(F.col(key).cast("string"), F.lit("none")) for key in _MONTH_KEYS),
    )


def _net_entries(entries: DataFrame) -> DataFrame:
    """Combine identical payments into one counted entry, dropping entries that net to zero."""
    return (
        entries.groupBy(*_ENTRY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )


def _compute_subtotal_deltas(
    affected: DataFrame,
    entries: DataFrame,
    transfers: DataFrame,
    old_employees: DataFrame,
    num_tasks: int,
) -> DataFrame:
    """Return subtotals of the `affected` ledger entries before (`sign` -1) and after (`sign` 1) the batch.

    `affected` already includes the batch's `entries`. `transfers` has transferred employees' `new` attributes.
    """

    def compute_signed_subtotals(df: DataFrame) -> DataFrame:
        netted = df.groupBy(*_ENTRY_COLUMNS).agg(
            F.sum("earlier").alias("earlier"), F.sum("copies").alias("now")
        )
        signed_counts = F.stack(F.lit(2), F.lit(-1), "earlier", F.lit(1), "now").alias(
            "sign", "copies"
        )
        return _aggregate_subtotals(
            netted.select(*_ENTRY_COLUMNS, signed_counts).filter("copies != 0"), "sign"
        )

    batch_reversals = entries.withColumns(
        {"earlier": -F.col("copies"), "copies": F.lit(0)}
    )
    before_and_after = affected.withColumn("earlier", F.col("copies")).unionByName(
        batch_reversals
    )
    use_new_attributes = (F.col("sign") == 1) & F.isnotnull("new")
    attributes = F.when(
        use_new_attributes,
        F.struct(*(f"new.{name}" for name in _EMPLOYEE_INPUT_COLUMNS)),
    )
    attributes = attributes.otherwise(F.struct(*_EMPLOYEE_INPUT_COLUMNS))
    return (
        in_one_shuffle(
            before_and_after, "employee_id", compute_signed_subtotals, num_tasks
        )
        .join(broadcast_if_small(old_employees.drop(LOADED_AT)), "employee_id", "left")
        .join(broadcast_if_small(transfers), "employee_id", "left")
        .withColumns({name: attributes[name] for name in _EMPLOYEE_INPUT_COLUMNS})
    )


def _aggregate_subtotals(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the mart's measures per employee and month."""
    copies = F.col("copies")
    return entries.groupBy(*_LEDGER_KEYS, *extra_keys).agg(
        F.isnotnull("employee_id").cast("bigint").alias("headcount"),
        F.sum(copies).alias("transaction_count"),
        *(
            sum_amount(copies * F.col(amount)).alias(name)
            for name, amount in _TOTAL_SOURCE_COLUMNS.items()
        ),
        F.min("net_pay_usd").alias("min_net_pay_usd"),
        F.max("net_pay_usd").alias("max_net_pay_usd"),
        F.sum(F.when(F.isnotnull("net_pay_usd"), copies)).alias("rows_with_net"),
    )


def _signed_measures(sign: Column) -> dict[str, Column]:
    """Build the mart's aggregate expressions over pre-aggregated rows weighted by `sign`."""
    counts = {
        name: F.sum(sign * F.col(name))
        for name in ("headcount", "transaction_count", "rows_with_net")
    }
    totals = {name: sum_amount(sign * F.col(name)) for name in _TOTAL_SOURCE_COLUMNS}
    rows_with_net = counts.pop("rows_with_net")
    return {
        **counts,
        **totals,
        "avg_net_pay_usd": ratio(totals["total_net_usd"], rows_with_net),
        "min_net_pay_usd": F.min(F.when(sign > 0, F.col("min_net_pay_usd"))),
        "max_net_pay_usd": F.max(F.when(sign > 0, F.col("max_net_pay_usd"))),
        "rows_with_net": rows_with_net,
    }


def _roll_up_subtotals(subtotals: DataFrame, *extra_keys: str) -> DataFrame:
    return subtotals.groupBy(*_KEYS, *extra_keys).agg(
        *alias_columns(_signed_measures(F.lit(1)))
    )


def _apply_deltas(signed_rows: DataFrame) -> DataFrame:
    """Return non-empty groups, flagged `in_doubt` if a min or max may be stale or a total may be null."""
    sign = F.col("sign")
    measures = _signed_measures(sign)

    def is_max_retracted(value: Column) -> Column:
        """Check whether the maximum was retracted and is not present in both the stored and added rows."""
        retained = F.collect_list(F.when(sign > 0, value))
        retracted = F.max(F.when(sign < 0, value))
        return (retracted >= F.array_max(retained)) & (
            (F.size(retained) < 2) | (F.array_min(retained) < retracted)
        )

    min_max_flags = [
        is_max_retracted(-F.col("min_net_pay_usd")),
        is_max_retracted(F.col("max_net_pay_usd")),
    ]
    is_stale = null_to_false(
        any_of(
            [*min_max_flags, *(measures[name] == 0 for name in _TOTAL_SOURCE_COLUMNS)]
        )
    ).alias("in_doubt")
    return (
        signed_rows.groupBy(*_KEYS)
        .agg(*alias_columns(measures), is_stale)
        .filter("transaction_count > 0")
    )


def incremental_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Apply pending employee and transaction loads to the stored monthly mart and return it."""
    staged = StagedTables(spark, data_dir)
    job = SummaryRefresh(spark, staged.periods, output_dir)
    job.start(transactions=staged.transactions, employees=staged.employees)
    job.catch_up(
        batches, transactions=staged.transaction_loads, employees=staged.employee_loads
    )
    return job.result()
