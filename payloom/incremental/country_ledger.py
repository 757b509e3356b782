"""Incremental maintenance of the yearly mart from signed payment deltas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.money import TOTAL_TYPE, ratio, sum_amount
from payloom.incremental.tiers import TieredTable
from payloom.models.marts import COUNTRY_TOTALS
from payloom.operators.joins import join_on, skew_safe_lookup, union_all
from payloom.operators.skew import broadcast_if_small
from payloom.sources.job_state import JobState

_COUNTRIES = "countries"
_CALENDAR = "calendar"
_LEDGER = "ledger"
_TOTALS = COUNTRY_TOTALS.name

_LEDGER_KEYS = ["employee_id", "period_year"]
_ADDITIVE_MEASURES = (
    "total_transactions",
    "total_gross_usd",
    "total_net_usd",
    "rows_with_gross",
    "rows_with_net",
)


class CountryLedger:
    """Updates country totals per batch without re-aggregating or shuffling the stored payments.

    Sums are additive, but a distinct headcount is not. A ledger therefore records each batch's deltas per
    employee and year, and the headcount changes when an employee's payment count moves to or from zero.
    The ledger is partitioned by year, and older entries are compacted into balances.
    """

    def __init__(self, state: JobState):
        self._state = state
        year_partition = F.coalesce(F.col("period_year").cast("string"), F.lit("none"))
        self._ledger = TieredTable(
            state, _LEDGER, year_partition, combine=_aggregate_balances
        )

    def is_open(self) -> bool:
        return self._state.has(_COUNTRIES)

    def open(self, employees: DataFrame, periods: DataFrame) -> None:
        """Snapshot countries and years so retractions hit the original group. Call within a transaction."""
        record_counts = employees.groupBy("employee_id", "country_code").agg(
            F.count("*").alias("records")
        )
        self._state.replace_bucketed(_COUNTRIES, record_counts, "employee_id")
        self._state.replace(_CALENDAR, periods.select("period_id", "period_year"))

    def book(self, deltas: DataFrame) -> None:
        """Add (`sign` 1) or retract (`sign` -1) successful payments. Call within a transaction."""
        state = self._state
        # Duplicate employee records fan out payments, as in the fact table, but not the headcount.
        fanout = F.coalesce("records", F.lit(1))
        country_deltas = (
            self._enter(deltas)
            .join(broadcast_if_small(state.read(_COUNTRIES)), "employee_id", "left")
            .withColumns({name: F.col(name) * fanout for name in _ADDITIVE_MEASURES})
        )
        totals = (
            union_all([country_deltas, *state.read_if_stored(_TOTALS)])
            .groupBy(*COUNTRY_TOTALS.keys)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ["total_employees", *_ADDITIVE_MEASURES]
                )
            )
        )
        state.replace(_TOTALS, _finalize_mart(totals))

    def read(self) -> DataFrame:
        return self._state.read(_TOTALS).drop("rows_with_gross", "rows_with_net")

    def _enter(self, deltas: DataFrame) -> DataFrame:
        """Append the batch's entries to the ledger and return them with their headcount deltas."""
        state = self._state
        deltas_with_year = skew_safe_lookup(deltas, state.read(_CALENDAR), "period_id")
        entries, years = self._ledger.append(_entries(deltas_with_year))
        affected_keys = broadcast_if_small(entries.select(*_LEDGER_KEYS))
        balances = (
            join_on(
                self._ledger.read(years),
                affected_keys,
                _LEDGER_KEYS,
                "left_semi",
                null_safe=True,
            )
            .groupBy(*_LEDGER_KEYS)
            .agg(F.sum("total_transactions").alias("balance"))
        )
        is_paid = F.col("balance") > 0
        was_paid = F.col("balance") > F.col("total_transactions")
        headcount_delta = F.when(
            F.isnotnull("employee_id"), is_paid.cast("int") - was_paid.cast("int")
        ).otherwise(0)
        return join_on(entries, balances, _LEDGER_KEYS, null_safe=True).withColumn(
            "total_employees", headcount_delta
        )


def _entries(deltas: DataFrame) -> DataFrame:
    """Aggregate signed payment deltas into one ledger entry per employee and year."""
    sign = F.col("sign")
    return deltas.groupBy(*_LEDGER_KEYS).agg(
        F.sum(sign).alias("total_transactions"),
        sum_amount(sign * F.col("gross_pay_usd")).alias("total_gross_usd"),
        sum_amount(sign * F.col("net_pay_usd")).alias("total_net_usd"),
        F.sum(F.when(F.isnotnull("gross_pay_usd"), sign)).alias("rows_with_gross"),
        F.sum(F.when(F.isnotnull("net_pay_usd"), sign)).alias("rows_with_net"),
    )


def _aggregate_balances(entries: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).cast(entries.schema[name].dataType).alias(name)
        for name in _ADDITIVE_MEASURES
    )
    return entries.groupBy(*_LEDGER_KEYS).agg(*sum_exprs)


def _finalize_mart(totals: DataFrame) -> DataFrame:
    """Derive the mart's columns and drop empty groups. A total with no non-null amounts left is null."""
    gross = F.when(F.col("rows_with_gross") > 0, F.col("total_gross_usd")).cast(
        TOTAL_TYPE
    )
    net = F.when(F.col("rows_with_net") > 0, F.col("total_net_usd")).cast(TOTAL_TYPE)
    return totals.filter("total_transactions > 0").withColumns(
        {
            "total_gross_usd": gross,
            "total_net_usd": net,
            "avg_net_pay_usd": ratio(net, "rows_with_net"),
            "total_deductions_usd": gross - net,
        }
    )
