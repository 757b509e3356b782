"""The two marts over successful payments. Unmatched employees and periods are grouped under null keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.columns import alias_columns
from payloom.functions.money import ratio, sum_amount
from payloom.models.staging import StagedTables
from payloom.models.subtotals import employee_subtotals, paid_subtotals
from payloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """An aggregation of the fact table, with measures defined over the per-employee subtotals."""

    name: str
    keys: tuple[str, ...]
    measures: Callable[[], dict[str, Column]]

    @property
    def table(self) -> str:
        return f"marts/{self.name}"

    def from_enriched(self, enriched: DataFrame) -> DataFrame:
        """Build the mart from an existing fact table."""
        return self._sum_up(
            employee_subtotals(enriched.filter("is_successful"), self.keys)
        )

    def from_staged(
        self, transactions: DataFrame, employees: DataFrame, periods: DataFrame
    ) -> DataFrame:
        """Build the same result as `from_enriched` directly from the staged tables."""
        return self._sum_up(paid_subtotals(transactions, employees, periods, self.keys))

    def _sum_up(self, subtotals: DataFrame) -> DataFrame:
        return subtotals.groupBy(*self.keys).agg(*alias_columns(self.measures()))


def _average_net() -> Column:
    return ratio(F.sum("net"), F.sum("payments_with_net"))


def _monthly_measures() -> dict[str, Column]:
    return {
        "headcount": F.count("employee_id"),
        "transaction_count": F.sum("payments"),
        "total_gross_usd": sum_amount("gross"),
        "total_deductions_usd": sum_amount("deductions"),
        "total_net_usd": sum_amount("net"),
        "avg_net_pay_usd": _average_net(),
        "min_net_pay_usd": F.min("least_net"),
        "max_net_pay_usd": F.max("greatest_net"),
    }


def _yearly_measures() -> dict[str, Column]:
    return {
        "total_employees": F.count("employee_id"),
        "total_transactions": F.sum("payments"),
        "total_gross_usd": sum_amount("gross"),
        "total_net_usd": sum_amount("net"),
        "avg_net_pay_usd": _average_net(),
        "total_deductions_usd": sum_amount("gross") - sum_amount("net"),
    }


PAYROLL_SUMMARY = Mart(
    "payroll_summary",
    ("period_year", "period_month", "country_code", "department"),
    _monthly_measures,
)
COUNTRY_TOTALS = Mart(
    "country_totals", ("country_code", "period_year"), _yearly_measures
)
MARTS = (PAYROLL_SUMMARY, COUNTRY_TOTALS)


def _build_mart(
    mart: Mart, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    staged = StagedTables(spark, data_dir)
    mart_df = mart.from_staged(staged.transactions, staged.employees, staged.periods)
    return Warehouse(spark, output_dir).replace(mart.table, mart_df)


def payroll_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write headcount and pay metrics by month, country and department.

    Periods last 30 days, so two can have the same month label, in which case they are aggregated together.
    """
    return _build_mart(PAYROLL_SUMMARY, spark, data_dir, output_dir)


def country_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write employee counts, payment counts and pay metrics by country and year.

    Deductions here are gross minus net, whereas the monthly mart sums the source's deduction amounts.
    """
    return _build_mart(COUNTRY_TOTALS, spark, data_dir, output_dir)
