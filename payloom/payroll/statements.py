"""Employee pay statements. Unlike the marts, these deduplicate payments before aggregating."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.money import TOTAL_TYPE, sum_amount, sum_amount_or_zero
from payloom.models.staging import StagedTables, filter_successful
from payloom.operators.joins import lookup
from payloom.operators.skew import broadcast_if_small, in_one_shuffle
from payloom.schemas import AMOUNT_COLUMNS
from payloom.sources.warehouse import Warehouse

STATEMENTS_TABLE = "statements/annual"

# Maps each statement measure to the source column it sums.
_MEASURE_COLUMNS = {
    "gross_usd": "gross_pay_usd",
    "deductions_usd": "deductions_usd",
    "net_usd": "net_pay_usd",
}


def _measure_totals() -> list[Column]:
    return [
        sum_amount_or_zero(column).alias(measure)
        for measure, column in _MEASURE_COLUMNS.items()
    ]


def _successful_payments(transactions: DataFrame) -> DataFrame:
    """Return successful payments with an employee ID, selecting the columns used for deduplication."""
    return (
        filter_successful(transactions)
        .filter("employee_id IS NOT NULL")
        .select("transaction_id", "employee_id", "period_id", *AMOUNT_COLUMNS)
    )


def _distinct_payments(transactions: DataFrame) -> DataFrame:
    return _successful_payments(transactions).distinct()


def _apply_per_employee(
    transactions: DataFrame,
    period_attributes: DataFrame,
    work: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `work` per employee to deduplicated successful payments joined with their period attributes.

    Nearly all payments to a pooled account are distinct, so partial aggregation does not reduce them. These hot
    keys are repartitioned by transaction ID, which co-locates duplicates, with a task count based on row count.
    """

    def join_and_apply(df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
        return work(
            lookup(
                deduplicated_df,
                period_attributes,
                ["period_id"],
                "inner",
                keyed_like=_successful_payments(df),
            )
        )

    return in_one_shuffle(
        transactions,
        "employee_id",
        lambda df: join_and_apply(df, _distinct_payments(df)),
        hot=lambda df: join_and_apply(
            df, in_one_shuffle(df, "transaction_id", _distinct_payments)
        ),
    )


def year_to_date(transactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date gross pay, deductions and net pay for each employee."""
    period_months = (
        periods.dropna(subset=["period_year", "period_month"])
        .groupBy("period_id")
        .agg(F.min(F.struct("period_year", "period_month")).alias("earliest"))
        .select("period_id", "earliest.*")
    )
    ytd_window = Window.partitionBy("employee_id", "period_year").orderBy(
        "period_month"
    )

    def compute_ytd_totals(payments: DataFrame) -> DataFrame:
        return (
            payments.groupBy("employee_id", "period_year", "period_month")
            .agg(*_measure_totals())
            .withColumns(
                {
                    f"ytd_{measure}": F.sum(measure).over(ytd_window).cast(TOTAL_TYPE)
                    for measure in _MEASURE_COLUMNS
                }
            )
        )

    return _apply_per_employee(transactions, period_months, compute_ytd_totals)


def yearly_statements(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Build a statement per known employee and year, with totals and a line per calendar period with payments."""
    period_years = (
        periods.groupBy("period_id")
        .agg(F.min("period_year").alias("period_year"))
        .dropna()
    )
    employee_names = broadcast_if_small(
        employees.groupBy("employee_id").agg(F.min("full_name").alias("full_name"))
    )
    period_lines = F.sort_array(
        F.collect_list(F.struct("period_id", "payment_count", "net_usd"))
    )

    def build_statements(payments: DataFrame) -> DataFrame:
        return (
            payments.groupBy("employee_id", "period_year", "period_id")
            .agg(F.count("*").alias("payment_count"), *_measure_totals())
            .groupBy("employee_id", "period_year")
            .agg(
                *(sum_amount(measure).alias(measure) for measure in _MEASURE_COLUMNS),
                period_lines.alias("period_lines"),
            )
            .join(employee_names, "employee_id")
            .select(
                "employee_id",
                "period_year",
                "full_name",
                *_MEASURE_COLUMNS,
                "period_lines",
            )
        )

    return _apply_per_employee(transactions, period_years, build_statements)


def employee_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's monthly and year-to-date pay from the full load."""
    staged = StagedTables(spark, data_dir)
    return year_to_date(staged.transactions, staged.periods)


def annual_pay_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the annual pay statements table, partitioned by year."""
    staged = StagedTables(spark, data_dir)
    statements = yearly_statements(
        staged.transactions, staged.employees, staged.periods
    )
    return Warehouse(spark, output_dir).replace(
        STATEMENTS_TABLE, statements, partition_by=["period_year"]
    )
