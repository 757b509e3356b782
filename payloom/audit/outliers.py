"""Per-employee pay outlier detection using the median and median absolute deviation (MAD)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.money import CENT, to_cents
from payloom.models.staging import StagedTables, filter_successful
from payloom.operators.joins import lookup
from payloom.operators.ordered import exact_percentiles
from payloom.operators.skew import split_hot_keys
from payloom.sources.scratch import materialize

MIN_PAYMENTS = 5
MAD_THRESHOLD = 5

_MEDIAN_TYPE = "decimal(13,3)"
_DEVIATION_TYPE = "decimal(15,4)"


def find_pay_outliers(transactions: DataFrame) -> DataFrame:
    """Return successful payments more than five MADs from the employee's median net pay."""
    payments = filter_successful(transactions).select(
        "transaction_id", "employee_id", "net_pay_usd"
    )
    payments_with_stats = split_hot_keys(
        payments.filter("employee_id IS NOT NULL"),
        ["employee_id"],
        ordinary=_compute_medians_by_window,
        hot=_compute_medians_for_skewed_keys,
    )
    is_outlier = _absolute_deviation() > F.col("median_deviation_usd") * MAD_THRESHOLD
    return payments_with_stats.filter(
        (F.col("row_count") >= MIN_PAYMENTS) & is_outlier
    ).drop("row_count")


def _absolute_deviation() -> Column:
    return F.abs(F.col("net_pay_usd") - F.col("median_net_usd"))


def _compute_medians_by_window(payments: DataFrame) -> DataFrame:
    """Compute the median and MAD in a single shuffle for non-skewed employee keys.

    Spark's median returns a double. Computing it in cents keeps it exact, since doubles represent
    halves and quarters exactly.
    """

    def cents_to_usd(cents_col: str) -> Column:
        return (F.col(cents_col) * 4).cast("bigint") * (CENT / 4)

    employee_window = Window.partitionBy("employee_id")
    return (
        payments.withColumn("cents", to_cents("net_pay_usd"))
        .withColumns(
            {
                "row_count": F.count("cents").over(employee_window),
                "middle": F.median("cents").over(employee_window),
            }
        )
        .withColumn(
            "spread",
            F.median(F.abs(F.col("cents") - F.col("middle"))).over(employee_window),
        )
        .select(
            *payments.columns,
            "row_count",
            cents_to_usd("middle").cast(_MEDIAN_TYPE).alias("median_net_usd"),
            cents_to_usd("spread").cast(_DEVIATION_TYPE).alias("median_deviation_usd"),
        )
    )


def _compute_medians_for_skewed_keys(payments: DataFrame) -> DataFrame:
    """Compute the median and MAD for skewed keys (pooled accounts) that are too large for a single task."""
    payments = materialize(payments)

    def with_median(
        df: DataFrame, amount: Column, output_col: str, data_type: str
    ) -> DataFrame:
        medians = exact_percentiles(
            df.withColumn("amount", amount), ["employee_id"], "amount", {output_col: 50}
        )
        medians = materialize(
            medians.withColumn(output_col, F.col(output_col).cast(data_type))
        )
        return lookup(
            df.drop("row_count"), medians, ["employee_id"], keyed_like=payments
        )

    payments_with_median = with_median(
        payments, F.col("net_pay_usd"), "median_net_usd", _MEDIAN_TYPE
    )
    return with_median(
        payments_with_median,
        _absolute_deviation(),
        "median_deviation_usd",
        _DEVIATION_TYPE,
    )


def pay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually high and low payments in the full load."""
    return find_pay_outliers(StagedTables(spark, data_dir).transactions)
