"""Aggregations based on bounded-size sketches, which avoid shuffling individual payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.columns import alias_columns, case_by_key
from payloom.models.enriched import with_attributes
from payloom.models.staging import StagedTables, filter_successful
from payloom.operators.joins import lookup
from payloom.sources.scratch import materialize
from payloom.sources.warehouse import Warehouse

HEADCOUNT_SKETCHES_TABLE = "sketches/monthly_headcount"
ESTIMATED_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Hash buckets per period, as a multiple of the number of payees that can exceed the frequency threshold.
_COUNTERS_PER_PAYEE = 10

_COUNTRY_MONTH_KEYS = ["country_code", "period_year", "period_month"]

# Maps grouping ID to grain. Each set bit marks a rolled-up key in _COUNTRY_MONTH_KEYS.
_GRAINS = {0b000: "month", 0b001: "year", 0b011: "country", 0b111: "all"}


def headcount_sketches(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count successful payments and build a mergeable HLL sketch of their payees by country and month."""
    payments = filter_successful(transactions).filter("employee_id IS NOT NULL")
    # Hash the ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("employee_id"), _HLL_REGISTER_BITS)
    return (
        with_attributes(payments, employees, periods, _COUNTRY_MONTH_KEYS)
        .groupBy(*_COUNTRY_MONTH_KEYS)
        .agg(F.count("*").alias("transaction_count"), sketch.alias("sketch"))
    )


def roll_up_headcount(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct headcount by month, year, country and overall."""
    measures = {
        "transaction_count": F.sum("transaction_count"),
        "approx_headcount": F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    }
    return (
        sketches.rollup(*_COUNTRY_MONTH_KEYS)
        .agg(F.grouping_id().alias("level"), *alias_columns(measures))
        .select(
            case_by_key("level", _GRAINS).alias("grain"),
            *_COUNTRY_MONTH_KEYS,
            *measures
        )
    )


def estimate_pay_quantiles(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Estimate net pay percentiles by country. Each is an observed amount with at most 0.05% rank error."""
    quantiles = [percent / 100 for percent in ESTIMATED_PERCENTILES]
    percentile_map = F.map_from_arrays(F.lit(list(ESTIMATED_PERCENTILES)), "amounts")
    return (
        with_attributes(
            filter_successful(transactions), employees, periods, ["country_code"]
        )
        .groupBy("country_code")
        .agg(
            F.count("net_pay_usd").alias("transaction_count"),
            F.percentile_approx("net_pay_usd", quantiles, _QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("*", F.explode(percentile_map).alias("percentile", "net_pay_usd"))
        .select("country_code", "percentile", "transaction_count", "net_pay_usd")
    )


def find_frequent_payees(
    transactions: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Find heavy hitters: employees with more than `1 / share_denominator` of a period's transactions.

    The first pass hashes payees into a fixed number of buckets per period. A heavy hitter's bucket must
    also exceed the threshold, so the second pass counts only the few payees in those buckets. As a
    result, `approx_rows` is exact.
    """
    bucket = F.pmod(
        F.xxhash64("employee_id"), F.lit(share_denominator * _COUNTERS_PER_PAYEE)
    )
    payments = (
        transactions.select("period_id", "employee_id")
        .dropna()
        .withColumn("counter", bucket)
    )
    exceeds_threshold = F.col("count") * share_denominator > F.col("period_rows")
    candidate_buckets = materialize(
        payments.groupBy("period_id", "counter")
        .count()
        .withColumn("period_rows", F.sum("count").over(Window.partitionBy("period_id")))
        .filter(exceeds_threshold)
        .drop("count")
    )
    return (
        lookup(payments, candidate_buckets, ["period_id", "counter"], "inner")
        .groupBy("period_id", "employee_id", "period_rows")
        .count()
        .filter(exceeds_threshold)
        .withColumnRenamed("count", "approx_rows")
    )


def approx_headcount_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the full load's monthly headcount sketches and roll them up to every grain."""
    staged = StagedTables(spark, data_dir)
    sketches = headcount_sketches(staged.transactions, staged.employees, staged.periods)
    return roll_up_headcount(
        Warehouse(spark, output_dir).replace(HEADCOUNT_SKETCHES_TABLE, sketches)
    )


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate net pay percentiles by country over the entire payment history."""
    staged = StagedTables(spark, data_dir)
    return estimate_pay_quantiles(staged.transactions, staged.employees, staged.periods)


def frequent_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payees with more than 1% of a period's transactions in the full load."""
    return find_frequent_payees(StagedTables(spark, data_dir).transactions)
