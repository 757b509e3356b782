"""Pay distribution reports. Ranks and percentiles are exact and avoid sorting a country in a single task."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.columns import integer_divide
from payloom.functions.money import TOTAL_TYPE, ratio, sum_amount
from payloom.models.enriched import with_attributes
from payloom.models.staging import StagedTables, filter_successful
from payloom.models.subtotals import paid_subtotals
from payloom.operators.joins import lookup
from payloom.operators.ordered import (
    amount_distribution,
    exact_percentiles,
    percentile_of,
)
from payloom.session import shuffle_partitions
from payloom.sources.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90)

_COUNTRY_YEAR_KEYS = ["country_code", "period_year"]
_PEER_GROUP_KEYS = ["country_code", "department"]


def rank_top_earners(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top `places` employees by net pay per country and year, with their share of the total.

    Employees are first ranked within hash shards. Only each shard's top rows, which also carry the shard
    total, are shuffled for the final ranking.
    """
    num_shards = F.lit(shuffle_partitions(transactions.sparkSession))
    sort_order = (F.desc("net"), "employee_id")
    shard_window = Window.partitionBy(*_COUNTRY_YEAR_KEYS, "shard")
    country_window = Window.partitionBy(*_COUNTRY_YEAR_KEYS)
    top_per_shard = (
        paid_subtotals(transactions, employees, periods, _COUNTRY_YEAR_KEYS)
        .dropna(subset=["employee_id", "net"])
        .withColumn("shard", F.pmod(F.xxhash64("employee_id"), num_shards))
        .withColumns(
            {
                "shard_place": F.row_number().over(shard_window.orderBy(*sort_order)),
                "shard_net": F.sum("net").over(shard_window),
            }
        )
        .filter(F.col("shard_place") <= places)
    )
    country_net = F.sum(F.when(F.col("shard_place") == 1, F.col("shard_net"))).over(
        country_window
    )
    return top_per_shard.select(
        *_COUNTRY_YEAR_KEYS,
        F.row_number().over(country_window.orderBy(*sort_order)).alias("place"),
        "employee_id",
        F.col("net").cast(TOTAL_TYPE).alias("total_net_usd"),
        F.col("payments_with_net").alias("transaction_count"),
        ratio("net", country_net).alias("share_of_net"),
    ).filter(F.col("place") <= places)


def percentiles_of_net_pay(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute interpolated net pay percentiles for successful payments by year, country and department."""
    group_keys = ["period_year", *_PEER_GROUP_KEYS]
    percentile_cols = {f"p{percent}_usd": percent for percent in PERCENTILES}
    payments = with_attributes(
        filter_successful(transactions), employees, periods, group_keys
    )
    return (
        exact_percentiles(payments, group_keys, "net_pay_usd", percentile_cols)
        .withColumnRenamed("row_count", "transaction_count")
        .withColumns({name: F.col(name).cast("double") for name in percentile_cols})
    )


def position_salaries(employees: DataFrame) -> DataFrame:
    """Rank each active employee's salary within their country and department. Ties share a rank."""
    salaried = employees.filter("is_active AND salary_usd > 0")
    salaries = salaried.select(
        "employee_id", *_PEER_GROUP_KEYS, "salary_usd"
    ).distinct()
    distribution = materialize(
        amount_distribution(salaries, _PEER_GROUP_KEYS, "salary_usd")
    )
    medians = distribution.groupBy(*_PEER_GROUP_KEYS).agg(
        percentile_of("salary_usd", 50).alias("median")
    )
    with_counts = lookup(
        salaries,
        distribution,
        [*_PEER_GROUP_KEYS, "salary_usd"],
        null_safe=True,
        keyed_like=salaried,
    )
    peer_count = F.col("group_total")
    cumulative_count = F.col("running")
    return lookup(
        with_counts, medians, _PEER_GROUP_KEYS, null_safe=True, keyed_like=salaried
    ).select(
        *salaries.columns,
        peer_count.alias("peer_count"),
        (peer_count - cumulative_count + 1).alias("salary_rank"),
        (cumulative_count / peer_count).alias("share_at_or_below"),
        ratio("salary_usd", "median").alias("ratio_to_median"),
    )


def measure_inequality(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute the Gini coefficient and top-decile share of employee gross pay by country and year.

    The sum of pairwise differences is derived from ranks: each employee's total is added once for every
    lower total and subtracted once for every higher one.
    """
    gross, frequency, cumulative_count, group_size = map(
        F.col, ("gross", "copies", "running", "group_total")
    )
    totals = (
        paid_subtotals(transactions, employees, periods, _COUNTRY_YEAR_KEYS)
        .filter("employee_id IS NOT NULL AND gross > 0")
        .withColumn("gross", gross.cast(TOTAL_TYPE))
    )
    num_below = cumulative_count - frequency
    num_above = group_size - cumulative_count
    decile_size = integer_divide(group_size + 9, 10)
    num_in_top_decile = F.greatest(
        F.lit(0), F.least(frequency, decile_size - num_above)
    )
    total_gross = sum_amount(gross * frequency)
    pairwise_diff_sum = F.sum(gross * frequency * (num_below - num_above))
    return (
        amount_distribution(totals, _COUNTRY_YEAR_KEYS, "gross")
        .groupBy(*_COUNTRY_YEAR_KEYS)
        .agg(
            F.sum(frequency).alias("employee_count"),
            total_gross.alias("total_gross_usd"),
            ratio(pairwise_diff_sum, total_gross * F.sum(frequency)).alias("gini"),
            ratio(F.sum(gross * num_in_top_decile), total_gross).alias(
                "top_tenth_share"
            ),
        )
    )


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten highest-paid employees per country and year in the full load."""
    staged = StagedTables(spark, data_dir)
    return rank_top_earners(staged.transactions, staged.employees, staged.periods)


def net_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net pay percentiles for the full load. The marts only provide mean, min and max."""
    staged = StagedTables(spark, data_dir)
    return percentiles_of_net_pay(staged.transactions, staged.employees, staged.periods)


def salary_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each active employee's salary rank within their peer group for the full load."""
    return position_salaries(StagedTables(spark, data_dir).employees)


def pay_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual gross pay inequality by country for the full load."""
    staged = StagedTables(spark, data_dir)
    return measure_inequality(staged.transactions, staged.employees, staged.periods)
