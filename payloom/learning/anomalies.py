"""Unsupervised anomaly ranking of payments for fraud investigation, based on pattern frequency.

A payment's pattern is its binned amount, deductions, timing, currency and payee features. Bin frequencies
are learned separately for regular and off-cycle periods. Scores measure surprisal in bits: a feature adds
one bit for each halving of its bin's frequency relative to the most frequent bin, and the combination adds
one for each halving relative to the frequency expected if the features were independent.

An unknown payee is itself a feature, and such payments are compared with the geometric mean salary and all
payout currencies. Other missing values are treated as neutral; the data quality tests catch those.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.codes import (
    PAYOUT_CURRENCIES,
    is_regular_period,
    payout_currency,
)
from payloom.functions.columns import null_to_false
from payloom.functions.money import is_unbalanced, ratio
from payloom.functions.times import days_between
from payloom.models.staging import StagedTables
from payloom.operators.joins import lookup
from payloom.payroll.calculation import PAYMENTS_PER_YEAR
from payloom.schemas import LOADED_AT
from payloom.sources.scratch import materialize

ANOMALY_FEATURES = (
    "amount",
    "deductions",
    "balance",
    "days_from_pay_date",
    "time_of_day",
    "currency",
    "payee",
)

_PATTERN_COLUMNS = ("off_cycle", *ANOMALY_FEATURES)

# Fraud tends to overpay, so amounts above the most frequent bin score this many extra bits per doubling.
_BITS_PER_DOUBLING = 2


def _bucketize(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Bin `value` into `num_bins` equal-width bins from `low` to `high`, plus underflow and overflow bins."""
    return F.width_bucket(value, F.lit(low), F.lit(high), num_bins)


def with_binned_features(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Add the binned features and an `off_cycle` flag, returning one row per staged transaction.

    Bin edges keep typical values well inside a bin: a twelfth of the salary, deductions of zero
    or 15 to 30%, and processing on the pay date. Amounts are binned on a log2 scale.
    """
    country = F.max("country_code")
    employee_dim = employees.groupBy("employee_id").agg(
        F.max("salary_usd").alias("salary_usd"),
        F.when(country.isNotNull(), payout_currency(country)).alias("home_currency"),
        F.lit(True).alias("is_known"),
    )
    calendar = periods.groupBy("period_id").agg(
        F.min("pay_date").alias("pay_date"), (~is_regular_period()).alias("off_cycle")
    )
    enriched = lookup(transactions, employee_dim, ["employee_id"])
    gross = F.col("gross_pay_usd")
    geometric_mean_salary = employees.agg(F.exp(F.avg(F.log("salary_usd")))).scalar()
    salary = F.when(F.col("salary_usd") > 0, F.col("salary_usd")).otherwise(
        geometric_mean_salary
    )
    log2_pay_ratio = F.log2(ratio(gross, salary) * PAYMENTS_PER_YEAR)
    currency_code = F.col("currency_code")
    currency_category = (
        F.when(~currency_code.isin(*PAYOUT_CURRENCIES.values()), "unused")
        .when(currency_code != F.col("home_currency"), "foreign")
        .when(currency_code == F.col("home_currency"), "home")
    )
    return lookup(enriched, calendar, ["period_id"], keyed_like=transactions).select(
        *transactions.columns,
        null_to_false(F.col("off_cycle")).alias("off_cycle"),
        F.when(gross <= 0, -1)
        .otherwise(_bucketize(log2_pay_ratio, -6.5, 6.5, 13))
        .alias("amount"),
        _bucketize(ratio("deductions_usd", gross), -0.015, 0.945, 6).alias(
            "deductions"
        ),
        is_unbalanced().alias("balance"),
        _bucketize(
            F.asinh(days_between("pay_date", "processed_at")), -6.5, 6.5, 13
        ).alias("days_from_pay_date"),
        _bucketize(F.hour("processed_at"), 0, 24, 4).alias("time_of_day"),
        currency_category.alias("currency"),
        null_to_false(F.col("is_known")).alias("payee"),
    )


def _with_surprisal(pattern_counts: DataFrame) -> DataFrame:
    """Add a `surprises` struct with the surprisal, in bits, of each feature and of their combination."""

    def count_by(*features: str) -> Column:
        return F.sum("count").over(Window.partitionBy("off_cycle", *features))

    def compute_surprisal(feature: str) -> Column:
        frequency = F.when(F.isnotnull(feature), F.col(f"shares.{feature}"))
        modal_bin = F.max(F.struct(frequency.alias("share"), feature)).over(
            Window.partitionBy("off_cycle")
        )
        bits = F.log2(modal_bin["share"] / frequency)
        if feature == "amount":
            bits += (
                F.greatest(F.col(feature) - modal_bin[feature], F.lit(0))
                * _BITS_PER_DOUBLING
            )
        return F.zeroifnull(bits).alias(feature)

    frequencies = F.struct(
        *(
            (count_by(feature) / count_by()).alias(feature)
            for feature in ANOMALY_FEATURES
        )
    )
    expected_count = count_by() * math.prod(
        F.col(f"shares.{feature}") for feature in ANOMALY_FEATURES
    )
    combination_bits = F.greatest(
        F.log2(expected_count / F.col("count")), F.lit(0.0)
    ).alias("combination")
    return (
        pattern_counts.repartition("off_cycle")
        .withColumn("shares", frequencies)
        .withColumn(
            "surprises",
            F.struct(*map(compute_surprisal, ANOMALY_FEATURES), combination_bits),
        )
    )


def score_patterns(payments: DataFrame) -> DataFrame:
    """Return each pattern's `anomaly_score`, the `anomaly_rank` of its payments, and the `main_reason`.

    Every feature has a fixed number of bins, so the windows process fewer than 600,000 rows (one per
    pattern) regardless of the number of payments.
    """
    contributions = {
        reason: F.col(f"surprises.{reason}")
        for reason in (*ANOMALY_FEATURES, "combination")
    }
    reasons = (
        F.struct(bits.alias("bits"), F.lit(reason).alias("reason"))
        for reason, bits in contributions.items()
    )
    rank_window = Window.orderBy(F.desc("anomaly_score"))
    tie_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        _with_surprisal(payments.groupBy(*_PATTERN_COLUMNS).count())
        .withColumn("anomaly_score", sum(contributions.values()))
        .select(
            *_PATTERN_COLUMNS,
            "anomaly_score",
            (
                F.sum("count").over(rank_window) - F.sum("count").over(tie_window) + 1
            ).alias("anomaly_rank"),
            F.when(F.col("anomaly_score") > 0, F.greatest(*reasons)["reason"]).alias(
                "main_reason"
            ),
        )
    )


def rank_anomalies(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return every staged transaction with its score, rank (1 is most anomalous) and top contributor.

    Payments with the same score share a rank, and `main_reason` is null when the score is 0.
    """
    payments = with_binned_features(transactions.drop(LOADED_AT), employees, periods)
    return lookup(
        payments,
        materialize(score_patterns(payments)),
        _PATTERN_COLUMNS,
        null_safe=True,
    ).drop(*_PATTERN_COLUMNS)


def payment_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the payments in the full load by anomaly score."""
    staged = StagedTables(spark, data_dir)
    return rank_anomalies(staged.transactions, staged.employees, staged.periods)
