"""Currency revaluation: payroll in payout currencies and FX gains or losses since the pay date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.casts import strict_cast
from payloom.functions.codes import PENDING, PROCESSED, has_status
from payloom.functions.money import CENT, sum_amount_or_zero
from payloom.incremental.upsert import current_transactions
from payloom.models.staging import StagedTables
from payloom.operators.joins import lookup
from payloom.schemas import LOADED_AT
from payloom.sources.scratch import materialize

_RATE = "decimal(25,6)"
_FOREIGN_TOTAL = "decimal(32,2)"
_WHOLE = "decimal(38,0)"

# Date bucket width for the range join. Each payment is compared against at most this many rates.
_DATE_BUCKET_DAYS = 8


def build_rate_intervals(quotes: DataFrame) -> DataFrame:
    """Build each rate's validity interval, from its quote date (`first_day`) until the next quote (`last_day`).

    Only positive rates are used. Quotes for the same currency and day are deduplicated by latest load time,
    then highest rate. Each currency's last interval extends to the latest quote date across all currencies.
    """
    valid_quotes = quotes.select(
        F.upper("currency_code").alias("currency_code"),
        strict_cast("rate_date", "date").alias("first_day"),
        F.col("units_per_usd").try_cast(_RATE).alias("rate"),
        LOADED_AT,
    ).filter("currency_code IS NOT NULL AND first_day IS NOT NULL AND rate > 0")
    latest_date = valid_quotes.agg(F.max("first_day")).scalar()
    next_quote_date = F.lead("first_day").over(
        Window.partitionBy("currency_code").orderBy("first_day")
    )
    return (
        valid_quotes.groupBy("currency_code", "first_day")
        .agg(F.max(F.struct(LOADED_AT, "rate"))["rate"].alias("rate"))
        .withColumn("last_day", F.coalesce(F.date_sub(next_quote_date, 1), latest_date))
    )


def revalue(payments: DataFrame, periods: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate net pay, payout at the pay-date rate and USD cost by currency, pay date and status.

    Processed payments are costed at the processing-date rate and pending payments at the latest rate. Payments
    missing either date or either rate are counted as unrated and excluded from all amounts.
    """
    date_buckets = F.sequence(_date_bucket("first_day"), _date_bucket("last_day"))
    rates = materialize(
        build_rate_intervals(quotes).withColumn("stretch", F.explode(date_buckets))
    )
    latest_date = F.lit(rates.agg(F.max("last_day").cast("string")).first()[0]).cast(
        "date"
    )

    def with_rate(df: DataFrame, rate_date: Column, output_col: str) -> DataFrame:
        dated = df.withColumn(
            "day", F.when(rate_date > latest_date, latest_date).otherwise(rate_date)
        )
        in_interval = F.col("day").between(F.col("first_day"), F.col("last_day"))
        join_keys = ["currency_code", "stretch"]
        joined = lookup(
            dated.withColumn("stretch", _date_bucket("day")),
            rates,
            join_keys,
            condition=in_interval,
        )
        return joined.select(*df.columns, F.col("rate").alias(output_col))

    pay_dates = periods.groupBy("period_id").agg(F.min("pay_date").alias("pay_date"))
    is_eligible = has_status(PROCESSED, PENDING) & F.isnotnull("net_pay_usd")
    eligible_payments = lookup(payments.filter(is_eligible), pay_dates, ["period_id"])
    cost_date = F.when(has_status(PENDING), latest_date).otherwise(
        F.to_date("processed_at")
    )
    is_rated = F.isnotnull("cost")
    return (
        with_rate(
            with_rate(eligible_payments, F.col("pay_date"), "payout_rate"),
            cost_date,
            "cost_rate",
        )
        .withColumn(
            "payout", (F.col("net_pay_usd") * F.col("payout_rate")).cast(_FOREIGN_TOTAL)
        )
        .withColumn("cost", _divide_exact(F.col("payout"), F.col("cost_rate")))
        .groupBy("currency_code", "pay_date", "status")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(~is_rated).alias("unrated_count"),
            sum_amount_or_zero("net_pay_usd", where=is_rated).alias("net_usd"),
            _sum_foreign_amount(F.when(is_rated, F.col("payout"))).alias(
                "payout_amount"
            ),
            _sum_foreign_amount(F.col("cost")).alias("cost_usd"),
        )
        .withColumn("gain_usd", F.col("net_usd") - F.col("cost_usd"))
    )


def _sum_foreign_amount(amount: Column) -> Column:
    return F.zeroifnull(F.sum(amount)).cast(_FOREIGN_TOTAL)


def _date_bucket(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / _DATE_BUCKET_DAYS)


def _divide_exact(amount: Column, rate: Column) -> Column:
    """Round `amount / rate` to the cent, avoiding the double rounding Spark's division can cause near a half cent."""
    scaled_rate = (rate * 10**6).cast(_WHOLE)
    dividend = (F.abs(amount) * 200).cast(_WHOLE) * 10**6 + scaled_rate
    divisor = 2 * scaled_rate
    cents = ((dividend - dividend % divisor) / divisor).cast("decimal(32,0)")
    return cents * F.when(amount < 0, -CENT).otherwise(CENT)


def currency_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report processed and pending payroll after all loads in its payout currency, with the FX gain or loss."""
    staged = StagedTables(spark, data_dir)
    payments = current_transactions(staged.transaction_records)
    return revalue(payments, staged.periods, staged.raw("exchange_rates"))
