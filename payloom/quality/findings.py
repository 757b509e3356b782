"""Reports of the values and rows that fail data quality checks, for use in correcting the data."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.columns import any_of, names_of_true_conditions
from payloom.models.staging import StagedTables
from payloom.operators.joins import with_match_flag, lookup, union_all
from payloom.quality.checks import (
    AcceptedValues,
    Check,
    Models,
    NotNull,
    Unique,
    describe_checks,
    failing_values,
    failing_values_by_check,
)
from payloom.quality.suite import DECLARED_CHECKS, build_models_for_checks
from payloom.schemas import LOADED_AT


def find_duplicate_values(
    models: Models, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return values that fail a uniqueness check. A version_count of 1 means the rows are exact duplicates.

    Duplicates are first detected on the checked column alone; only matching rows are then compared in full.
    """

    def summarize_duplicates(check: Check, values: DataFrame) -> DataFrame:
        df = models[check.model].drop(LOADED_AT)
        return (
            lookup(df, values, [check.column], "left_semi")
            .groupBy(*df.columns)
            .count()
            .groupBy(F.col(check.column).cast("string").alias("value"))
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
            .select(
                F.lit(check.model).alias("model"),
                F.lit(check.column).alias("column_name"),
                "*",
            )
        )

    duplicates = failing_values_by_check(
        models, [check for check in checks if isinstance(check, Unique)]
    )
    return union_all(
        summarize_duplicates(check, values) for check, values in duplicates.items()
    )


def find_missing_values(
    models: Models, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """List the null columns of each row that fails a not-null check, keyed by its model's first column."""
    null_conditions: dict[str, dict[str, Column]] = defaultdict(dict)
    for check in checks:
        if isinstance(check, NotNull):
            null_conditions[check.model][check.column] = check.is_suspect()

    def find_rows_with_nulls(model: str) -> DataFrame:
        df = models[model]
        conditions = null_conditions[model]
        return df.filter(any_of(conditions.values())).select(
            F.lit(model).alias("model"),
            F.col(df.columns[0]).alias("record_id"),
            names_of_true_conditions(conditions).alias("null_columns"),
        )

    return union_all(map(find_rows_with_nulls, null_conditions))


def find_unaccepted_values(
    models: Models, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return values that fail an accepted-values check, with the row count of each."""
    selected = [check for check in checks if isinstance(check, AcceptedValues)]
    return (
        failing_values(models, selected)
        .select(*describe_checks(selected), "value", "row_count")
        .drop("test")
    )


def find_orphans(
    transactions: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return transactions that reference a nonexistent employee or period. Null foreign keys are ignored."""
    flagged_df = with_match_flag(
        transactions, employees, "employee_id", "known_employee"
    )
    return (
        with_match_flag(
            flagged_df, periods, "period_id", "known_period", keyed_like=transactions
        )
        .select(
            "transaction_id",
            "employee_id",
            "period_id",
            "net_pay_usd",
            (F.isnotnull("employee_id") & ~F.col("known_employee")).alias(
                "unknown_employee"
            ),
            (F.isnotnull("period_id") & ~F.col("known_period")).alias("unknown_period"),
        )
        .filter("unknown_employee OR unknown_period")
    )


def duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids and emails in the full load, distinguishing exact duplicates from conflicts."""
    return find_duplicate_values(build_models_for_checks(spark, data_dir))


def missing_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employees and transactions in the full load that are missing a required value."""
    return find_missing_values(build_models_for_checks(spark, data_dir))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown country codes and statuses in the full load."""
    return find_unaccepted_values(build_models_for_checks(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions in the full load that reference an unknown employee or pay period."""
    staged = StagedTables(spark, data_dir)
    return find_orphans(staged.transactions, staged.employees, staged.periods)
