"""Data quality check types and a runner that evaluates any number of checks in one scan per model.

Every check has two steps: a row filter that selects candidate rows, and a failure condition applied to
their values after counting. A whole suite therefore needs a single aggregation, in which skewed values
(e.g. one found in a third of the rows) are partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import case_by_key, names_of_true_conditions
from payloom.operators.joins import lookup, union_all
from payloom.sources.scratch import materialize
from payloom.sources.tables import small_table

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a model. Subclass it to add a check type."""

    model: str
    column: str

    test: ClassVar[str]
    # If True, count one failure per row; otherwise, one per distinct failing value.
    counts_rows: ClassVar[bool] = False

    def is_suspect(self) -> Column:
        """Return the filter that selects candidate rows for this check."""
        return F.isnotnull(self.column)

    def value_fails(self) -> Column | None:
        """Return the failure condition on `row_count` and `in_parent`, or None if all candidates fail."""
        return None

    @property
    def parent(self) -> tuple[str, str] | None:
        """The referenced model and column used to compute `in_parent`, if any."""
        return None

    @property
    def label(self) -> str:
        return f"{self.test}({self.column})"


@dataclass(frozen=True)
class NotNull(Check):
    """Fails once per row with a null value."""

    test = "not_null"
    counts_rows = True

    def is_suspect(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class Unique(Check):
    """Fails once per duplicated non-null value."""

    test = "unique"

    def value_fails(self) -> Column:
        return F.col("row_count") > 1


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails once per distinct non-null value that is not in `values`."""

    values: tuple[str, ...]

    test = "accepted_values"

    def is_suspect(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationships(Check):
    """Fails once per row whose non-null foreign key has no match in the parent model."""

    parent_model: str
    parent_column: str

    test = "relationships"
    counts_rows = True

    def value_fails(self) -> Column:
        return ~F.col("in_parent")

    @property
    def parent(self) -> tuple[str, str]:
        return self.parent_model, self.parent_column


def failing_values(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and failing value: check_no (index in `checks`), value and row_count."""
    if not checks:
        raise ValueError("No tests are declared")
    conditions = (check.value_fails() for check in checks)
    fail_conditions = {
        i: True if condition is None else condition
        for i, condition in enumerate(conditions)
    }
    model_names = {check.model for check in checks} | {
        check.parent[0] for check in checks if check.parent
    }
    return (
        union_all(
            _values_to_check(name, models[name], checks) for name in sorted(model_names)
        )
        .groupBy("check_no", "value")
        .agg(
            F.count_if(~F.col("in_parent")).alias("row_count"),
            F.bool_or("in_parent").alias("in_parent"),
        )
        .filter(case_by_key("check_no", fail_conditions))
        .drop("in_parent")
    )


def _values_to_check(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Unpivot a model's values for every check that targets it or references it as a parent."""
    stack_rows = []
    for check_no, check in enumerate(checks):
        if check.model == model:
            stack_rows.append(
                (
                    check_no,
                    F.col(check.column).cast("string"),
                    False,
                    check.is_suspect(),
                )
            )
        if check.parent and check.parent[0] == model:
            stack_rows.append(
                (check_no, F.col(check.parent[1]).cast("string"), True, True)
            )
    stacked = F.stack(
        F.lit(len(stack_rows)), *map(F.lit, chain.from_iterable(stack_rows))
    )
    return df.select(stacked.alias("check_no", "value", "in_parent", "wanted")).filter(
        "wanted"
    )


def failing_values_by_check(
    models: Models, checks: Sequence[Check]
) -> dict[Check, DataFrame]:
    """Run the checks once and map each to its failing values, using the original column name and type."""
    failures_df = materialize(failing_values(models, checks))
    return {
        check: failures_df.filter(F.col("check_no") == check_no).select(
            F.col("value")
            .cast(models[check.model].schema[check.column].dataType)
            .alias(check.column)
        )
        for check_no, check in enumerate(checks)
    }


def describe_checks(checks: Sequence[Check]) -> list[Column]:
    """Return expressions that look up model, column_name and test by `check_no`."""
    labels = {
        "model": [check.model for check in checks],
        "column_name": [check.column for check in checks],
        "test": [check.test for check in checks],
    }
    return [
        F.get(F.lit(values), "check_no").alias(name) for name, values in labels.items()
    ]


def run_checks(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check: model, column_name, test, failures and passed."""
    counts_rows = F.col("check_no").isin(
        [i for i, check in enumerate(checks) if check.counts_rows]
    )
    failure_counts = failing_values(models, checks).select(
        "check_no",
        F.when(counts_rows, F.col("row_count")).otherwise(1).alias("failures"),
    )
    zero_counts = small_table(
        failure_counts.sparkSession,
        [(i, 0) for i in range(len(checks))],
        "check_no int, failures bigint",
    )
    return (
        failure_counts.unionByName(zero_counts)
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
        .select(
            *describe_checks(checks),
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )
    )


def with_broken_tests(model: str, models: Models, checks: Sequence[Check]) -> DataFrame:
    """Add a `broken_tests` column to the model, listing the labels of the checks each row violates."""
    df = flagged_df = models[model]
    model_checks = [check for check in checks if check.model == model]
    fail_conditions = {check.label: check.is_suspect() for check in model_checks}
    if aggregate_checks := [
        check for check in model_checks if check.value_fails() is not None
    ]:
        for i, (check, values) in enumerate(
            failing_values_by_check(models, aggregate_checks).items()
        ):
            flag = f"_fails_{i}"
            flagged_df = lookup(
                flagged_df,
                values.withColumn(flag, F.lit(True)),
                [check.column],
                keyed_like=df,
            )
            fail_conditions[check.label] &= F.col(flag)
    return flagged_df.select(
        *df.columns, names_of_true_conditions(fail_conditions).alias("broken_tests")
    )
