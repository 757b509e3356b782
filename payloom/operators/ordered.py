"""Running totals and exact percentiles over groups too large to sort in one task.

A plain window would send each group to a single task. Instead, each group is split into ordered ranges
(slices). A prefix sum over the slice totals gives each slice an opening balance, from which its running
total is computed independently.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payloom.functions.columns import any_of, integer_divide
from payloom.operators.joins import lookup
from payloom.session import shuffle_partitions
from payloom.sources.scratch import materialize

# Amounts are sliced on a log scale in 0.5% steps. Regardless of group size, positive and negative amounts
# of up to 22 digits fall into fewer than 20,000 slices.
_SLICES_PER_LOG_UNIT = 200


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    slice_id: Column,
    amount_col: str,
) -> DataFrame:
    """Add `running`, the group's cumulative sum of `amount_col` including the current row, and `group_total`.

    `order_col` must be unique within a group, and `slice_id` must be non-decreasing in `order_col`. Neither
    `order_col` nor `amount_col` may contain nulls.
    """
    return _accumulate_within_slices(
        _add_opening_balances(
            df.withColumn("_slice", slice_id), group_cols, amount_col
        ),
        group_cols,
        order_col,
        amount_col,
    )


def running_total_by_range(
    df: DataFrame, group_cols: Sequence[str], order_col: str, amount_col: str
) -> DataFrame:
    """Compute `running_total` for an ordering column of any type and distribution.

    The slices are Spark's range partitions. Their bounds come from random sampling, so the rows are
    materialized with their slice ids to keep them consistent across later passes and task retries.
    """
    sliced = df.repartitionByRange(*group_cols, order_col).withColumn(
        "_slice", F.spark_partition_id()
    )
    with_balances = _add_opening_balances(materialize(sliced), group_cols, amount_col)
    repartitioned = with_balances.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    )
    return _accumulate_within_slices(repartitioned, group_cols, order_col, amount_col)


def amount_distribution(
    df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Return a cumulative histogram with one row per group and distinct non-null amount.

    `copies` counts rows equal to the amount, `running` counts rows at or below it, and `group_total` counts
    all of the group's rows with a non-null amount.
    """
    histogram = (
        df.dropna(subset=amount_col)
        .groupBy(*group_cols, amount_col)
        .agg(F.count("*").alias("copies"))
    )
    return running_total(
        histogram, group_cols, amount_col, amount_slices(amount_col), "copies"
    )


def holds_position(position: Column) -> Column:
    """Return a predicate that matches the distribution row covering the 1-based `position`."""
    running = F.col("running")
    return (position <= running) & (position > running - F.col("copies"))


def percentile_of(amount_col: str, percent: int) -> Column:
    """Return an aggregate expression for the exact percentile of a distribution, using linear interpolation."""
    weights = (
        F.when(holds_position(rank), weight).otherwise(0)
        for rank, weight in _interpolation_points(percent)
    )
    return F.sum(
        F.col(amount_col) * (sum(weights) * Decimal("0.01")).cast("decimal(3,2)")
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return `row_count` and a decimal column per entry in `percentiles`, over each group's non-null amounts.

    Groups with only null amounts are omitted. The first pass counts rows per slice. The second shuffles
    only the few slices that contain a requested percentile.
    """
    sliced = df.dropna(subset=amount_col).select(
        *group_cols, amount_col, amount_slices(amount_col).alias("_slice")
    )
    ranks = [
        rank
        for percent in percentiles.values()
        for rank, _ in _interpolation_points(percent)
    ]
    target_slices = materialize(
        _slice_totals(sliced, group_cols, F.count("*"))
        .filter(any_of(map(holds_position, ranks)))
        .drop("copies", "running")
    )
    return (
        lookup(sliced, target_slices, [*group_cols, "_slice"], "inner", null_safe=True)
        .groupBy(*target_slices.columns, amount_col)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "running",
            F.col("_opening")
            + F.sum("copies").over(_running_slice_window(group_cols, amount_col)),
        )
        .groupBy(*group_cols)
        .agg(
            F.max("group_total").alias("row_count"),
            *(
                percentile_of(amount_col, percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )


def amount_slices(amount_col: str) -> Column:
    """Return log-scale slice ids for a monetary column."""
    return F.floor(
        F.signum(amount_col) * F.log1p(F.abs(amount_col)) * _SLICES_PER_LOG_UNIT
    )


def _add_opening_balances(
    sliced: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Add each slice's opening balance as an extra row that sorts first, which avoids a join."""
    opening_balances = _slice_totals(sliced, group_cols, F.sum(amount_col)).drop(
        "copies", "running"
    )
    return sliced.unionByName(opening_balances, allowMissingColumns=True)


def _accumulate_within_slices(
    df: DataFrame, group_cols: Sequence[str], order_col: str, amount_col: str
) -> DataFrame:
    running_window = _running_slice_window(group_cols, order_col)
    totals = {
        "running": F.sum(F.coalesce("_opening", amount_col)).over(running_window),
        "group_total": F.max("group_total").over(running_window),
    }
    return df.withColumns(totals).filter("_opening IS NULL").drop("_slice", "_opening")


def _slice_totals(
    sliced: DataFrame, group_cols: Sequence[str], measure: Column
) -> DataFrame:
    """Aggregate a measure by group and slice, adding running totals, group totals and the `_opening` balance."""
    group_window = Window.partitionBy(*group_cols)
    running = F.sum("copies").over(group_window.orderBy("_slice"))
    return (
        sliced.groupBy(*group_cols, "_slice")
        .agg(measure.alias("copies"))
        .withColumns(
            {"running": running, "group_total": F.sum("copies").over(group_window)}
        )
        .withColumn("_opening", F.col("running") - F.col("copies"))
    )


def _running_slice_window(group_cols: Sequence[str], order_col: str) -> WindowSpec:
    window = Window.partitionBy(*group_cols, "_slice").orderBy(
        F.asc_nulls_first(order_col)
    )
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _interpolation_points(percent: int) -> list[tuple[Column, Column]]:
    """Return the two ranks that bracket a percentile, each with its interpolation weight in hundredths."""
    scaled_index = (F.col("group_total") - 1) * percent
    lower_rank = integer_divide(scaled_index, 100) + 1
    upper_weight = scaled_index % 100
    return [(lower_rank, 100 - upper_weight), (lower_rank + 1, upper_weight)]
