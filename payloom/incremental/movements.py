"""Monthly changes in each department's active headcount and total salaries, and their causes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.money import TOTAL_TYPE, sum_amount_or_zero
from payloom.incremental.history import employee_versions
from payloom.models.staging import StagedTables
from payloom.schemas import LOADED_AT

_MOVEMENT_COLUMNS = (
    "joiners",
    "leavers",
    "transfers_in",
    "transfers_out",
    "headcount_change",
    "salary_change_usd",
)


def count_movements(records: DataFrame) -> DataFrame:
    """Return movements and opening and closing headcount and salaries per department and month.

    Each department has a row for every month from its first through the latest load, so a month's rows
    sum to the whole workforce. The first load is the opening balance; its employees are not joiners.
    """
    first_load, last_load = (
        records.select(agg_func(LOADED_AT)).scalar() for agg_func in (F.min, F.max)
    )
    dept_window = Window.partitionBy("department").orderBy("changed_in")
    fill_until = F.coalesce(
        F.add_months(F.lead("changed_in").over(dept_window), -1),
        _truncate_to_month(last_load),
    )
    months = F.sequence("changed_in", "quiet_until", F.expr("INTERVAL 1 MONTH"))
    movements = {
        name: F.when(F.col("month_start") == F.col("changed_in"), F.col(name))
        for name in _MOVEMENT_COLUMNS
    }
    headcount = F.col("closing_headcount")
    salaries = F.col("closing_salaries_usd")
    return (
        _aggregate_monthly_changes(employee_versions(records), first_load)
        .withColumn("closing_headcount", F.sum("posts").over(dept_window))
        .withColumn(
            "closing_salaries_usd", F.sum("salaries").over(dept_window).cast(TOTAL_TYPE)
        )
        .withColumn("quiet_until", fill_until)
        .withColumn("month_start", F.explode(months))
        .withColumns(
            {name: F.zeroifnull(movement) for name, movement in movements.items()}
        )
        .select(
            "department",
            "month_start",
            (headcount - F.col("headcount_change")).alias("opening_headcount"),
            (salaries - F.col("salary_change_usd"))
            .cast(TOTAL_TYPE)
            .alias("opening_salaries_usd"),
            *_MOVEMENT_COLUMNS,
            headcount,
            salaries,
        )
    )


def _aggregate_monthly_changes(versions: DataFrame, first_load: Column) -> DataFrame:
    """Aggregate movements and net headcount (`posts`) and `salaries` per department and month with changes.

    An active employee holds a position (department and salary). Each new version retracts the employee's
    previous position and adds the current one.
    """
    position = F.when(F.col("is_active"), F.struct("department", "salary_usd"))
    id_columns = ["changed_in", "is_flow", "stays_on", "other_department"]
    position_changes = (
        versions.select(
            _truncate_to_month(F.col("valid_from")).alias("changed_in"),
            (F.col("valid_from") > first_load).alias("is_flow"),
            F.lag(position)
            .over(Window.partitionBy("employee_id").orderBy("valid_from"))
            .alias("vacated"),
            position.alias("taken"),
        )
        .withColumn("stays_on", F.isnotnull("vacated") & F.isnotnull("taken"))
        .withColumn(
            "other_department", ~F.equal_null("vacated.department", "taken.department")
        )
        .unpivot(id_columns, ["vacated", "taken"], "side", "post")
        .filter("post IS NOT NULL")
    )
    is_incoming = F.col("side") == "taken"
    remains_active = F.col("stays_on")
    after_first_load = F.col("is_flow")
    is_transfer = remains_active & F.col("other_department")
    sign = F.when(is_incoming, 1).otherwise(-1)
    return position_changes.groupBy("post.department", "changed_in").agg(
        F.count_if(is_incoming & ~remains_active & after_first_load).alias("joiners"),
        F.count_if(~is_incoming & ~remains_active).alias("leavers"),
        F.count_if(is_incoming & is_transfer).alias("transfers_in"),
        F.count_if(~is_incoming & is_transfer).alias("transfers_out"),
        F.sum(F.when(after_first_load, sign)).alias("headcount_change"),
        sum_amount_or_zero(
            sign * F.col("post.salary_usd"), where=after_first_load
        ).alias("salary_change_usd"),
        F.sum(sign).alias("posts"),
        sum_amount_or_zero(sign * F.col("post.salary_usd")).alias("salaries"),
    )


def _truncate_to_month(timestamp: Column) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def workforce_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joiners, leavers and transfers per department and month, starting from the full load."""
    return count_movements(StagedTables(spark, data_dir).employee_records)
