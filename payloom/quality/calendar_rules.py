"""Pay calendar validation rules. A duplicate period id double-counts every payment in that period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.columns import any_of, names_of_true_conditions
from payloom.models.staging import StagedTables
from payloom.operators.joins import union_all
from payloom.payroll.calendar import PAY_DELAY_DAYS, PERIOD_DAYS, covered_days

_REQUIRED = ("period_start", "period_end", "pay_date", "period_year", "period_month")


def _row_issues() -> dict[str, Column]:
    start = F.col("period_start")
    end = F.col("period_end")
    return {
        "duplicate_id": F.count("*").over(Window.partitionBy("period_id")) > 1,
        "missing_value": any_of(map(F.isnull, _REQUIRED)),
        "wrong_length": F.datediff(end, start) + 1 != PERIOD_DAYS,
        "wrong_pay_date": F.datediff("pay_date", end) != PAY_DELAY_DAYS,
        "wrong_label": (F.col("period_year") != F.year(start))
        | (F.col("period_month") != F.month(start)),
    }


def find_calendar_issues(periods: DataFrame) -> DataFrame:
    """Return one row per period id and issue. Gaps and overlaps are detected per day, not pairwise."""
    row_issues = periods.select(
        "period_id", names_of_true_conditions(_row_issues()).alias("issues")
    )

    next_days = periods.select(
        "period_id", F.date_add("period_end", 1).alias("day")
    ).filter(F.col("day") < periods.agg(F.max("period_start")).scalar())
    covering_id = F.col("covering_id")
    day_window = Window.partitionBy("day")
    min_id = F.min(covering_id).over(day_window)
    max_id = F.max(covering_id).over(day_window)
    coverage_conditions = {
        "overlap": covering_id.isNotNull() & (min_id != max_id),
        "gap_after": min_id.isNull(),
    }
    days = union_all(
        [covered_days(periods).withColumn("covering_id", F.col("period_id")), next_days]
    )
    coverage_issues = days.select(
        "period_id", names_of_true_conditions(coverage_conditions).alias("issues")
    )

    issues = row_issues.unionByName(coverage_issues)
    return issues.select("period_id", F.explode("issues").alias("issue")).distinct()


def calendar_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids, gaps, overlaps and date rule violations in the loaded pay calendar."""
    return find_calendar_issues(StagedTables(spark, data_dir).periods)
