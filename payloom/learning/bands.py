"""Compute salary bands for all countries at once, using one-dimensional k-means on integer cents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.columns import integer_divide
from payloom.functions.money import AMOUNT_TYPE, CENT, to_cents
from payloom.models.staging import StagedTables
from payloom.operators.joins import join_on, lookup
from payloom.operators.ordered import amount_distribution, holds_position
from payloom.operators.skew import is_small
from payloom.sources.scratch import Workspace, materialize


def derive_salary_bands(
    employees: DataFrame, num_bands: int = 5, max_iterations: int = 20
) -> DataFrame:
    """Return the centroid, size and salary range of each non-empty band of active employees per country.

    Centroids start at evenly spaced quantiles. Each iteration assigns salaries to the nearest centroid
    (ties go to the lowest band) and updates each centroid to the mean of its salaries. Iterations scan
    distinct salaries weighted by count rather than individual employee rows.
    """
    active_employees = employees.filter(
        "is_active AND country_code IS NOT NULL AND salary_usd > 0"
    )
    distribution = amount_distribution(active_employees, ["country_code"], "salary_usd")
    salaries = materialize(distribution.withColumn("cents", to_cents("salary_usd")))

    centroid_cols = [F.col("centres")[index] for index in range(num_bands)]
    distances = F.array(
        *(F.abs(F.col("cents") - centroid) for centroid in centroid_cols)
    )
    nearest_band = F.array_position(distances, F.array_min(distances)).cast("int")
    band_weights = [
        F.when(F.col("band") == index + 1, F.col("copies"))
        for index in range(num_bands)
    ]
    means = F.array(
        *map(F.coalesce, map(_weighted_mean_cents, band_weights), centroid_cols)
    ).alias("means")
    changed_count_expr = F.count_if(F.col("means") != F.col("centres"))

    centroids = materialize(_initialize_centroids(salaries, num_bands))
    # The number of centroids is constant across iterations, so check the broadcast size only once.
    can_broadcast = is_small(centroids)

    def assign_bands(centroids_df: DataFrame) -> DataFrame:
        join, centroids_df = (
            (join_on, F.broadcast(centroids_df))
            if can_broadcast
            else (lookup, centroids_df)
        )
        return join(salaries, centroids_df, ["country_code"], "inner").withColumn(
            "band", nearest_band
        )

    with Workspace(employees.sparkSession) as work:
        for _ in range(max_iterations - 1):
            updated = (
                assign_bands(centroids).groupBy("country_code", "centres").agg(means)
            )
            updated, changed_count = work.store_measured(updated, changed_count_expr)
            centroids = updated.select("country_code", F.col("means").alias("centres"))
            if changed_count == 0:
                break
        centroids = materialize(centroids)
    return (
        assign_bands(centroids)
        .groupBy("country_code", "band")
        .agg(
            (_weighted_mean_cents(F.col("copies")) * CENT)
            .cast(AMOUNT_TYPE)
            .alias("centre_usd"),
            F.sum("copies").alias("employee_count"),
            F.min("salary_usd").alias("min_salary_usd"),
            F.max("salary_usd").alias("max_salary_usd"),
        )
    )


def _weighted_mean_cents(weight: Column) -> Column:
    """Return the weighted mean salary in cents, rounded half up, or null if all weights are null."""
    return integer_divide(
        2 * F.sum(F.col("cents") * weight) + F.sum(weight), 2 * F.sum(weight)
    )


def _initialize_centroids(salaries: DataFrame, num_bands: int) -> DataFrame:
    """Initialize each country's centroids to the medians of `num_bands` equal-frequency salary bins."""
    denominator = 2 * num_bands
    total_count = F.col("group_total")
    ranks = (
        integer_divide(total_count * i + denominator - 1, denominator)
        for i in range(1, denominator, 2)
    )
    quantiles = (F.max(F.when(holds_position(rank), F.col("cents"))) for rank in ranks)
    return salaries.groupBy("country_code").agg(F.array(*quantiles).alias("centres"))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five salary bands for each country in the full load."""
    return derive_salary_bands(StagedTables(spark, data_dir).employees)
