"""Segment employees by pay, deductions and payment failure rate using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.codes import FAILED, has_status
from payloom.functions.money import ratio
from payloom.models.staging import StagedTables
from payloom.sources.scratch import materialize

_FEATURE_COLUMNS = ("avg_gross_usd", "deduction_share", "failed_share")

# Clustering has converged once this fraction of employees keep their segment after a centroid update.
_CONVERGENCE_RATIO = 0.99

Point = list[float]


def build_pay_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each employee's mean gross pay, deduction rate and payment failure rate."""
    # Divide whole cents so that equal fractions produce identical feature values.
    gross_cents = F.sum("gross_pay_usd") * 100
    deducted_cents = F.sum("deductions_usd") * 100
    return (
        transactions.filter(
            "employee_id IS NOT NULL AND gross_pay_usd > 0 AND deductions_usd IS NOT NULL"
        )
        .groupBy("employee_id")
        .agg(
            ratio(gross_cents, F.count("*") * 100).alias("avg_gross_usd"),
            ratio(deducted_cents, gross_cents).alias("deduction_share"),
            ratio(F.count_if(has_status(FAILED)), F.count("*")).alias("failed_share"),
        )
    )


def segment_employees(transactions: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each employee's pay profile with a 1-based `segment`, clustering on standardised features."""
    profiles = materialize(build_pay_profiles(transactions))
    moments = profiles.select(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, moments, strict=True)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(1))
    points = profiles.withColumn("point", F.array(*scaled_features))
    model = KMeans(k=num_segments, seed=0).fit(
        points.select(array_to_vector("point").alias("features"))
    )
    centroids = refine_centroids(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    return points.select(
        *profiles.columns, _nearest_centroid(centroids)["segment"].alias("segment")
    )


def refine_centroids(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Refine centroids until all clusters are non-empty and converged, or an empty one cannot be filled.

    An empty cluster is reseeded at the point farthest from its assigned centroid. Both reseeding and
    updating centroids to their cluster means reduce the sum of squared distances, so the loop terminates.
    """
    while True:
        assigned = points.select(
            "point", _nearest_centroid(centroids).alias("own")
        ).select("point", "own.*")
        clusters = assigned.groupBy("segment").agg(
            F.array(
                *(F.avg(F.col("point")[dim]) for dim in range(len(centroids[0])))
            ).alias("mean"),
            F.when(
                F.min("point") != F.max("point"), F.max(F.struct("distance", "point"))
            ).alias("farthest"),
        )
        clusters = sorted(clusters.collect())
        reseed_candidates = [
            row.farthest
            for row in clusters
            if row.farthest and row.farthest.distance > 0
        ]
        if len(clusters) < num_segments:
            centroids = [centroids[row.segment - 1] for row in clusters]
            if not reseed_candidates:
                return centroids
            centroids.append(max(reseed_candidates).point)
            continue
        means = [row.mean for row in clusters]
        is_unchanged = _nearest_centroid(means)["segment"] == F.col("segment")
        if (
            assigned.agg(F.avg(is_unchanged.cast("int"))).first()[0]
            >= _CONVERGENCE_RATIO
        ):
            return centroids
        centroids = means


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its 1-based `segment`."""

    def build_candidate(segment: int, centroid: Point) -> Column:
        deltas = [F.col("point")[dim] - value for dim, value in enumerate(centroid)]
        distance = sum(delta * delta for delta in deltas)
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    return F.array_min(
        F.array(*(build_candidate(*pair) for pair in enumerate(centroids, 1)))
    )


def employee_pay_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the employees in the full load into five pay segments."""
    return segment_employees(StagedTables(spark, data_dir).transactions)
