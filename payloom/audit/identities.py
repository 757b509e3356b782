"""Entity resolution for employee IDs that may belong to the same person and cause duplicate payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.columns import alias_columns
from payloom.models.staging import StagedTables
from payloom.operators.components import connected_components
from payloom.operators.joins import lookup, union_all
from payloom.operators.similarity import find_similar_texts
from payloom.operators.skew import broadcast_if_small
from payloom.session import shuffle_partitions
from payloom.sources.scratch import materialize, materialize_with_count

MAX_NAME_EDITS = 2

_BLOCKING_KEYS = ["country_code", "hire_date"]
_IDS_PER_BLOCK = 128


def find_similar_employees(
    employees: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Find ID pairs with the same country and hire date whose names are within edit distance `max_edits`."""
    ordered_ids = {
        "employee_id_a": F.least("one", "other"),
        "employee_id_b": F.greatest("one", "other"),
    }
    pairs = match_similar_names(employees, max_edits).groupBy(
        *alias_columns(ordered_ids)
    )
    return pairs.agg(F.min("distance").alias("distance"))


def match_similar_names(employees: DataFrame, max_edits: int) -> DataFrame:
    """Return the employee IDs (`one`, `other`) and edit `distance` for each pair of similar names.

    Names are matched before being joined back to IDs, so duplicate names add no matching cost. Skewed names
    are salted into blocks of IDs so that each block's pairs are generated in a separate task.
    """
    normalized = employees.select(
        *_BLOCKING_KEYS, F.lower("full_name").alias("name"), "employee_id"
    )
    names = materialize(normalized.dropna().distinct())
    join_keys = [*_BLOCKING_KEYS, "text_b"]
    right = names.toDF(*join_keys, "other")
    shared_names = right.groupBy(*join_keys).count().filter("count > 1")
    exact_matches = shared_names.drop("count").withColumns(
        {"text_a": F.col("text_b"), "distance": F.lit(0)}
    )
    matches = find_similar_texts(names, _BLOCKING_KEYS, "name", max_edits).unionByName(
        exact_matches
    )
    left = matches.join(
        names.toDF(*_BLOCKING_KEYS, "text_a", "one"), [*_BLOCKING_KEYS, "text_a"]
    )

    skewed_keys, num_skewed_keys = materialize_with_count(
        shared_names.filter(F.col("count") > _IDS_PER_BLOCK)
    )
    if num_skewed_keys:
        # Small blocks produce many pairs, so fix the partition count to stop AQE from coalescing by input size.
        num_partitions = shuffle_partitions(employees.sparkSession)
        skewed_keys = broadcast_if_small(skewed_keys)
        num_blocks = F.ceil(F.coalesce("count", F.lit(1)) / _IDS_PER_BLOCK)
        left = left.repartition(num_partitions, "one").join(
            skewed_keys, join_keys, "left"
        )
        left = left.withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        right = right.join(skewed_keys, join_keys, "left").withColumn(
            "block", F.pmod(F.xxhash64("other"), num_blocks)
        )
        join_keys = [*join_keys, "block"]
        left = left.repartition(num_partitions, *join_keys)
        right = right.repartition(num_partitions, *join_keys)
    return left.join(right, join_keys).filter(
        "one < other OR (one > other AND distance > 0)"
    )


def _build_identity_edges(employees: DataFrame) -> DataFrame:
    """Build edges between IDs with the same email address, or the same name and hire date.

    Each ID links only to the lowest ID with that value, so a shared email adds one edge per ID, not per pair.
    """
    emails = employees.filter("contains(email, '@')").select(
        "employee_id", F.col("email").alias("label")
    )
    names = employees.select(
        "employee_id", F.lower("full_name").alias("label"), "hire_date"
    ).dropna()
    identifiers = union_all([emails, names])
    match_keys = ["label", "hire_date"]
    shared_values = (
        identifiers.groupBy(*match_keys)
        .agg(
            F.min("employee_id").alias("first_id"),
            F.max("employee_id").alias("last_id"),
        )
        .filter("first_id != last_id")
        .drop("last_id")
    )
    return lookup(
        identifiers, shared_values, match_keys, "inner", null_safe=True
    ).select("employee_id", "first_id")


def group_identities(employees: DataFrame) -> DataFrame:
    """Label each employee ID with the lowest ID and size of its connected component in the identity graph."""
    components = connected_components(_build_identity_edges(employees)).toDF(
        "employee_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        employees.select("employee_id")
        .distinct()
        .join(components, "employee_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "employee_id"))
    )
    return lookup(members, group_sizes, ["group_id"], keyed_like=components).fillna(
        1, ["group_size"]
    )


def similar_employee_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ID pairs in the full load with similar names and the same country and hire date."""
    return find_similar_employees(StagedTables(spark, data_dir).employees)


def employee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employee IDs in the full load that may belong to the same person."""
    return group_identities(StagedTables(spark, data_dir).employees)
