"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and each step roughly halves the length of a chain, so long chains converge in few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.joins import lookup
from payloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two node columns and is treated as undirected. A node absent from the result is its own root.
    """
    node_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    graph = materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph), keyed_like=graph))
    return graph.toDF("node", "root")


def _min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(graph).withColumnRenamed("high", "low")
    return lookup(graph, min_neighbours, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(graph: DataFrame, keyed_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    high, low, min_neighbour = map(F.col, ("high", "low", "least"))
    return (
        lookup(graph, _min_neighbours(graph), ["high"], keyed_like=keyed_like)
        .select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        .distinct()
    )


def _is_star_forest(graph: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    return (
        graph.unpivot([], ["high", "low"], "side", "node")
        .groupBy("node")
        .agg(
            F.bool_or(F.col("side") == "high").alias("has_lesser"),
            F.count("*").alias("neighbours"),
        )
        .filter("has_lesser AND neighbours > 1")
        .isEmpty()
    )
