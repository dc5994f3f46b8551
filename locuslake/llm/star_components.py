"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each edge points
from a `node` to a `parent` with a smaller id. Both steps aggregate a minimum per node and join it
back, so a node's adjacency list is never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.workspace import MAX_BROADCAST_ROWS, ScratchDirectory


def _get_min_parents(
    edges: DataFrame, max_edges: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the minimum parent of each node.

    The edge count bounds the result size, so it is broadcast if there are few edges. Otherwise it
    is materialized so that skewed join partitions can be split.
    """
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        F.broadcast(least) if max_edges <= MAX_BROADCAST_ROWS else scratch.table(least)
    )


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(least.withColumnRenamed("node", "parent"), "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges.join(least, "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.min("side").alias("side"), F.count("*").alias("n_edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("n_edges") > 1)).isEmpty()


def star_components(edge_list: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each `node` in a two-column edge list to `parent`, the minimum id in its component.

    Component roots get no row. Self-loops, duplicate edges and edges with a null id are ignored.
    """
    oriented = edge_list.select(
        F.greatest(*edge_list.columns), F.least(*edge_list.columns)
    )
    edges = scratch.table(
        oriented.toDF("node", "parent").filter("node != parent").distinct()
    )
    while not _has_converged(edges):
        n_edges = edges.count()
        for step in (_large_star, _small_star):
            edges = step(edges, _get_min_parents(edges, n_edges, scratch))
        edges = scratch.table(edges.distinct())
    return edges
