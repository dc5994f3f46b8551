"""Connected components of a graph with string node ids.

The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), shorten paths geometrically. Each is an aggregation plus a join, so a node's
adjacency list is never collected in one place. Between rounds, each task also merges the edges in
its own partition, which eliminates most iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.workspace import materialize, rebalance

MAX_LOCAL_EDGES = 1_000_000


def _compute_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Link each non-root node to the smallest node in its component, using only these edges."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    nodes = pc.unique(endpoints).sort()
    left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        min_root, max_root = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, max_root, min_root)
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
    )


def _merge_locally(edges: DataFrame, max_edges: int) -> DataFrame:
    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), max_edges):
                buffer.append(batch.slice(start, max_edges))
                if sum(map(len, buffer)) >= max_edges:
                    yield _compute_local_components(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield _compute_local_components(pa.Table.from_batches(buffer))

    return (
        rebalance(edges, "parent").mapInArrow(merge_partition, edges.schema).distinct()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that one."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_get_min_parents(edges), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.min("side").alias("side"), F.count("*").alias("n_edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("n_edges") > 1)).isEmpty()


def connected_components(
    links: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Map each `node` in a two-column edge list to `parent`, the smallest id in its component.

    The root nodes themselves have no output row.
    """
    edges = (
        links.select(F.greatest(*links.columns), F.least(*links.columns))
        .toDF("node", "parent")
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )
    while True:
        edges = materialize(_merge_locally(edges, max_local_edges))
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))
