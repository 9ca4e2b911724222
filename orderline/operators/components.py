"""Connected components of a graph represented as an edge list.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with the longest
path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from orderline.errors import NotConvergedError
from orderline.operators.joins import lookup_join
from orderline.sources.workspace import checkpoint, materialize


def connected_components(edges: DataFrame, max_passes: int = 100) -> DataFrame:
    """Map each `node` to its component's `root`, given edges with columns `node` and `peer`.

    The root is the smallest node in the component. Roots and nodes that have only self-loops are
    omitted from the result.
    """
    edges = _orient_edges(edges)
    for _ in range(max_passes):
        if _has_converged(edges):
            return edges.withColumnRenamed("peer", "root")
        edges = _small_star(_large_star(edges))
    raise NotConvergedError(f"Components were still merging after {max_passes} passes")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = ("node", "peer")
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("peer")
    )
    return checkpoint(oriented.where(col("node") != col("peer")).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("peer"), col("node")).alias("lowest")
    )
    return lookup_join(
        edges, materialize(min_neighbours, "lowest_neighbours"), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        col("peer") > col("node")
    )
    return _orient_edges(
        larger_neighbours.select("peer", "lowest").toDF("node", "peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = _with_min_neighbour(edges).select(
        explode(array("node", "peer")), "lowest"
    )
    return _orient_edges(new_edges.toDF("node", "peer"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    needs_merge = (F.min("peer") < col("node")) & (count("*") > 1)
    return (
        edges_by_node.agg(needs_merge.alias("unsettled")).where("unsettled").isEmpty()
    )
