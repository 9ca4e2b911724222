"""Near-duplicate detection for embeddings, using a projection forest and connected components.

Vectors that share a leaf are compared by cosine similarity. Edges are counted within each tile and
never materialised as rows, so a cluster of n near duplicates produces O(n) rows instead of O(n^2).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    log2,
    size,
    struct,
    when,
    xxhash64,
)

from orderline.llm.columns import fingerprint
from orderline.llm.projection_forest import ProjectionForest
from orderline.llm.tiles import Tile, build_tiles, map_tiles
from orderline.llm.union import find_connected_components, union_edges
from orderline.llm.vectors import has_valid_embedding, to_unit_vectors
from orderline.operators.joins import lookup_join
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import materialize, temporary_folder


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float,
    leaf_rows: int = 192,
    block_rows: int = 512,
    miss_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors with the same `label` whose cosine similarity is at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other vectors it matches),
    `component_id` (the smallest id in its connected component) and `kept` (whether it has that id).
    Similarity is computed in double precision, and pairs below the threshold never match. The false
    negative rate is `miss_rate` at the threshold and lower for more similar pairs.

    Tree depth is chosen to average `leaf_rows` distinct vectors per leaf. Larger leaves are still
    compared exhaustively, in tiles of `block_rows`. Exact duplicates are indexed only once.

    A row has no matches if its id or label is null, or its vector is null, zero or has non-finite
    values. Shorter vectors are zero-padded. Duplicate rows count as one vector and each receives
    its result. Other columns are ignored.
    """
    vector_key = fingerprint(struct("label", "embedding")).alias("identity")
    min_id = F.min("vec_id").cast("long")
    with temporary_folder(embeddings.sparkSession, "embedding_dedup") as scratch:
        distinct_vectors = (
            embeddings.where(has_valid_embedding() & isnotnull("label"))
            .groupBy("label", "embedding")
            .agg(min_id.alias("id"), count_distinct("vec_id").alias("copies"))
            .select(
                "id",
                "copies",
                "embedding",
                vector_key,
                xxhash64("label").alias("group"),
            )
        )
        points = scratch.write("points", distinct_vectors)
        dimensions = points.agg(F.max(size("embedding"))).first()[0] or 1
        forest = ProjectionForest(dimensions, threshold, miss_rate, seed)

        def find_edges(tile: Tile) -> pa.RecordBatch:
            return _find_tile_edges(tile, forest, threshold)

        points_with_depth = _with_tree_depth(
            points.drop("identity"), leaf_rows, scratch
        )
        tiles = build_tiles(
            _assign_leaf_buckets(points_with_depth, forest), block_rows, scratch
        )
        edges = map_tiles(tiles, find_edges, "node bigint, peer bigint, links bigint")
        components = _assign_components(points, scratch.write("found", edges))
        components = materialize(components, "linked_vectors")

    keyed = embeddings.select(
        "vec_id", when(has_valid_embedding(), vector_key).alias("identity")
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(keyed, components, ["identity"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_tree_depth(
    points: DataFrame, leaf_rows: int, scratch: TableFolder
) -> DataFrame:
    depth = greatest(ceil(log2(count("*") / leaf_rows)), lit(0))
    depths = scratch.write("depths", points.groupBy("group").agg(depth.alias("depth")))
    return lookup_join(points, depths, ["group"], "inner")


def _assign_leaf_buckets(points: DataFrame, forest: ProjectionForest) -> DataFrame:
    """Explode each point into one row per leaf it reaches, adding `bucket` (leaf) and `tree`."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depths = batch["depth"].to_numpy()
            for depth in np.unique(depths).tolist():
                subset = batch.filter(depths == depth)
                vectors = to_unit_vectors(subset["embedding"], forest.dimensions)
                for tree in range(forest.trees_for(depth)):
                    rows, leaves = forest.leaves(
                        vectors, subset["group"].to_numpy(), tree, depth
                    )
                    bucketed = subset.take(rows).append_column(
                        "bucket", pa.array(leaves)
                    )
                    yield bucketed.append_column("tree", pa.repeat(tree, len(rows)))

    null_long = lit(None).cast("long")
    return points.mapInArrow(
        assign_leaves,
        points.withColumns({"bucket": null_long, "tree": null_long}).schema,
    )


def _find_tile_edges(
    tile: Tile, forest: ProjectionForest, threshold: float
) -> pa.RecordBatch:
    """Return each `node` with new edges in a tile, their count and its smallest connected `peer`."""
    members = tile.members
    vectors = to_unit_vectors(members["embedding"], forest.dimensions)
    pairs = tile.pairs(vectors[tile.left] @ vectors[tile.right].T >= threshold)

    # A pair can share many leaves. Count it only in the first, which any task can compute locally.
    tile_tree, tile_leaf, depth = (
        members[name][0].as_py() for name in ("tree", "bucket", "depth")
    )
    for tree in range(tile_tree + 1):
        if pairs.size:
            rows, leaves = forest.leaves(
                vectors, members["group"].to_numpy(), tree, depth
            )
            unique_leaves, leaf_indices = np.unique(leaves, return_inverse=True)
            in_earlier_leaf = np.zeros((len(vectors), len(unique_leaves)), np.float32)
            in_earlier_leaf[rows, leaf_indices] = (tree < tile_tree) | (
                leaves < tile_leaf
            )
            pairs = pairs[
                :, (in_earlier_leaf @ in_earlier_leaf.T)[pairs[0], pairs[1]] == 0
            ]

    endpoints = members["id"].to_numpy()[pairs]
    nodes, peers = union_edges(*endpoints)
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(
        degrees,
        np.searchsorted(nodes, endpoints),
        members["copies"].to_numpy()[pairs[::-1]],
    )
    return pa.record_batch({"node": nodes, "peer": peers, "links": degrees})


def _assign_components(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `identity`, `n_links` and `component_id` for points with near or exact duplicates."""
    degrees = edges.groupBy(col("node").alias("id")).agg(F.sum("links").alias("links"))
    roots = find_connected_components(
        edges.select(array("node", "peer").alias("nodes"))
    ).toDF("id", "root")
    return (
        points.join(degrees, "id", "left")
        .join(roots, "id", "left")
        .select(
            "identity",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "id").alias("component_id"),
        )
        .where(col("n_links") > 0)
    )
