"""Test projection forest edges and components against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import flatten, least, lit

from orderline.llm import union
from orderline.llm.embedding_dedup import find_embedding_components
from orderline.llm.projection_forest import ProjectionForest
from orderline.llm.tiles import build_tiles
from tests.llm.corpus import (
    brute_force_connected_components,
    cosine_similarity_matrix,
    make_embeddings,
    with_conflicting_columns,
)
from tests.support.compare import rows, values


def test_edges_and_components_match_brute_force(spark, as_at_scale):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(150, 16))
    near_threshold = base_vectors[:80] + 0.35 * rng.normal(size=(80, 16))
    dense_cluster = base_vectors[0] + 0.25 * rng.normal(size=(120, 16))
    vectors = [*base_vectors, *near_threshold, *dense_cluster, *[base_vectors[1]] * 50]
    labels = [int(vec_id % 7 == 3) for vec_id in range(len(vectors))]

    adjacency = (cosine_similarity_matrix(vectors) >= 0.93) & np.equal.outer(
        labels, labels
    )
    components = brute_force_connected_components(
        len(vectors), lambda i, j: adjacency[i, j]
    )
    result = find_embedding_components(
        make_embeddings(spark, vectors, labels), 0.93, 30, block_rows=40
    )
    assert rows(result) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in enumerate(components)
    ]


def test_deep_trees_meet_target_miss_rate_at_threshold():
    rng = np.random.default_rng(1)
    forest = ProjectionForest(64, 0.93, 0.01, seed=0)
    planes = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0]
    sides = planes[:, :, 0], planes @ [0.93, math.sqrt(1 - 0.93**2)]
    recalled_pairs = set()
    for tree in range(forest.trees_for(12)):
        left, right = (
            set(zip(*forest.leaves(s, np.zeros(2000, int), tree, 12))) for s in sides
        )
        assert len(left) < 3 * 2000
        recalled_pairs |= {pair for pair, _ in left & right}
    assert len(recalled_pairs) >= 0.98 * 2000


def test_invalid_vectors_have_no_edges_and_duplicate_rows_count_once(spark):
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    vectors = [*invalid, *invalid, [1, 1], [1, 1], [1, 1], [1, 1], [2, 2, 0], [1, 1]]
    labels = [*[0] * 12, None, None, 0, 0, 0, 0]
    embeddings = make_embeddings(spark, vectors, labels, [*range(14), 20, 20, 21, None])
    assert rows(
        find_embedding_components(with_conflicting_columns(embeddings), 0.93)
    ) == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(14)],
        *[(20, 1, 20, True)] * 2,
        (21, 1, 20, False),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_embedding_components(make_embeddings(spark, []), 0.93)) == []


@pytest.mark.parametrize("settled_from", [300, 20])
def test_tiles_are_bounded_and_cover_all_cross_component_pairs(
    spark, folder, settled_from
):
    class_id = least("id", lit(settled_from))
    members = spark.range(300).withColumns({"bucket": lit(1), "class_id": class_id})
    tiles = values(build_tiles(members, 25, folder), flatten("blocks")["id"])
    covered_pairs = {
        (i, j) for ids in tiles for i in ids for j in ids if i < settled_from
    }
    assert len(covered_pairs) == settled_from * 300
    assert max(map(len, tiles)) < 80
    assert len(tiles) == (90 if settled_from == 300 else 13)


def test_chain_spanning_multiple_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(union, "NODES_PER_TASK", 50)
    edges = spark.range(60, numPartitions=3).selectExpr("array(id + 1, id) AS nodes")
    assert rows(union.find_connected_components(edges)) == [
        (node, 0) for node in range(1, 61)
    ]
