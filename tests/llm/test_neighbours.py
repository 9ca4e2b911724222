"""Tests for Hilbert curve indexing and approximate nearest neighbour search against exact search."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from orderline.llm import neighbours
from orderline.llm.hilbert import hilbert_index
from tests.llm.corpus import (
    cosine_similarity_matrix,
    make_embeddings,
    with_conflicting_columns,
)
from tests.support.compare import rows


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8)
    indices = hilbert_index(cells.T, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert set(
        np.abs(np.diff(cells[np.argsort(indices)].astype(int), axis=0)).sum(axis=1)
    ) == {1}


@pytest.mark.parametrize(("clusters", "widest_window"), [(60, 60), (1500, 400)])
def test_recall_against_exact_search(
    spark, monkeypatch, as_at_scale, clusters, widest_window
):
    rng = np.random.default_rng(0)
    windows = []
    original_search = neighbours._search
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 64)
    monkeypatch.setattr(neighbours, "STRIP_ROWS", 700)
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: windows.append(args[-1]) or original_search(*args),
    )
    centres = rng.normal(size=(clusters, 32))
    vectors = centres[rng.permutation(1500) % clusters] + 0.3 * rng.normal(
        size=(1500, 32)
    )

    is_query = col("vec_id") % 20 == 0
    actual = rows(
        neighbours.find_nearest_neighbours(
            make_embeddings(spark, list(vectors)), is_query, 5
        )
    )
    exact_scores = cosine_similarity_matrix(vectors)
    expected = {
        (query, n)
        for query in range(0, 1500, 20)
        for n in np.argsort(-exact_scores[query])[:5]
    }
    assert len(
        expected & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.9 * len(expected)
    assert [row[:2] for row in actual] == list(product(range(0, 1500, 20), range(1, 6)))
    assert (
        max(
            abs(score - exact_scores[query, neighbour])
            for query, _, neighbour, score in actual
        )
        < 1e-14
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))
    assert windows[0] < widest_window


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    vectors = [*invalid_vectors, [0, 1], [4], *[[1, 0]] * 30, [1, 0], [1, 0]]
    embeddings_df = with_conflicting_columns(
        make_embeddings(spark, vectors, ids=[*range(38), 8, None])
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        embeddings_df, col("vec_id").isin(0, 2, 6, 8, 37), 2
    )
    assert rows(neighbours_df) == [
        (6, 1, 7, 0.0),
        (6, 2, 8, 0.0),
        (8, 1, 7, 1.0),
        (8, 2, 9, 1.0),
        (37, 1, 7, 1.0),
        (37, 2, 8, 1.0),
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_vectors_when_fewer_than_k(spark, count):
    embeddings_df = make_embeddings(spark, [[1, i] for i in range(count)])
    assert neighbours.find_nearest_neighbours(
        embeddings_df, lit(True), 5
    ).count() == count * (count - 1)
