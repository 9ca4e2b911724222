"""Shared helpers for the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exists, forall, isnotnull, lit

from orderline.functions.numbers import is_finite


def has_valid_embedding() -> Column:
    """Check that a row has an id and an `embedding` of finite numbers that are not all zero."""
    all_finite = forall("embedding", lambda component: is_finite(component))
    is_nonzero = exists("embedding", lambda component: component != 0)
    return coalesce(isnotnull("vec_id") & all_finite & is_nonzero, lit(False))


def to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return the embeddings as L2-normalized float64 rows, zero-padded to `dimensions`."""
    lengths = np.asarray(pc.list_value_length(embeddings))
    vectors = np.zeros((len(embeddings), dimensions))
    vectors[np.arange(dimensions) < lengths[:, None]] = np.asarray(
        pc.list_flatten(embeddings)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt(rowwise_dot(vectors, vectors))[:, None]


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike a matrix product, rounding is batch-independent."""
    return (left * right).sum(axis=1)
