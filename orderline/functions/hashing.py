"""Hashes, row fingerprints and distinct-count sketches."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)


def value_hash(column: str) -> Column:
    """Return a 64-bit hash of a column of any type, preserving nulls."""
    return when(col(column).isNotNull(), xxhash64(column))


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a null-safe 64-bit hash of `columns`."""
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null indicators.
    hash_inputs = [expr for name in columns for expr in (isnull(name), name)]
    return xxhash64(lit(seed), *hash_inputs)


def row_fingerprint(columns: Iterable[str]) -> Column:
    """Return a 128-bit row fingerprint as a struct of two `row_hash` values, `high` and `low`.

    Comparing rows by fingerprint shuffles 16 bytes instead of the full row. The probability of
    any collision among a trillion distinct rows is about 1e-15.
    """
    columns = list(columns)
    return struct(row_hash(columns, 1).alias("high"), row_hash(columns, 2).alias("low"))


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null integers into a mergeable HyperLogLog sketch.

    The sketch uses at most 16 KB and has a standard error of 0.8 percent.
    """
    return hll_sketch_agg(column, 14)
