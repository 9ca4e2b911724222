"""Exact sets of integer ids, stored as one 64-bit bitmap per bucket of 64 consecutive ids.

Grouping by `id_bucket`, aggregating with `id_bitmap` and then applying `count_bitmap_ids` is
equivalent to `count_distinct`. Sequential, co-located ids shuffle one row per bucket instead of
one per id. Sparse ids cost the same as with `count_distinct`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, call_function, lit, shiftright

from orderline.functions.numbers import sum_or_zero


def id_bucket(ids: Column) -> Column:
    """Return the bucket number for an id."""
    return shiftright(ids, 6)


def id_bitmap(ids: Column) -> Column:
    """Aggregate the non-null ids of one bucket into a bitmap."""
    bit_position = ids.bitwiseAND(63).cast("int")
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_position))


def count_bitmap_ids(bitmap: str) -> Column:
    """Count the ids across bitmaps, each of which must belong to a different bucket."""
    return sum_or_zero(bit_count(bitmap))
