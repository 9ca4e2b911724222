"""Column expressions shared by several operators. All are evaluated in the JVM."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def fingerprint(value: Column) -> Column:
    """Hash a value to a 128-bit shuffle key. Collision risk is negligible for a trillion values."""
    return struct(
        xxhash64(lit(1), value).alias("high"), xxhash64(lit(2), value).alias("low")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def array_literal(values: Iterable[int]) -> Column:
    """Build an `array<bigint>` column of any length from a single literal."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")


def find_interval_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary search ascending `starts` for the index of the last entry <= `value`, or 0 if none."""
    starts_array = array_literal(starts)
    steps = [1 << bit for bit in reversed(range(len(starts).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        next_index = (index + step).cast("int")
        return when(get(starts_array, next_index) <= value, next_index).otherwise(index)

    return aggregate(array_literal(steps), lit(0), advance)
