"""Distributed row numbering and running totals.

An unpartitioned window, or a window over a heavily skewed group, runs in a single task. These
operators range-partition the rows by sort key instead. Each range is numbered or summed in its own
task, then offset by the totals of the preceding ranges.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderline.functions.numbers import as_column
from orderline.sources.workspace import checkpoint

Ordering = Sequence[Column | str]

_RANGES_PER_TASK = 16
# `monotonically_increasing_id` stores the row index in these lower bits and the partition id above.
_ROW_BITS = 33


def running_totals(
    rows: DataFrame,
    order_by: Ordering,
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` for each of `amounts`, which must be non-null.

    The running total includes the current row and restarts for each `within` group, including
    groups with null keys. `order_by` is sorted ascending, nulls first, and must be unique within a
    group for the result to be deterministic. The rows are shuffled once.
    """
    sort_cols = [as_column(column) for column in (*within, *order_by)]
    sort_key = struct(
        *[column.alias(f"_{index}") for index, column in enumerate(sort_cols)]
    )
    bucketed = _with_range_bucket(checkpoint(rows).withColumn("_key", sort_key))
    bucketed = bucketed.select(
        *rows.columns, "_range", struct(*within or [lit(0)]).alias("_group")
    )

    # Each group has at most one subtotal per range, regardless of its row count.
    group_window = Window.partitionBy("_group")
    cumulative_window = group_window.orderBy("_range")
    subtotals = {name: F.sum(amount) for name, amount in amounts.items()}
    offsets = bucketed.groupBy("_group", "_range").agg(
        *[
            (F.sum(subtotal).over(cumulative_window) - subtotal).alias(f"_{name}")
            for name, subtotal in subtotals.items()
        ],
        *[
            F.sum(subtotal).over(group_window).alias(f"total_{name}")
            for name, subtotal in subtotals.items()
        ],
    )

    range_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = bucketed.withColumns(
        {
            f"running_{name}": F.sum(amount).over(range_window)
            for name, amount in amounts.items()
        }
    )
    return partial_sums.join(offsets, ["_group", "_range"]).select(
        *rows.columns,
        *[(col(f"_{n}") + col(f"running_{n}")).alias(f"running_{n}") for n in amounts],
        *[f"total_{name}" for name in amounts],
    )


def number_rows(
    rows: DataFrame, order_by: Ordering, output_col: str = "position"
) -> DataFrame:
    """Sort rows with a single shuffle and add a bigint row number starting at 1."""
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled. Checkpoint the result so that both reads below and any retried
    # task see the same partitions.
    indexed = checkpoint(sorted_rows.withColumn("_row", monotonically_increasing_id()))
    partition_id = shiftright("_row", _ROW_BITS)
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    return indexed.select(
        *rows.columns, (offset + col("_row") % (1 << _ROW_BITS)).alias(output_col)
    )


def sort_report(rows: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort a report and record the order in `position`, so it can be restored after a write."""
    return number_rows(rows, order_by)


def top_n(rows: DataFrame, n: int, order_by: Ordering) -> DataFrame:
    """Return the top `n` rows, numbered in `position`. Each task emits only its local top `n`."""
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    rows: DataFrame, n: int, within: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the top `n` rows of each group, numbered in `position`.

    Spark applies the limit in every task before the shuffle, so a large group costs no more
    than a small one.
    """
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return rows.withColumn("position", position).where(col("position") <= n)


def _with_range_bucket(rows: DataFrame) -> DataFrame:
    """Add `_range`, the number of boundaries at or below each row's `_key`, using binary search.

    The boundaries are the keys with the lowest hashes, so they are deterministic across reads.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_boundaries = _RANGES_PER_TASK * num_partitions - 1
    sampled_keys = (
        rows.select("_key").orderBy(xxhash64("_key"), "_key").limit(num_boundaries)
    )
    boundaries = sampled_keys.agg(sort_array(collect_list("_key"))).scalar()

    def advance_search(index: Column, step: Column) -> Column:
        can_advance = get("_boundaries", index + step - 1) <= col("_key")
        return when(can_advance, index + step).otherwise(index)

    steps = lit([1 << bit for bit in reversed(range(num_boundaries.bit_length()))])
    with_boundaries = rows.withColumn("_boundaries", boundaries)
    return with_boundaries.withColumn(
        "_range", aggregate(steps, lit(0), advance_search)
    )
