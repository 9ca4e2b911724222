"""Cube aggregation over every subset of a list of attributes, with exact distinct order counts.

A plain `cube` with a distinct count would shuffle every order once per grouping set: 32 times for
five attributes. However, order counts are additive across any attribute that is constant within an
order, and most attributes are constant within most orders. Each order is therefore rolled up only
over the attributes that vary within it. The orders are then counted, and the small table of counts
is rolled up over the remaining attributes. Additive measures are aggregated in the same steps, so
the lines are read and joined once.

Attribute sets are encoded as bitmasks, with the last attribute in the least significant bit.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode_outer,
    first,
    from_json,
    least,
    lit,
    when,
)

from orderline.functions.indicators import flag
from orderline.functions.nulls import all_not_null
from orderline.operators.measures import (
    LINE_MEASURES,
    ORDER_COUNTS,
    sum_measures,
    is_eligible,
    line_sums,
    is_eligible_late_line,
    with_margin,
)

_MEASURES = (*LINE_MEASURES, *ORDER_COUNTS)


def summarize_cube(lines: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute sums and order counts for every grouping set of `attributes`.

    Attributes outside a row's grouping set are null and have their bits set in `all_mask`.
    """
    bits = {name: 1 << index for index, name in enumerate(reversed(attributes))}
    full_mask = sum(bits.values())
    varying_mask = col("varying")

    # When no attribute is rolled up, an order's rows are already distinct and need no regrouping.
    is_rolled_up = col("own_mask") != 0
    deduplicated_counts = {
        name: when(is_rolled_up, least(name, lit(1))).otherwise(col(name))
        for name in ORDER_COUNTS
    }
    order_group_key = when(is_rolled_up, col("order_id"))
    counts = (
        _aggregate_order_combinations(lines, bits)
        .withColumn("own_mask", _explode_submasks(varying_mask, full_mask))
        .groupBy(
            order_group_key, "varying", "own_mask", *_mask_attributes(bits, "own_mask")
        )
        .agg(*sum_measures(_MEASURES))
        .withColumns(deduplicated_counts)
        .groupBy("varying", "own_mask", *attributes)
        .agg(*sum_measures(_MEASURES))
    )
    return with_margin(
        counts.withColumn(
            "other_mask", _explode_submasks(full_mask - varying_mask, full_mask)
        )
        .withColumn("all_mask", col("own_mask") + col("other_mask"))
        .groupBy("all_mask", *_mask_attributes(bits, "all_mask"))
        .agg(*sum_measures(_MEASURES))
    )


def _aggregate_order_combinations(
    lines: DataFrame, bits: Mapping[str, int]
) -> DataFrame:
    """Aggregate sums and 0/1 counts by order and attributes, adding each order's `varying` mask."""
    has_order_id = all_not_null("order_id")
    combinations = lines.groupBy("order_id", *bits).agg(
        *line_sums(),
        F.max(flag(has_order_id)).alias("order_count"),
        F.max(flag(has_order_id & is_eligible())).alias("eligible_orders"),
        F.max(flag(has_order_id & is_eligible_late_line())).alias("late_orders"),
    )
    # The window size is bounded by the number of combinations, regardless of an order's line count.
    order_window = Window.partitionBy("order_id")
    diff_mask = sum(
        when(col(name).eqNullSafe(first(name).over(order_window)), 0).otherwise(bit)
        for name, bit in bits.items()
    )
    with_diff_mask = combinations.withColumn("unlike_first", diff_mask)
    return with_diff_mask.withColumn(
        "varying", bit_or("unlike_first").over(order_window)
    )


def _explode_submasks(mask: Column, full_mask: int) -> Column:
    """Explode `mask` into one row per submask."""
    masks = range(full_mask + 1)
    submasks = [[sub for sub in masks if sub & parent == sub] for parent in masks]
    return explode_outer(
        from_json(lit(json.dumps(submasks)), "array<array<int>>")[mask]
    )


def _mask_attributes(bits: Mapping[str, int], mask_col: str) -> list[Column]:
    """Return the attribute columns, nulling those whose bit is set in `mask_col`."""
    return [
        when(col(mask_col).bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in bits.items()
    ]
