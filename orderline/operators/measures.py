"""Commercial and service measures over fact lines, shared by all reports.

Commercial measures include lines of every status. Service measures count distinct orders: an order
is eligible if it has a non-cancelled line, and late if any such line is late. Each result row
classifies an order using only the lines in that group, so order counts are not additive across rows.

Both kinds are computed in one pass. Lines are first pre-aggregated into blocks, which hold the sums
and order id bitmaps for each group and range of 64 order ids. Blocks can be rolled up to any coarser
grain without double-counting orders, so these functions also accept stored blocks instead of lines.
Measures that a report does not select are pruned from the scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    lit,
    sequence,
    when,
)

from orderline.functions.bitmaps import id_bitmap, id_bucket, count_bitmap_ids
from orderline.functions.indicators import flag
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import percent, safe_divide
from orderline.operators.frames import alias_expressions
from orderline.schema import MONEY_TOTAL_TYPE

Grains = Mapping[str, Sequence[str]]

MONEY_MEASURES = ("gross_sales", "discount", "net_sales", "profit")
LINE_MEASURES = ("line_count", "late_lines", "loss_lines", "units", *MONEY_MEASURES)
ORDER_COUNTS = ("order_count", "eligible_orders", "late_orders")


def is_eligible() -> Column:
    """Return whether a line counts towards delivery metrics, i.e. was not cancelled."""
    return col("is_cancelled") == 0


def is_eligible_order_line() -> Column:
    """Return whether a line is eligible and has a non-null `order_id`."""
    return is_eligible() & all_not_null("order_id")


def is_eligible_late_line() -> Column:
    """Return whether a line is eligible and late."""
    return is_eligible() & (col("is_late") == 1)


def filter_eligible(lines: DataFrame) -> DataFrame:
    """Return the lines that count towards delivery metrics."""
    return lines.where(is_eligible())


def has_late_line() -> Column:
    """Return the order-level `is_late` aggregate: 1 if any eligible line is late, otherwise 0."""
    return F.max(flag(is_eligible_late_line())).alias("is_late")


def sum_measures(names: Sequence[str] = LINE_MEASURES) -> list[Column]:
    """Return aggregate expressions that roll up additive measures from a finer grain."""
    return [
        F.sum(name)
        .cast(MONEY_TOTAL_TYPE if name in MONEY_MEASURES else "bigint")
        .alias(name)
        for name in names
    ]


def late_rate_pct() -> Column:
    """Return `late_orders` as a percentage of `eligible_orders`, rounded half up to 2 decimals."""
    return F.round(percent("late_orders", "eligible_orders"), 2)


def with_service_rates(counts: DataFrame) -> DataFrame:
    """Add `on_time_orders` and `late_rate_pct` to counts of eligible and late orders."""
    on_time_orders = col("eligible_orders") - col("late_orders")
    return counts.withColumns(
        {"on_time_orders": on_time_orders, "late_rate_pct": late_rate_pct()}
    )


def with_margin(sums: DataFrame) -> DataFrame:
    """Fill null sums with 0 and add `margin`, total profit divided by total net sales."""
    zero = lit(0)
    filled = sums.withColumns({name: coalesce(name, zero) for name in LINE_MEASURES})
    return filled.withColumn("margin", safe_divide("profit", "net_sales"))


def line_sums() -> list[Column]:
    """Return aggregate expressions for the additive line measures. Sums over no values are null."""
    return [
        count("*").alias("line_count"),
        count_if(col("is_late") == 1).alias("late_lines"),
        count_if(col("is_loss") == 1).alias("loss_lines"),
        F.sum("quantity").alias("units"),
        *[F.sum(name).alias(name) for name in MONEY_MEASURES],
    ]


def sum_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `line_sums` per group."""
    return lines.groupBy(*by).agg(*line_sums())


def measure(lines: DataFrame, by: Sequence[str] = (), **counts: Column) -> DataFrame:
    """Compute `line_sums`, order counts and any additional line `counts` per group."""
    blocks = _aggregate_blocks(lines, by, *alias_expressions(counts))
    return blocks.groupBy(*by).agg(
        *sum_measures([*LINE_MEASURES, *counts]), *_order_counts()
    )


def count_orders(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the service measures for each non-empty group."""
    return with_service_rates(measure(lines, by).select(*by, *ORDER_COUNTS))


def summarize(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all measures per group, including null keys, or one total row if `by` is empty."""
    return with_margin(with_service_rates(measure(lines, by)))


def summarize_rollup(lines: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute sums, margin and order counts at each hierarchy `depth`; 0 is the grand total."""
    blocks = _blocks_by_depth(lines, levels)
    return with_margin(
        blocks.groupBy("depth", *levels).agg(*sum_measures(), *_order_counts())
    )


def blocks_by_grain(
    lines: DataFrame, grains: Grains, sum_grains: Grains | None = None
) -> DataFrame:
    """Pre-aggregate lines into blocks at several grains, identified by the `grain` column.

    Only the bitmaps need one row per block. Sums are computed in a separate pass with one row per
    group; `sum_grains` overrides their grouping columns for the grains it names. Both row types
    keep a representative `order_id`, which is null only for lines without an order.
    """
    lines = _with_order_block(lines).withColumn("_has_order", all_not_null("order_id"))
    bitmaps = _aggregate_by_grain(lines, grains, "_block", _block_measures()).drop(
        *LINE_MEASURES
    )
    sums = _aggregate_by_grain(
        lines, {**grains, **(sum_grains or {})}, "_has_order", line_sums()
    )
    return bitmaps.unionByName(sums.drop("_has_order"), allowMissingColumns=True)


def _aggregate_by_grain(
    lines: DataFrame, grains: Grains, key: str, measures: Sequence[Column]
) -> DataFrame:
    attributes = sorted({name for names in grains.values() for name in names})
    masks = {
        grain: sum(
            1 << bit
            for bit, name in enumerate(reversed(attributes))
            if name not in names
        )
        for grain, names in grains.items()
    }
    grain = coalesce(
        *[when(grouping_id() == mask, name) for name, mask in masks.items()]
    )
    grouped = lines.groupingSets(
        [[key, *names] for names in grains.values()], key, *attributes
    )
    return grouped.agg(
        grain.alias("grain"), F.min("order_id").alias("order_id"), *measures
    )


def _aggregate_blocks(
    lines: DataFrame, by: Sequence[str], *counts: Column
) -> DataFrame:
    if "_block" in lines.columns:
        # Only the bitmaps need to be shuffled by block. Sums are aggregated map-side.
        bitmaps = lines.groupBy(*by, "_block").agg(*_merge_block_measures(sums=()))
        return bitmaps.unionByName(
            lines.select(*by, *LINE_MEASURES), allowMissingColumns=True
        )
    return (
        _with_order_block(lines).groupBy(*by, "_block").agg(*_block_measures(), *counts)
    )


def _blocks_by_depth(lines: DataFrame, levels: Sequence[str]) -> DataFrame:
    if "_block" in lines.columns:
        # Shuffle each bitmap once before exploding it. Grouping sets would shuffle every copy.
        exploded = _explode_depths(lines.repartition("_block"), levels)
        bitmaps = exploded.groupBy("depth", *levels, "_block").agg(
            *_merge_block_measures(sums=())
        )
        sums = _explode_depths(lines.groupBy(*levels).agg(*sum_measures()), levels)
        # With no levels, the global aggregate returns a row even for empty input, so filter it out.
        return bitmaps.unionByName(
            sums.where(all_not_null("line_count")), allowMissingColumns=True
        )
    grouping_sets = [["_block", *levels[:depth]] for depth in range(len(levels) + 1)]
    grouped = _aggregate_blocks(lines, levels).groupingSets(
        grouping_sets, "_block", *levels
    )
    return grouped.agg(
        _rollup_depth(levels, bit_count(grouping_id())), *_merge_block_measures()
    )


def _explode_depths(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Replicate each row once per `depth`, nulling the levels below that depth."""
    exploded = rows.withColumn("_dropped", explode(sequence(lit(0), lit(len(levels)))))
    masked_levels = {
        name: when(col("depth") > index, col(name)) for index, name in enumerate(levels)
    }
    return exploded.select(
        *rows.columns, _rollup_depth(levels, col("_dropped"))
    ).withColumns(masked_levels)


def _rollup_depth(levels: Sequence[str], dropped_levels: Column) -> Column:
    return (len(levels) - dropped_levels).alias("depth")


def _with_order_block(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_block", id_bucket(col("order_id")))


def _block_measures() -> list[Column]:
    """Return a block's aggregate expressions: the sums and an id bitmap for each order count."""
    order_id = col("order_id")
    return [
        *line_sums(),
        id_bitmap(order_id).alias("order_count"),
        id_bitmap(when(is_eligible(), order_id)).alias("eligible_orders"),
        id_bitmap(when(is_eligible_late_line(), order_id)).alias("late_orders"),
    ]


def _merge_block_measures(sums: Sequence[str] = LINE_MEASURES) -> list[Column]:
    return [*sum_measures(sums), *[bit_or(name).alias(name) for name in ORDER_COUNTS]]


def _order_counts() -> list[Column]:
    return [count_bitmap_ids(name).alias(name) for name in ORDER_COUNTS]
