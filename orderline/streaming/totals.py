"""Streaming aggregations that maintain report tables from fact rows.

The state store holds the running totals and counts each batch exactly once, even across restarts.
The results are small, so each batch rewrites them in full. There is no watermark, so late-arriving
rows are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import sum_money, sum_or_zero
from orderline.operators.measures import is_eligible_order_line, with_service_rates
from orderline.operators.repeats import deduplicate_stream
from orderline.sources.tables import TableFolder, Tables
from orderline.streaming.running import for_each_batch
from orderline.warehouse.star import StarSchema


def daily_sales(
    lines: DataFrame, dimensions: Tables, output: TableFolder
) -> DataStreamWriter:
    """Maintain `daily_sales`: line count, units, net sales and profit per order date and market."""
    sales_df = (
        StarSchema(dimensions, lines).where(all_not_null("order_date")).lines("market")
    )
    totals_df = sales_df.groupBy("order_date", "market").agg(
        count("*").alias("line_count"),
        sum_or_zero("quantity").alias("units"),
        sum_money("net_sales").alias("net_sales"),
        sum_money("profit").alias("profit"),
    )
    return _build_complete_mode_writer(totals_df, output, "daily_sales")


def service_level(
    lines: DataFrame, dimensions: Tables, output: TableFolder
) -> DataStreamWriter:
    """Maintain `service_level`: eligible, late and on-time orders per shipping mode.

    Each eligible line emits an "order exists" event, plus an "order is late" event if `is_late` is
    set. Events are deduplicated before counting, so a line in a much later batch can mark its order
    as late without double-counting the order.
    """
    eligible_df = (
        StarSchema(dimensions, lines)
        .where(is_eligible_order_line())
        .lines("shipping_mode")
    )
    late_flags = when(col("is_late") == 1, lit([False, True])).otherwise(lit([False]))
    events_df = eligible_df.select(
        "shipping_mode", "order_id", explode(late_flags).alias("says_late")
    )
    counts_df = (
        deduplicate_stream(events_df, *events_df.columns)
        .groupBy("shipping_mode")
        .agg(
            count_if(~col("says_late")).alias("eligible_orders"),
            count_if("says_late").alias("late_orders"),
        )
    )
    return _build_complete_mode_writer(
        with_service_rates(counts_df), output, "service_level"
    )


def _build_complete_mode_writer(
    totals_df: DataFrame, output: TableFolder, name: str
) -> DataStreamWriter:
    writer = for_each_batch(
        totals_df, lambda batch_df, _: output.write(name, batch_df), output, name
    )
    return writer.outputMode("complete")
