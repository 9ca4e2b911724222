"""Daily operations reports. Window partitions hold at most one aggregated row per calendar day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)

from orderline.functions.nulls import all_not_null
from orderline.functions.times import in_calendar
from orderline.operators.frames import merge_summaries
from orderline.operators.measures import is_eligible_order_line, late_rate_pct
from orderline.schema import CALENDAR_END, CALENDAR_START
from orderline.sources.workspace import checkpoint
from orderline.warehouse.star import StarSchema


def rolling_late_rate(star: StarSchema, days: int = 28) -> DataFrame:
    """Compute each market's late rate over the trailing `days`, daily for the order date range."""
    orders = star.orders().where((col("is_eligible") == 1) & in_calendar("order_date"))
    daily_counts = checkpoint(
        star.describe(orders, "market")
        .groupBy("market", col("order_date").alias("day"))
        .agg(count("*").alias("eligible_orders"), F.sum("is_late").alias("late_orders"))
    )
    date_range = daily_counts.select(sequence(F.min("day"), F.max("day"))).scalar()
    markets = daily_counts.select("market").distinct().withColumn("span", date_range)
    date_spine = markets.select("market", explode("span").alias("day"))

    rolling_window = (
        Window.partitionBy("market")
        .orderBy("day")
        .rowsBetween(1 - days, Window.currentRow)
    )
    return (
        merge_summaries(date_spine, daily_counts, on=["market", "day"])
        .fillna(0)
        .withColumns(
            {
                n: F.sum(n).over(rolling_window)
                for n in ("eligible_orders", "late_orders")
            }
        )
        .withColumn("late_rate_pct", late_rate_pct())
    )


def orders_awaiting_shipment(star: StarSchema) -> DataFrame:
    """Count open (placed but not shipped) and overdue orders per shipping mode and day.

    To avoid exploding orders into one row per open day, each order emits +1 on its first day and
    -1 on its ship date. The backlog is the running sum of these deltas.
    """
    mode_window = Window.partitionBy("shipping_mode").orderBy("day")
    backlog_intervals = (
        _backlog_changes(star)
        .groupBy("shipping_mode", "day")
        .agg(
            *[
                F.sum(F.sum(n)).over(mode_window).alias(n)
                for n in ("open_orders", "overdue_orders")
            ],
            date_sub(lead("day").over(mode_window), 1).alias("held_until"),
        )
    )
    days = explode(sequence("day", "held_until")).alias("day")
    backlog = backlog_intervals.where(col("open_orders") > 0)
    return backlog.select("shipping_mode", days, "open_orders", "overdue_orders")


def _backlog_changes(star: StarSchema) -> DataFrame:
    """Return three deltas (opened, overdue, shipped) per order open within the calendar range."""
    orders = (
        star.where(is_eligible_order_line() & all_not_null("order_date", "ship_date"))
        .lines("shipping_mode")
        .groupBy("shipping_mode", "order_id")
        .agg(
            _day_number(F.min("order_date")).alias("placed"),
            _day_number(F.max("ship_date")).alias("shipped"),
            F.max("scheduled_days").alias("scheduled_days"),
        )
    )
    start = greatest("placed", _day_number(lit(CALENDAR_START)))
    end = least("shipped", _day_number(lit(CALENDAR_END)) + 1)
    due_day = coalesce(col("placed") + col("scheduled_days"), end)
    overdue_from = least(greatest(due_day, start), end)

    def build_delta(day: Column, open_delta: int, overdue_delta: int) -> Column:
        return struct(
            date_from_unix_date(day).alias("day"),
            lit(open_delta).alias("open_orders"),
            lit(overdue_delta).alias("overdue_orders"),
        )

    deltas = array(
        build_delta(start, 1, 0),
        build_delta(overdue_from, 0, 1),
        build_delta(end, -1, -1),
    )
    return orders.where(start < end).select("shipping_mode", inline(deltas))


def _day_number(day: Column) -> Column:
    return unix_date(day).cast("bigint")
