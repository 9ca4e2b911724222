"""Reports on order status distribution and conflicts between status and delivery data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from orderline.functions.indicators import is_open
from orderline.operators.measures import measure, summarize
from orderline.operators.ranking import sort_report
from orderline.warehouse.star import StarSchema


def status_distribution(star: StarSchema) -> DataFrame:
    """Return line and order counts, net sales and profit per status, by descending line count.

    If all of a status's amounts are null, its total is null rather than 0.
    """
    measures = measure(star.fact, ["order_status"])
    totals = measures.select(
        "order_status", "line_count", "order_count", "net_sales", "profit"
    )
    return sort_report(totals, [desc("line_count"), asc_nulls_last("order_status")])


def status_delivery_conflicts(star: StarSchema) -> DataFrame:
    """Count open order lines that already have a delivery status, date or duration."""
    lines = (
        star.where(is_open("order_status")).lines("has_delivery").where("has_delivery")
    )
    group_cols = ["order_status", "delivery_status"]
    return summarize(lines, group_cols).select(
        *group_cols, "line_count", "late_lines", "order_count"
    )
