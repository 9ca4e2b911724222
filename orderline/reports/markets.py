"""Commercial performance by customer segment and destination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderline.functions.numbers import safe_divide
from orderline.operators.frames import merge_summaries
from orderline.operators.measures import MONEY_MEASURES, summarize, summarize_rollup
from orderline.warehouse.star import StarSchema

_COMMERCIAL_MEASURES = ("line_count", "order_count", "units", *MONEY_MEASURES, "margin")


def customer_segment_performance(
    star: StarSchema, customers: DataFrame | None = None
) -> DataFrame:
    """Compute the customer count, commercial measures and share of total net sales per segment.

    Pass `customers` to reuse the fact table's precomputed distinct `customer_id` values.
    """
    customers = star.customers() if customers is None else customers
    customer_counts = (
        star.describe(customers, "segment", hot_keys=False)
        .groupBy("segment")
        .agg(count("customer_id").alias("customer_count"))
    )
    measures = summarize(star.lines("segment"), ["segment"])
    total_sales = F.sum("net_sales").over(Window.partitionBy())
    return merge_summaries(measures, customer_counts, on=["segment"]).select(
        "segment",
        "customer_count",
        *_COMMERCIAL_MEASURES,
        safe_divide("net_sales", total_sales).alias("sales_share"),
    )


def geography_performance(
    star: StarSchema, levels: Sequence[str] = ("market", "region", "country")
) -> DataFrame:
    """Roll up commercial measures by destination, with subtotals per `depth` and a grand total."""
    rollup = summarize_rollup(star.lines(*levels), levels)
    return rollup.select("depth", *levels, *_COMMERCIAL_MEASURES)
