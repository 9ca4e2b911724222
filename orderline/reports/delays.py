"""Late delivery hotspots and the order attributes associated with lateness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, sqrt, when

from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import safe_divide, wilson_lower_bound
from orderline.operators.frames import merge_summaries
from orderline.operators.measures import count_orders, is_eligible_order_line
from orderline.operators.ranking import top_n_per_group
from orderline.sources.workspace import checkpoint
from orderline.warehouse.star import StarSchema

LATE_FACTORS = (
    "shipping_mode",
    "market",
    "region",
    "country",
    "segment",
    "payment_type",
    "month",
)


def late_hotspots(star: StarSchema, limit_per_mode: int = 20) -> DataFrame:
    """Return the destinations with the worst late rates for each shipping mode.

    Destinations are ranked by the Wilson lower bound of their late rate, so that one late order out
    of one does not outrank ninety out of a hundred.
    """
    late_orders = col("late_orders")
    eligible_orders = col("eligible_orders")
    lanes = (
        count_orders(
            star.fact.where(is_eligible_order_line()), ["shipping_id", "geography_id"]
        )
        .where(late_orders > 0)
        .withColumn("lower_bound", wilson_lower_bound(late_orders, eligible_orders))
        .join(star.tables["dim_geography"], "geography_id")
    )
    hotspots = top_n_per_group(
        lanes, limit_per_mode, ["shipping_id"], [desc("lower_bound"), "geography_id"]
    )
    return hotspots.join(star.tables["dim_shipping"], "shipping_id").select(
        "shipping_id",
        "position",
        "shipping_mode",
        "geography_id",
        "country",
        "city",
        "eligible_orders",
        "late_orders",
        "lower_bound",
    )


def late_factor_association(
    star: StarSchema, factors: Sequence[str] = LATE_FACTORS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each order attribute and lateness."""
    orders = star.describe(star.orders().where(col("is_eligible") == 1), *factors)
    string_factors = orders.select(
        "is_late", *[col(name).cast("string") for name in factors]
    )
    level_counts = checkpoint(
        string_factors.unpivot("is_late", list(factors), "factor", "level")
        .where(all_not_null("level"))
        .groupBy("factor", "level")
        .agg(count("*").alias("orders"), F.sum("is_late").alias("late"))
    )
    overall_rates = level_counts.groupBy("factor").agg(
        safe_divide(F.sum("late"), F.sum("orders")).alias("share")
    )

    # With a binary outcome, each level's two chi-square terms simplify to this single term.
    expected = col("orders") * col("share")
    chi_square_term = safe_divide(
        (col("late") - expected) ** 2, expected * (1 - col("share"))
    )
    factor_stats = (
        level_counts.join(overall_rates, "factor")
        .groupBy("factor")
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("level_count"),
            when(count("*") > 1, F.sum(chi_square_term)).alias("chi_square"),
        )
    )
    all_factors = orders.sparkSession.tvf.explode(lit(list(factors))).toDF("factor")
    return (
        merge_summaries(all_factors, factor_stats, on=["factor"])
        .fillna(0, ["order_count", "level_count"])
        .withColumn("cramers_v", sqrt(safe_divide("chi_square", "order_count")))
    )
