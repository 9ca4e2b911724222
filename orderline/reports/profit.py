"""Profitability reports. These include order lines of every status."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import sum_money, nan_to_null, safe_divide, sum_or_zero
from orderline.operators.frames import merge_summaries
from orderline.operators.joins import lookup_join
from orderline.operators.measures import (
    MONEY_MEASURES,
    sum_lines,
    summarize,
    with_margin,
)
from orderline.operators.quantiles import exact_quantiles, quantiles_from_counts
from orderline.operators.ranking import running_totals, top_n_per_group
from orderline.sources.workspace import checkpoint, materialize
from orderline.warehouse.star import StarSchema

PARETO_THRESHOLD = Decimal("0.8")
MIN_CATEGORY_LINES = 30
DISCOUNT_EDGES = (5, 10, 20)


def category_pareto(
    star: StarSchema,
    threshold: Decimal = PARETO_THRESHOLD,
    min_lines: int = MIN_CATEGORY_LINES,
) -> DataFrame:
    """Rank categories by profit, flagging the top contributors and those with small samples."""
    category_totals = with_margin(sum_lines(star.lines("category"), ["category"]))
    return rank_categories(category_totals, threshold, min_lines)


def rank_categories(
    category_totals: DataFrame,
    threshold: Decimal = PARETO_THRESHOLD,
    min_lines: int = MIN_CATEGORY_LINES,
) -> DataFrame:
    """Compute `category_pareto` from pre-aggregated `line_count` and `profit` per category."""
    ranked = pareto(
        category_totals.select("category", "line_count", "profit"),
        "category",
        threshold,
    )
    return ranked.withColumn("is_small", col("line_count") < min_lines)


def customer_profit_pareto(
    star: StarSchema, threshold: Decimal = PARETO_THRESHOLD
) -> DataFrame:
    """Rank all customers by profit, flagging the top contributors."""
    customer_totals = summarize(
        star.fact.where(all_not_null("customer_id")), ["customer_id"]
    )
    customers = customer_totals.select("customer_id", "order_count", "profit")
    return pareto(customers, "customer_id", threshold).drop("profit_share")


def pareto(group_totals: DataFrame, key: str, threshold: Decimal) -> DataFrame:
    """Rank groups by `profit`. `is_core` flags those needed to reach `threshold` of the total.

    Losses can push the running share above 1. If total profit is not positive, the shares are null
    and no group is flagged.
    """
    sort_keys = [-col("profit"), isnull(key), key]
    ranked = running_totals(
        group_totals, sort_keys, {"groups": lit(1), "profit": col("profit")}
    )
    total_profit = col("total_profit")
    running_profit = col("running_profit")
    return ranked.select(
        *group_totals.columns,
        col("running_groups").alias("position"),
        when(total_profit > 0, safe_divide("profit", total_profit)).alias(
            "profit_share"
        ),
        when(total_profit > 0, safe_divide(running_profit, total_profit)).alias(
            "running_share"
        ),
        (
            (total_profit > 0)
            & (running_profit - col("profit") < total_profit * threshold)
        ).alias("is_core"),
    )


def profit_distribution(
    star: StarSchema, by: Sequence[str] = ("department", "category")
) -> DataFrame:
    """Compute gains, losses, loss line share and exact quartiles of line profit per group."""
    profit = col("profit")
    line_count = col("count")
    counts = checkpoint(star.lines(*by).groupBy(*by, "profit").count())
    totals = counts.groupBy(*by).agg(
        F.sum(line_count).alias("line_count"),
        sum_money(when(profit > 0, profit * line_count)).alias("gains"),
        sum_money(when(profit < 0, profit * line_count)).alias("losses"),
        sum_money(profit * line_count).alias("profit"),
        safe_divide(sum_or_zero(when(profit < 0, line_count)), F.sum(line_count)).alias(
            "loss_line_share"
        ),
    )
    return merge_summaries(totals, quantiles_from_counts(counts, "profit", by), on=by)


def discount_effectiveness(
    star: StarSchema, edges: Sequence[int] = DISCOUNT_EDGES
) -> DataFrame:
    """Compute volume, sales and margin per discount percent band. Upper edges are inclusive."""
    return summarize(
        star.fact.withColumn("band", _discount_band(edges)), ["band"]
    ).select(
        "band",
        "line_count",
        "order_count",
        "units",
        *MONEY_MEASURES,
        safe_divide("units", "line_count").alias("units_per_line"),
        "margin",
    )


def top_loss_products(star: StarSchema, limit_per_market: int = 10) -> DataFrame:
    """Return the products with the largest total losses on loss-making lines in each market."""
    profit = col("profit")
    products = (
        star.where(all_not_null("product_id"))
        .lines("market")
        .groupBy("market", "product_id")
        .agg(
            count_if(profit < 0).alias("loss_lines"),
            sum_money(when(profit < 0, profit)).alias("losses"),
            sum_money(profit).alias("profit"),
        )
        .where(col("loss_lines") > 0)
    )
    top_losses = top_n_per_group(
        products, limit_per_market, ["market"], ["losses", "product_id"]
    )
    return star.describe(top_losses, "product", hot_keys=False).select(
        "market", "position", "product_id", "product", "loss_lines", "losses", "profit"
    )


def extreme_loss_lines(star: StarSchema, iqr_multiplier: int = 3) -> DataFrame:
    """Return loss lines below their category's lower Tukey fence, Q1 - `iqr_multiplier` * IQR."""
    # Quartiles of integer cents are exact as doubles, so a line on the fence is never flagged.
    cents = (col("profit") * 100).cast("bigint")
    lines = star.lines("category").withColumn("cents", cents)
    quartiles = exact_quantiles(lines, "cents", ["category"], {"q1": 0.25, "q3": 0.75})

    # Wrap the category in a struct to make the join null-safe.
    join_key = struct("category").alias("peers")
    lower_fence = col("q1") - iqr_multiplier * (col("q3") - col("q1"))
    fences = quartiles.select(join_key, lower_fence.alias("fence"))
    losses = star.where(col("profit") < 0).lines("category").select("*", join_key)
    losses_with_fence = lookup_join(losses, materialize(fences, "fences"), ["peers"])
    return losses_with_fence.where(cents < col("fence")).select(
        "line_id", "order_id", "category", "profit", (col("fence") / 100).alias("fence")
    )


def _discount_band(edges: Sequence[int]) -> Column:
    discount = nan_to_null("discount_pct")
    band = when(discount.isNull() | (discount < 0), "unknown").when(
        discount == 0, "none"
    )
    for edge in sorted(edges):
        band = band.when(discount <= edge, f"up_to_{edge}")
    return band.otherwise(f"over_{max(edges)}")
