"""Order-level service reports: late delivery rates and promised delivery times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, when

from orderline.functions.indicators import is_open
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import sum_money, safe_divide
from orderline.operators.frames import alias_expressions, merge_summaries
from orderline.operators.measures import (
    count_orders,
    has_late_line,
    is_eligible_order_line,
    late_rate_pct,
    summarize_rollup,
)
from orderline.warehouse.star import StarSchema


def service_level(star: StarSchema) -> DataFrame:
    """Return one row with total, eligible, late and on-time order counts and the late rate."""
    return count_orders(star.fact)


def late_rate_by_shipping_mode(star: StarSchema) -> DataFrame:
    """Return the late rate per shipping mode, plus a total row that counts each order once."""
    counts = summarize_rollup(star.lines("shipping_mode"), ["shipping_mode"])
    # A rollup of empty input returns no rows, but the report must always include a total row.
    total_row = counts.sparkSession.sql("SELECT 0 AS depth")
    mode_counts = merge_summaries(
        counts, total_row, on=["depth", "shipping_mode"]
    ).fillna(0)
    return mode_counts.select(
        (col("depth") == 0).alias("is_total"),
        "shipping_mode",
        "eligible_orders",
        "late_orders",
        late_rate_pct().alias("late_rate_pct"),
    )


def late_rate_sensitivity(star: StarSchema, by: str = "shipping_mode") -> DataFrame:
    """Return the late rate per group under the headline rule and three alternative definitions.

    `every_line_late` counts an order as late only if none of its lines arrived on time.
    `one_day_of_grace` treats a one-day delay as on time. `settled_orders_only` excludes lines with
    an open status, since their delivery data is unreliable.
    """
    is_late = col("is_late") == 1
    rules = {
        "headline": bool_or(is_late),
        "every_line_late": bool_and(is_late),
        "one_day_of_grace": bool_or(is_late & ~col("delay_days").eqNullSafe(1)),
        "settled_orders_only": bool_or(when(~is_open("order_status"), is_late)),
    }
    return (
        star.where(is_eligible_order_line())
        .lines(by)
        .groupBy(by, "order_id")
        .agg(*alias_expressions(rules))
        .unpivot(by, list(rules), "rule", "late")
        .groupBy(by, "rule")
        .agg(
            count("late").alias("eligible_orders"),
            count_if("late").alias("late_orders"),
        )
        .withColumn("late_rate_pct", late_rate_pct())
    )


def margin_vs_service(star: StarSchema, by: str = "shipping_mode") -> DataFrame:
    """Compare the margins of late and on-time orders within each group."""
    sum_exprs = [sum_money(name).alias(name) for name in ("net_sales", "profit")]
    lines = star.where(is_eligible_order_line()).lines(by)
    orders = lines.groupBy(by, "order_id").agg(has_late_line(), *sum_exprs)
    group_totals = orders.groupBy(by, "is_late").agg(
        count("*").alias("eligible_orders"), *sum_exprs
    )
    return group_totals.withColumn("margin", safe_divide("profit", "net_sales"))


def delivery_promise_review(star: StarSchema, target_percent: int = 90) -> DataFrame:
    """Count orders by mode and delivery days, flagging the shortest promise that meets the target."""
    orders_by_days = (
        star.where(is_eligible_order_line() & all_not_null("actual_days"))
        .lines("shipping_mode")
        .groupBy("shipping_mode", "order_id")
        .agg(F.max("actual_days").alias("actual_days"), has_late_line())
        .groupBy("shipping_mode", "actual_days")
        .agg(count("*").alias("order_count"), F.sum("is_late").alias("late_orders"))
    )
    mode_window = Window.partitionBy("shipping_mode")
    total_orders = F.sum("order_count").over(mode_window)
    cum_orders = F.sum("order_count").over(mode_window.orderBy("actual_days"))
    threshold = total_orders * target_percent
    is_recommended = (cum_orders * 100 >= threshold) & (
        (cum_orders - col("order_count")) * 100 < threshold
    )
    return orders_by_days.withColumns(
        {
            "met_share": safe_divide(cum_orders, total_orders),
            "is_recommended": is_recommended,
        }
    )
