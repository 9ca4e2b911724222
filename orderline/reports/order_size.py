"""Distinguish changes in order volume from changes in order size.

Sales can fall because of fewer orders or fewer lines per order. Windows run over monthly totals,
so their partition size is bounded by the calendar range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, least, struct, var_pop

from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import safe_divide
from orderline.functions.times import in_calendar, period_start
from orderline.operators.measures import summarize
from orderline.schema import MONEY_TOTAL_TYPE
from orderline.warehouse.star import StarSchema

# Splits whose squared error is within this tolerance of the minimum are treated as ties.
_TIED_ERROR = 1e-9


def lines_per_order_trend(star: StarSchema, *by: str) -> DataFrame:
    """Compute line count, order count, net sales and their ratios per group and month."""
    lines = star.where(all_not_null("order_id") & in_calendar("order_date")).lines(*by)
    group_keys = [*by, "month_start"]
    return summarize(
        lines.withColumn("month_start", period_start("order_date")), group_keys
    ).select(
        *group_keys,
        "line_count",
        "order_count",
        "net_sales",
        safe_divide("line_count", "order_count").alias("lines_per_order"),
        safe_divide("net_sales", "line_count").alias("sales_per_line"),
        safe_divide("net_sales", "order_count").alias("sales_per_order"),
    )


def lines_per_order_break(star: StarSchema, min_months: int = 2) -> DataFrame:
    """Find the least-squares change point in each market's monthly lines per order."""
    series = lines_per_order_trend(star, "market").where(all_not_null("market"))
    market_window = Window.partitionBy("market")
    ordered_window = market_window.orderBy("month_start")
    windows = {
        "before": ordered_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": ordered_window.rowsBetween(
            Window.currentRow, Window.unboundedFollowing
        ),
    }
    error_before, error_after = [
        var_pop("lines_per_order").over(w) * count("*").over(w)
        for w in windows.values()
    ]
    splits = series.select(
        "market",
        col("month_start").alias("break_month"),
        *[count("*").over(w).alias(f"months_{side}") for side, w in windows.items()],
        *[
            avg("lines_per_order").over(w).alias(f"mean_{side}")
            for side, w in windows.items()
        ],
        (error_before + error_after).alias("error"),
    ).where(least("months_before", "months_after") >= min_months)

    is_best = col("error") <= F.min("error").over(market_window) + _TIED_ERROR
    split = struct(
        "break_month", "months_before", "months_after", "mean_before", "mean_after"
    )
    best_splits = splits.withColumn("is_best", is_best).where("is_best")
    return (
        best_splits.groupBy("market")
        .agg(F.min(split).alias("earliest"))
        .select("market", "earliest.*")
    )


def sales_change_breakdown(star: StarSchema, by: str = "market") -> DataFrame:
    """Decompose each group's month-over-month change in net sales into three additive effects.

    Effects are attributed sequentially: order count, then lines per order, then sales per line.
    A month is omitted if the group had no orders in the previous month.
    """
    ordered_window = Window.partitionBy(by).orderBy("month_start")

    def lag(name: str) -> Column:
        return F.lag(name).over(ordered_window)

    def diff(name: str) -> Column:
        return col(name) - lag(name)

    added_lines = diff("lines_per_order") * col("order_count")
    changes = lines_per_order_trend(star, by).select(
        by,
        "month_start",
        "net_sales",
        diff("net_sales").cast(MONEY_TOTAL_TYPE).alias("sales_change"),
        (diff("order_count") * lag("sales_per_order")).alias("from_order_count"),
        (added_lines * lag("sales_per_line")).alias("from_order_size"),
        (diff("sales_per_line") * col("line_count")).alias("from_line_value"),
        (add_months(lag("month_start"), 1) == col("month_start")).alias("has_prior"),
    )
    return changes.where("has_prior").drop("has_prior")
