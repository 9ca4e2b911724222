"""Monthly, quarterly and yearly trends. Windows run over period totals, bounded by the calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    when,
)

from orderline.functions.hashing import distinct_sketch
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import sum_money, safe_divide
from orderline.functions.times import (
    PERIODS_PER_YEAR,
    in_calendar,
    period_start,
    periods_of,
)
from orderline.operators.measures import ORDER_COUNTS, sum_measures, summarize_rollup
from orderline.warehouse.dimensions import build_dim_date
from orderline.warehouse.star import StarSchema


def period_trend(star: StarSchema) -> DataFrame:
    """Return measures per calendar period, with period-over-period and year-over-year sales change."""
    period_window = Window.partitionBy("grain").orderBy("period_start")
    prior_year_sales = [
        when(col("grain") == grain, lag("net_sales", num_periods).over(period_window))
        for grain, num_periods in PERIODS_PER_YEAR.items()
    ]
    return _period_totals(star).select(
        "grain",
        "period_start",
        "line_count",
        "net_sales",
        "profit",
        safe_divide("profit", "net_sales").alias("margin"),
        *ORDER_COUNTS,
        (safe_divide("net_sales", lag("net_sales").over(period_window)) - 1).alias(
            "prior_period_change"
        ),
        (safe_divide("net_sales", coalesce(*prior_year_sales)) - 1).alias(
            "prior_year_change"
        ),
    )


def seasonality(star: StarSchema) -> DataFrame:
    """Return mean net sales per month of the year and its ratio to the overall monthly mean."""
    monthly_totals = (
        star.where(in_calendar("order_date"))
        .lines("year", "month")
        .groupBy("year", "month")
        .agg(sum_money("net_sales").alias("net_sales"))
        .groupBy("month")
        .agg(count("*").alias("months_observed"), F.sum("net_sales").alias("net_sales"))
    )
    overall_mean = monthly_totals.select(
        safe_divide(F.sum("net_sales"), F.sum("months_observed"))
    ).scalar()
    monthly_mean = safe_divide("net_sales", "months_observed")
    return monthly_totals.select(
        "month",
        "months_observed",
        monthly_mean.alias("mean_net_sales"),
        safe_divide(monthly_mean, overall_mean).alias("seasonal_index"),
    )


def monthly_sketches(star: StarSchema) -> DataFrame:
    """Return line counts and fixed-size customer and order HLL sketches per market and month."""
    lines = star.where(all_not_null("order_date")).lines("market")
    return lines.groupBy("market", period_start("order_date").alias("month_start")).agg(
        count("*").alias("line_count"),
        distinct_sketch("customer_id").alias("customers"),
        distinct_sketch("order_id").alias("orders"),
    )


def estimates_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, quarter and year from `monthly_sketches`."""
    period_sketches = sketches.select("*", inline(periods_of("month_start")))
    return period_sketches.groupBy("market", "grain", "period_start").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
    )


def _period_totals(star: StarSchema) -> DataFrame:
    """Return sums and order counts per `grain` and `period_start`, zero-filling empty periods."""
    grains = ["year", "quarter", "month"]
    measure_cols = ["line_count", "net_sales", "profit", *ORDER_COUNTS]
    lines = star.fact.where(in_calendar("order_date"))
    period_lines = lines.withColumns(
        {grain: period_start("order_date", grain) for grain in grains}
    )
    rollup_df = summarize_rollup(period_lines, grains).where(col("depth") > 0)
    observed_df = rollup_df.select(
        element_at(lit(grains), col("depth")).alias("grain"),
        coalesce(*reversed(grains)).alias("period_start"),
        *measure_cols,
    )
    zero_cols = [lit(0).alias(name) for name in measure_cols]
    calendar_df = build_dim_date(lines.sparkSession).select(
        inline(periods_of("date")), *zero_cols
    )
    return (
        observed_df.union(calendar_df)
        .groupBy("grain", "period_start")
        .agg(*sum_measures(measure_cols))
    )
