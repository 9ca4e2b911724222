"""Estimate the effect of late deliveries on repeat purchases.

Customers who experience delays differ from those who do not in shipping mode, destination, order
timing and order frequency, so a naive comparison is confounded. This module uses exact matching:
each late purchase is compared only with on-time purchases that share those covariates, and the
differences are averaged over the late purchases (the average treatment effect on the treated).

A purchase consists of all orders placed by one customer on one day. The estimate is causal only if
no confounder outside the matched attributes affects both delays and repurchases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    grouping,
    lead,
    lit,
    log2,
    pmod,
    sqrt,
    unix_date,
    var_samp,
    when,
    xxhash64,
)

from orderline.functions.indicators import flag
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import safe_divide, sum_or_zero
from orderline.reports.retention import (
    HORIZON_DAYS,
    customer_orders,
    filter_complete_horizon,
)
from orderline.sources.workspace import materialize
from orderline.warehouse.star import StarSchema

MATCHING_COLUMNS = (
    "shipping_id",
    "market",
    "year",
    "quarter",
    "orders_that_day",
    "recent_activity",
)

# Purchases by the same customer are not independent, so the standard error is clustered by hash
# buckets of customers.
_CUSTOMER_GROUPS = 64
_Z_95 = 1.96


def delay_effect_on_retention(
    star: StarSchema,
    horizon_days: int = HORIZON_DAYS,
    matched_on: Sequence[str] = MATCHING_COLUMNS,
) -> DataFrame:
    """Estimate the effect of delays on repurchases within the horizon, per segment and in total.

    `raw_difference` is the repurchase rate after late purchases minus the rate after on-time ones.
    `adjusted_difference` is that difference among matched purchases, with its standard error and
    95% confidence interval. `lost_repurchases` and `lost_net_sales` are the additional repurchases
    and sales expected had the `matched_late_purchases` been on time; negative values are gains.
    """
    is_late = col("is_late") == 1
    outcomes = {
        "n": lit(1),
        "again": flag(all_not_null("gap_days")),
        "sales": col("next_sales"),
    }
    stratum_cols = ["segment", *matched_on]
    purchases = star.describe(
        _purchases_with_follow_up(star, horizon_days), "segment", hot_keys=False
    )
    cell_totals = (
        star.describe(purchases, *matched_on)
        .groupBy(
            *stratum_cols,
            pmod(xxhash64("customer_id"), _CUSTOMER_GROUPS).alias("customers"),
        )
        .agg(
            *[
                sum_or_zero(when(is_late, value)).alias(f"late_{name}")
                for name, value in outcomes.items()
            ],
            *[
                sum_or_zero(when(~is_late, value)).alias(f"ok_{name}")
                for name, value in outcomes.items()
            ],
        )
    )

    def stratum_sum(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy(*stratum_cols))

    def excess_contribution(outcome: str) -> Column:
        """Return a cell's contribution to its stratum's observed minus expected late outcomes."""
        on_time_mean = safe_divide(stratum_sum(f"ok_{outcome}"), stratum_sum("ok_n"))
        weight = safe_divide(stratum_sum("late_n"), stratum_sum("ok_n"))
        late_residual = col(f"late_{outcome}") - col("late_n") * on_time_mean
        return late_residual - weight * (
            col(f"ok_{outcome}") - col("ok_n") * on_time_mean
        )

    contributions = {
        "matched": when(stratum_sum("ok_n") > 0, col("late_n")),
        "excess": excess_contribution("again"),
        "excess_sales": excess_contribution("sales"),
    }
    sum_cols = ["late_n", "ok_n", "late_again", "ok_again", *contributions]
    group_totals = (
        cell_totals.withColumns(contributions)
        .groupingSets([["customers", "segment"], ["customers"]], "customers", "segment")
        .agg(
            (grouping("segment") == 1).alias("is_total"),
            *[sum_or_zero(c).alias(c) for c in sum_cols],
        )
    )
    return _estimate_ratio(group_totals)


def _purchases_with_follow_up(star: StarSchema, horizon_days: int) -> DataFrame:
    """Return delivered purchases with trailing-year activity and the next purchase's sales."""
    purchases = (
        customer_orders(star)
        .groupBy("customer_id", "order_date")
        .agg(
            *[F.min(name).alias(name) for name in ("shipping_id", "geography_id")],
            *[F.max(name).alias(name) for name in ("is_eligible", "is_late")],
            F.sum("net_sales").cast("double").alias("net_sales"),
            _log2_bucket(F.count("*")).alias("orders_that_day"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy(unix_date("order_date"))
    recent_activity = _log2_bucket(
        F.count("*").over(customer_window.rangeBetween(-365, 0))
    )
    purchases = materialize(purchases, "customer_days").withColumns(
        {
            "recent_activity": recent_activity,
            "next_sales": lead("net_sales").over(customer_window),
        }
    )
    eligible = filter_complete_horizon(purchases, horizon_days).where(
        col("is_eligible") == 1
    )
    return eligible.withColumn(
        "next_sales", when(all_not_null("gap_days"), col("next_sales"))
    )


def _log2_bucket(count: Column) -> Column:
    """Bucket counts by powers of two: 1, 2-3, 4-7, and so on."""
    return floor(log2(count))


def _estimate_ratio(group_totals: DataFrame) -> DataFrame:
    """Compute the ratio estimate and its linearised standard error from customer group totals."""
    segment_window = Window.partitionBy("is_total", "segment")
    effect = safe_divide(
        F.sum("excess").over(segment_window), F.sum("matched").over(segment_window)
    )
    influences = group_totals.withColumn(
        "influence", col("excess") - effect * col("matched")
    )

    difference = safe_divide(F.sum("excess"), F.sum("matched"))
    std_error = safe_divide(
        sqrt(F.count("*") * var_samp("influence")), F.sum("matched")
    )
    late_repurchase_rate = safe_divide(F.sum("late_again"), F.sum("late_n"))
    on_time_repurchase_rate = safe_divide(F.sum("ok_again"), F.sum("ok_n"))
    return influences.groupBy("is_total", "segment").agg(
        F.sum("ok_n").alias("on_time_purchases"),
        F.sum("late_n").alias("late_purchases"),
        F.sum("matched").alias("matched_late_purchases"),
        (late_repurchase_rate - on_time_repurchase_rate).alias("raw_difference"),
        difference.alias("adjusted_difference"),
        std_error.alias("standard_error"),
        (difference - _Z_95 * std_error).alias("lower_limit"),
        (difference + _Z_95 * std_error).alias("upper_limit"),
        (0.0 - F.sum("excess")).alias("lost_repurchases"),
        (0.0 - F.sum("excess_sales")).alias("lost_net_sales"),
    )
