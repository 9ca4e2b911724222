"""Customer repurchase and retention after late deliveries.

Lines are aggregated to one row per customer and day or month before windowing, so partition size
is bounded by the calendar range regardless of how many orders a customer has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    lead,
    months_between,
    posexplode,
    when,
)

from orderline.functions.indicators import flag
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import safe_divide, sum_or_zero
from orderline.functions.times import in_calendar, period_start
from orderline.operators.measures import filter_eligible
from orderline.sources.workspace import materialize
from orderline.warehouse.star import StarSchema

HORIZON_DAYS = 90


def filter_complete_horizon(customer_days: DataFrame, horizon_days: int) -> DataFrame:
    """Keep the (`customer_id`, `order_date`) rows whose full horizon is covered by the data.

    Adds `gap_days`, the days until the customer's next order, or null if none is in the horizon.
    `customer_days` has one row per customer and date. It is read twice, so materialize it first.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    gap_days = datediff(lead("order_date").over(customer_window), "order_date")
    max_order_date = customer_days.select(F.max("order_date")).scalar()
    with_gap = customer_days.withColumn(
        "gap_days", when(gap_days <= horizon_days, gap_days)
    )
    return with_gap.where(datediff(max_order_date, "order_date") >= horizon_days)


def customer_orders(star: StarSchema) -> DataFrame:
    """Return orders with a non-null `customer_id` and an order date in the calendar range."""
    return star.orders().where(all_not_null("customer_id") & in_calendar("order_date"))


def repurchase_after_delay(
    star: StarSchema, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each segment's repurchase rate within `horizon_days` of late and on-time orders."""
    customer_days = (
        customer_orders(star)
        .groupBy("customer_id", "order_date")
        .agg(F.sum("is_eligible").alias("eligible"), F.sum("is_late").alias("late"))
    )
    counts_by_lateness = posexplode(array(col("eligible") - col("late"), "late"))
    order_count = col("orders")
    customer_totals = (
        filter_complete_horizon(
            materialize(customer_days, "customer_days"), horizon_days
        )
        .select(
            "customer_id", "gap_days", counts_by_lateness.alias("is_late", "orders")
        )
        .where(order_count > 0)
        .groupBy("customer_id", "is_late")
        .agg(
            F.sum(order_count).alias("followed"),
            F.sum(when(all_not_null("gap_days"), order_count)).alias("repurchased"),
            F.sum(order_count * col("gap_days")).alias("gap_days"),
        )
    )
    return (
        star.describe(customer_totals, "segment", hot_keys=False)
        .groupBy("segment", "is_late")
        .agg(
            F.sum("followed").alias("followed_orders"),
            sum_or_zero("repurchased").alias("repurchased_orders"),
            safe_divide(sum_or_zero("repurchased"), F.sum("followed")).alias(
                "repurchase_share"
            ),
            safe_divide(F.sum("gap_days"), F.sum("repurchased")).alias("mean_gap_days"),
        )
    )


def cohort_retention(star: StarSchema) -> DataFrame:
    """Compute the monthly retention rate of each first-order cohort.

    Cohorts are split by whether any order placed on the customer's first order date was late.
    """
    lines = filter_eligible(star.fact).where(
        all_not_null("customer_id") & in_calendar("order_date")
    )
    active_months = lines.groupBy(
        "customer_id", period_start("order_date").alias("month")
    ).agg(
        F.min("order_date").alias("first_day"),
        F.min(when(col("is_late") == 1, col("order_date"))).alias("first_late_day"),
    )
    customer_window = Window.partitionBy("customer_id")
    first_order_date = F.min("first_day").over(customer_window)
    activity = active_months.select(
        period_start(first_order_date).alias("cohort_month"),
        flag(F.min("first_late_day").over(customer_window) == first_order_date).alias(
            "first_was_late"
        ),
        months_between("month", period_start(first_order_date))
        .cast("int")
        .alias("months_since"),
    )
    # Every customer is active in their first month, so the peak active count is the cohort size.
    cohort_size = F.max("active_customers").over(
        Window.partitionBy("cohort_month", "first_was_late")
    )
    return (
        activity.groupBy(*activity.columns)
        .agg(count("*").alias("active_customers"))
        .withColumns(
            {
                "cohort_size": cohort_size,
                "retention": safe_divide("active_customers", cohort_size),
            }
        )
    )
