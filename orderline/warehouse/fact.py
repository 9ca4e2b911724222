"""Build the order-line fact table and aggregate it to order grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, struct, when

from orderline.functions.indicators import flag
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import sum_money, to_money, sum_or_zero
from orderline.operators.frames import alias_columns
from orderline.operators.joins import lookup_join
from orderline.operators.measures import has_late_line, is_eligible
from orderline.schema import (
    DESTINATION_ATTRIBUTES,
    FACT_COLUMNS,
    SHIPPING_ATTRIBUTES,
    STAR_KEYS,
)

# Staging columns used to look up the surrogate key of each dimension that has one.
NATURAL_KEYS = {
    "dim_geography": DESTINATION_ATTRIBUTES,
    "dim_shipping": SHIPPING_ATTRIBUTES,
}
LOOKUP_COLUMNS = (*DESTINATION_ATTRIBUTES, *SHIPPING_ATTRIBUTES)

# Maps each monetary fact column to its source column in staging.
MONEY_COLUMN_MAPPING = {
    "gross_sales": "sales",
    "discount": "order_item_discount",
    "net_sales": "order_item_total",
    "profit": "order_profit_per_order",
}


def build_fact(
    staging: DataFrame,
    geography: DataFrame,
    shipping: DataFrame,
    null_safe: bool = False,
) -> DataFrame:
    """Build one fact row for each staging row that matches both dimensions.

    Rows with a null in the destination or shipping mode never match and are dropped. With
    `null_safe`, they match dimension rows that have nulls in the same columns.
    """
    keyed_df = with_surrogate_keys(staging, geography, shipping, null_safe)
    return to_fact_rows(keyed_df.where(has_surrogate_keys()))


def with_surrogate_keys(
    staging: DataFrame,
    geography: DataFrame,
    shipping: DataFrame,
    null_safe: bool = False,
) -> DataFrame:
    """Add `geography_id` and `shipping_id` to every staging row; null where there is no match."""
    keyed_df = staging
    for name, dim_df in {"dim_geography": geography, "dim_shipping": shipping}.items():
        attributes = NATURAL_KEYS[name].values()
        # Struct equality is null-safe, so nulls match unless those dimension rows are filtered out.
        filtered_dim = dim_df if null_safe else dim_df.where(all_not_null(*attributes))
        lookup_df = filtered_dim.select(
            STAR_KEYS[name], struct(*attributes).alias("_member")
        )
        join_key = struct(*alias_columns(NATURAL_KEYS[name])).alias("_member")
        keyed_df = lookup_join(
            keyed_df.select("*", join_key),
            lookup_df,
            ["_member"],
            keys_like=staging.select(join_key),
        ).drop("_member")
    return keyed_df


def has_surrogate_keys() -> Column:
    """Return a predicate that is true where `with_surrogate_keys` resolved both keys."""
    return all_not_null("geography_id", "shipping_id")


def null_lookup_columns() -> Column:
    """Return the comma-separated names of a row's null destination and shipping mode columns."""
    return concat_ws(",", *[when(isnull(name), name) for name in LOOKUP_COLUMNS])


def to_warehouse_types(staging: DataFrame) -> DataFrame:
    """Add fact columns to staging rows, casting timestamps to dates and amounts to decimals."""
    return staging.withColumns(
        {
            "line_id": col("order_item_id"),
            "product_id": col("product_card_id"),
            "order_date": col("order_ts").cast("date"),
            "ship_date": col("ship_ts").cast("date"),
            "payment_type": col("type"),
            "quantity": col("order_item_quantity"),
            **{
                name: to_money(source_col)
                for name, source_col in MONEY_COLUMN_MAPPING.items()
            },
        }
    )


def to_fact_rows(keyed_df: DataFrame) -> DataFrame:
    """Convert staging rows that already have surrogate keys to the fact schema."""
    return to_warehouse_types(keyed_df).select(*FACT_COLUMNS)


def build_order_grain(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table to one row per order, the grain of the service level.

    Descriptive columns take the minimum value across an order's lines. Sums include all lines,
    while delivery columns take the maximum across non-cancelled lines.
    """
    eligible = is_eligible()
    attribute_cols = (
        "customer_id",
        "geography_id",
        "shipping_id",
        "payment_type",
        "order_date",
    )
    delivery_cols = ("ship_date", "actual_days", "scheduled_days")
    return (
        fact.where(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            *[F.min(name).alias(name) for name in attribute_cols],
            count("*").alias("line_count"),
            sum_or_zero("quantity").alias("units"),
            sum_money("net_sales").alias("net_sales"),
            sum_money("profit").alias("profit"),
            *[F.max(when(eligible, col(name))).alias(name) for name in delivery_cols],
            F.max(flag(eligible)).alias("is_eligible"),
            has_late_line(),
            F.max(flag(col("is_fraud") == 1)).alias("is_fraud"),
        )
    )
