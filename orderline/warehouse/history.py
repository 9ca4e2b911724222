"""Derive customer attribute history from staged order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct, to_date

from orderline.functions.nulls import all_not_null
from orderline.operators.frames import alias_columns
from orderline.schema import CUSTOMER_ATTRIBUTES


def get_latest_customer_attributes(staging: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest attributes per customer and `group_cols` as a `description` struct.

    Ties are broken by the highest line id and then the highest attribute values, so the result
    does not depend on row order or duplicates.
    """
    attributes = struct(*alias_columns(CUSTOMER_ATTRIBUTES)).alias("description")
    latest = F.max(struct("order_ts", "order_item_id", attributes))
    grouped = staging.where(all_not_null("customer_id")).groupBy(
        "customer_id", *group_cols
    )
    return grouped.agg(latest["description"].alias("description"))


def customer_attribute_history(staging: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer segment and address, which the dimension discards.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive, null if current).
    Lines are first aggregated to one row per customer and day, so window partitions stay small
    even when the data is heavily skewed towards one customer.
    """
    dated = staging.where(all_not_null("order_ts")).withColumn(
        "valid_from", to_date("order_ts")
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    is_change = ~col("description").eqNullSafe(lag("description").over(window))
    changes = get_latest_customer_attributes(dated, "valid_from").withColumn(
        "is_change", is_change
    )
    return changes.where("is_change").select(
        "customer_id",
        row_number().over(window).alias("version"),
        "description.*",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )
