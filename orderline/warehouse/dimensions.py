"""Build the five dimension tables from staging data."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    date_format,
    lit,
    month,
    quarter,
    sequence,
    year,
)

from orderline.operators.frames import alias_expressions, alias_columns, without_nan
from orderline.operators.ranking import number_rows
from orderline.schema import (
    CALENDAR_END,
    CALENDAR_START,
    CUSTOMER_ATTRIBUTES,
    DESTINATION_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    SHIPPING_ATTRIBUTES,
)


def build_dim_customer(staging: DataFrame) -> DataFrame:
    """Build one row per customer id, resolving conflicts with `max_values_per_key`."""
    customers_df = staging.select("customer_id", *alias_columns(CUSTOMER_ATTRIBUTES))
    return max_values_per_key(customers_df, "customer_id")


def build_dim_product(staging: DataFrame) -> DataFrame:
    """Build one row per product id, resolving conflicts with `max_values_per_key`."""
    products_df = staging.select(
        alias_columns({"product_card_id": "product_id", **PRODUCT_ATTRIBUTES})
    )
    return max_values_per_key(products_df, "product_id")


def build_dim_geography(staging: DataFrame) -> DataFrame:
    """Build one row per destination, with surrogate keys in hierarchy order, broadest first."""
    return assign_surrogate_keys(
        distinct_members(staging, DESTINATION_ATTRIBUTES), "geography_id"
    )


def build_dim_shipping(staging: DataFrame) -> DataFrame:
    """Build one row per shipping mode, with surrogate keys in name order."""
    return assign_surrogate_keys(
        distinct_members(staging, SHIPPING_ATTRIBUTES), "shipping_id"
    )


def build_dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from `start` to `end`, inclusive."""
    dates_df = spark.tvf.explode(sequence(lit(start), lit(end))).toDF("date")
    return dates_df.select("date", *alias_expressions(date_attributes("date")))


def date_attributes(date_column: str) -> dict[str, Column]:
    """Return expressions that derive the date dimension's attributes from `date_column`."""
    return {
        "year": year(date_column),
        "quarter": quarter(date_column),
        "month": month(date_column),
        "year_month": date_format(date_column, "yyyy-MM"),
    }


def max_values_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key with the maximum non-null value of every other column.

    Columns are aggregated independently, so a row may mix values from different source rows. In
    exchange, the result is unaffected by row order or duplicates and can be merged incrementally.
    """
    aggregations = [F.max(name).alias(name) for name in df.columns if name != key]
    return without_nan(df).groupBy(key).agg(*aggregations)


def distinct_members(staging: DataFrame, attributes: Mapping[str, str]) -> DataFrame:
    """Return distinct combinations of `attributes`, renamed for the dimension and keeping nulls."""
    return staging.select(alias_columns(attributes)).distinct()


def assign_surrogate_keys(members: DataFrame, key: str) -> DataFrame:
    """Assign consecutive surrogate keys from 1, sorting by all columns in order with nulls last."""
    sort_order = [asc_nulls_last(name) for name in members.columns]
    return number_rows(members, sort_order, key).select(key, *members.columns)
