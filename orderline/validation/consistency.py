"""Consistency checks within a row and across rows of the same order or customer."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
)

from orderline.functions import indicators
from orderline.functions.hashing import row_hash
from orderline.functions.indicators import flag, null_to_false
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import safe_divide
from orderline.operators.frames import aggregate_to_rows, without_nan
from orderline.operators.joins import lookup_join
from orderline.schema import CUSTOMER_ATTRIBUTES
from orderline.sources.workspace import materialize

# Columns that should be constant across all lines of an order.
ORDER_ATTRIBUTES = (
    "customer_id",
    "geography_id",
    "shipping_id",
    "order_date",
    "payment_type",
    "order_status",
    "is_late",
)

# Rounding tolerance for derived amounts: one unit in the last decimal place.
_TOLERANCES = {"net_sales": Decimal("0.01"), "margin": 0.0001}


def date_consistency(fact: DataFrame) -> DataFrame:
    """Return one row with the order date range and counts of null dates and early ship dates.

    A ship date is early if it precedes the order date.
    """
    return fact.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count_if(isnull("order_date")).alias("missing_order_dates"),
        count_if(isnull("ship_date")).alias("missing_ship_dates"),
        count_if(col("ship_date") < col("order_date")).alias("shipped_before_ordered"),
    )


def indicator_consistency(fact: DataFrame) -> DataFrame:
    """Count mismatches between the stored and recomputed values of each flag and derived amount."""
    expected = {
        "is_cancelled": flag(indicators.is_cancelled("order_status")),
        "is_fraud": flag(indicators.is_fraud("order_status")),
        "is_late": flag(indicators.is_late("actual_days", "scheduled_days")),
        "is_loss": flag(indicators.is_loss("profit")),
        "delay_days": col("actual_days").cast("bigint") - col("scheduled_days"),
        "net_sales": col("gross_sales") - col("discount"),
        "margin": safe_divide("profit", "net_sales"),
    }

    def count_mismatches(name: str) -> dict[str, Column]:
        is_match = col(name).eqNullSafe(expected[name])
        if name in _TOLERANCES:
            is_match |= null_to_false(
                F.abs(col(name) - expected[name]) <= _TOLERANCES[name]
            )
        return {"indicator": lit(name), "mismatches": count_if(~is_match)}

    return aggregate_to_rows(without_nan(fact), map(count_mismatches, expected))


def order_line_conflicts(
    fact: DataFrame, attributes: Sequence[str] = ORDER_ATTRIBUTES
) -> DataFrame:
    """Return one row per order and attribute with more than one distinct non-null value.

    Distinct counts are expensive and few orders have conflicts, so a first pass finds orders whose
    lines have different hashes. Distinct values are counted only for those orders.
    """
    lines = fact.where(all_not_null("order_id"))
    hashes_differ = F.min(row_hash(attributes)) != F.max(row_hash(attributes))
    orders = lines.groupBy("order_id").agg(
        count("*").alias("line_count"), hashes_differ.alias("varies")
    )
    candidate_orders = materialize(
        orders.where("varies").drop("varies"), "conflicting_orders"
    )

    counts = (
        lookup_join(lines, candidate_orders, ["order_id"], "inner")
        .groupBy("order_id", "line_count")
        .agg(*[count_distinct(name).alias(name) for name in attributes])
        .unpivot(
            ["order_id", "line_count"], list(attributes), "attribute", "distinct_values"
        )
    )
    conflicts = counts.where(col("distinct_values") > 1)
    return conflicts.select("order_id", "attribute", "distinct_values", "line_count")


def customer_attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Find customers with conflicting attributes and flag dimension rows that mix variants."""
    variants = staging.where(all_not_null("customer_id")).groupBy(
        "customer_id", *CUSTOMER_ATTRIBUTES
    )
    # A variant with the maximum in every column is also the maximum struct, so the dimension row
    # exists in the source data if and only if it equals that struct.
    dimension_row = struct(*[F.max(name).alias(name) for name in CUSTOMER_ATTRIBUTES])
    max_variant = F.max(struct(*CUSTOMER_ATTRIBUTES))
    customers = (
        variants.count()
        .groupBy("customer_id")
        .agg(
            count("*").alias("variants"),
            F.sum("count").alias("line_count"),
            (dimension_row != max_variant).alias("is_mixed"),
        )
    )
    return customers.where(col("variants") > 1)
