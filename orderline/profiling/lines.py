"""Profiles of raw order lines: late deliveries, losses, date range and coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, count_if, sqrt, var_pop, when

from orderline.cleaning.findings import with_timestamps
from orderline.functions import indicators
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import is_finite, percent, safe_divide, sum_or_zero
from orderline.operators.frames import union_with_label
from orderline.schema import BUYER_COORDINATES, DESTINATION_ATTRIBUTES

# Raw amount and day count columns included in numeric profiles.
MEASURED_COLUMNS = (
    "sales",
    "order_item_discount_rate",
    "order_profit_per_order",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
)
# Decimal places per summarized column. Longitude is included to show where the coordinates fall.
SUMMARY_DECIMAL_PLACES = {**dict.fromkeys(MEASURED_COLUMNS, 2), "longitude": 1}

# Enough columns to identify a line in a preview without exposing PII.
PREVIEW_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date_dateorders",
    "order_status",
    "product_name",
    "sales",
)

# The two locations that a line's coordinates could refer to.
_LOCATION_COLUMNS = {
    "buyer": ("customer_country", "customer_state", "customer_city"),
    "destination": tuple(DESTINATION_ATTRIBUTES),
}


def late_rule_agreement(
    raw: DataFrame, recorded: str = "delivery_status", weight: Column | int = 1
) -> DataFrame:
    """Count late and non-late lines for each non-null value of the `recorded` source column.

    Lateness is derived from shipping days. Each row counts as `weight` lines.
    """
    return (
        raw.where(all_not_null(recorded))
        .groupBy(recorded)
        .agg(
            sum_or_zero(when(_is_late(), weight)).alias("late_lines"),
            sum_or_zero(when(~_is_late(), weight)).alias("not_late_lines"),
        )
    )


def line_shares(raw: DataFrame) -> DataFrame:
    """Return one row: the late percentage of non-cancelled lines and the overall loss percentage."""
    is_eligible = ~indicators.is_cancelled("order_status")
    late_pct = percent(count_if(is_eligible & _is_late()), count_if(is_eligible))
    loss_pct = percent(
        count_if(indicators.is_loss("order_profit_per_order")), count("*")
    )
    return raw.agg(
        bround(late_pct, 1).alias("late_line_pct"),
        bround(loss_pct, 1).alias("loss_line_pct"),
    )


def timestamp_period_check(raw: DataFrame) -> DataFrame:
    """Return one row with the order timestamp range and the count of lines shipped before ordering.

    Timestamps have minute precision.
    """
    return with_timestamps(raw).agg(
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        count_if(col("ship_ts") < col("order_ts")).alias("shipped_before_ordered"),
    )


def coordinate_spread(raw: DataFrame) -> DataFrame:
    """Measure coordinate dispersion within buyer cities and within destinations.

    `spread_degrees` is the root mean square distance of a line from its location's centroid. The
    coordinates refer to the location type where it is near 0 and should only be mapped as that type.
    """
    latitude, longitude = BUYER_COORDINATES
    geocoded = raw.where(is_finite(latitude) & is_finite(longitude))
    sum_of_squares = count("*") * (var_pop(latitude) + var_pop(longitude))
    spreads = {
        location_type: geocoded.where(all_not_null(*group_columns))
        .groupBy(*group_columns)
        .agg(count("*").alias("lines"), sum_of_squares.alias("scatter"))
        .agg(
            count("*").alias("place_count"),
            sum_or_zero("lines").alias("line_count"),
            sqrt(safe_divide(F.sum("scatter"), F.sum("lines"))).alias("spread_degrees"),
        )
        for location_type, group_columns in _LOCATION_COLUMNS.items()
    }
    return union_with_label("place", spreads)


def _is_late() -> Column:
    return indicators.is_late("days_for_shipping_real", "days_for_shipment_scheduled")
