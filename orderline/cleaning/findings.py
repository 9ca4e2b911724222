"""Data quality reports on values that cleaning changes or cannot repair, for fixing upstream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import percent
from orderline.functions.text import squeeze_whitespace
from orderline.functions.times import parse_export_time
from orderline.schema import CLEAN_COLUMNS

KEPT_TEXT_COLUMNS = tuple(
    name for name, data_type in CLEAN_COLUMNS.items() if data_type == "string"
)

_RAW_TIMESTAMP_COLUMNS = {
    "order": "order_date_dateorders",
    "ship": "shipping_date_dateorders",
}


def with_timestamps(raw_df: DataFrame) -> DataFrame:
    """Add `order_ts` and `ship_ts` to raw lines, using the same parser as the cleaning job."""
    timestamps = {
        f"{event}_ts": parse_export_time(col(name))
        for event, name in _RAW_TIMESTAMP_COLUMNS.items()
    }
    return raw_df.withColumns(timestamps)


def find_timestamp_defects(raw_df: DataFrame) -> DataFrame:
    """Return one row per order line and timestamp defect, with both raw timestamp strings."""
    defects = [
        when(all_not_null(f"{event}_ts"), None)
        .when(squeeze_whitespace(col(name)).isNull(), f"missing_{event}_time")
        .otherwise(f"unreadable_{event}_time")
        for event, name in _RAW_TIMESTAMP_COLUMNS.items()
    ]
    defects.append(when(col("ship_ts") < col("order_ts"), "shipped_before_ordered"))
    candidates = with_timestamps(raw_df).select(
        "order_item_id",
        "order_id",
        explode(array(*defects)).alias("defect"),
        *[
            col(name).alias(f"{event}_text")
            for event, name in _RAW_TIMESTAMP_COLUMNS.items()
        ],
    )
    return candidates.where(all_not_null("defect"))


def unreadable_times(raw_df: DataFrame) -> DataFrame:
    """Return the timestamp defects where a non-blank string fails to parse and becomes null."""
    return find_timestamp_defects(raw_df).where(col("defect").startswith("unreadable"))


def find_whitespace_variants(
    raw_df: DataFrame, columns: Sequence[str] = KEPT_TEXT_COLUMNS
) -> DataFrame:
    """Return the raw values that whitespace normalization changes, with their clean values.

    `row_count` counts the rows with the raw value and `clean_rows` those that already hold the
    clean value. Rows are aggregated first, so each distinct value is normalized only once.
    """
    value_counts = (
        raw_df.unpivot([], list(columns), "column_name", "raw_value")
        .where(all_not_null("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(
            squeeze_whitespace(col("raw_value")).alias("clean_value"),
            count("*").alias("row_count"),
        )
    )
    is_clean = col("raw_value").eqNullSafe(col("clean_value"))
    value_window = Window.partitionBy("column_name", "clean_value")
    clean_row_count = F.sum(when(is_clean, col("row_count")).otherwise(0)).over(
        value_window
    )
    return value_counts.withColumn("clean_rows", clean_row_count).where(~is_clean)


def summarize_cleaning(clean_df: DataFrame) -> DataFrame:
    """Return a one-row summary with row, column and cancellation counts and the late percentage.

    The late percentage is over non-cancelled lines, whereas the reports' service level is per order.
    """
    is_eligible = col("is_cancelled") == 0
    counts = clean_df.agg(
        count("*").alias("row_count"),
        lit(len(clean_df.columns)).alias("column_count"),
        count_if(~is_eligible).alias("cancelled_lines"),
        count_if(is_eligible).alias("eligible_lines"),
        count_if(is_eligible & (col("is_late") == 1)).alias("late_lines"),
    )
    return counts.withColumn(
        "late_line_pct", bround(percent("late_lines", "eligible_lines"), 1)
    )
