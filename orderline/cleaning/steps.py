"""The cleaning job and its steps. Each step is a projection: no row is dropped or shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_subtract

from orderline.functions import indicators
from orderline.functions.indicators import flag
from orderline.functions.numbers import safe_divide, round_half_even
from orderline.functions.text import squeeze_whitespace
from orderline.functions.times import parse_export_time, period_start
from orderline.operators.frames import (
    columns_of_type,
    normalize_column_names,
    require_columns,
    without_nan,
)
from orderline.schema import (
    AMOUNT_COLUMNS,
    CANCELLED_STATUSES,
    CLEAN_COLUMNS,
    DROPPED_COLUMNS,
    RAW_COLUMNS,
    RENAMED_COLUMNS,
    TIME_COLUMNS,
)


def clean_order_lines(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean raw order lines and derive their indicators, returning one row per input row.

    Input column names need not be normalized. The result has the columns in `keep`, followed by
    the 40 clean columns. Raises if an expected column is missing.
    """
    validated_df = require_columns(normalize_column_names(raw_df), RAW_COLUMNS)
    return clean_kept_columns(drop_columns(validated_df), keep)


def clean_kept_columns(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the cleaning steps to raw lines that have already been through `drop_columns`."""
    return (
        lines.transform(rename_columns)
        .transform(parse_timestamps)
        .transform(normalize_whitespace)
        .transform(without_nan)
        .transform(round_money)
        .transform(flag_cancelled)
        .transform(flag_fraud)
        .transform(add_delay_days)
        .transform(flag_late)
        .transform(add_discount_pct)
        .transform(add_margin)
        .transform(flag_loss)
        .transform(add_order_month)
        .select(*keep, *CLEAN_COLUMNS)
    )


def drop_columns(
    lines: DataFrame, columns: Sequence[str] = DROPPED_COLUMNS
) -> DataFrame:
    """Drop columns, raising if any is missing so that a misspelled name cannot leak PII."""
    return require_columns(lines, columns).drop(*columns)


def rename_columns(
    lines: DataFrame, names: Mapping[str, str] = RENAMED_COLUMNS
) -> DataFrame:
    """Rename columns, raising if any is missing."""
    return require_columns(lines, names).withColumnsRenamed(dict(names))


def normalize_whitespace(lines: DataFrame) -> DataFrame:
    """Trim and collapse whitespace in string columns. Blanks become null; case is preserved."""
    string_columns = columns_of_type(lines, "string")
    return lines.withColumns(
        {name: squeeze_whitespace(col(name)) for name in string_columns}
    )


def round_money(
    lines: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS, places: int = 2
) -> DataFrame:
    """Round amounts to remove floating-point noise: 27.95000076 becomes 27.95."""
    return lines.withColumns(
        {name: round_half_even(col(name), places) for name in columns}
    )


def parse_timestamps(
    lines: DataFrame, columns: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Parse string columns as `timestamp_ntz`. Unparseable values become null."""
    return lines.withColumns({name: parse_export_time(col(name)) for name in columns})


def flag_cancelled(
    lines: DataFrame, statuses: Sequence[str] = CANCELLED_STATUSES
) -> DataFrame:
    """Add `is_cancelled`."""
    return lines.withColumn(
        "is_cancelled", flag(indicators.is_cancelled("order_status", statuses))
    )


def flag_fraud(lines: DataFrame) -> DataFrame:
    """Add `is_fraud`."""
    return lines.withColumn("is_fraud", flag(indicators.is_fraud("order_status")))


def add_delay_days(lines: DataFrame) -> DataFrame:
    """Add `delay_days`: actual minus scheduled days, negative for an early delivery."""
    return lines.withColumn("delay_days", try_subtract("actual_days", "scheduled_days"))


def flag_late(lines: DataFrame) -> DataFrame:
    """Add `is_late` to all lines, including cancelled ones."""
    return lines.withColumn(
        "is_late", flag(indicators.is_late("actual_days", "scheduled_days"))
    )


def add_discount_pct(lines: DataFrame) -> DataFrame:
    """Add `discount_pct`: the discount rate as a percentage, rounded to 1 decimal place."""
    discount_pct = col("order_item_discount_rate") * 100
    return lines.withColumn("discount_pct", round_half_even(discount_pct, 1))


def add_margin(lines: DataFrame) -> DataFrame:
    """Add `margin`: profit over net sales to 4 decimal places, or null if net sales are zero."""
    margin = safe_divide("order_profit_per_order", "order_item_total")
    return lines.withColumn("margin", round_half_even(margin, 4))


def flag_loss(lines: DataFrame) -> DataFrame:
    """Add `is_loss`. Loss-making lines are valid transactions, so they are kept."""
    return lines.withColumn(
        "is_loss", flag(indicators.is_loss("order_profit_per_order"))
    )


def add_order_month(lines: DataFrame) -> DataFrame:
    """Add `order_month`: the order timestamp truncated to the start of the month."""
    return lines.withColumn(
        "order_month", period_start("order_ts").cast("timestamp_ntz")
    )
