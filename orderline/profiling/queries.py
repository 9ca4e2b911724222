"""Entry points that run profiling queries on the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderline.operators.frames import without_nan
from orderline.operators.repeats import find_duplicate_keys
from orderline.profiling import columns, lines, redundancy, sketches, values
from orderline.schema import (
    FACT_TABLE,
    LANDED_TABLE,
    RAW_TABLE,
    RAW_COLUMNS,
    REDUNDANT_COLUMN_PAIRS,
)
from orderline.sources.landed import split_records
from orderline.sources.tables import TableFolder


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type, with counts showing why a numeric column reads as string."""
    records = split_records(TableFolder(spark, data_dir)[LANDED_TABLE])
    well_formed = records.where(col("extra_fields") == 0)
    return columns.infer_column_types(well_formed.select(*RAW_COLUMNS))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and null count of every raw column."""
    return columns.profile_columns(_read_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each raw column that has missing values."""
    return columns.null_counts(_read_raw(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of orders, customers, customer cities and destination cities."""
    column_names = ["order_id", "customer_id", "customer_city", "order_city"]
    return columns.distinct_counts(_read_raw(spark, data_dir), column_names)


def redundant_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the redundant columns dropped by cleaning duplicate the retained ones."""
    return redundancy.compare_column_pairs(
        _read_raw(spark, data_dir), REDUNDANT_COLUMN_PAIRS
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for the raw amounts and day counts."""
    return columns.describe_numeric(
        _read_raw(spark, data_dir), lines.SUMMARY_DECIMAL_PLACES
    )


def suggest_columns_to_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw columns that are empty, nearly empty, constant or duplicates of another column."""
    return redundancy.suggest_columns_to_drop(_read_raw(spark, data_dir))


def coordinate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the raw coordinates refer to the buyer or the destination."""
    return lines.coordinate_spread(_read_raw(spark, data_dir))


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for one raw row per order line: count duplicate rows and test line ID uniqueness."""
    return values.check_grain(_read_raw(spark, data_dir), "order_item_id")


def repeated_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate line IDs, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_keys(without_nan(_read_raw(spark, data_dir)), "order_item_id")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by recorded delivery status, most frequent first."""
    return values.value_counts(_read_raw(spark, data_dir), "delivery_status")


def status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate order and delivery status to show which orders have cancelled shipments."""
    return values.crosstab(
        _read_raw(spark, data_dir), "order_status", "delivery_status"
    )


def late_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recorded delivery status with the lateness rule (actual > scheduled days)."""
    return lines.late_rule_agreement(_read_raw(spark, data_dir))


def late_risk_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's late flag, which cleaning drops, with the rule that replaces it."""
    return lines.late_rule_agreement(_read_raw(spark, data_dir), "late_delivery_risk")


def line_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of late and of loss-making raw lines."""
    return lines.line_shares(_read_raw(spark, data_dir))


def timestamp_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order time range and count of lines shipped before ordering, to the minute."""
    return lines.timestamp_period_check(_read_raw(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw lines by line ID, excluding PII."""
    return values.preview_rows(_read_raw(spark, data_dir), lines.PREVIEW_COLUMNS)


def first_distinct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct raw prices by line ID to reveal floating-point noise."""
    prices = values.first_distinct_values(
        _read_raw(spark, data_dir), "product_price", "order_item_id"
    )
    return prices.withColumnRenamed("order_item_id", "first_line_id")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of every raw column."""
    return sketches.approx_distinct_counts(_read_raw(spark, data_dir))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of the raw amounts and day counts."""
    return sketches.approx_quartiles(_read_raw(spark, data_dir), lines.MEASURED_COLUMNS)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and destinations that account for at least 1% of fact rows."""
    fact = TableFolder(spark, data_dir)[FACT_TABLE]
    return sketches.frequent_keys(fact, ["customer_id", "product_id", "geography_id"])


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)[RAW_TABLE]
