"""Entry points that run validation checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderline.schema import FACT_TABLE, PRIMARY_KEYS, STAGING_TABLE, STAR_KEYS
from orderline.sources.tables import TableFolder
from orderline.validation import consistency, keys
from orderline.warehouse.dimensions import build_dim_date
from orderline.warehouse.queries import build_fact

# The date dimension is generated from a date range, so it does not have to be stored.
_STORED_KEYS = {name: key for name, key in PRIMARY_KEYS.items() if name != "dim_date"}


def table_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in staging and the stored warehouse tables, all of which must exist."""
    return keys.table_volumes(TableFolder(spark, data_dir), _STORED_KEYS)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's primary key is non-null and unique."""
    return keys.check_primary_keys(TableFolder(spark, data_dir), _STORED_KEYS).drop(
        "key_column"
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan fact rows for each of the five dimensions."""
    folder = TableFolder(spark, data_dir)
    stored_tables = {name: folder[name] for name in STAR_KEYS if name in _STORED_KEYS}
    return keys.referential_integrity(
        {**stored_tables, "dim_date": build_dim_date(spark)}
    )


def date_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's date range, null dates and ship dates before the order date."""
    return consistency.date_consistency(TableFolder(spark, data_dir)[FACT_TABLE])


def indicator_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose flags or derived amounts differ from their recomputed values."""
    return consistency.indicator_consistency(TableFolder(spark, data_dir)[FACT_TABLE])


def order_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting order-level attributes."""
    return consistency.order_line_conflicts(TableFolder(spark, data_dir)[FACT_TABLE])


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting attributes and flag dimension rows that mix variants."""
    return consistency.customer_attribute_conflicts(
        TableFolder(spark, data_dir)[STAGING_TABLE]
    )
