"""Entry points that build and update the star schema from the tables in a directory.

Updates run on copies in a scratch directory, so the input tables are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, to_date

from orderline.schema import FACT_TABLE, STAGING_TABLE
from orderline.session import run_concurrently
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import materialize, working_copy
from orderline.warehouse import (
    dimensions,
    fact,
    history,
    incremental,
    restatements,
    spellings,
)


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per customer, even if their lines conflict."""
    return dimensions.build_dim_customer(_read_staging(spark, data_dir))


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per product, even if its name or price changed."""
    return dimensions.build_dim_product(_read_staging(spark, data_dir))


def build_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension, with consecutive, deterministic surrogate keys."""
    return dimensions.build_dim_geography(_read_staging(spark, data_dir))


def build_dim_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping mode dimension, with surrogate keys assigned in name order."""
    return dimensions.build_dim_shipping(_read_staging(spark, data_dir))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with the number of staged lines ordered on each day."""
    by_date = _read_staging(spark, data_dir).groupBy(to_date("order_ts").alias("date"))
    counts = by_date.agg(count("*").alias("line_count"))
    return (
        dimensions.build_dim_date(spark)
        .join(counts, "date", "left")
        .fillna(0, "line_count")
    )


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-line fact table, with keys from dimensions built on the same staged lines."""
    staging = _read_staging(spark, data_dir)
    geography, shipping = run_concurrently(
        spark,
        lambda: materialize(dimensions.build_dim_geography(staging), "dim_geography"),
        lambda: materialize(dimensions.build_dim_shipping(staging), "dim_shipping"),
    )
    return fact.build_fact(staging, geography, shipping)


def build_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table to one row per order, the grain of the service level."""
    return fact.build_order_grain(TableFolder(spark, data_dir)[FACT_TABLE])


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's segment and address."""
    return history.customer_attribute_history(_read_staging(spark, data_dir))


def destination_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group destinations that are spelling variants of one city and pick the canonical spelling."""
    tables = TableFolder(spark, data_dir)
    return spellings.destination_spelling_groups(
        tables["dim_geography"], tables[STAGING_TABLE]
    )


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer dimension from staging and return it with each row's change type."""
    tables = TableFolder(spark, data_dir)
    return incremental.upsert_dim_customer(
        working_copy(tables, "dim_customer"), tables[STAGING_TABLE]
    )


def extend_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new destinations to the geography dimension, preserving existing surrogate keys."""
    tables = TableFolder(spark, data_dir)
    warehouse = working_copy(tables, "dim_geography")
    return incremental.extend_dimension(
        warehouse, "dim_geography", tables[STAGING_TABLE]
    )


def merge_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and restated lines into the fact table; return it with each row's change type."""
    tables = TableFolder(spark, data_dir)
    warehouse = working_copy(tables, FACT_TABLE, "dim_geography", "dim_shipping")
    return incremental.merge_fact_lines(warehouse, tables[STAGING_TABLE])


def restated_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes that staged lines would make to existing fact rows."""
    tables = TableFolder(spark, data_dir)
    return restatements.restated_line_changes(tables[FACT_TABLE], tables[STAGING_TABLE])


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)[STAGING_TABLE]
