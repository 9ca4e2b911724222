"""Entry points that run the jobs on the tables in a folder.

Each run writes to a new scratch folder and namespace, so nothing is overwritten. Use the CLI to
run the same jobs against custom locations.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from orderline.operators.frames import union_with_label
from orderline.plans import export, publish, refresh, report_tables, update
from orderline.plans.progress import ProgressTracker
from orderline.reports.overview import monthly_load_figures
from orderline.schema import (
    FACT_TABLE,
    LANDED_TABLE,
    RAW_TABLE,
    STAGING_TABLE,
    STAR_KEYS,
)
from orderline.sources.csv_files import write_clean_csv
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import (
    materialize,
    scratch_folder,
    unique_name,
    working_copy,
)
from orderline.validation import suite
from orderline.warehouse.dimensions import build_dim_date
from orderline.warehouse.star import DIMENSION_ATTRIBUTES, StarSchema, open_star_schema


def profile_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed export's profile; return its size, grain, late and loss rates and period."""
    landed = TableFolder(spark, data_dir)[LANDED_TABLE]
    return export.profile_export(landed, scratch_folder(spark, "profile"))


def clean_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed export, write it to CSV and read it back."""
    landed = TableFolder(spark, data_dir)[LANDED_TABLE]
    return export.clean_export(landed, scratch_folder(spark, "clean"))


def publish_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star schema from staging and return each table's row count and key check."""
    staging = TableFolder(spark, data_dir)[STAGING_TABLE]
    return publish.publish_star(
        staging, scratch_folder(spark, "warehouse"), unique_name("dw")
    )


def validate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from staging and return the validation suite's results."""
    staging = TableFolder(spark, data_dir)[STAGING_TABLE]
    warehouse = scratch_folder(spark, "warehouse")
    publish.write_star(staging, ProgressTracker.of_run(warehouse))
    tables = {STAGING_TABLE: staging, **{name: warehouse[name] for name in STAR_KEYS}}
    return suite.validate_star(tables, warehouse / "validation")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the landed files and return late orders by shipping mode."""
    warehouse = scratch_folder(spark, "warehouse")
    return refresh.refresh_warehouse(
        spark, data_dir, warehouse.path, namespace=unique_name("dw")
    )


def refresh_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fourteen report tables from the star schema; return their pages and row counts."""
    star = open_star_schema(spark, data_dir)
    return report_tables.refresh_report_tables(star, scratch_folder(spark, "report"))
