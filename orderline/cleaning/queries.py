"""Ingestion and cleaning queries over the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from orderline.cleaning import findings, steps
from orderline.schema import LANDED_TABLE, RAW_TABLE
from orderline.sources import landed
from orderline.sources.sealing import write_encrypted
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import scratch_folder

log = logging.getLogger(__name__)


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unexpected and duplicate columns in each landed file before a load."""
    return landed.check_headers(TableFolder(spark, data_dir)[LANDED_TABLE]).drop(
        "file_name"
    )


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed files into typed raw rows, listing bad files and records in scratch tables.

    The files are parsed once, and the records are materialized with PII encrypted.
    """
    scratch = scratch_folder(spark, "export")
    parsed = landed.parse_records(TableFolder(spark, data_dir)[LANDED_TABLE])
    parsed = write_encrypted(scratch, "records", parsed)
    scratch.write_all(landed.build_quarantine_tables(parsed))
    return landed.accepted_records(parsed)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop PII from the raw order lines, clean them and derive their indicators."""
    raw_df = TableFolder(spark, data_dir)[RAW_TABLE]
    clean_df = steps.clean_order_lines(raw_df)
    unparseable_count = findings.unreadable_times(raw_df).count()
    log.log(
        logging.WARNING if unparseable_count else logging.INFO,
        "%d times were unreadable",
        unparseable_count,
    )
    return clean_df


def timestamp_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write missing, unparseable and out-of-order timestamps to a quarantine table for repair."""
    defects = findings.find_timestamp_defects(TableFolder(spark, data_dir)[RAW_TABLE])
    return scratch_folder(spark, "quarantine").write("timestamp_defects", defects)


def whitespace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that whitespace normalization changes, with their row counts."""
    return findings.find_whitespace_variants(TableFolder(spark, data_dir)[RAW_TABLE])


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned data: shape, cancelled lines and percentage of late lines."""
    return findings.summarize_cleaning(
        steps.clean_order_lines(TableFolder(spark, data_dir)[RAW_TABLE])
    )
