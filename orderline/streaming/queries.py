"""Entry points that run each streaming job on stored tables and return its final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderline.schema import FACT_TABLE, LANDED_TABLE, PRODUCT_ATTRIBUTES, STAGING_TABLE
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import scratch_folder, working_copy
from orderline.streaming import loads, totals
from orderline.streaming.replay import replay_as_stream


def stream_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files into staging, loading each file's content exactly once."""
    tables = TableFolder(spark, data_dir)
    output = scratch_folder(spark, "stream")

    def build_writer(file_ids_df: DataFrame) -> DataStreamWriter:
        landed_df = file_ids_df.select("file_id").join(tables[LANDED_TABLE], "file_id")
        return loads.files_to_staging(landed_df, output)

    # The files contain PII, so replay only their ids and read the content in place.
    replay_as_stream(tables, LANDED_TABLE, build_writer, ["file_id"])
    return output[STAGING_TABLE]


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staging rows into a fact table, excluding duplicates and rows with missing keys."""
    tables = TableFolder(spark, data_dir)
    output = scratch_folder(spark, "stream")
    replay_as_stream(
        tables, STAGING_TABLE, lambda staged: loads.append_fact(staged, tables, output)
    )
    return output[FACT_TABLE]


def stream_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of staging rows into a copy of the product dimension."""
    tables = TableFolder(spark, data_dir)
    warehouse = working_copy(tables, "dim_product")
    columns = ["product_card_id", *PRODUCT_ATTRIBUTES]
    replay_as_stream(
        tables,
        STAGING_TABLE,
        lambda staged: loads.update_dim_product(staged, warehouse),
        columns,
    )
    return warehouse["dim_product"]


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales and profit per market, updating past days with late-arriving rows."""
    tables = TableFolder(spark, data_dir)
    output = scratch_folder(spark, "stream")
    columns = ["order_date", "geography_id", "quantity", "net_sales", "profit"]
    replay_as_stream(
        tables,
        FACT_TABLE,
        lambda lines: totals.daily_sales(lines, tables, output),
        columns,
    )
    return output["daily_sales"]


def stream_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate per shipping mode, handling orders that span micro-batches."""
    tables = TableFolder(spark, data_dir)
    output = scratch_folder(spark, "stream")
    columns = ["order_id", "shipping_id", "is_cancelled", "is_late"]
    replay_as_stream(
        tables,
        FACT_TABLE,
        lambda lines: totals.service_level(lines, tables, output),
        columns,
    )
    return output["service_level"]
