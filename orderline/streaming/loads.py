"""Streaming loads for staging, the fact table and the product dimension.

Each function returns a writer for `orderline.streaming.running.start`. Checkpoints are stored in
the output folder. Spark replays the last batch after an interruption, and every write here is
idempotent, so no rows are lost or duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, sha2, unhex
from pyspark.sql.streaming import DataStreamWriter

from orderline.cleaning.intake import take_in
from orderline.functions.hashing import row_fingerprint
from orderline.operators.repeats import deduplicate_stream
from orderline.schema import FACT_TABLE, STAGING_TABLE
from orderline.session import cached
from orderline.sources.tables import TableFolder, Tables
from orderline.streaming.running import for_each_batch
from orderline.warehouse.fact import (
    has_surrogate_keys,
    to_fact_rows,
    with_surrogate_keys,
)
from orderline.warehouse.incremental import upsert_dim_product


def files_to_staging(landed_df: DataFrame, output: TableFolder) -> DataStreamWriter:
    """Deduplicate incoming files by content hash and append their cleaned rows to staging.

    Unparseable input is reported in `rejected_files`, `quarantined_records` and `unreadable_times`.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with take_in(batch_df) as intake:
            output.write_batch(
                batch_id, {STAGING_TABLE: intake.clean_lines(), **intake.findings()}
            )

    hashed_df = landed_df.withColumn("digest", unhex(sha2("content", 256)))
    return for_each_batch(
        deduplicate_stream(hashed_df, "digest"), load_batch, output, "files_to_staging"
    )


def append_fact(
    staged: DataFrame, dimensions: Tables, output: TableFolder
) -> DataStreamWriter:
    """Append deduplicated rows to the fact table, or to `parked_lines` if a key lookup fails."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        geography = dimensions["dim_geography"]
        shipping = dimensions["dim_shipping"]
        with cached(batch_df):
            keyed_df = with_surrogate_keys(batch_df, geography, shipping)
            output.write_batch(
                batch_id,
                {FACT_TABLE: to_fact_rows(keyed_df.where(has_surrogate_keys()))},
            )
            unmatched_df = keyed_df.where(~has_surrogate_keys()).select(
                *batch_df.columns
            )
            output.write_batch(batch_id, {"parked_lines": unmatched_df})

    hashed_df = staged.select("*", inline(array(row_fingerprint(staged.columns))))
    deduplicated_df = deduplicate_stream(hashed_df, "high", "low").select(
        *staged.columns
    )
    return for_each_batch(deduplicated_df, load_batch, output, "append_fact")


def update_dim_product(staged: DataFrame, warehouse: TableFolder) -> DataStreamWriter:
    """Upsert each batch into the product dimension, keeping each attribute's maximum value."""
    return for_each_batch(
        staged,
        lambda batch_df, _: upsert_dim_product(warehouse, batch_df),
        warehouse,
        "dim_product",
    )
