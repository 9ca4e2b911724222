"""Start and resume streaming queries."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderline.session import changed_settings
from orderline.sources.tables import TableFolder

# Duplicates and late data can arrive at any time, so state never expires. RocksDB keeps it on disk
# rather than on the heap, and changelog checkpointing saves only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output: TableFolder,
    name: str,
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that calls `write_batch` and checkpoints under `output`."""
    writer = stream_df.writeStream.foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{output.path}/stream_progress/{name}")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    The query polls at `trigger_interval`, such as "5 minutes". By default, it processes the
    available data and stops. The number of state partitions cannot change after the first run.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    partition_conf = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    # A query copies the session configuration when it starts.
    with _start_lock, changed_settings(
        spark, {**_missing_state_store_settings(spark), **partition_conf}
    ):
        return writer.trigger(**trigger).start()


def _missing_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the entries of `STATE_STORE_SETTINGS` that are not already set on the session."""
    return {
        key: value
        for key, value in STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
