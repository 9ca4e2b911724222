"""Replay a stored table through a streaming job, for backfills or testing."""

import math
import posixpath
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from orderline.sources import files
from orderline.sources.tables import MAX_FILES_PER_BATCH, TableFolder
from orderline.sources.workspace import temporary_folder
from orderline.streaming.running import start

# Ids of the deliveries added to the source directory before each run of the job.
_DELIVERIES_PER_RUN = ((0, 1), (2,))
_DELIVERIES = sum(map(len, _DELIVERIES_PER_RUN))


def replay_as_stream(
    tables: TableFolder,
    name: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    columns: Sequence[str] = ("*",),
) -> None:
    """Replay all rows of a table through a streaming job, selecting only `columns`.

    Rows arrive unchanged in three deliveries, each spanning the full date range. Like a scheduled
    job, each run resumes from the checkpoint, processes the available data and stops.
    """
    spark = tables.spark
    df = tables[name].select(*columns)
    with temporary_folder(spark, "replay") as source:
        pending_path = f"{source.path}/waiting"
        files_per_batch = min(_write_deliveries(df, pending_path), MAX_FILES_PER_BATCH)
        # Each state partition adds a commit per batch, so use fewer partitions for small tables.
        partitions = min(
            4 * files_per_batch, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

        for delivery_ids in _DELIVERIES_PER_RUN:
            for delivery_id in delivery_ids:
                _land_delivery(
                    df,
                    f"{pending_path}/delivery={delivery_id}",
                    f"{source.location(name)}/{delivery_id}",
                )
            stream_df = source.read_stream(name, files_per_batch)
            start(
                spark, build_writer(stream_df), state_partitions=partitions
            ).awaitTermination()


def _write_deliveries(rows: DataFrame, path: str) -> int:
    """Write row chunks round-robin to delivery partitions and return the largest file count."""
    chunk_size = max(math.isqrt(rows.count()), 1)
    delivery_id = floor(monotonically_increasing_id() / chunk_size) % _DELIVERIES
    rows.withColumn("delivery", delivery_id).write.parquet(path, partitionBy="delivery")
    file_paths = rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles()
    return max(Counter(map(posixpath.dirname, file_paths)).values(), default=1)


def _land_delivery(rows: DataFrame, pending_path: str, target_path: str) -> None:
    """Move a delivery to the stream source, or write an empty one so the job still has output."""
    if files.exists(rows.sparkSession, pending_path):
        files.move(rows.sparkSession, pending_path, target_path)
    else:
        rows.where(lit(False)).write.parquet(target_path)
