"""Duplicate key detection for tables and deduplication for streams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderline.functions.hashing import row_fingerprint


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur more than once, treating nulls as equal.

    For each value, `row_count` is the total number of rows, `versions` is the number of distinct
    rows, and `duplicate_rows` is the difference.
    """
    fingerprinted = rows.select(key, row_fingerprint(rows.columns).alias("fingerprint"))
    flattened = fingerprinted.select(key, "fingerprint.*")
    return (
        flattened.groupBy(*flattened.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .where(col("row_count") > 1)
        .withColumn("duplicate_rows", col("row_count") - col("versions"))
    )


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per key, no matter how late duplicates arrive. State stores only keys.

    Streaming `dropDuplicates` shuffles every row by key, so a hot key would overload a single
    task. To avoid this, each Arrow batch is deduplicated locally before the shuffle.
    """

    # A nested function is serialized by value, so executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {**{key: batch[key] for key in keys}, "row": np.arange(len(batch))}
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
