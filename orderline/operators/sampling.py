"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from orderline.functions.numbers import safe_divide
from orderline.operators.joins import lookup_join
from orderline.sources.workspace import materialize


def stratified_sample(
    rows: DataFrame, key: str, stratum: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly k = ceil(n / one_in) of each stratum's n rows and add `weight` = n / k.

    `key` must be unique. Each key is hashed with the seed and the k lowest hashes are selected, so
    the result is independent of storage order. To avoid sorting a stratum, rows are counted per
    hash bucket: buckets below the cutoff are selected in full, and only the cutoff bucket is ranked.
    """
    rows = materialize(rows, "sampling_frame")
    # Bucket count and bucket size both grow with the square root of the row count.
    bucket_bits = rows.count().bit_length() // 2 + 1
    key_hash = xxhash64(lit(seed), key)
    bucketed = rows.withColumns(
        {"_stratum": struct(stratum), "_bucket": shiftright(key_hash, 64 - bucket_bits)}
    )

    bucket_cols = ["_stratum", "_bucket"]
    candidates = lookup_join(
        bucketed, _buckets_with_remaining_quota(bucketed, one_in), bucket_cols, "inner"
    )
    bucket_fits_quota = col("_places") >= col("_entrants")
    rank = row_number().over(Window.partitionBy(*bucket_cols).orderBy(key_hash, key))
    cutoff_rows = candidates.where(~bucket_fits_quota).withColumn(
        "_wins", rank <= col("_places")
    )
    sampled = candidates.where(bucket_fits_quota).union(
        cutoff_rows.where("_wins").drop("_wins")
    )
    return sampled.select(*rows.columns, "weight")


def _buckets_with_remaining_quota(bucketed: DataFrame, one_in: int) -> DataFrame:
    """Return the buckets with stratum quota (`_places`) remaining after all lower buckets."""
    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("_entrants").over(stratum_window)
    quota = ceil(stratum_size / one_in)
    preceding_count = F.sum("_entrants").over(stratum_window.orderBy("_bucket")) - col(
        "_entrants"
    )
    buckets = (
        bucketed.groupBy("_stratum", "_bucket")
        .agg(count("*").alias("_entrants"))
        .withColumns(
            {
                "_places": quota - preceding_count,
                "weight": safe_divide(stratum_size, quota),
            }
        )
    )
    return materialize(buckets.where(col("_places") > 0), "sample_buckets")
