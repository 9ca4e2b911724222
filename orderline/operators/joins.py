"""Many-to-one lookup joins for large DataFrames with skewed join keys."""

from collections.abc import Callable, Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from orderline.operators.frames import estimated_bytes, unused_column_name

# Tables up to this size are broadcast even if the session disables automatic broadcast joins.
MIN_BROADCAST_BYTES = 1 << 20

_HOT_KEY_SHARE = 0.005
_HOT_KEY_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_FOR_COUNT = 1000
_SALTS_PER_TASK_LOAD = 4
_STREAM_SALTS = 16


class HotKeys:
    """The most frequent join keys in a DataFrame, detected lazily and cached."""

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._keys = rows.select(*on)

    @cached_property
    def salts(self) -> Column:
        """The number of salt buckets for each key.

        Proportional to the key's share of the rows, so all keys together need only a few per task.
        """
        if self._keys.isStreaming:
            # A stream cannot be sampled in advance, so every key gets a small, fixed salt count.
            return lit(_STREAM_SALTS)

        _, shares = self._sampled
        num_partitions = int(
            self._keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt_counts = {
            key: min(
                ceil(_SALTS_PER_TASK_LOAD * share * num_partitions), num_partitions
            )
            for key, share in shares.items()
        }
        salt_count_map = map_from_arrays(
            lit(list(salt_counts)).cast("array<bigint>"),
            lit(list(salt_counts.values())).cast("array<int>"),
        )
        return coalesce(try_element_at(salt_count_map, self._key_hash), lit(1))

    @cached_property
    def row_count(self) -> int:
        """The estimated row count. Falls back to an exact count if the sample is too small."""
        sample_size, _ = self._sampled
        return (
            ceil(sample_size / _HOT_KEY_SAMPLE_FRACTION)
            if sample_size >= _MIN_SAMPLE_FOR_COUNT
            else self._keys.count()
        )

    @property
    def _key_hash(self) -> Column:
        return xxhash64(
            *[col(name).cast(data_type) for name, data_type in self._keys.dtypes]
        )

    @cached_property
    def _sampled(self) -> tuple[int, dict[int, float]]:
        key_hashes = self._keys.select(self._key_hash.alias("key"))
        return _compute_hot_key_shares(
            key_hashes.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        )


def _compute_hot_key_shares(sample: DataFrame) -> tuple[int, dict[int, float]]:
    """Compute the row count and all `key` shares of at least `_HOT_KEY_SHARE` in one pass."""
    top_keys = call_function("approx_top_k", col("key"), lit(ceil(1 / _HOT_KEY_SHARE)))
    total, counts = sample.agg(F.count("*"), top_keys).first()
    return total, {
        key: count / total for key, count in counts if count >= _HOT_KEY_SHARE * total
    }


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(table) <= max(
        sql_conf.autoBroadcastJoinThreshold(), MIN_BROADCAST_BYTES
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | HotKeys | None = None,
    rows_per_task: int | None = None,
    count_rows: Callable[[], int] | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table with unique keys (inner, left, left_semi or left_anti).

    A small enough lookup table is broadcast, which avoids shuffling `rows`. Otherwise the join is
    salted: hot keys are salted by input partition, so even identical rows stay distributed, and
    only the lookup rows for those keys are replicated. Filter `rows` first, because Spark does not
    push predicates down through the salted join.

    Hot keys are detected in `keys_like`, which defaults to `rows`. Pass the stored source table if
    `rows` is expensive to recompute, or share one `HotKeys` across joins on the same key.
    Misidentified hot keys affect performance, never correctness.

    Spark sizes join tasks by compressed bytes, a poor proxy for the memory used by narrow rows.
    With `rows_per_task`, both sides are counted before the shuffle to set the partition count.
    Pass `count_rows` to replace that count with a cheaper bound.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)

    if not isinstance(keys_like, HotKeys):
        keys_like = HotKeys(rows if keys_like is None else keys_like, on)
    salt_col = unused_column_name(rows, "_salt")
    num_salts = keys_like.salts
    salted_rows = rows.withColumn(salt_col, pmod(spark_partition_id(), num_salts))
    salted_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    if rows_per_task:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        row_count = count_rows() if count_rows else rows.count() + lookup.count()
        num_partitions = max(parallelism, ceil(row_count / rows_per_task))
        salted_rows = salted_rows.repartition(num_partitions, *on, salt_col)
        salted_lookup = salted_lookup.repartition(num_partitions, *on, salt_col)
    return salted_rows.join(salted_lookup, [*on, salt_col], how).drop(salt_col)
