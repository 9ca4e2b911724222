"""Byte-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Choosing splitters from a sample can miss the target shard sizes by an arbitrary amount. Instead,
this module counts the exact bytes below candidate boundaries (probes) across all partitions, and
adds probes wherever a splitter is still too far from its target. These passes read only keys and
sizes. The full rows are shuffled once, after the splitters are known.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from orderline.llm.columns import array_literal, find_interval_index, text_or_empty
from orderline.operators.frames import unused_column_name
from orderline.sources.workspace import temporary_folder

ROW_OVERHEAD_BYTES = 8

_KEY_RANGE = (-(1 << 63), (1 << 63) - 1)
_COPY_BITS = 20
_PROBES_PER_REFINEMENT = 32
_INTERVALS_PER_TASK = 16


def document_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text, if any, plus its id."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def shard_documents(
    documents: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add `shard` and `slot` to documents, in a deterministic pseudo-random order.

    Identical texts are adjacent, and are split across shards only when needed for balance. Null
    text is treated as empty. See `histogram_sort` for details.
    """
    text_bits = shiftleft(xxhash64(text_or_empty()), _COPY_BITS)
    key = text_bits + pmod(xxhash64("doc_id"), lit(1 << _COPY_BITS))
    return histogram_sort(
        documents, key, document_size(), num_shards, tolerance, col("doc_id")
    )


def histogram_sort(
    rows: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    tolerance: float,
    *tie_breakers: Column
) -> DataFrame:
    """Range-partition rows by a bigint `key` into `num_shards` shards of similar total `size`.

    Adds `shard` and `slot`, the row's position within its shard. Both are zero-based and overwrite
    existing columns. Each splitter is within `tolerance` (a fraction of the shard size) of its
    target, or as close as possible given that rows with the same key stay together. Null keys sort
    first and null sizes count as 0. Duplicate rows each get their own slot. Small inputs may leave
    some shards empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key = coalesce(key.cast("long"), lit(_KEY_RANGE[0]))
    with temporary_folder(rows.sparkSession, "shard_keys") as scratch:
        keys = rows.select(key.alias("key"), coalesce(size, lit(0)).alias("size"))
        histogram = _refine_histogram(
            scratch.write("keys", keys), num_shards, tolerance
        )

    # Sort each interval separately so that parallelism is not limited by the number of shards.
    # The exact row counts convert a position within an interval into a slot.
    shard_starts = [0, *map(histogram.nearest_edge, histogram.targets(num_shards))]
    interval_col = unused_column_name(rows, "interval")
    shard = find_interval_index(col(interval_col), shard_starts)
    position = (
        row_number().over(Window.partitionBy(interval_col).orderBy(key, *tie_breakers))
        - 1
    )
    interval_offset = array_literal(histogram.rows_below)[col(interval_col)]
    shard_offset = array_literal(histogram.rows_below[start] for start in shard_starts)[
        shard
    ]
    return (
        rows.withColumn(interval_col, find_interval_index(key, histogram.lowest))
        .withColumns(
            {"shard": shard, "slot": interval_offset + position - shard_offset}
        )
        .drop(interval_col)
    )


@dataclass(frozen=True)
class _Histogram:
    """Key bounds of the non-empty probe intervals, and cumulative rows and bytes at each edge."""

    lowest: list[int]
    highest: list[int]
    rows_below: list[int]
    bytes_below: list[int]

    def targets(self, num_shards: int) -> list[float]:
        """Return the target cumulative byte count for each splitter."""
        return [
            self.bytes_below[-1] * shard / num_shards for shard in range(1, num_shards)
        ]

    def nearest_edge(self, target: float) -> int:
        upper = bisect_left(self.bytes_below, target)
        return min(
            max(upper - 1, 0),
            upper,
            key=lambda edge: abs(self.bytes_below[edge] - target),
        )

    def coarse_intervals(
        self, num_shards: int, tolerance: float, num_tasks: int
    ) -> set[int]:
        """Return splittable intervals that contain an unresolved splitter or would skew a task."""
        total = self.bytes_below[-1]
        unresolved = {
            bisect_left(self.bytes_below, target) - 1
            for target in self.targets(num_shards)
            if abs(self.bytes_below[self.nearest_edge(target)] - target)
            > tolerance * total / num_shards
        }
        oversized = {
            index
            for cumulative in (self.rows_below, self.bytes_below)
            for index in range(len(self.lowest))
            if cumulative[index + 1] - cumulative[index]
            > cumulative[-1] / num_tasks / 2
        }
        return {i for i in unresolved | oversized if self.lowest[i] < self.highest[i]}


def _refine_histogram(keys: DataFrame, num_shards: int, tolerance: float) -> _Histogram:
    """Add probes until no coarse intervals remain. Each pass narrows them 32x, so it terminates."""
    num_tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = _evenly_spaced_probes(
        *_KEY_RANGE, _INTERVALS_PER_TASK * max(num_tasks, num_shards)
    )
    while True:
        histogram = _compute_histogram(keys, sorted(probes))
        coarse_intervals = histogram.coarse_intervals(num_shards, tolerance, num_tasks)
        if not coarse_intervals:
            return histogram
        probes = set(histogram.lowest)
        for index in coarse_intervals:
            bounds = histogram.lowest[index], histogram.highest[index]
            probes |= _evenly_spaced_probes(*bounds, _PROBES_PER_REFINEMENT)


def _evenly_spaced_probes(min_key: int, max_key: int, count: int) -> set[int]:
    return {min_key + (max_key + 1 - min_key) * step // count for step in range(count)}


def _compute_histogram(keys: DataFrame, probes: list[int]) -> _Histogram:
    """Build the histogram in one pass, collecting at most one row per probe to the driver."""
    interval_stats = keys.groupBy(find_interval_index(col("key"), probes)).agg(
        F.min("key").alias("lowest"),
        F.max("key").alias("highest"),
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
    )
    intervals = sorted(interval_stats.collect())
    return _Histogram(
        lowest=[interval.lowest for interval in intervals],
        highest=[interval.highest for interval in intervals],
        rows_below=list(
            accumulate((interval.rows for interval in intervals), initial=0)
        ),
        bytes_below=list(
            accumulate((interval.bytes for interval in intervals), initial=0)
        ),
    )
