"""Skew-tolerant pairwise comparison of the members of each bucket.

An oversized bucket is hash-partitioned into blocks. A tile is either one block compared with
itself or two blocks compared with each other. A task therefore holds two blocks at a time, each
pair of members is compared in exactly one tile, and pairs are never materialised as rows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderline.llm.batches import release_freed_memory
from orderline.operators.joins import lookup_join
from orderline.sources.tables import TableFolder


class Tile(NamedTuple):
    """A batch of members, the row indices of each side, and a mask of the pairs to compare."""

    members: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    is_pair: np.ndarray

    def pairs(self, mask: np.ndarray) -> np.ndarray:
        """Return the stacked left and right row indices of pairs in both `is_pair` and `mask`."""
        left_positions, right_positions = np.nonzero(self.is_pair & mask)
        return np.stack([self.left[left_positions], self.right[right_positions]])


def build_tiles(
    members: DataFrame, block_size: int, scratch: TableFolder, size: Column | int = 1
) -> DataFrame:
    """Build one row per tile, holding its `blocks`, from rows with a `bucket` and an `id`.

    The member sizes in a block sum to about `block_size`. If there is a `class_id` column, members
    of the same cluster are not compared, so a bucket dominated by one cluster has linear cost.
    """
    has_class_id = "class_id" in members.columns
    class_id = col("class_id") if has_class_id else lit(None).cast("long")
    total_size = F.sum("size")
    largest_size = F.max("size") if has_class_id else lit(0)
    skewed_buckets = (
        members.groupBy("bucket", class_id.alias("class_id"))
        .agg(F.sum(lit(size)).alias("size"))
        .groupBy("bucket")
        .agg(
            (total_size > block_size).alias("is_crowded"),
            max_by("class_id", "size").alias("largest"),
            ceil((total_size - largest_size) / block_size).alias("open_blocks"),
            ceil(largest_size / block_size).alias("settled_blocks"),
        )
        .where("is_crowded")
    )
    members_with_stats = lookup_join(
        members, scratch.write("crowded", skewed_buckets), ["bucket"]
    )

    # The largest cluster gets dedicated blocks, which are compared only with the remaining blocks.
    in_largest = class_id == col("largest")
    open_blocks = col("open_blocks")
    id_hash = xxhash64("id")
    block = when(in_largest, open_blocks + pmod(id_hash, "settled_blocks"))
    num_partners = when(in_largest, open_blocks).otherwise(
        open_blocks + col("settled_blocks")
    )
    blocks = (
        members_with_stats.withColumn(
            "block", block.otherwise(pmod(id_hash, open_blocks))
        )
        .withColumn("partners", num_partners)
        .repartition("bucket", "block")
        .groupBy("bucket", "block", "partners")
        .agg(collect_list(struct(*members.columns)).alias("members"))
    )

    labels = col("members")["class_id" if has_class_id else "id"]
    self_tiles = blocks.where(array_min(labels) < array_max(labels)).select(
        array("members")
    )
    cross_tiles = (
        blocks.where(col("partners") > 0)
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .where(col("partner") != col("block"))
        .groupBy("bucket", least("block", "partner"), greatest("block", "partner"))
        .agg(collect_list("members").alias("blocks"))
    )
    return cross_tiles.where(F.size("blocks") == 2).select("blocks").union(self_tiles)


def map_tiles(
    tiles: DataFrame, compare: Callable[[Tile], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `compare` to every tile and return the combined rows."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [compare(_build_tile(blocks.values)) for blocks in batch["blocks"]]
            )
        release_freed_memory()

    return tiles.mapInArrow(compare_tiles, schema)


def _build_tile(blocks: pa.ListArray) -> Tile:
    members = pa.RecordBatch.from_struct_array(blocks.flatten())
    indices = np.arange(len(members))
    left_size = len(blocks[0])
    left = indices[:left_size]
    right = indices[left_size:] if len(blocks) == 2 else indices
    is_pair = left[:, None] < right
    if "class_id" in members.column_names:
        class_ids = members["class_id"].to_numpy()
        is_pair &= class_ids[left, None] != class_ids[right]
    return Tile(members, left, right, is_pair)
