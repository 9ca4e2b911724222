"""Pack tokenised documents into training sequences with little padding and few splits.

A document is split only if it exceeds the sequence length. The packing plan is computed from the
histogram of piece lengths (see `cutting_stock`). Pieces are then ranked by length and each rank
maps to a slot in a packing pattern, so individual pieces are never processed outside Spark.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderline.llm.batches import text_udf
from orderline.llm.columns import array_literal, find_interval_index
from orderline.llm.cutting_stock import Plan, plan_bins
from orderline.llm.encoding import TOKEN_ID, Encoder
from orderline.operators.frames import unused_column_name
from orderline.operators.ranking import number_rows
from orderline.sources.workspace import scratch_folder

_SLICE_BYTES = 4 << 20
_PIECES_TYPE = "array<struct<start: bigint, doc_tokens: bigint, ids: binary>>"
_PIECE = pa.struct({"start": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()})


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each text, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Each piece has a `doc_id`, its `start` and `length` in tokens, the document's token count in
    `doc_tokens`, and its token `ids`. A null or empty text yields one piece with only `eos_id`.
    Duplicate rows and rows with a null id are processed normally, and other columns are ignored.
    """
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    eos_bytes = np.array([eos_id], TOKEN_ID).tobytes()
    itemsize = TOKEN_ID.itemsize

    def split_ids(ids: bytes) -> list[tuple[int, int, bytes]]:
        num_tokens = len(ids) // itemsize
        starts = range(0, num_tokens, capacity)
        return [
            (start, num_tokens, ids[start * itemsize : (start + capacity) * itemsize])
            for start in starts
        ]

    def encode_and_split(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_ids(ids + eos_bytes) for ids in encoder.encode(texts)],
            pa.list_(_PIECE),
        )

    pieces_udf = text_udf(encode_and_split, _PIECES_TYPE, _SLICE_BYTES)
    length = (octet_length("ids") / itemsize).cast("long")
    return documents.select("doc_id", inline(pieces_udf("text"))).select(
        "doc_id", "start", length.alias("length"), "doc_tokens", "ids"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, length_classes: int = 512
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based and contiguous.

    Requires `doc_id`, `start` and a `length` from 1 to `capacity`. Existing columns with the output
    names are overwritten; all others are shuffled once and returned unchanged. Lengths are grouped
    into `length_classes` buckets, which costs half a bucket of padding per piece. Within a bucket,
    pieces are ranked by a hash of their id, so rows adjacent in storage are not packed together.
    Duplicate rows each get their own slot, and empty input produces no sequences.
    """
    bucket_size = -(-capacity // length_classes)
    max_width = capacity // bucket_size
    width = least(ceil(col("length") / bucket_size), lit(max_width))

    row_id_col = unused_column_name(pieces, "piece_number")
    materialized = _materialize_with_row_ids(
        pieces.drop("sequence_id", "offset"), row_id_col
    )

    demand = np.zeros(max_width + 1, np.int64)
    valid_width = when(col("length").between(1, capacity), width)
    for piece_width, count in materialized.groupBy(valid_width).count().collect():
        if piece_width is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        demand[piece_width] = count

    sort_keys = [
        width,
        xxhash64("doc_id", "start"),
        "doc_id",
        "start",
        "length",
        row_id_col,
    ]
    ranked = number_rows(
        materialized.select(row_id_col, "doc_id", "start", "length"), sort_keys, "rank"
    )
    longest_first = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    assignments = (
        ranked.withColumn(
            "sequence_id", _rank_to_sequence_id(col("rank") - 1, plan_bins(demand))
        )
        .withColumn("offset", F.sum("length").over(longest_first) - col("length"))
        .select(row_id_col, "sequence_id", "offset")
    )
    return materialized.join(assignments.hint("shuffle_hash"), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' ordered `doc_ids` and `lengths`.

    The ids are padded to `capacity` unless the token count is already a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    num_tokens = col("tokens")
    pieces = col("pieces")
    padded_size = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)
        * TOKEN_ID.itemsize
    )
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array([pad_id], TOKEN_ID).tobytes())
    return sequences.select(
        "sequence_id",
        call_function("rpad", ids, padded_size.cast("int"), padding).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _materialize_with_row_ids(pieces: DataFrame, row_id_col: str) -> DataFrame:
    """Add unique row ids. They depend on partitioning, so write to Parquet to keep them stable."""
    spark = pieces.sparkSession
    with_ids = pieces.withColumn(row_id_col, monotonically_increasing_id())
    location = scratch_folder(spark, "packing").location("pieces")
    with_ids.write.parquet(location, compression="zstd")
    return spark.read.schema(with_ids.schema).parquet(location)


def _rank_to_sequence_id(rank: Column, plan: Plan) -> Column:
    """Map ranks to sequence ids. Each pattern gets one contiguous rank range per piece width."""
    ranges, first_sequence = [], 0
    for pattern, num_bins in plan:
        ranges += [
            (width, first_sequence, pattern[width], num_bins)
            for width in np.flatnonzero(pattern)
        ]
        first_sequence += num_bins
    _, first_sequences, pieces_per_bin, bin_counts = (
        np.array(sorted(ranges), np.int64).reshape(-1, 4).T
    )
    first_ranks = np.cumsum(pieces_per_bin * bin_counts) - pieces_per_bin * bin_counts

    range_idx = find_interval_index(rank, first_ranks)
    rank_offset = rank - array_literal(first_ranks)[range_idx]
    sequence_offset = call_function(
        "div", rank_offset, array_literal(pieces_per_bin)[range_idx]
    )
    return array_literal(first_sequences)[range_idx] + sequence_offset
