"""Near-duplicate detection: Order MinHash generates candidates and banded alignment verifies them.

Texts with a matching sketch share a bucket. The resulting clusters are the same as if every
candidate pair in every bucket were aligned. However, pairs that are already connected are skipped,
and a pair is not realigned for each of the dozens of buckets that similar texts share:

1. Align each text with its most frequent bucket leader (the smallest id in a bucket), if they share
   enough buckets. This merges a group of near duplicates of any size with one alignment per member.
2. Compare buckets that still span several clusters in tiles, using short signatures. Texts
   connected by candidate pairs form a neighbourhood. This filters out most boilerplate matches.
3. Compare each neighbourhood in tiles again, using the full word sequences.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    isnotnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from orderline.llm.alignment import Aligner
from orderline.llm.batches import (
    to_list_array,
    positions_in_runs,
    to_struct_array,
    text_udf,
)
from orderline.llm.columns import fingerprint, text_or_empty
from orderline.llm.order_minhash import OrderMinHash, hash_words, may_overlap, signature
from orderline.llm.tiles import Tile, build_tiles, map_tiles
from orderline.llm.union import (
    LINKS_SCHEMA,
    to_links_batch,
    find_connected_components,
    find_roots,
)
from orderline.operators.joins import lookup_join
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import materialize, temporary_folder

DEFAULT_SKETCH = OrderMinHash()

_TELLING_BUCKETS = 16
_SIZE_SAMPLE_MODULUS = 32
_BYTES_PER_ROW = 4096


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    sketch: OrderMinHash = DEFAULT_SKETCH,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster documents, returning one row per `doc_id` with `class_id`, `kept` and `n_rows`.

    Two documents are linked if their texts are identical, or if the edit similarity of their full
    word sequences is at least `threshold`. Each connected component is a cluster. Its smallest id
    is the `class_id`, and that document is marked `kept`. There are no false positive links; see
    `OrderMinHash` for the false negative rate.

    Null text is treated as empty. Texts with no words match only identical texts. Rows with the
    same id count as one document, and rows with a null id are dropped. Other columns are ignored.
    """
    rows = documents.where(isnotnull("doc_id"))
    rows = rows.select(
        col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    rows = rows.withColumn("content", fingerprint(col("text")))
    with temporary_folder(documents.sparkSession, "text_dedup") as scratch:
        texts = scratch.write("texts", _sketch_distinct_texts(rows, sketch))
        members = scratch.write(
            "members", _find_shared_buckets(texts, block_rows, scratch)
        )
        edges = scratch.write(
            "links", _link_to_leaders(rows, members, threshold, scratch)
        )
        roots = find_connected_components(edges)

        clustered = _with_class_id(texts, roots)
        signatures = members.drop("leader").join(
            clustered.drop("content", "buckets"), "id"
        )
        candidates = scratch.write(
            "nearby", _find_candidate_groups(signatures, threshold, block_rows, scratch)
        )
        if not candidates.isEmpty():
            tiles = _build_neighbourhood_tiles(
                rows, clustered, candidates, block_rows, scratch / "verifying"
            )
            new_edges = map_tiles(
                tiles, lambda tile: _find_tile_edges(tile, threshold), LINKS_SCHEMA
            )
            clustered = _with_class_id(
                texts,
                find_connected_components(
                    edges.union(scratch.write("more", new_edges))
                ),
            )

        clusters = clustered.select("content", "class_id")
        by_id = lookup_join(
            rows.select("id", "content"), clusters, ["content"]
        ).groupBy("id")
        result = by_id.agg(
            F.min("class_id").alias("class_id"), count("*").alias("n_rows")
        )
        result = materialize(result, "near_duplicate_classes")
    is_first = col("id") == col("class_id")
    return result.select(
        col("id").alias("doc_id"), "class_id", is_first.alias("kept"), "n_rows"
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one row for the smallest `doc_id` in each cluster, plus all rows with a null id."""
    clusters = cluster_near_duplicates(documents, threshold)
    duplicates = clusters.where(~col("kept") | (col("n_rows") > 1)).select(
        "doc_id", "kept"
    )
    duplicates = materialize(duplicates, "duplicate_ids")
    unique_docs = lookup_join(
        documents, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_docs = lookup_join(
        documents, duplicates.where("kept").select("doc_id"), ["doc_id"], "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id"])).to(
        documents.schema
    )


def _sketch_distinct_texts(rows: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Return the smallest `id`, `length` in words, `signature` and `buckets` per `content` hash."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        return to_struct_array(
            length=pa.array(map(len, words), pa.int64()),
            signature=pa.array(map(signature, words), pa.binary()),
            buckets=to_list_array(
                np.arange(len(words) + 1) * sketch.sketches, sketch.keys(words).ravel()
            ),
        )

    result_type = "struct<length: bigint, signature: binary, buckets: array<bigint>>"
    sketches = text_udf(compute_sketches, result_type)("text").alias("sketches")
    by_content = rows.select("id", "content", sketches).groupBy("content")
    distinct_texts = by_content.agg(
        F.min("id").alias("id"), first("sketches").alias("sketches")
    )
    return distinct_texts.select("id", "content", "sketches.*")


def _find_shared_buckets(
    texts: DataFrame, block_rows: int, scratch: TableFolder
) -> DataFrame:
    """Return `bucket`, `id` and `leader` for texts that share a bucket with another text.

    Nearly all buckets are singletons, so they are filtered out in a single shuffle. A sample
    identifies skewed buckets to salt across tasks; a bad estimate costs time but loses no members.
    """
    entries = texts.where("length > 0").select("id", explode("buckets").alias("bucket"))
    sample = entries.where(pmod(xxhash64("id"), lit(_SIZE_SAMPLE_MODULUS)) == 0)
    num_salts = floor((count("*") - 1) * _SIZE_SAMPLE_MODULUS / block_rows) + 1
    skewed_buckets = (
        sample.groupBy("bucket").agg(num_salts.alias("parts")).where("parts > 1")
    )
    entries = lookup_join(entries, scratch.write("spread", skewed_buckets), ["bucket"])

    salt = pmod(xxhash64("id", "bucket"), "parts")
    window = Window.partitionBy("bucket", "part")
    return (
        entries.select("bucket", "id", salt.alias("part"))
        .withColumns(
            {"leader": F.min("id").over(window), "last": F.max("id").over(window)}
        )
        .where((col("leader") < col("last")) | isnotnull("part"))
        .select("bucket", "id", "leader")
    )


def _link_to_leaders(
    rows: DataFrame, members: DataFrame, threshold: float, scratch: TableFolder
) -> DataFrame:
    """Step 1: link each text to at most one other, its most frequent bucket leader."""

    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        aligner = Aligner(hash_words(pa.concat_arrays([left, right.cast(left.type)])))
        return pa.array(
            aligner.are_similar(np.arange(2 * len(left)).reshape(2, -1), threshold)
        )

    leader_counts = members.where("id != leader").groupBy("id", "leader").count()
    top_leader = min_by("leader", struct(-col("count"), "leader")).alias("leader")
    pairs = (
        leader_counts.where(col("count") >= _TELLING_BUCKETS)
        .groupBy("id")
        .agg(top_leader)
    )
    pairs = scratch.write("pairs", pairs)
    paired_ids = pairs.select("id").union(pairs.select("leader"))
    texts = scratch.write("paired_texts", _join_texts(rows, paired_ids.distinct()))

    leaders = texts.toDF("leader", "leader_text")
    text_pairs = lookup_join(
        pairs.join(texts, "id"), leaders, ["leader"], "inner", keys_like=pairs
    )
    similar_pairs = text_pairs.where(
        text_udf(is_similar, "boolean")("text", "leader_text")
    )
    return similar_pairs.select(array("leader", "id").alias("nodes"))


def _find_candidate_groups(
    members: DataFrame, threshold: float, block_rows: int, scratch: TableFolder
) -> DataFrame:
    """Step 2: within each tile, group the texts connected by candidate pairs."""

    def compare_signatures(tile: Tile) -> pa.RecordBatch:
        signatures = tile.members["signature"].to_pylist()
        lengths = tile.members["length"].to_numpy()
        pairs = tile.pairs(
            may_overlap(signatures, lengths, tile.left, tile.right, threshold)
        )
        return to_links_batch(tile.members["id"].to_numpy(), pairs)

    return map_tiles(
        build_tiles(members, block_rows, scratch), compare_signatures, LINKS_SCHEMA
    )


def _build_neighbourhood_tiles(
    rows: DataFrame,
    clustered: DataFrame,
    candidates: DataFrame,
    block_rows: int,
    scratch: TableFolder,
) -> DataFrame:
    """Tile the full texts, one bucket per neighbourhood. Blocks of long texts hold fewer rows."""
    nodes = find_connected_components(candidates).select(
        explode(array("node", "root")), "root"
    )
    member_ids = (
        nodes.toDF("id", "bucket")
        .distinct()
        .join(clustered.select("id", "class_id"), "id")
    )
    members = scratch.write(
        "members", _join_texts(rows, scratch.write("residents", member_ids))
    )
    size = 1 + octet_length("text") / _BYTES_PER_ROW
    return build_tiles(members, block_rows, scratch, size)


def _find_tile_edges(tile: Tile, threshold: float) -> pa.RecordBatch:
    """Step 3: verify each cluster's best pairs first, since a match makes other pairs redundant."""
    words = hash_words(tile.members["text"].cast(pa.large_string()))
    signatures = list(map(signature, words))
    lengths = np.array(list(map(len, words)))
    pairs = tile.pairs(
        may_overlap(signatures, lengths, tile.left, tile.right, threshold)
    )
    aligner = Aligner(words)
    edit_slack = aligner.spare_edits(pairs, threshold)
    pairs = pairs[
        :, np.argsort(-edit_slack, kind="stable")[: np.count_nonzero(edit_slack >= 0)]
    ]

    _, clusters = np.unique(tile.members["class_id"].to_numpy(), return_inverse=True)
    edges, quota = pairs[:, :0], 1
    while pairs.size:
        in_batch = _is_within_quota(clusters[pairs], quota)
        batch = pairs[:, in_batch]
        pairs = pairs[:, ~in_batch]
        edges = np.hstack([edges, batch[:, aligner.are_similar(batch, threshold)]])
        clusters = find_roots(len(clusters), clusters[edges])[clusters]
        pairs = pairs[:, clusters[pairs[0]] != clusters[pairs[1]]]
        quota = 8 * quota
    return to_links_batch(tile.members["id"].to_numpy(), edges)


def _is_within_quota(pairs: np.ndarray, quota: int) -> np.ndarray:
    """Return a mask of the pairs that are among the first `quota` for either endpoint."""
    endpoints = pairs.T.ravel()
    order = np.argsort(endpoints, kind="stable")
    ranks = np.empty(len(endpoints), np.int64)
    ranks[order] = positions_in_runs(endpoints[order])
    return ranks.reshape(-1, 2).min(axis=1) < quota


def _join_texts(rows: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Join `text` onto `selected_ids`, which has one row per `id`."""
    return lookup_join(
        rows.select("id", "text"), selected_ids, ["id"], "inner"
    ).distinct()


def _with_class_id(texts: DataFrame, roots: DataFrame) -> DataFrame:
    clustered = texts.join(roots.toDF("id", "class_id"), "id", "left")
    return clustered.withColumn("class_id", coalesce("class_id", "id"))
