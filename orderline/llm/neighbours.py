"""Approximate nearest neighbour search using shifted space-filling curves.

Each vector is assigned a position on several Hilbert curves by a range-partitioned sort of its
keys. A query's candidates are the vectors within a window of its position on any curve. Candidates
are reranked by exact cosine similarity.

The required window size depends on the data: small for clustered vectors, and a large fraction of
the curve for vectors with no structure. It is therefore estimated by running an exact search for a
bounded sample of vectors and choosing the size that achieves the target recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from orderline.llm.batches import to_list_array, positions_in_runs
from orderline.llm.columns import fingerprint
from orderline.llm.hilbert import ShiftedCurves
from orderline.llm.vectors import has_valid_embedding, rowwise_dot, to_unit_vectors
from orderline.operators.joins import lookup_join
from orderline.operators.ranking import number_rows, top_n_per_group
from orderline.sources.workspace import materialize, temporary_folder

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

# Each task holds one block of candidates and the queries from one strip of the curve.
MAX_BLOCK_ROWS = 4096
STRIP_ROWS = 65536
_QUERIES_PER_BATCH = 128
_ROUNDING_TOLERANCE = 1e-12


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    recall: float = 0.95,
    num_curves: int = 16,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each row matching `is_query`, excluding itself.

    Returns `query_id`, one-based `rank`, `vec_id` and `score` (double-precision cosine similarity).
    Ties are broken by ascending id. If there are fewer than `k` other rows, all are returned. Every
    row is indexed; only the curve scale and the window for `recall` come from `sample_size` rows.

    Rows with a null id or a null, zero or non-finite vector are excluded. Short vectors are padded
    with trailing zeros. Duplicate rows count once, and other columns are ignored.
    """
    spark = embeddings.sparkSession
    valid_rows = embeddings.where(has_valid_embedding()).select(
        col("vec_id").cast("long"),
        "embedding",
        is_query.eqNullSafe(True).alias("is_query"),
    )
    with temporary_folder(spark, "neighbours") as scratch:
        points = scratch.write("points", _deduplicate_vectors(valid_rows, k))
        sample = points.orderBy("point").limit(sample_size).toArrow()["embedding"]
        if not len(sample):
            return spark.createDataFrame([], RESULT_SCHEMA)
        count, dimensions = points.agg(F.count("*"), F.max(size("embedding"))).first()
        curves = ShiftedCurves(to_unit_vectors(sample, dimensions), num_curves, seed)
        index = scratch.write(
            "index", _with_positions(points, count, curves, dimensions)
        )
        window = _estimate_window_size(index, dimensions, k, recall, sample_size)
        nearest = materialize(
            _search(index, count, dimensions, k + 1, window), "nearest_points"
        )

    queries = (
        valid_rows.where("is_query")
        .select("vec_id", fingerprint(col("embedding")))
        .distinct()
    )
    non_self_hits = F.filter("nearest", lambda hit: hit["vec_id"] != col("query_id"))
    return (
        lookup_join(queries.toDF("query_id", "point"), nearest, ["point"], "inner")
        .select(
            "query_id", posexplode(F.slice(non_self_hits, 1, k)).alias("place", "hit")
        )
        .select("query_id", (col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def _deduplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Return one `point` per distinct vector. Only its `k + 1` smallest `ids` can be in a result."""
    top_rows = top_n_per_group(
        rows.distinct(), k + 1, ["embedding", "is_query"], ["vec_id"]
    )
    points = top_rows.groupBy("embedding").agg(
        F.slice(sort_array(collect_set("vec_id")), 1, k + 1).alias("ids"),
        bool_or("is_query").alias("is_query"),
    )
    return points.withColumn("point", fingerprint(col("embedding")))


def _with_positions(
    points: DataFrame, count: int, curves: ShiftedCurves, dimensions: int
) -> DataFrame:
    """Add `positions`, the point's zero-based rank on each curve."""

    @arrow_udf("array<bigint>")
    def compute_curve_keys(embeddings: pa.Array) -> pa.Array:
        keys = curves.keys(to_unit_vectors(embeddings, dimensions))
        return to_list_array(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())

    keys = points.select(
        "point", posexplode(compute_curve_keys("embedding")).alias("curve", "key")
    )
    # Rows are sorted by curve first, so a point's sorted ranks are in curve order.
    ranked = number_rows(keys, ["curve", "key", "point"], "rank")
    ranks = sort_array(collect_list("rank"))
    positions = transform(ranks, lambda rank: (rank - 1) % count).alias("positions")
    return points.join(ranked.groupBy("point").agg(positions), "point")


def _estimate_window_size(
    index: DataFrame, dimensions: int, k: int, recall: float, rows: int
) -> int:
    """Estimate the curve distance that covers a `recall` fraction of a sample's true neighbours."""
    probes = (
        index.orderBy("point").limit(rows).select("embedding", "positions").toArrow()
    )
    vectors = to_unit_vectors(probes["embedding"], dimensions)
    probe_positions = np.array(probes["positions"].to_pylist())

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe_idx, hit_idx, scores = _exact_top_k(vectors, batch, k + 1)
            hit_positions = (
                batch["positions"].flatten().to_numpy().reshape(len(batch), -1)[hit_idx]
            )
            min_distances = np.abs(hit_positions - probe_positions[probe_idx]).min(
                axis=1
            )
            yield pa.record_batch(
                {"probe": probe_idx, "score": scores, "reach": min_distances}
            )

    hits = index.mapInArrow(exact_search, "probe bigint, score double, reach bigint")
    ground_truth = top_n_per_group(
        hits.where("reach > 0"), k, ["probe"], [desc("score"), "reach"]
    )
    distances = [distance for (distance,) in ground_truth.select("reach").collect()]
    return max(k, int(np.quantile(distances or [0], recall, method="higher")))


def _search(
    index: DataFrame, points: int, dimensions: int, count: int, window: int
) -> DataFrame:
    """Return each query `point` with its `count` `nearest` ids from blocks overlapping its windows."""
    block_rows = min(window, MAX_BLOCK_ROWS)
    max_position = points - 1

    def get_bucket(position: Column, rows: int) -> Column:
        return floor(greatest(least(position, lit(max_position)), lit(0)) / rows)

    def explode_buckets(start: Column, end: Column, rows: int) -> Column:
        return explode(
            sequence(get_bucket(start - window, rows), get_bucket(end + window, rows))
        )

    position = col("position")
    block_start = col("block") * block_rows
    exploded = index.select("*", posexplode("positions").alias("curve", "position"))
    queries = (
        exploded.where("is_query")
        .withColumn("strip", get_bucket(position, STRIP_ROWS))
        .withColumn("block", explode_buckets(position, position, block_rows))
        .select("curve", "block", "strip", "embedding", "point")
    )
    candidates = (
        exploded.withColumn("block", get_bucket(position, block_rows))
        .withColumn(
            "strip",
            explode_buckets(block_start, block_start + block_rows - 1, STRIP_ROWS),
        )
        .select("curve", "block", "strip", "embedding", "ids")
    )

    def rerank(tile: pa.Table) -> pa.Table:
        query_rows = tile.filter(tile["ids"].is_null())
        candidate_rows = tile.filter(tile["ids"].is_valid())
        query_idx, hit_idx, scores = _exact_top_k(
            to_unit_vectors(query_rows["embedding"], dimensions), candidate_rows, count
        )
        hits = [
            query_rows["point"].take(query_idx),
            candidate_rows["ids"].take(hit_idx),
            scores,
        ]
        return pa.table(hits, ["point", "ids", "score"])

    tiles = queries.unionByName(candidates, allowMissingColumns=True)
    schema = tiles.select(
        "point", "ids", lit(None).cast("double").alias("score")
    ).schema
    hits = tiles.groupBy("curve", "block", "strip").applyInArrow(rerank, schema)
    hits = hits.select("point", explode("ids").alias("vec_id"), "score")
    unique_hits = hits.groupBy("point", "vec_id").agg(F.max("score").alias("score"))
    top_hits = top_n_per_group(unique_hits, count, ["point"], [desc("score"), "vec_id"])
    sorted_hits = sort_array(collect_list(struct("position", "vec_id", "score")))
    return top_hits.groupBy("point").agg(sorted_hits.alias("nearest"))


def _exact_top_k(
    queries: np.ndarray, points: pa.Table | pa.RecordBatch, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and cosine scores for each query's top `count` points."""
    vectors = to_unit_vectors(points["embedding"], queries.shape[1])
    first_ids = np.asarray(pc.list_element(points["ids"], 0))
    kth = max(len(vectors) - count, 0)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        approx_scores = queries[start : start + _QUERIES_PER_BATCH] @ vectors.T
        query_idx, hit_idx = np.nonzero(
            approx_scores
            >= np.partition(approx_scores, kth)[:, [kth]] - _ROUNDING_TOLERANCE
        )
        scores = rowwise_dot(queries[start + query_idx], vectors[hit_idx])
        order = np.lexsort((first_ids[hit_idx], -scores, query_idx))
        order = order[positions_in_runs(query_idx[order]) < count]
        results.append((start + query_idx[order], hit_idx[order], scores[order]))
    return tuple(np.concatenate(arrays) for arrays in zip(*results, strict=True))
