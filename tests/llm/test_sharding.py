"""Tests for histogram sort ordering and its shard balance guarantee."""

import zlib
from collections import Counter
from itertools import accumulate, groupby

from pyspark.sql.functions import col, spark_partition_id

from orderline.llm.queries import shard_manifest
from orderline.llm.sharding import document_size, histogram_sort, shard_documents
from orderline.sources.tables import TableFolder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, rows


def assert_contiguous_slots(sharded_rows):
    for _, group in groupby(sharded_rows, key=lambda row: row[0]):
        slots = [row[1] for row in group]
        assert slots == list(range(len(slots)))


def test_sorts_skewed_keys_with_splitters_within_tolerance(spark, as_at_scale):
    id_col = col("id")
    skewed_df = spark.range(20_000).select(
        (id_col**4).cast("long").alias("key"), id_col % 7 + 1
    )
    sharded_df = histogram_sort(
        skewed_df.toDF("key", "size"), col("key"), col("size"), 5, 0.001
    )
    sharded_rows = rows(sharded_df, "shard", "slot", "key", "size")

    assert [row[2] for row in sharded_rows] == sorted(
        key for key, _ in skewed_df.collect()
    )
    assert_contiguous_slots(sharded_rows)
    shard_sizes = [
        sum(row[3] for row in group)
        for _, group in groupby(sharded_rows, lambda row: row[0])
    ]
    cumulative_sizes = list(accumulate(shard_sizes))
    assert all(
        abs(5 * size / cumulative_sizes[-1] - shard) <= 0.001
        for shard, size in enumerate(cumulative_sizes, 1)
    )


def test_heavily_duplicated_text_is_spread_across_shards_and_partitions(
    spark, as_at_scale
):
    texts = [generate_text("copied" if n % 3 == 0 else n, 10) for n in range(6000)]
    sharded_df = shard_documents(make_documents(spark, texts), 12)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    sharded_rows = rows(
        sharded_df, "shard", "slot", "text", document_size(), spark_partition_id()
    )

    shard_sizes = [
        sum(row[3] for row in group)
        for _, group in groupby(sharded_rows, lambda row: row[0])
    ]
    assert len(shard_sizes) == 12
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    assert len(list(groupby(row[2] for row in sharded_rows))) == len(set(texts))
    assert max(Counter(row[4] for row in sharded_rows).values()) < 6000 / 3


def test_assigns_slots_to_edge_case_and_duplicate_rows_with_fewer_rows_than_shards(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000), "again", "again", None]
    documents_df = make_documents(spark, texts, [*range(len(texts) - 3), 50, 50, None])
    sharded_df = shard_documents(with_conflicting_columns(documents_df), 24)
    sharded_rows = rows(sharded_df, "shard", "slot", "interval")
    assert rows(sharded_df, "doc_id", "text") == rows(documents_df)
    assert_contiguous_slots(sharded_rows)
    assert all(
        0 <= shard < 24 and interval == "theirs" for shard, _, interval in sharded_rows
    )
    assert rows(shard_documents(make_documents(spark, []), 24)) == []


def test_manifest_reports_size_and_checksum_without_python_udfs(spark, sample_dir):
    manifest_df = shard_manifest(spark, sample_dir)
    documents = rows(TableFolder(spark, sample_dir)["documents"], "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    assert rows(manifest_df, "doc_id", "size", "text_crc32") == expected
    assert "Python" not in get_physical_plan(manifest_df)
