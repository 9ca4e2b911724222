"""Tests for worker memory usage during and after text batch processing."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rpad

from orderline.llm import batches
from tests.support.compare import collect_single_row


def test_text_udf_limits_batch_bytes_for_long_texts(spark):
    def batch_bytes(texts):
        return pa.array([texts.buffers()[2].size] * len(texts))

    texts = spark.range(0, 2000, 1, 1).select(
        rpad(col("id").cast("string"), 10_000, "x")
    )
    batch_sizes = texts.select(
        batches.text_udf(batch_bytes, "bigint")(texts[0]).alias("bytes")
    )
    count, max_bytes = collect_single_row(
        batch_sizes.agg(F.count("bytes"), F.max("bytes"))
    )
    assert count == 2000
    assert max_bytes < 5 << 20


def test_text_udf_releases_memory_after_last_slice_of_batch(spark, monkeypatch):
    calls = []

    def record_slice(texts):
        calls.append("slice")
        return texts

    monkeypatch.setattr(
        batches, "release_freed_memory", lambda: calls.append("release")
    )
    process_batch = batches.text_udf(record_slice, "string", size=2).func
    assert process_batch(pa.array(["ab", "cd"])).to_pylist() == ["ab", "cd"]
    assert calls == ["slice", "slice", "release"]
