"""Tests for the generic operators, checked against brute-force results."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from orderline.errors import MissingColumnsError, NotConvergedError
from orderline.operators import frames, ranking
from orderline.operators.components import connected_components
from orderline.operators.cube import summarize_cube
from orderline.operators.joins import HotKeys, lookup_join
from orderline.operators.measures import filter_eligible
from orderline.operators.quantiles import exact_quantiles
from orderline.operators.repeats import find_duplicate_keys
from orderline.operators.sampling import stratified_sample
from orderline.schema import FACT_TABLE
from tests.support.builders import table
from tests.support.compare import assert_same_rows, get_physical_plan, rows, values


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="city, state"):
        frames.require_columns(spark.range(1), ["id", "city", "state"])


def test_normalize_column_names_rejects_collisions(spark):
    colliding_df = spark.range(1).select(
        lit(1).alias("Order Id"), lit(2).alias("order-id")
    )
    with pytest.raises(ValueError, match="order_id"):
        frames.normalize_column_names(colliding_df)


def test_merge_summaries_uses_null_safe_join(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right = spark.createDataFrame([(None, 3), ("b", 4)], "key string, y int")
    merged = frames.merge_summaries(left, right, on=["key"])
    assert rows(merged) == [("a", 2, None), ("b", None, 4), (None, 1, 3)]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame (1/3 of keys are 7, 1/6 are null) and its lookup table."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1000)
    lookup_df = spark.range(800).select(
        row_id.alias("key"), (row_id * 2).alias("value")
    )
    return spark.range(60_000, numPartitions=32).select(key.alias("key")), lookup_df


def test_lookup_join_broadcasts_small_table(lopsided):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(*lopsided, ["key"])
    )


def test_lookup_join_does_not_broadcast_large_table(spark, lopsided):
    large_df = spark.range(10**9).toDF("key")
    assert "Broadcast" not in get_physical_plan(
        lookup_join(lopsided[0], large_df, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(lopsided, as_at_scale, how):
    df, lookup_df = lopsided
    salted = lookup_join(df, lookup_df, ["key"], how)
    plain = df.join(lookup_df, "key", how)
    assert Counter(salted.collect()) == Counter(plain.collect())


def test_lookup_join_distributes_hot_key_across_partitions(
    lopsided, as_at_scale, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    joined = lookup_join(*lopsided, ["key"]).select(
        spark_partition_id().alias("task"), "value"
    )
    assert max(Counter(values(joined, "task")).values()) < 60_000 / 8


@pytest.mark.parametrize("operator", ["lookup", "number_rows"])
def test_partitioning_is_deterministic_after_shuffle_output_loss(
    spark, lopsided, as_at_scale, operator
):
    df, lookup_df = lopsided
    if operator == "lookup":
        partitions = lookup_join(df, lookup_df, ["key"]).rdd.glom()
    else:
        partitions = ranking.number_rows(lookup_df, ["value"]).rdd.glom()
    before = partitions.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert list(map(Counter, partitions.collect())) == list(map(Counter, before))


def test_running_totals_span_range_partitions_and_reset_per_group(spark, as_at_scale):
    rng = random.Random(1)
    groups = ["big"] * 8 + ["small", None]
    data = [
        (rng.choice(groups), position, rng.randint(-9, 9)) for position in range(500)
    ]
    df = spark.createDataFrame(data, "kind string, place int, amount int")

    expected = []
    for group in set(groups):
        group_rows = [row for row in data if row[0] == group]
        sums = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, cumsum, sums[-1])
            for row, cumsum in zip(group_rows, sums, strict=True)
        ]
    result = ranking.running_totals(
        df, ["place"], {"amount": col("amount")}, within=["kind"]
    )
    assert_same_rows(result.collect(), expected)


def test_with_row_number_is_consecutive_and_avoids_single_partition(spark, as_at_scale):
    numbered = ranking.number_rows(spark.range(1000).repartition(5), [desc("id")])
    assert rows(numbered) == [(row_id, 1000 - row_id) for row_id in range(1000)]
    assert "SinglePartition" not in get_physical_plan(numbered)


def test_sort_report_returns_rows_in_order(spark):
    report = ranking.sort_report(spark.range(4), [desc("id")])
    assert report.collect() == [(3, 1), (2, 2), (1, 3), (0, 4)]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    top_df = ranking.top_n_per_group(df, 2, ["parity"], [desc("id")])
    assert rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_exact_quantiles_match_numpy_interpolation(spark, as_at_scale):
    rng = random.Random(2)
    groups = {
        "four": [1.0, 2.0, 3.0, 10.0],
        "one": [5.0],
        "ties": [float(rng.randint(0, 3)) for _ in range(101)],
        None: [rng.gauss(0, 1) for _ in range(1000)],
    }
    data = [
        (name, value) for name, numbers in groups.items() for value in [*numbers, None]
    ]
    df = spark.createDataFrame([*data, ("unfilled", None)], "name string, value double")
    expected = [
        (name, *np.quantile(v, [0.25, 0.5, 0.75]).tolist())
        for name, v in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, "value", ["name"]).collect(), expected)


def test_summarize_cube_counts_match_builtin_cube(spark):
    rng = random.Random(3)
    choices = {
        "order_id": [*range(40), None],
        "payment_type": ["CARD", "CARD", "CARD", None],
        "product_id": [1, 2, 3],
        "geography_id": [1] * 9 + [2],
        "is_late": [0, 1],
        "is_cancelled": [0, 0, 1],
    }
    overrides = [
        {name: rng.choice(pool) for name, pool in choices.items()} for _ in range(150)
    ]
    lines = table(spark, FACT_TABLE, *overrides)
    dimensions = ["payment_type", "product_id", "geography_id"]

    expected = lines.cube(*dimensions).agg(
        grouping_id(),
        F.count("*"),
        count_distinct("order_id"),
        expr(
            "count(DISTINCT order_id) FILTER (WHERE is_cancelled = 0 AND is_late = 1)"
        ),
    )
    columns = [*dimensions, "all_mask", "line_count", "order_count", "late_orders"]
    assert rows(summarize_cube(lines, dimensions), *columns) == rows(expected)


def test_filter_eligible_excludes_cancelled_lines(spark):
    assert values(
        filter_eligible(table(spark, FACT_TABLE, {}, {"is_cancelled": 1})), "line_id"
    ) == [1]


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_versions(spark):
    data = [(1, None), (1, None), (1, "a"), (2, "a"), (None, "a"), (None, "b")]
    df = spark.createDataFrame(data, "id int, note string")
    assert rows(find_duplicate_keys(df, "id")) == [(1, 3, 2, 1), (None, 2, 2, 0)]


def test_stratified_sample_selects_lowest_hashes_regardless_of_partitioning(spark):
    row_id = col("id")
    stratum = (
        when(row_id < 1, "lone").when(row_id < 12, "few").when(row_id < 2900, "many")
    )
    population_df = spark.range(3000).withColumn("stratum", stratum)
    sorted_by_hash = population_df.orderBy(xxhash64(lit(5), "id")).collect()

    expected = []
    for name, size in Counter(row.stratum for row in sorted_by_hash).items():
        quota = math.ceil(size / 10)
        expected += [(*row, size / quota) for row in sorted_by_hash if row[1] == name][
            :quota
        ]
    sample_df = stratified_sample(
        population_df.repartition(7), "id", "stratum", one_in=10, seed=5
    )
    assert_same_rows(sample_df.collect(), expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(4).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(50, spoke) for spoke in range(1, 40)],
        (9, 9),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "node int, peer int")
    )
    expected = {
        **dict.fromkeys([*range(2, 40), 50], 1),
        **dict.fromkeys(range(101, 300), 100),
    }
    assert rows(components) == list(expected.items())


def test_connected_components_raises_when_not_converged(spark):
    chain = spark.range(64).select(
        col("id").alias("node"), (col("id") + 1).alias("peer")
    )
    with pytest.raises(NotConvergedError):
        connected_components(chain, max_passes=1)


def test_salts_only_hot_keys_in_proportion_to_frequency(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1000"})
    bucket = col("id") % 60
    key = when(bucket < 20, -1).when(bucket < 23, -2).otherwise(col("id"))
    df = spark.range(600_000).select(key.alias("key"))
    salted = df.select("key", HotKeys(df, ["key"]).salts.alias("salts")).where(
        "salts > 1"
    )
    salt_counts = dict(salted.coalesce(1).distinct().collect())
    assert salt_counts == {-1: 1000, -2: pytest.approx(200, rel=0.2)}


@pytest.mark.parametrize("count", [0, 7, 600_000])
def test_hot_key_detection_estimates_row_count(spark, count):
    assert HotKeys(spark.range(count), ["id"]).row_count == pytest.approx(
        count, rel=0.05
    )


def test_no_keys_are_salted_for_empty_input(spark):
    salt_count = HotKeys(spark.range(0), ["id"]).salts
    assert rows(spark.range(2).select(salt_count)) == [(1,), (1,)]
