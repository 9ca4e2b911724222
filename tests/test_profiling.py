"""Tests for exact profiling on small tables and the accuracy of approximate profiling."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from orderline.profiling import columns, lines, redundancy, sketches, values
from orderline.queries import QUERIES
from orderline.schema import RAW_TABLE
from tests.support.builders import table
from tests.support.compare import connect_duckdb, collect_single_row, rows

DATA_DIRS = ["large_sample_dir", "awkward_dir", "empty_dir"]


def test_nan_counts_as_null_but_blank_string_does_not(spark):
    df = spark.createDataFrame(
        [(math.nan, ""), (1.0, " ")], "amount double, note string"
    )
    assert rows(columns.null_counts(df)) == [("amount", 1)]
    assert rows(columns.distinct_counts(df, df.columns)) == [("amount", 1), ("note", 2)]


def test_describe_numeric_interpolates_quartiles(spark):
    data = [(1, 5.0, None), (2, None, None), (3, math.nan, None), (10, None, None)]
    df = spark.createDataFrame(data, "four int, one double, unfilled double")
    assert rows(columns.describe_numeric(df, dict.fromkeys(df.columns, 2))) == [
        ("four", 4, 4.0, 4.08, 1.0, 1.75, 2.5, 4.75, 10.0),
        ("one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ("unfilled", 0, *[None] * 7),
    ]


def test_infers_string_type_if_any_value_is_non_numeric(spark):
    df = spark.createDataFrame(
        [("1", "1", "1", "NA"), ("", "2.5", "two", "")], list("abcd")
    )
    inferred = rows(columns.infer_column_types(df), "column_name", "inferred_type")
    assert dict(inferred) == {
        "a": "bigint",
        "b": "double",
        "c": "string",
        "d": "string",
    }


def test_suggest_columns_to_drop_reports_first_matching_reason(spark):
    row_id = col("id")
    df = spark.range(10).withColumns(
        {
            "unfilled": lit(math.nan),
            "sparse": when(row_id == 0, 1),
            "just_filled_enough": when(row_id < 2, row_id),
            "same": when(row_id > 0, "x"),
            "twin": row_id,
            "triplet": row_id,
            "other_type": row_id.cast("int"),
            "same_values_other_rows": 9 - row_id,
        }
    )
    assert rows(redundancy.suggest_columns_to_drop(df)) == [
        ("same", "constant", None, 1),
        ("sparse", "mostly_empty", None, 9),
        ("triplet", "copy", "id", 0),
        ("twin", "copy", "id", 0),
        ("unfilled", "empty", None, 10),
    ]


def test_compare_column_pairs_treats_one_sided_null_as_mismatch(spark):
    data = [(1.0, 1.5), (None, math.nan), (2.0, None)]
    df = spark.createDataFrame(data, "kept double, twin double")
    assert collect_single_row(redundancy.compare_column_pairs(df, {"kept": "twin"}))[
        2:
    ] == (2, False, 0.5)


def test_value_counts_are_sorted_by_descending_frequency(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["b", "b", "a", "Z", None]], "status string"
    )
    assert values.value_counts(df, "status").collect() == [
        ("b", 2, 1),
        ("Z", 1, 2),
        ("a", 1, 3),
    ]


def test_crosstab_zero_fills_missing_pairs_and_excludes_nulls(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("b", "X"), ("c", None)], "down string, up string"
    )
    assert rows(values.crosstab(df, "down", "up")) == [
        ("a", "X", 0),
        ("a", "x", 1),
        ("b", "X", 1),
        ("b", "x", 0),
    ]


def test_first_distinct_values_are_ordered_by_line_id_not_storage_order(spark):
    raw = table(
        spark, RAW_TABLE, *[{"product_price": price} for price in (9.0, 3.0, 9.0, 5.0)]
    )
    result = values.first_distinct_values(
        raw.repartition(3), "product_price", "order_item_id", 2
    )
    assert rows(result) == [(1, 9.0, 1), (2, 3.0, 2)]


def test_buyer_coordinates_vary_only_within_destination_groups(spark):
    raw = table(
        spark,
        RAW_TABLE,
        {},
        {"customer_city": "Dover", "latitude": 57.0, "longitude": 9.0},
    )
    assert rows(lines.coordinate_spread(raw)) == [
        ("buyer", 2, 2, 0.0),
        ("destination", 1, 2, 5.0),
    ]


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_approx_distinct_counts_are_within_five_percent(spark, request, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    raw = connect_duckdb(data_dir).table(RAW_TABLE).df()
    estimates = QUERIES["approx_distinct_counts"](spark, data_dir).collect()
    assert sorted(name for name, *_ in estimates) == sorted(raw.columns)
    for name, non_null_count, estimate in estimates:
        exact = raw[name].nunique()
        assert non_null_count == raw[name].count()
        assert estimate == pytest.approx(exact, rel=0.05, abs=2 if exact else 0)
        assert estimate <= non_null_count


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_approx_quartiles_are_within_rank_error(spark, request, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    raw = connect_duckdb(data_dir).table(RAW_TABLE).df()
    estimates = QUERIES["approx_numeric_quartiles"](spark, data_dir).collect()
    assert len(estimates) == 15
    for name, quartile, count, estimate in estimates:
        non_null_values = raw[name].dropna().to_numpy(float)
        assert count == len(non_null_values)
        if not count:
            assert estimate is None
            continue
        assert estimate in non_null_values
        assert np.sum(non_null_values < estimate) <= (quartile / 4 + 0.001) * count + 1
        assert np.sum(non_null_values <= estimate) >= (quartile / 4 - 0.001) * count - 1


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_frequent_keys_match_exact_counts_at_one_percent_threshold(
    spark, request, data_dir
):
    data_dir = request.getfixturevalue(data_dir)
    fact = connect_duckdb(data_dir).sql(
        "SELECT customer_id, product_id, geography_id FROM fact_order_lines"
    )
    expected = [
        (name, key, count)
        for name, keys in fact.df().items()
        for key, count in keys.value_counts().items()
        if count * 100 >= keys.count()
    ]
    assert rows(QUERIES["approx_frequent_keys"](spark, data_dir)) == sorted(expected)


def test_detects_frequent_key_among_nulls_and_rare_keys(spark):
    row_id = col("id")
    key = when(row_id % 1000 == 0, -1).when(row_id % 10 == 0, row_id)
    df = spark.range(200_000, numPartitions=16).select(key.alias("key"))
    assert rows(sketches.frequent_keys(df, ["key"])) == [("key", -1, 200)]


@pytest.fixture
def four_raw_lines(spark):
    # The unparseable and backdated timestamps are synthetic test cases.
    return table(
        spark,
        RAW_TABLE,
        {
            "order_item_id": 9,
            "days_for_shipping_real": 5,
            "order_profit_per_order": -0.001,
        },
        {
            "days_for_shipping_real": 6,
            "delivery_status": "Late",
            "late_delivery_risk": 1,
        },
        {"days_for_shipping_real": None, "order_date_dateorders": "1/7/2016 2:06"},
        {
            "order_item_id": None,
            "delivery_status": None,
            "order_date_dateorders": "soon",
        },
    )


def test_late_rule_agreement_compares_recorded_status_with_shipping_days(
    four_raw_lines,
):
    assert rows(lines.late_rule_agreement(four_raw_lines)) == [
        ("Late", 1, 0),
        ("On time", 1, 1),
    ]
    by_risk = lines.late_rule_agreement(four_raw_lines, "late_delivery_risk")
    assert rows(by_risk) == [(0, 1, 2), (1, 1, 0)]


def test_any_negative_profit_counts_as_loss(four_raw_lines):
    assert collect_single_row(lines.line_shares(four_raw_lines)) == (50.0, 25.0)


def test_timestamp_period_check_has_minute_precision(four_raw_lines):
    period = collect_single_row(lines.timestamp_period_check(four_raw_lines))
    assert period == (datetime(2016, 1, 3, 2, 5), datetime(2016, 1, 7, 2, 6), 1)


def test_preview_rows_returns_lowest_ids_first(four_raw_lines):
    preview = values.preview_rows(
        four_raw_lines, ["order_item_id", "delivery_status"], 3
    )
    assert rows(preview) == [(1, 2, "Late"), (2, 3, "On time"), (3, 9, "On time")]
