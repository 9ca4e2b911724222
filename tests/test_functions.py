"""Tests for column expressions. The malformed numbers and timestamps are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from orderline.functions import bitmaps, fields, hashing, numbers, text, times
from tests.support.compare import collect_single_row


@pytest.fixture
def apply(spark):
    """A function that maps a list of values through an expression."""

    def evaluate(expression, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return [result for (result,) in df.select(expression(col("value"))).collect()]

    return evaluate


def test_round_half_even_matches_numpy(apply):
    amounts = (np.arange(-3000, 3000) / 1000).tolist()
    rounded = apply(
        lambda amount: numbers.round_half_even(amount, 2), amounts, "double"
    )
    assert rounded == np.round(amounts, 2).tolist()


def test_round_half_even_avoids_negative_zero(apply):
    (zero,) = apply(
        lambda amount: numbers.round_half_even(amount, 2), [-0.004], "double"
    )
    assert math.copysign(1, zero) == 1


def test_to_money_rounds_shortest_decimal_repr_half_away_from_zero(apply):
    amounts = apply(numbers.to_money, [1.005, -0.125, 2.675, math.nan, None], "double")
    assert amounts == [Decimal("1.01"), Decimal("-0.13"), Decimal("2.68"), None, None]


def test_safe_divide_by_zero_returns_null(apply):
    assert apply(
        lambda divisor: numbers.safe_divide(lit(1), divisor), [4, 0], "int"
    ) == [0.25, None]


def test_wilson_lower_bound_penalizes_small_samples(spark):
    bounds = [
        numbers.wilson_lower_bound(lit(k), lit(n)) for k, n in [(1, 1), (90, 100)]
    ]
    assert collect_single_row(spark.range(1).select(bounds)) == pytest.approx(
        (0.2065, 0.8256), abs=1e-4
    )


def test_squeeze_whitespace_collapses_only_unicode_whitespace(apply):
    # Python also treats the four information separators as whitespace; Unicode does not.
    characters = [chr(code) for code in range(1, 0x3100) if not 0x1C <= code <= 0x1F]
    texts = [f"{c}a{c}{c}b c{c}" for c in characters]
    assert apply(text.squeeze_whitespace, texts) == [" ".join(t.split()) for t in texts]


def test_blank_text_becomes_null(apply):
    assert apply(text.squeeze_whitespace, ["", " \t\xa0", None]) == [None] * 3


def test_squeeze_whitespace_does_not_truncate_long_text(apply):
    normalized = " ".join(["word"] * 200_000)
    assert apply(text.squeeze_whitespace, [normalized, f"{normalized}  end "]) == [
        normalized,
        f"{normalized} end",
    ]


def test_header_normalization_matches_in_python_and_spark(apply):
    headers = {
        "Days for shipping (real)": "days_for_shipping_real",
        " ORDER  Id ": "order_id",
    }
    headers |= {"Année": "ann_e", "()": ""}
    assert list(map(text.normalize_name, headers)) == list(headers.values())
    assert apply(text.normalize_heading, headers) == list(headers.values())


def test_export_timestamp_parsing_ignores_session_time_zone(apply, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    variants = ["1/3/2016 2:05", "01/03/2016 02:05", " 1/3/2016\xa0\t2:05\n"]
    assert apply(times.parse_export_time, variants) == [datetime(2016, 1, 3, 2, 5)] * 3
    dst_gap_timestamp = datetime(2016, 3, 13, 2, 30)
    assert apply(times.parse_export_time, ["3/13/2016 2:30"]) == [dst_gap_timestamp]


def test_out_of_range_and_malformed_timestamps_parse_to_null(apply):
    out_of_range = [
        "13/40/2016 2:05",
        "2/29/2015 1:00",
        "1/3/2016 24:00",
        "1/3/2016 2:60",
    ]
    malformed = [
        "1/3/16 2:05",
        "1/3/2016",
        "1/3/2016 2:05:00",
        "2016-01-03 02:05",
        "1/3/2016 2:05\nx",
    ]
    malformed += ["", " ", "now", "1/3/0000 2:05", "١/٣/٢٠١٦ 2:05", None]
    assert set(apply(times.parse_export_time, out_of_range + malformed)) == {None}


def test_periods_of_returns_month_quarter_and_year_starts(apply):
    (periods,) = apply(times.periods_of, [date(2016, 8, 20)], "date")
    assert [start for _, start in periods] == [
        date(2016, month, 1) for month in (8, 7, 1)
    ]


def test_fields_are_classified_without_trimming(apply):
    expected_kinds = {
        **dict.fromkeys(["", "NA", "N/A", "NULL", "null", "NaN"], "missing"),
        **dict.fromkeys(["0", "+7", "-007", str(2**63 - 1)], "whole"),
        **dict.fromkeys(["1.", ".5", "-1e3", str(2**63)], "fraction"),
        **dict.fromkeys([" 1", "1,5", "2 pcs", "1d", "Infinity", "na", "."], "text"),
    }
    assert apply(fields.field_kind, expected_kinds) == list(expected_kinds.values())


def test_int_cast_returns_null_for_overflow_and_decimal_input(apply):
    as_int = apply(
        lambda field: fields.cast_field(field, "int"), ["12", str(2**31), "1.0"]
    )
    assert as_int == [12, None, None]


def test_row_fingerprint_distinguishes_null_positions(spark):
    pairs = [("1", None), (None, "1"), ("1", ""), ("ab", "c"), ("a", "bc"), ("1", None)]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(hashing.row_fingerprint(df.columns)).distinct().count() == 5


def test_bitmap_distinct_count_is_exact_across_bigint_range(spark):
    boundary_ids = [-(2**63), -(2**63) + 63, 2**63 - 1, 2**63 - 64, 2**31, 2**32]
    ids = [*range(-130, 130), *range(0, 9000, 7), *boundary_ids, *boundary_ids]
    df = spark.createDataFrame([(value,) for value in [*ids, None]], "id bigint")
    bitmaps_df = df.groupBy(bitmaps.id_bucket(df.id)).agg(
        bitmaps.id_bitmap(df.id).alias("ids")
    )
    assert collect_single_row(bitmaps_df.agg(bitmaps.count_bitmap_ids("ids"))) == (
        len(set(ids)),
    )
