"""Tests for cleaning raw order lines. The malformed text and timestamps are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from orderline.cleaning import findings
from orderline.cleaning.steps import clean_order_lines
from orderline.errors import MissingColumnsError
from orderline.schema import CLEAN_COLUMNS, RAW_TABLE
from tests.support.builders import DEFAULT_STAGED_LINE, table
from tests.support.compare import collect_single_row, rows


def collect_cleaned_values(spark, overrides, *columns):
    """Clean one raw line per override and return the given columns in input order."""
    clean_df = clean_order_lines(table(spark, RAW_TABLE, *overrides))
    return [row[1:] for row in rows(clean_df, "order_item_id", *columns)]


def test_valid_line_preserves_values_and_drops_personal_data(spark):
    clean_df = clean_order_lines(table(spark, RAW_TABLE, {}))
    assert clean_df.dtypes == list(CLEAN_COLUMNS.items())
    assert collect_single_row(clean_df).asDict() == DEFAULT_STAGED_LINE


def test_accepts_source_column_names_and_keeps_requested_extra_columns(spark):
    raw_df = table(spark, RAW_TABLE, {}).withColumn("Department Id", lit(3))
    raw_df = raw_df.withColumnRenamed(
        "days_for_shipping_real", "Days for shipping (real)"
    )
    clean_row = collect_single_row(clean_order_lines(raw_df, keep=["department_id"]))
    assert clean_row.asDict() == {"department_id": 3, **DEFAULT_STAGED_LINE}


def test_missing_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="customer_password"):
        clean_order_lines(table(spark, RAW_TABLE, {}).drop("customer_password"))


def test_line_is_late_only_when_actual_days_exceed_scheduled_days(spark):
    overrides = [{"days_for_shipping_real": days} for days in (5, 4, 2, None)]
    assert collect_cleaned_values(spark, overrides, "delay_days", "is_late") == [
        (1, 1),
        (0, 0),
        (-2, 0),
        (None, 0),
    ]


def test_fraud_counts_as_cancelled_and_status_is_case_sensitive(spark):
    statuses = [" CANCELED\t", "SUSPECTED_FRAUD", "canceled", None]
    flags = collect_cleaned_values(
        spark, [{"order_status": s} for s in statuses], "is_cancelled", "is_fraud"
    )
    assert flags == [(1, 0), (1, 1), (0, 0), (0, 0)]


def test_margin_and_loss_flag_use_rounded_amounts(spark):
    amounts = [(-0.004, 59.99000168), (-1.015, 3.0), (5.0, 0.004), (math.nan, 1.0)]
    overrides = [
        {"order_profit_per_order": p, "order_item_total": net} for p, net in amounts
    ]
    assert collect_cleaned_values(
        spark, overrides, "order_profit_per_order", "margin", "is_loss"
    ) == [
        (0.0, 0.0, 0),
        (-1.01, -0.3367, 1),
        (5.0, None, 0),
        (None, None, 0),
    ]


def test_retains_duplicates_and_lines_with_unparseable_timestamps(spark):
    overrides = [{"order_item_id": 1, "order_date_dateorders": "13/40/2016 2:05"}] * 2
    overrides.append({"order_date_dateorders": " 2/29/2016\xa0 23:59"})
    assert collect_cleaned_values(spark, overrides, "order_month") == [
        (None,),
        (None,),
        (datetime(2016, 2, 1),),
    ]


def test_reports_each_timestamp_defect_with_raw_text(spark):
    raw_df = table(
        spark,
        RAW_TABLE,
        {},
        {"order_date_dateorders": " ", "shipping_date_dateorders": "soon"},
        {"shipping_date_dateorders": "1/3/2016 2:04"},
    )
    assert rows(
        findings.find_timestamp_defects(raw_df), "order_item_id", "defect", "order_text"
    ) == [
        (2, "missing_order_time", " "),
        (2, "unreadable_ship_time", " "),
        (3, "shipped_before_ordered", "1/3/2016 2:05"),
    ]
    assert findings.unreadable_times(raw_df).count() == 1


def test_whitespace_variants_map_to_normalized_values_and_blanks_to_null(spark):
    names = ["Lamps", "Lamps", "Lamps ", "Two  words", " ", None]
    raw_df = table(spark, RAW_TABLE, *[{"category_name": name} for name in names])
    assert rows(findings.find_whitespace_variants(raw_df).drop("column_name")) == [
        (" ", None, 1, 0),
        ("Lamps ", "Lamps", 1, 2),
        ("Two  words", "Two words", 1, 0),
    ]


def test_summary_counts_lines_and_rounds_half_to_even(spark):
    late = {"days_for_shipping_real": 9}
    cancelled = {"order_status": "CANCELED"}
    clean_df = clean_order_lines(
        table(spark, RAW_TABLE, late, late | cancelled, *[{}] * 15)
    )
    assert collect_single_row(findings.summarize_cleaning(clean_df)) == (
        17,
        40,
        1,
        16,
        1,
        6.2,
    )
