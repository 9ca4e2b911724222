"""Tests that every validation check passes on valid tables and detects an injected defect."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderline.schema import FACT_TABLE, STAGING_TABLE
from orderline.validation import consistency, keys, suite
from orderline.warehouse.dimensions import build_dim_date
from tests.support.builders import make_star_schema, table
from tests.support.compare import collect_single_row, rows


def findings(spark, folder, staged_lines, fact_lines, **dimensions):
    """Run the validation suite and return the observed value of each failed check, keyed by name."""
    tables = {
        **make_star_schema(spark, *fact_lines, **dimensions).tables,
        STAGING_TABLE: table(spark, STAGING_TABLE, *staged_lines),
        "dim_date": build_dim_date(spark),
    }
    results = suite.validate_star(tables, folder).collect()
    assert len(results) == 15
    return {result.check_name: result.found for result in results if not result.passed}


def test_valid_star_schema_passes_and_metrics_are_stored(spark, folder):
    assert findings(spark, folder, [{}, {}], [{}, {}]) == {}
    assert folder["table_volumes"].count() == 7
    assert rows(folder["reconciliation"], "side", "net_sales") == [
        ("fact", 180),
        ("staging", 180),
    ]
    assert collect_single_row(folder["date_consistency"]).last_order_date == date(
        2016, 1, 3
    )
    assert collect_single_row(folder["status_distribution"]).line_count == 2


def test_detects_every_injected_defect(spark, folder):
    invalid_lines = [
        {"line_id": 1, "customer_id": None, "order_date": None},
        {"line_id": 1, "product_id": 99, "ship_date": None},
        {
            "line_id": None,
            "geography_id": 99,
            "order_date": date(2019, 1, 1),
            "profit": 9.01,
        },
    ]
    assert findings(spark, folder, [{}] * 4, invalid_lines, dim_shipping=[]) == {
        "empty_tables": 1,
        "duplicate_lines": 2,
        "rows_gap": 1,
        "units_gap": 2,
        "gross_sales_gap": 100,
        "net_sales_gap": 90,
        "profit_gap": Decimal("8.99"),
        "customer_orphans": 1,
        "product_orphans": 1,
        "geography_orphans": 1,
        "shipping_orphans": 3,
        "order_date_orphans": 2,
        "missing_order_date": 1,
        "missing_ship_date": 1,
        "shipped_before_ordered": 1,
    }


@pytest.mark.parametrize("key_type", ["bigint", "int", "string"])
def test_null_keys_count_as_duplicates(spark, key_type):
    fact_df = table(spark, FACT_TABLE, *[{"line_id": key} for key in (1, 1, 2, None)])
    keys_df = fact_df.select(fact_df.line_id.cast(key_type))
    assert collect_single_row(keys.key_uniqueness(keys_df, "line_id")) == (
        4,
        3,
        2,
        2,
        False,
    )


@pytest.mark.parametrize(
    ("change", "contradicted"),
    [
        ({"discount": 10.01, "margin": 0.10009}, []),
        ({"discount": 10.02, "margin": None}, ["margin", "net_sales"]),
        ({"order_status": "SUSPECTED_FRAUD"}, ["is_cancelled", "is_fraud"]),
        ({"actual_days": 5, "is_loss": 1}, ["delay_days", "is_late", "is_loss"]),
    ],
)
def test_indicator_consistency_detects_row_level_mismatches(
    spark, change, contradicted
):
    mismatches = rows(
        consistency.indicator_consistency(table(spark, FACT_TABLE, change))
    )
    assert [name for name, count in mismatches if count] == contradicted


def test_order_line_conflicts_ignore_nulls(spark):
    lines = [{}, {"customer_id": None}, {"payment_type": "card"}, {"order_id": 2}]
    conflicts_df = consistency.order_line_conflicts(table(spark, FACT_TABLE, *lines))
    assert rows(conflicts_df) == [(1, "payment_type", 2, 3)]


def test_flags_dimension_row_that_matches_no_source_line(spark):
    lines = [
        {"customer_city": "Austin", "customer_state": "TX"},
        {"customer_city": "Boston", "customer_state": "MA"},
        {"customer_id": 2},
        {"customer_id": 2, "customer_city": None, "order_ts": datetime(2017, 1, 1)},
        {"customer_id": 3},
    ]
    conflicts_df = consistency.customer_attribute_conflicts(
        table(spark, STAGING_TABLE, *lines)
    )
    assert rows(conflicts_df) == [(1, 2, 2, True), (2, 2, 2, False)]
