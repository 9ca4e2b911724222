"""Check that stored, pre-aggregated order blocks yield the same measures as their source lines."""

import pytest

from orderline.operators.measures import blocks_by_grain, measure, summarize_rollup
from orderline.plans.report_tables import refresh_report_tables
from orderline.reports.markets import customer_segment_performance
from orderline.schema import FACT_TABLE
from tests.support.builders import make_star_schema, table
from tests.support.compare import rows

EDGE_CASE_LINES = [
    *[{"line_id": 1}] * 2,
    {"payment_type": None, "customer_id": 2, "is_late": 1},
    {
        "order_status": None,
        "order_id": 65,
        "customer_id": 3,
        "net_sales": None,
        "profit": None,
    },
    {"order_id": None, "customer_id": None},
    {"order_id": -1, "customer_id": 9, "is_cancelled": 1},
]


@pytest.mark.parametrize("changes", [EDGE_CASE_LINES, []], ids=["odd", "empty"])
def test_block_aggregates_match_line_aggregates(spark, folder, changes):
    lines = table(spark, FACT_TABLE, *changes)
    levels = ["order_status", "payment_type"]
    blocks = folder.write("blocks", blocks_by_grain(lines, {"status": levels}))
    for aggregate in (measure, summarize_rollup):
        for group_cols in (levels, []):
            actual = aggregate(blocks, group_cols)
            expected = aggregate(lines, group_cols)
            assert (actual.dtypes, rows(actual)) == (expected.dtypes, rows(expected))


def test_sums_are_stored_per_group_not_per_block(spark):
    lines = table(spark, FACT_TABLE, *[{"order_id": 64 * block} for block in range(5)])
    blocks = blocks_by_grain(lines, {"status": ["order_status"]}).collect()
    assert [row.line_count for row in blocks if row.line_count] == [5]
    assert [row.net_sales for row in blocks if row.order_count] == [None] * 5


def test_refreshed_segment_table_matches_report_without_broadcasts(
    spark, folder, as_at_scale
):
    star = make_star_schema(
        spark, *EDGE_CASE_LINES, dim_customer=[{}, {}, {"segment": None}]
    )
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    original_size = spark.conf.get(conf_key)
    refresh_report_tables(star, folder)
    assert rows(folder["customer_segment_performance"]) == rows(
        customer_segment_performance(star)
    )
    assert spark.conf.get(conf_key) == original_size
