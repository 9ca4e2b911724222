"""Physical plan tests for column pruning, predicate pushdown, and shuffle count and width."""

import re

import pytest
from pyspark.sql.functions import col, udf

from orderline.operators.ranking import running_totals
from orderline.queries import QUERIES
from orderline.schema import FACT_TABLE, PII_COLUMNS
from orderline.sources.workspace import materialize
from tests.support.compare import get_physical_plan
from tests.support.executions import (
    executed_plans,
    count_table_scans,
    find_slow_operators,
)


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


def get_scanned_columns(plan):
    """Return the set of columns read by each scan in the plan."""
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


def get_pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: (.*), ReadSchema", plan))


def test_cleaning_does_not_shuffle_or_read_pii(plan_of):
    plan = plan_of("clean_order_lines")
    (scanned_columns,) = get_scanned_columns(plan)
    assert "Exchange" not in plan
    assert len(scanned_columns) == 32
    assert scanned_columns.isdisjoint(PII_COLUMNS)


def test_build_fact_does_not_shuffle_lines(plan_of):
    plan = plan_of("build_fact")
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan


def test_service_level_reads_three_columns_and_shuffles_once(plan_of):
    plan = plan_of("service_level")
    assert get_scanned_columns(plan) == [{"order_id", "is_late", "is_cancelled"}]
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["slice_measures", "slicer_cube"])
def test_fact_joins_customer_dimension_once(spark, sample_dir, as_at_scale, name):
    with executed_plans(spark) as plans:
        QUERIES[name](spark, sample_dir).collect()
    assert len(re.findall(r"Left keys.*: \[customer_id", "".join(plans))) == 1


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("discount_effectiveness", 1),
        ("geography_performance", 1),
        ("referential_integrity", 1),
        ("executive_summary", 2),
        ("customer_segment_performance", 2),
        ("refresh_report_tables", 4),
    ],
)
def test_fact_table_scan_count(spark, sample_dir, name, passes):
    with executed_plans(spark) as plans:
        QUERIES[name](spark, sample_dir).collect()
    assert count_table_scans(plans, FACT_TABLE) == passes


def test_report_tables_shuffle_only_stored_block_bitmaps(
    spark, sample_dir, as_at_scale
):
    with executed_plans(spark) as plans:
        QUERIES["refresh_report_tables"](spark, sample_dir)
    pattern = r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\(.*_block#"
    shuffles = [
        re.findall(pattern, plan)
        for plan in plans
        if count_table_scans([plan], "blocks")
    ]
    assert max(map(len, shuffles)) == 1
    assert not re.search(r"sum#|net_sales#", str(shuffles))

    (block_write_plan,) = [
        plan
        for plan in plans
        if "/blocks.parquet" in plan and count_table_scans([plan], FACT_TABLE)
    ]
    assert not count_table_scans([block_write_plan], "dim_customer")


def test_running_totals_shuffle_input_once(spark, as_at_scale):
    with executed_plans(spark) as plans:
        running_totals(spark.range(1000), ["id"], {"ids": col("id")}).collect()
    assert not [plan for plan in plans[:-1] if "Exchange" in plan]
    assert len(re.findall(r"\) Exchange\nInput.*\[id#", plans[-1])) == 1


def test_detects_python_udf_upstream_of_write(spark):
    with executed_plans(spark) as plans:
        result = materialize(
            spark.range(1).select(udf(str)("id").alias("text")), "planted"
        )
    assert not find_slow_operators([get_physical_plan(result)])
    assert find_slow_operators(plans) == ["EvalPython"]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("slice_measures", "GreaterThanOrEqual(order_date,2017-01-01)"),
        ("lines_per_order_break", "LessThanOrEqual(order_date,2018-12-31)"),
        ("margin_vs_service", "EqualTo(is_cancelled,0)"),
        ("status_delivery_conflicts", "In(order_status"),
        ("extreme_loss_lines", "LessThan(profit,0.00)"),
    ],
)
def test_filters_are_pushed_down_without_broadcasts(plan_of, as_at_scale, name, pushed):
    assert pushed in get_pushed_filters(plan_of(name))


def test_late_rate_by_mode_uses_one_pruned_scan_per_table_without_broadcasts(
    plan_of, as_at_scale
):
    assert get_scanned_columns(plan_of("late_rate_by_shipping_mode")) == [
        {"order_id", "shipping_id", "is_late", "is_cancelled"},
        {"shipping_id", "shipping_mode"},
    ]
