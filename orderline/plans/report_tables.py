"""Refresh the tables for the five pages of the management report.

Fourteen tables are built in four scans of the fact table. Eleven derive from one materialized set
of order blocks (see `orderline.operators.measures`), and the category ranking from the profit table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderline.errors import ControlTotalError
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import sum_or_zero
from orderline.functions.times import period_start
from orderline.operators.frames import union_with_label
from orderline.operators.joins import fits_broadcast
from orderline.operators.measures import Grains, sum_measures, blocks_by_grain
from orderline.reports import (
    markets,
    order_size,
    overview,
    profit,
    service,
    statuses,
    trends,
)
from orderline.schema import MONEY_TOTAL_TYPE
from orderline.session import map_concurrently, run_concurrently, smaller_partitions
from orderline.sources.tables import TableFolder, Tables
from orderline.sources.workspace import temporary_folder
from orderline.warehouse.star import StarSchema

# Report tables by page number.
PAGES = {
    1: ("executive_summary",),
    2: ("period_trend", "seasonality", "lines_per_order_trend"),
    3: ("category_pareto", "profit_distribution", "discount_effectiveness"),
    4: ("customer_segment_performance", "geography_performance"),
    5: (
        "service_level",
        "late_rate_by_shipping_mode",
        "margin_vs_service",
        "status_distribution",
        "status_delivery_conflicts",
    ),
}

# Grouping columns for each set of blocks. The order date is truncated to the month.
_GRAINS = {
    "month": ("order_date",),
    "discount": ("discount_pct",),
    "segment": ("segment",),
    "destination": ("market", "region", "country"),
    "mode": ("shipping_mode",),
    "status": ("order_status", "delivery_status", "has_delivery"),
}

# Spark sizes tasks by shuffle bytes. A bitmap is about a quarter the size of a block, so use
# smaller partitions to keep a task from holding more bitmaps than it would full blocks.
_BITMAP_PARTITION_FACTOR = 4

# Headline metrics to reconcile across reports, as table name -> (row filter, metrics to sum).
_HEADLINE_TOTALS = {
    "executive_summary": (
        "true",
        [
            "line_count",
            "order_count",
            "net_sales",
            "profit",
            "eligible_orders",
            "late_orders",
        ],
    ),
    "discount_effectiveness": ("true", ["line_count", "net_sales", "profit"]),
    "geography_performance": (
        "depth = 0",
        ["line_count", "order_count", "net_sales", "profit"],
    ),
    "service_level": ("true", ["order_count", "eligible_orders", "late_orders"]),
    "late_rate_by_shipping_mode": ("is_total", ["eligible_orders", "late_orders"]),
}


def refresh_report_tables(star: StarSchema, output: TableFolder) -> DataFrame:
    """Overwrite the report tables, reconcile their totals and return their pages and row counts."""
    spark, grains = output.spark, _choose_grains(star)
    with (
        temporary_folder(spark, "report_blocks") as scratch,
        smaller_partitions(spark, _BITMAP_PARTITION_FACTOR),
    ):
        blocks, profits, margins = run_concurrently(
            spark,
            lambda: _materialize_blocks(star, grains, scratch),
            lambda: output.write(
                "profit_distribution", profit.profit_distribution(star)
            ),
            lambda: output.write("margin_vs_service", service.margin_vs_service(star)),
        )
        customer_totals = blocks.where(
            (col("grain") == "segment") & all_not_null("line_count")
        )
        customers = scratch.write(
            "customers", StarSchema(star.tables, customer_totals).customers()
        )
        builders = _derived_reports(star, grains, blocks, customers, profits)
        reports = map_concurrently(
            spark, lambda name: output.write(name, builders[name]()), builders
        )

    reports |= {"profit_distribution": profits, "margin_vs_service": margins}
    verify_headline_totals(reports)
    row_counts = {
        name: reports[name].agg(lit(page).alias("page"), count("*").alias("row_count"))
        for page, names in PAGES.items()
        for name in names
    }
    return union_with_label("table_name", row_counts)


def verify_headline_totals(reports: Tables) -> None:
    """Raise if totals differ between pages, e.g. because the star schema changed during the run."""
    totals_by_table = {
        name: reports[name]
        .where(row_filter)
        .agg(
            *[
                sum_or_zero(metric).cast(MONEY_TOTAL_TYPE).alias(metric)
                for metric in metrics
            ]
        )
        .unpivot([], metrics, "figure", "value")
        for name, (row_filter, metrics) in _HEADLINE_TOTALS.items()
    }
    spread = (F.max("value") - F.min("value")).alias("spread")
    mismatches = (
        union_with_label("table_name", totals_by_table)
        .groupBy("figure")
        .agg(spread)
        .where("spread > 0")
    )
    metrics = sorted(row.figure for row in mismatches.collect())
    if metrics:
        raise ControlTotalError(f"The report pages disagree on {', '.join(metrics)}")


def _choose_grains(star: StarSchema) -> Grains:
    """Return the grains, deferring the customer join to the blocks if it cannot be broadcast.

    Joining at line level would shuffle every line and scatter adjacent orders that share a block.
    """
    segments = star.tables["dim_customer"].select("customer_id", "segment")
    return (
        _GRAINS if fits_broadcast(segments) else _GRAINS | {"segment": ("customer_id",)}
    )


def _materialize_blocks(
    star: StarSchema, grains: Grains, scratch: TableFolder
) -> DataFrame:
    lines = star.lines(*[name for names in grains.values() for name in names])
    lines = lines.withColumn("order_date", period_start("order_date"))
    # Per-customer totals also give the distinct customers, which saves a fact table scan.
    customer_grains = {"segment": sorted({"customer_id", *grains["segment"]})}
    blocks = blocks_by_grain(lines, grains, customer_grains)
    blocks.write.parquet(scratch.location("blocks"), partitionBy="grain")
    return scratch.spark.read.schema(blocks.schema).parquet(scratch.location("blocks"))


def _derived_reports(
    star: StarSchema,
    grains: Grains,
    blocks: DataFrame,
    customers: DataFrame,
    profits: DataFrame,
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the reports that do not need to rescan the fact table."""

    def at_grain(grain: str) -> StarSchema:
        grain_blocks = blocks.where(col("grain") == grain)
        unused_columns = [
            name for other, names in grains.items() if other != grain for name in names
        ]
        return StarSchema(star.tables, grain_blocks.drop("grain", *unused_columns))

    category_totals = profits.groupBy("category").agg(
        *sum_measures(["line_count", "profit"])
    )
    return {
        "executive_summary": lambda: overview.executive_summary(
            at_grain("month"), customers
        ),
        "period_trend": lambda: trends.period_trend(at_grain("month")),
        "seasonality": lambda: trends.seasonality(at_grain("month")),
        "lines_per_order_trend": lambda: order_size.lines_per_order_trend(
            at_grain("month")
        ),
        "category_pareto": lambda: profit.rank_categories(category_totals),
        "discount_effectiveness": lambda: profit.discount_effectiveness(
            at_grain("discount")
        ),
        "customer_segment_performance": lambda: markets.customer_segment_performance(
            at_grain("segment"), customers
        ),
        "geography_performance": lambda: markets.geography_performance(
            at_grain("destination")
        ),
        "service_level": lambda: service.service_level(at_grain("mode")),
        "late_rate_by_shipping_mode": lambda: service.late_rate_by_shipping_mode(
            at_grain("mode")
        ),
        "status_distribution": lambda: statuses.status_distribution(at_grain("status")),
        "status_delivery_conflicts": lambda: statuses.status_delivery_conflicts(
            at_grain("status")
        ),
    }
