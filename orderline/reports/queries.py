"""Report queries that run against the star schema in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderline.reports import (
    daily,
    delays,
    extract,
    markets,
    order_size,
    overview,
    profit,
    retention,
    service,
    statuses,
    trends,
)
from orderline.sources.workspace import scratch_folder
from orderline.warehouse.star import open_star_schema


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level sales, profit and delivery KPIs in one row."""
    return overview.executive_summary(open_star_schema(spark, data_dir))


def slice_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 2017 First and Second Class orders by segment, department and market."""
    return overview.slice_measures(
        open_star_schema(spark, data_dir),
        by=["segment", "department", "market"],
        filters={"year": [2017], "shipping_mode": ["First Class", "Second Class"]},
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of measures for every combination of the five report slicers."""
    cube = overview.slicer_cube(open_star_schema(spark, data_dir))
    return scratch_folder(spark, "report").write("slicer_cube", cube)


def service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall eligible, late and on-time order counts and the late rate."""
    return service.service_level(open_star_schema(spark, data_dir))


def late_rate_by_shipping_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate per shipping mode, with a total row."""
    return service.late_rate_by_shipping_mode(open_star_schema(spark, data_dir))


def late_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shipping mode's late rate under different definitions of lateness."""
    return service.late_rate_sensitivity(open_star_schema(spark, data_dir))


def margin_vs_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the margins of late and on-time orders within each shipping mode."""
    return service.margin_vs_service(open_star_schema(spark, data_dir))


def delivery_promise_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mode's delivery days and the shortest SLA 90 percent of orders would meet."""
    return service.delivery_promise_review(open_star_schema(spark, data_dir))


def late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipping mode's top 20 destinations by Wilson lower bound of the late rate."""
    return delays.late_hotspots(open_star_schema(spark, data_dir))


def late_factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how mode, destination, segment, payment type and month correlate with lateness."""
    return delays.late_factor_association(open_star_schema(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, order count, net sales and profit per order status."""
    return statuses.status_distribution(open_star_schema(spark, data_dir))


def status_delivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that are still pending or processing but already have delivery data."""
    return statuses.status_delivery_conflicts(open_star_schema(spark, data_dir))


def rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 28-day late rate per market and day."""
    return daily.rolling_late_rate(open_star_schema(spark, data_dir))


def orders_awaiting_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per shipping mode and day."""
    return daily.orders_awaiting_shipment(open_star_schema(spark, data_dir))


def period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales, profit and lateness per month, quarter and year with prior periods."""
    return trends.period_trend(open_star_schema(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index of net sales for each month of the year."""
    return trends.seasonality(open_star_schema(spark, data_dir))


def lines_per_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly line count, order count, lines per order and sales per order."""
    return order_size.lines_per_order_trend(open_star_schema(spark, data_dir))


def lines_per_order_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the change point in each market's monthly lines per order."""
    return order_size.lines_per_order_break(open_star_schema(spark, data_dir))


def sales_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each market's monthly sales change into order count, order size and line value."""
    return order_size.sales_change_breakdown(open_star_schema(spark, data_dir))


def approx_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per market and period from stored monthly sketches."""
    sketches = trends.monthly_sketches(open_star_schema(spark, data_dir))
    stored_sketches = scratch_folder(spark, "report").write(
        "monthly_sketches", sketches
    )
    return trends.estimates_by_period(stored_sketches)


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by profit, flagging those that account for the top 80 percent."""
    return profit.category_pareto(open_star_schema(spark, data_dir))


def customer_profit_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by profit, flagging those who account for the top 80 percent."""
    return profit.customer_profit_pareto(open_star_schema(spark, data_dir))


def profit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gains, losses and profit quartiles per department and category."""
    return profit.profit_distribution(open_star_schema(spark, data_dir))


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, net sales and margin per discount band."""
    return profit.discount_effectiveness(open_star_schema(spark, data_dir))


def top_loss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the largest losses on loss-making lines in each market."""
    return profit.top_loss_products(open_star_schema(spark, data_dir))


def extreme_loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose loss is an extreme outlier within their category."""
    return profit.extreme_loss_lines(open_star_schema(spark, data_dir))


def customer_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commercial measures and share of sales per customer segment."""
    return markets.customer_segment_performance(open_star_schema(spark, data_dir))


def geography_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up commercial measures by market, region and country, with subtotals and grand total."""
    return markets.geography_performance(open_star_schema(spark, data_dir))


def repurchase_after_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 90-day repurchase rates after late and on-time orders."""
    return retention.repurchase_after_delay(open_star_schema(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention, split by whether the first delivery was late."""
    return retention.cohort_retention(open_star_schema(spark, data_dir))


def sample_orders_for_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible 10 percent sample of orders per shipping mode, with all their lines."""
    return extract.sample_orders(
        open_star_schema(spark, data_dir), scratch_folder(spark, "sample")
    )
