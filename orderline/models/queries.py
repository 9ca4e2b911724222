"""Queries that fit the models on a stored star schema. Artifacts go to a new scratch folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from orderline.models import (
    clusters,
    discounts,
    late_effects,
    predictions,
    repeat_business,
)
from orderline.models.order_model import Target
from orderline.schema import HISTORY_TABLE
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import scratch_folder
from orderline.warehouse.star import StarSchema, open_star_schema

log = logging.getLogger(__name__)


def adjusted_late_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the late share of each mode, destination and month, adjusted for the other two."""
    return late_effects.adjusted_late_effects(open_star_schema(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by activity, profitability and delivery performance."""
    return clusters.cluster_customers(
        open_star_schema(spark, data_dir), scratch_folder(spark, "model")
    )


def late_order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late probability of orders from July 2017 onward, training on earlier orders."""
    return _backtest(spark, data_dir, predictions.LATE)


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delivery days of orders from July 2017 onward, training on earlier orders."""
    return _backtest(spark, data_dir, predictions.DELIVERY_DAYS)


def fraud_order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict suspected-fraud risk for orders from July 2017 onward, training on earlier orders."""
    return _backtest(spark, data_dir, predictions.FRAUD)


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in units and profit per line for each point of discount, by category."""
    return discounts.fit_discount_response(open_star_schema(spark, data_dir))


def delay_effect_on_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate repeat purchases and sales lost to late deliveries, comparing matched customers."""
    return repeat_business.delay_effect_on_retention(open_star_schema(spark, data_dir))


def delay_effect_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate repeat purchases lost to delays in purchase history, matched on market and mode."""
    tables = TableFolder(spark, data_dir)
    history = StarSchema(tables, tables[HISTORY_TABLE])
    return repeat_business.delay_effect_on_retention(
        history, matched_on=("market", "shipping_id")
    )


def _backtest(spark: SparkSession, data_dir: str, target: Target) -> DataFrame:
    return predictions.backtest(
        open_star_schema(spark, data_dir), target, scratch_folder(spark, "model")
    )
