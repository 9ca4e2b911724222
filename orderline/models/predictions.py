"""Lateness, delivery days and fraud predictions for new orders, backtested after a cutoff date.

An order's statuses, flags and delivery data are never used as features, since they are unknown
when it is placed.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log10, when

from orderline.functions.indicators import flag
from orderline.functions.nulls import all_not_null
from orderline.models.evaluation import evaluate
from orderline.models.order_model import OrderModel, Target
from orderline.operators.measures import is_eligible
from orderline.session import run_concurrently
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import materialize
from orderline.warehouse.star import StarSchema

log = logging.getLogger(__name__)

TEST_START_DATE = date(2017, 7, 1)

_ROUTE_ATTRIBUTES = ("shipping_id", "market", "region", "country")

# The probability that an eligible order is late.
LATE = Target(
    label="is_late",
    prediction="late_probability",
    attributes=(
        *_ROUTE_ATTRIBUTES,
        "scheduled_days",
        "month",
        "segment",
        "payment_type",
    ),
    is_flag=True,
    observed=lambda: F.max(when(is_eligible(), flag(col("is_late") == 1))),
)
# The delivery time in days of an order's slowest eligible line.
DELIVERY_DAYS = Target(
    label="actual_days",
    prediction="predicted_days",
    attributes=(*_ROUTE_ATTRIBUTES, "scheduled_days", "month"),
    is_flag=False,
    observed=lambda: F.max("actual_days"),
    is_usable=lambda: is_eligible() & all_not_null("order_date", "actual_days"),
)
# The probability that an order is flagged as suspected fraud.
FRAUD = Target(
    label="is_fraud",
    prediction="fraud_score",
    attributes=(*_ROUTE_ATTRIBUTES, "segment", "payment_type", "sales_digits"),
    is_flag=True,
    observed=lambda: F.max(flag(col("is_fraud") == 1)),
)
TARGETS = {"late": LATE, "delivery-days": DELIVERY_DAYS, "fraud": FRAUD}


def backtest(
    star: StarSchema,
    target: Target,
    output: TableFolder,
    cutoff: date = TEST_START_DATE,
) -> DataFrame:
    """Train on orders before `cutoff`, and return labels and predictions for the rest.

    Writes the `model`, `scores` and `evaluation` to `output`, which must not already hold a model.
    """
    orders = build_order_features(star.where(target.is_usable()), target)
    orders = materialize(
        orders.where(all_not_null("order_date", target.label)), "orders"
    )
    train_df = orders.where(col("order_date") < cutoff)
    model = OrderModel.fit(target, train_df)

    scored_df = model.score(orders.where(col("order_date") >= cutoff))
    predictions_df = scored_df.select(
        "order_id", "shipping_id", target.label, target.prediction
    )
    scores, _ = run_concurrently(
        output.spark,
        lambda: output.write("scores", predictions_df),
        lambda: model.save(_model_path(output)),
    )
    evaluation = output.write("evaluation", evaluate(target, train_df, scores))
    log.info("Evaluation of %s: %s", target.prediction, evaluation.first().asDict())
    return scores.drop("shipping_id")


def score_orders(
    star: StarSchema, target: Target, model_folder: TableFolder
) -> DataFrame:
    """Score every order in a star schema with the model that `backtest` saved in `model_folder`."""
    model = OrderModel.load(target, _model_path(model_folder))
    return model.score(build_order_features(star, target)).select(
        "order_id", target.prediction
    )


def build_order_features(star: StarSchema, target: Target) -> DataFrame:
    """Build one row per order, with its date, the target's attributes and its label, if any."""
    order_cols = (
        "order_date",
        "shipping_id",
        "geography_id",
        "customer_id",
        "payment_type",
    )
    orders = (
        star.fact.where(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            *[F.min(name).alias(name) for name in order_cols],
            F.max("scheduled_days").alias("scheduled_days"),
            ceil(log10(F.sum("net_sales"))).alias("sales_digits"),
            target.observed().alias(target.label),
        )
    )
    enriched_df = star.describe(orders, *target.attributes)
    return enriched_df.select(
        "order_id", "order_date", *target.attributes, target.label
    )


def _model_path(folder: TableFolder) -> str:
    return f"{folder.path}/model"
