"""Tests for models against closed-form solutions, simulated effects and held-out orders."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import nullif

from orderline import plain_sql
from orderline.errors import NotConvergedError
from orderline.models import (
    clusters,
    discounts,
    late_effects,
    predictions,
    repeat_business,
)
from orderline.models.order_model import OrderModel, Target
from orderline.queries import QUERIES
from orderline.warehouse.star import StarSchema, open_star_schema
from tests.support.builders import make_star_schema
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_single_row,
    rows,
)

MODELS = sorted(
    name for name, query in QUERIES.items() if ".models." in query.__module__
)

# Independent reference SQL for each target's labelled orders.
LABELLED_ORDERS = {
    "late": """SELECT order_id, order_date, shipping_id, is_late AS label
               FROM ({orders}) WHERE is_eligible = 1""",
    "fraud": "SELECT order_id, order_date, shipping_id, is_fraud AS label FROM ({orders})",
    "delivery-days": """
        SELECT order_id, min(COLUMNS(['order_date', 'shipping_id'])), max(actual_days) AS label
        FROM fact_order_lines
        WHERE is_cancelled = 0 AND COLUMNS(['order_id', 'order_date', 'actual_days']) IS NOT NULL
        GROUP BY order_id""",
}


def query_orders(data_dir, statement):
    orders_sql = plain_sql.load_statement("build_order_grain")
    return connect_duckdb(data_dir).sql(statement.format(orders=orders_sql)).df()


def run_backtest(spark, data_dir, folder, target):
    """Return the training and scored test orders, asserting each test order has a prediction (`guess`)."""
    scores = predictions.backtest(
        open_star_schema(spark, data_dir), predictions.TARGETS[target], folder
    )
    scores = pd.DataFrame(scores.collect(), columns=["order_id", "label", "guess"])
    orders_pdf = query_orders(data_dir, LABELLED_ORDERS[target])
    train_pdf = orders_pdf[orders_pdf.order_date < "2017-07-01"]
    test_pdf = orders_pdf[orders_pdf.order_date >= "2017-07-01"]
    scored_pdf = test_pdf.merge(scores, on=["order_id", "label"], validate="1:1")
    assert len(scored_pdf) == len(test_pdf) == len(scores) > 0
    return train_pdf, scored_pdf


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("target", ["late", "delivery-days"])
def test_delivery_models_beat_both_baselines(spark, large_sample_dir, folder, target):
    train_pdf, test_pdf = run_backtest(spark, large_sample_dir, folder, target)
    mean_by_mode = test_pdf.shipping_id.map(
        train_pdf.groupby("shipping_id").label.mean()
    )
    preds = (
        test_pdf.guess,
        train_pdf.label.mean(),
        mean_by_mode.fillna(train_pdf.label.mean()),
    )
    model_mse, overall_mse, by_mode_mse = [
        ((test_pdf.label - pred) ** 2).mean() for pred in preds
    ]
    assert model_mse < min(0.9 * overall_mse, by_mode_mse)
    assert collect_single_row(folder["evaluation"])[:4] == pytest.approx(
        (len(test_pdf), model_mse, overall_mse, by_mode_mse)
    )


def test_fraud_model_auc_exceeds_threshold(spark, large_sample_dir, folder):
    _, test_pdf = run_backtest(spark, large_sample_dir, folder, "fraud")
    fraud_scores, non_fraud_scores = (
        test_pdf.guess[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    auc = np.mean(np.sign(fraud_scores[:, None] - non_fraud_scores) / 2 + 0.5)
    assert auc > 0.75
    assert collect_single_row(folder["evaluation"]).auc == pytest.approx(auc)


@pytest.mark.parametrize("target", predictions.TARGETS)
def test_all_edge_case_orders_are_scored(
    spark, awkward_dir, folder, as_at_scale, target
):
    _, test_pdf = run_backtest(spark, awkward_dir, folder, target)
    assert test_pdf.guess.between(
        0, 1 if predictions.TARGETS[target].is_flag else 10
    ).all()


@pytest.mark.parametrize(
    "target", predictions.TARGETS.values(), ids=predictions.TARGETS
)
def test_saved_model_reproduces_scores_without_target_leakage(
    spark, sample_dir, folder, target
):
    star = open_star_schema(spark, sample_dir)
    backtest_df = predictions.backtest(star, target, folder).drop(target.label)
    outcome_columns = [
        "ship_date",
        "order_status",
        "delivery_status",
        "actual_days",
        "delay_days",
    ]
    outcome_columns += ["is_late", "is_cancelled", "is_fraud", "is_loss"]
    null_outcomes = {name: nullif(name, name) for name in outcome_columns}
    unlabelled_star = StarSchema(
        star.tables, star.fact.where(target.is_usable()).withColumns(null_outcomes)
    )
    assert set(rows(backtest_df)) < set(
        rows(predictions.score_orders(unlabelled_star, target, folder))
    )


def test_orders_are_scored_without_training_data(spark, folder):
    star = make_star_schema(spark, {"order_date": date(2017, 7, 1)})
    assert collect_single_row(predictions.backtest(star, predictions.LATE, folder)) == (
        1,
        0,
        0.5,
    )


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"])
def test_late_effects_match_closed_form_ridge_solution(spark, request, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    orders_pdf = query_orders(
        data_dir,
        """SELECT shipping_id, geography_id, month(order_date) AS month, is_late
           FROM ({orders}) WHERE is_eligible = 1 AND order_date IS NOT NULL""",
    )
    labels = orders_pdf.pop("is_late").to_numpy(float)
    levels = [
        (factor, level)
        for factor in orders_pdf
        for level in sorted(set(orders_pdf[factor]))
    ]
    design = np.column_stack(
        [np.ones(len(labels)), *[orders_pdf[f] == level for f, level in levels]]
    )
    penalty = np.diag([0, *[30] * len(levels)])
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ labels)
    effects = dict(zip(levels, solution[1:], strict=True))
    mean_fit = np.mean(design @ solution)
    mean_effect = {
        f: np.mean([effects[f, level] for level in orders_pdf[f]]) for f in orders_pdf
    }

    actual_rows = rows(QUERIES["adjusted_late_effects"](spark, data_dir))
    assert [row[:2] for row in actual_rows] == sorted(levels)
    for factor, level, *metrics in actual_rows:
        level_labels = labels[orders_pdf[factor] == level]
        adjusted_rate = mean_fit - mean_effect[factor] + effects[factor, level]
        assert metrics == pytest.approx(
            [len(level_labels), level_labels.mean(), adjusted_rate], rel=1e-6
        )


def test_late_effects_raise_when_not_converged(spark, sample_dir):
    with pytest.raises(NotConvergedError):
        late_effects.adjusted_late_effects(
            open_star_schema(spark, sample_dir), max_steps=1
        )


@pytest.mark.parametrize("data_dir", ["large_sample_dir", "awkward_dir"])
def test_customers_are_assigned_to_nearest_centroid(spark, request, folder, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    clustered_df = clusters.cluster_customers(open_star_schema(spark, data_dir), folder)
    expected_features = connect_duckdb(data_dir).sql("""
        SELECT customer_id, ln(1 + count(DISTINCT order_id)), ln(1 + greatest(sum(net_sales), 0)),
               if(sum(net_sales) > 0,
                  greatest(least(coalesce(sum(profit), 0) / sum(net_sales), 1), -1), 0),
               count(DISTINCT order_id) FILTER (is_late = 1) / count(DISTINCT order_id)
        FROM fact_order_lines
        WHERE is_cancelled = 0 AND customer_id IS NOT NULL AND order_id IS NOT NULL
        GROUP BY customer_id""")
    assert_same_rows(
        clustered_df.drop("cluster").collect(), expected_features.fetchall()
    )

    customers = np.array(clustered_df.collect())
    points, assignments = customers[:, 1:5], customers[:, 5]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == assignments) >= 0.98
    assert rows(clusters.assign_clusters(clustered_df.drop("cluster"), folder)) == rows(
        clustered_df
    )


@pytest.mark.parametrize("kinds", [2, 5, 6])
def test_clustering_uses_as_many_clusters_as_distinct_points_allow(
    spark, folder, kinds
):
    sales = [10] * 200 + [10 + offset for offset in range(1, kinds)]
    lines = [
        {"customer_id": n, "net_sales": amount, "profit": 0}
        for n, amount in enumerate(sales)
    ]
    clustered_df = clusters.cluster_customers(make_star_schema(spark, *lines), folder)
    assignments = set(rows(clustered_df, "log_sales", "cluster"))
    assert len(assignments) == kinds
    assert {cluster for _, cluster in assignments} == set(range(min(kinds, 5)))


def test_discount_response_is_not_confounded_by_product(spark):
    sales = [(1, 0.0, 10), (1, 5.0, 5), (2, 20.0, 100), (2, 25.0, 95)]
    lines = [
        {"product_id": p, "discount_pct": pct, "profit": profit}
        for p, pct, profit in sales
    ]
    response_df = discounts.fit_discount_response(
        make_star_schema(spark, *lines, dim_product=[{}, {}])
    )
    assert collect_single_row(response_df) == ("Lamps", 4, 2, 0.0, pytest.approx(-1.0))


@pytest.mark.parametrize("planted_effect", [0.0, -0.15])
def test_delay_effect_controls_for_shipping_mode(spark, planted_effect):
    rng = random.Random(5)
    start_date = date(2016, 1, 3)
    lines = []
    for customer_id in range(6000):
        # Shipping mode is a confounder: the fast mode has higher late and repurchase rates.
        shipping_id, late_rate, repurchase_rate = rng.choice(
            [(1, 0.2, 0.3), (2, 0.8, 0.8)]
        )
        is_late = int(rng.random() < late_rate)
        lines.append(
            {"customer_id": customer_id, "shipping_id": shipping_id, "is_late": is_late}
        )
        if rng.random() < repurchase_rate + planted_effect * is_late:
            lines.append(
                {"customer_id": customer_id, "order_date": start_date + timedelta(90)}
            )
    star = make_star_schema(
        spark, *[{"order_id": order_id, **line} for order_id, line in enumerate(lines)]
    )

    effect = collect_single_row(
        repeat_business.delay_effect_on_retention(star).where("is_total")
    )
    assert effect.late_purchases + effect.on_time_purchases == 6000
    assert effect.raw_difference > planted_effect + 0.25
    assert effect.lower_limit < planted_effect < effect.upper_limit
    assert effect.standard_error == pytest.approx(0.015, rel=0.35)
    assert effect.lost_net_sales == pytest.approx(90 * effect.lost_repurchases)


def test_delay_effect_includes_all_purchases_with_full_follow_up_window(
    spark, awkward_dir, as_at_scale
):
    purchases_pdf = query_orders(
        awkward_dir,
        """SELECT max(is_eligible) AS is_eligible, max(is_late) AS is_late FROM ({orders})
           WHERE customer_id IS NOT NULL AND year(order_date) BETWEEN 2015 AND 2018
           GROUP BY customer_id, order_date
           QUALIFY order_date + 90 <= max(order_date) OVER ()""",
    )
    report_df = QUERIES["delay_effect_on_retention"](spark, awkward_dir)
    totals_df = report_df.groupBy("is_total").sum("late_purchases", "on_time_purchases")
    late = purchases_pdf.is_late.sum()
    on_time = (purchases_pdf.is_eligible - purchases_pdf.is_late).sum()
    assert rows(totals_df) == [(False, late, on_time), (True, late, on_time)]


@pytest.mark.parametrize("is_flag", [True, False])
def test_model_recovers_frequent_category_effects_at_high_cardinality(spark, is_flag):
    target = Target("outcome", "guess", ("country",), is_flag, observed=None)
    frequent_df = spark.range(200_000).selectExpr(
        "id % 100 * 53 AS country", "id % 2 AS outcome"
    )
    rare_df = spark.range(5300).selectExpr("id AS country", "id % 2 AS outcome")
    scored_df = OrderModel.fit(target, frequent_df.union(rare_df)).score(
        frequent_df.distinct()
    )
    errors = [abs(pred - label) for pred, label in rows(scored_df, "guess", "outcome")]
    assert len(errors) == 100
    assert max(errors) < 0.1


def test_delays_reduce_repeat_purchases_in_historical_data(spark, large_sample_dir):
    effect = collect_single_row(
        QUERIES["delay_effect_in_history"](spark, large_sample_dir).where("is_total")
    )
    assert effect.upper_limit < 0 < effect.lost_repurchases
