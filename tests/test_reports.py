"""Tests for report business rules, using cases small enough to verify by hand."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from orderline.queries import QUERIES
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
from orderline.warehouse.star import StarSchema
from tests.support.builders import make_star_schema
from tests.support.compare import connect_duckdb, collect_single_row, rows, values

BASE_DATE = date(2016, 1, 3)
LATE = {"is_late": 1}


def line_on_day(day_offset, **overrides):
    return {"order_date": BASE_DATE + timedelta(day_offset), **overrides}


def orders(*overrides):
    """Return one line per override dict, each with its own order ID."""
    return [
        {"order_id": order_id, **override}
        for order_id, override in enumerate(overrides, 1)
    ]


def test_service_level_counts_orders_and_excludes_cancelled(spark):
    lines = [
        *orders(LATE, {}, LATE | {"is_cancelled": 1}),
        LATE,
        LATE,
        {"order_id": None},
    ]
    assert collect_single_row(
        service.service_level(make_star_schema(spark, *lines))
    ) == (3, 2, 1, 1, 50.0)


def test_late_rate_rounds_half_up(spark):
    assert (
        collect_single_row(
            service.service_level(make_star_schema(spark, *orders(LATE, *[{}] * 31)))
        ).late_rate_pct
        == 3.13
    )


def test_multi_mode_order_counts_in_each_mode_and_once_in_total(spark):
    report = service.late_rate_by_shipping_mode(
        make_star_schema(spark, {}, LATE | {"shipping_id": 9})
    )
    assert rows(report) == [
        (False, "Standard Class", 1, 0, 0.0),
        (False, None, 1, 1, 100.0),
        (True, None, 1, 1, 100.0),
    ]


def test_late_rate_sensitivity_reports_each_rule(spark):
    short_delay = LATE | {"delay_days": 1}
    long_delay = LATE | {"delay_days": 3}
    lines = [
        *orders(long_delay, short_delay, long_delay | {"order_status": "PENDING"}, {}),
        {"order_id": 1},
    ]
    report = service.late_rate_sensitivity(make_star_schema(spark, *lines))
    assert rows(report, "rule", "late_orders", "eligible_orders") == [
        ("every_line_late", 2, 4),
        ("headline", 3, 4),
        ("one_day_of_grace", 2, 4),
        ("settled_orders_only", 2, 3),
    ]


def test_recommended_delivery_promise_is_90th_percentile(spark):
    lines = orders(*[{"actual_days": days} for days in [1] * 8 + [2, 7]])
    report = service.delivery_promise_review(make_star_schema(spark, *lines))
    actual = rows(report, "actual_days", "met_share", "is_recommended")
    assert actual == [(1, 0.8, False), (2, 0.9, True), (7, 1.0, False)]


def test_late_hotspots_do_not_rank_single_order_city_first(spark):
    lines = orders(*[LATE] * 9, {}, LATE | {"geography_id": 2})
    report = delays.late_hotspots(
        make_star_schema(spark, *lines, dim_geography=[{}, {"city": "Hamlet"}])
    )
    assert rows(report, "position", "city") == [(1, "Port"), (2, "Hamlet")]


def test_perfect_predictor_of_lateness_has_association_of_one(spark):
    lines = orders(*[LATE | {"payment_type": "WIRE"}] * 3, *[{}] * 5)
    report = delays.late_factor_association(
        make_star_schema(spark, *lines), ["payment_type", "market"]
    )
    assert rows(report) == [
        ("market", 8, 1, None, None),
        ("payment_type", 8, 2, 8.0, 1.0),
    ]


def test_rolling_late_rate_excludes_orders_outside_window(spark):
    report = daily.rolling_late_rate(
        make_star_schema(spark, *orders(LATE, line_on_day(3))), days=2
    )
    assert [rate for _, rate in rows(report, "day", "late_rate_pct")] == [
        100.0,
        100.0,
        None,
        0.0,
    ]


def test_order_is_open_through_day_before_shipment(spark):
    lines = orders(
        {"scheduled_days": 2}, line_on_day(3, scheduled_days=None), line_on_day(4)
    )
    report = daily.orders_awaiting_shipment(make_star_schema(spark, *lines))
    assert [(day.day, *counts) for _, day, *counts in rows(report)] == [
        (3, 1, 0),
        (4, 1, 0),
        (5, 1, 1),
        (6, 2, 1),
    ]


def test_period_trend_compares_periods_across_gaps(spark):
    report = trends.period_trend(
        make_star_schema(spark, {}, line_on_day(366, net_sales=135))
    ).collect()
    months = {
        period.period_start: period for period in report if period.grain == "month"
    }
    assert len(report) == 68
    assert months[date(2016, 2, 1)][-2:] == (-1.0, None)
    assert months[date(2017, 1, 1)][-2:] == (None, 0.5)


def test_detects_order_size_change_point(spark):
    lines = [
        {"order_id": month, "order_date": date(2017, month, 1)}
        for month, size in enumerate([3, 4, 3, 2, 1, 1], 1)
        for _ in range(size)
    ]
    report = order_size.lines_per_order_break(make_star_schema(spark, *lines))
    assert collect_single_row(report) == (
        "North",
        date(2017, 4, 1),
        3,
        3,
        10 / 3,
        4 / 3,
    )


def test_sales_change_components_sum_to_total_change(spark):
    february = [
        line_on_day(31, order_id=order_id, net_sales=100) for order_id in (2, 3)
    ]
    report = order_size.sales_change_breakdown(
        make_star_schema(spark, {}, {}, {}, *february, line_on_day(120))
    )
    assert collect_single_row(report) == (
        "North",
        date(2016, 2, 1),
        200,
        -70,
        270.0,
        -360.0,
        20.0,
    )


def test_pareto_core_ends_at_eighty_percent_of_profit(spark):
    lines = [
        {"customer_id": n, "profit": amount}
        for n, amount in enumerate([50, 30, 30, -10])
    ]
    report = profit.customer_profit_pareto(make_star_schema(spark, *lines))
    assert rows(report, "position", "customer_id", "running_share", "is_core") == [
        (1, 0, 0.5, True),
        (2, 1, 0.8, True),
        (3, 2, 1.1, False),
        (4, 3, 1.0, False),
    ]


def test_pareto_core_is_empty_when_total_profit_is_negative(spark):
    category = collect_single_row(
        profit.category_pareto(make_star_schema(spark, {"profit": -5}))
    )
    assert (category.profit_share, category.is_core, category.is_small) == (
        None,
        False,
        True,
    )


def test_discount_band_upper_bounds_are_inclusive(spark):
    percents = [0.0, 5.0, 5.1, 10.0, 20.0, 20.1, -1.0, math.nan, None]
    report = profit.discount_effectiveness(
        make_star_schema(spark, *[{"discount_pct": p} for p in percents])
    )
    expected = {
        "none": 1,
        "up_to_5": 1,
        "up_to_10": 2,
        "up_to_20": 1,
        "over_20": 1,
        "unknown": 3,
    }
    assert dict(rows(report, "band", "line_count")) == expected


def test_extreme_loss_lines_exclude_line_at_outlier_threshold(spark):
    amounts = [-0.51, -0.5, *[0.1] * 5, *[0.3] * 6]
    report = profit.extreme_loss_lines(
        make_star_schema(spark, *[{"profit": amount} for amount in amounts])
    )
    assert rows(report, "line_id", "fence") == [(1, -0.5)]


def test_subtotals_count_distinct_orders_and_compute_margin_from_sums(spark):
    lines = [{}, {"geography_id": 2, "net_sales": 10, "profit": 11}]
    star = make_star_schema(spark, *lines, dim_geography=[{}, {"region": "Hill"}])
    report = markets.geography_performance(star)
    subtotals = rows(report.where("depth < 2"), "depth", "order_count", "margin")
    assert subtotals == [(0, 1, 0.2), (1, 1, 0.2)]
    assert values(report.where("depth = 2"), "order_count") == [1, 1]


def test_slice_measures_groups_and_filters_by_any_attribute(spark):
    star = make_star_schema(
        spark,
        {},
        {"product_id": 9},
        line_on_day(100, product_id=9),
        line_on_day(400, product_id=9),
    )
    report = overview.slice_measures(
        star, ["customer_city", "city", "quarter"], {"category": [None], "year": [2016]}
    )
    actual = rows(report, "customer_city", "city", "quarter", "line_count")
    assert actual == [("Ashford", "Port", 1, 1), ("Ashford", "Port", 2, 1)]
    with pytest.raises(TypeError, match="list of values"):
        overview.slice_measures(star, filters={"market": "North"})


def test_repurchase_window_is_one_to_ninety_days(spark):
    lines = orders(LATE, {}, line_on_day(90), line_on_day(181))
    assert rows(retention.repurchase_after_delay(make_star_schema(spark, *lines))) == [
        ("Household", 0, 2, 1, 0.5, 90.0),
        ("Household", 1, 1, 1, 1.0, 90.0),
    ]


def test_cohorts_are_split_by_lateness_on_first_order_date_only(spark):
    lines = [
        {},
        line_on_day(1, is_late=1),
        line_on_day(60),
        {"customer_id": 2},
        LATE | {"customer_id": 3},
    ]
    report = retention.cohort_retention(make_star_schema(spark, *lines))
    actual = rows(report, "first_was_late", "months_since", "retention")
    assert actual == [(0, 0, 1.0), (0, 2, 0.5), (1, 0, 1.0)]


def test_sample_orders_writes_all_lines_of_sampled_orders(spark, folder):
    sample_df = extract.sample_orders(
        make_star_schema(spark, *orders(*[{}] * 25) * 2), folder
    )
    assert values(sample_df, "weight") == [25 / 3] * 3
    expected = sorted(rows(sample_df, "order_id", "weight") * 2)
    assert rows(folder["sampled_lines"], "order_id", "weight") == expected


@pytest.mark.parametrize("data_dir", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_sample_is_representative_ten_percent_of_each_shipping_mode(
    spark, request, data_dir
):
    data_dir = request.getfixturevalue(data_dir)
    reference = connect_duckdb(data_dir).sql("""
        SELECT order_id, min(shipping_id), count(*), max(is_late)
        FROM fact_order_lines WHERE order_id IS NOT NULL GROUP BY order_id""")
    population = {
        order_id: (mode, line_count, late)
        for order_id, mode, line_count, late in reference.fetchall()
    }
    stratum_sizes = Counter(mode for mode, _, _ in population.values())

    sample = QUERIES["sample_orders_for_report"](spark, data_dir).collect()
    quotas = {mode: math.ceil(size / 10) for mode, size in stratum_sizes.items()}
    assert Counter(order.shipping_id for order in set(sample)) == quotas
    for order_id, mode, line_count, weight in sample:
        assert (mode, line_count, weight) == (
            *population[order_id][:2],
            stratum_sizes[mode] / quotas[mode],
        )
    if sample:
        population_late_rate = sum(late for _, _, late in population.values()) / len(
            population
        )
        sample_late_rate = sum(population[order.order_id][2] for order in sample) / len(
            sample
        )
        assert sample_late_rate == pytest.approx(
            population_late_rate, abs=2 / math.sqrt(len(sample))
        )


@pytest.mark.parametrize("data_dir", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_counts_by_period_are_within_five_percent(spark, request, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    exact = connect_duckdb(data_dir).sql("""
        SELECT market, grain, date_trunc(grain, order_date)::DATE,
               count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM fact_order_lines)
        LEFT JOIN dim_geography USING (geography_id)
        WHERE order_date IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    estimates = rows(QUERIES["approx_customers_by_period"](spark, data_dir))
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:4] == expected[:4]
        assert estimate[4:] == pytest.approx(expected[4:], rel=0.05)


@pytest.fixture
def small_shop(spark):
    """Return a star schema with two customers and three orders.

    One order is late and has two lines, one is on time, and one is cancelled.
    """
    return make_star_schema(
        spark,
        LATE,
        {"profit": -30, "is_loss": 1, "product_id": 2, "order_status": "PENDING"},
        {"order_id": 2, "customer_id": 2, "net_sales": 30, "profit": -6, "is_loss": 1},
        LATE | {"order_id": 3, "is_cancelled": 1, "profit": 57},
        dim_customer=[{}, {"segment": "Reseller"}],
        dim_product=[{}, {"product": "Torch"}],
    )


def test_executive_summary_matches_expected_values(small_shop):
    sales_metrics = (4, 3, 2, 8, 400, 40, 300, 30, 0.1, 0.5)
    assert collect_single_row(overview.executive_summary(small_shop)) == (
        *sales_metrics,
        2,
        1,
        1,
        50.0,
    )


def test_margin_is_computed_separately_for_late_and_on_time_orders(small_shop):
    assert rows(service.margin_vs_service(small_shop)) == [
        ("Standard Class", 0, 1, 30, -6, -0.2),
        ("Standard Class", 1, 1, 180, -21, -21 / 180),
    ]


def test_profit_distribution_matches_expected_values(small_shop):
    distribution = collect_single_row(profit.profit_distribution(small_shop))
    assert distribution == ("Garden", "Lamps", 4, 66, -36, 30, 0.5, -12.0, 1.5, 21.0)


def test_top_loss_products_are_ranked_by_losses_not_net_profit(small_shop):
    assert rows(profit.top_loss_products(small_shop)) == [
        ("North", 1, 2, "Torch", 1, -30, -30),
        ("North", 2, 1, "Lantern", 1, -6, 60),
    ]


def test_aggregates_customers_orders_and_sales_by_segment(small_shop):
    columns = (
        "segment",
        "customer_count",
        "order_count",
        "net_sales",
        "margin",
        "sales_share",
    )
    assert rows(markets.customer_segment_performance(small_shop), *columns) == [
        ("Household", 1, 2, 270, 36 / 270, 0.9),
        ("Reseller", 1, 1, 30, -0.2, 0.1),
    ]


def test_open_order_with_any_delivery_data_is_flagged_as_conflict(spark):
    undelivered = {
        "order_status": "PENDING",
        "delivery_status": None,
        "ship_date": None,
    }
    no_delivery_data = undelivered | {"actual_days": None}
    lines = orders(
        {}, LATE | {"order_status": "PENDING"}, undelivered, no_delivery_data
    )
    assert rows(
        statuses.status_delivery_conflicts(make_star_schema(spark, *lines, lines[1]))
    ) == [
        ("PENDING", "On time", 2, 2, 1),
        ("PENDING", None, 1, 0, 1),
    ]


def test_late_rates_match_retailer_reported_figures(spark):
    # (eligible, late) order counts per shipping mode, as reported by a retailer.
    counts = {
        "First Class": (9602, 9602),
        "Second Class": (12256, 9803),
        "Same Day": (3407, 1648),
        "Standard Class": (37632, 14995),
    }
    modes = [{"shipping_mode": mode} for mode in counts]
    seed_rows = [
        {"shipping_id": key, "quantity": eligible, "actual_days": late}
        for key, (eligible, late) in enumerate(counts.values(), 1)
    ]
    star = make_star_schema(spark, *seed_rows, *seed_rows, dim_shipping=modes)
    fact = star.fact.withColumn("n", explode(sequence(lit(1), "quantity"))).withColumns(
        {
            "order_id": expr("n * 4 + shipping_id"),
            "is_late": expr("int(n <= actual_days)"),
        }
    )
    report = service.late_rate_by_shipping_mode(StarSchema(star.tables, fact))
    rates = dict(rows(report, "shipping_mode", "late_rate_pct"))
    assert [rates[mode] for mode in [*counts, None]] == [
        100.0,
        79.99,
        48.37,
        39.85,
        57.31,
    ]
