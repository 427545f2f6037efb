"""Tests for model quality against simple baselines on held-out data, and for behaviour with sparse training data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    DataFolder,
    parse_utc,
    customer,
    day,
    line,
    money,
    order,
    product,
    collect_rows,
    query_duckdb_rows,
    query_duckdb_table,
)
from tillhouse.plans.models.recommendations import product_recommendations
from tillhouse.plans.models.returns import order_return_risk
from tillhouse.plans.models.segments import RFM_MEASURES, customer_behaviour_clusters
from tillhouse.plans.models.stores import store_revenue_forecast, store_sales_anomalies

COMPLETED_SALES_SQL = (
    "store_orders JOIN order_lines USING (order_id) WHERE status = 'completed'"
)


def compute_roc_auc(scores, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    query = f"SELECT store_id, (order_ts AT TIME ZONE 'UTC')::DATE, sum(line_amount) FROM {COMPLETED_SALES_SQL} GROUP BY ALL"
    revenue = {
        (store, date): amount
        for store, date, amount in query_duckdb_rows(sample_dir("sf0.1"), query)
    }
    rows = collect_rows(store_revenue_forecast(spark, sample_dir("sf0.1")))

    assert len(rows) == 48 * 28
    for store, date, actual, baseline, forecast in rows:
        assert actual == revenue.get((store, date), 0)
        assert baseline == revenue.get(
            (store, day("2025-10-27") + timedelta(days=date.weekday())), 0
        )
        assert forecast >= 0
    actual, baseline, forecast = np.array([row[2:] for row in rows], dtype=float).T
    assert ((forecast - actual) ** 2).sum() < 0.8 * ((baseline - actual) ** 2).sum()


def test_forecast_ignores_holdout_data_and_is_zero_without_history(spark, data):
    monday_orders = [order(week, f"2025-10-{6 + 7 * week:02}") for week in range(4)]
    data.add_shop().add(
        stores=[(2, "Birch Cross", "North")],
        store_orders=[
            *monday_orders,
            order(4, "2025-11-03"),
            order(5, "2025-11-04", store_id=2),
        ],
        order_lines=[
            *(line(week, week) for week in range(4)),
            line(4, 4, "900.00"),
            line(5, 5),
        ],
    )
    for store, date, forecast in collect_rows(
        store_revenue_forecast(spark, data.path), "store_id", "day", "forecast_revenue"
    ):
        assert forecast == pytest.approx(
            2.5 if (store, date.weekday()) == (1, 0) else 0
        )


def test_forecast_is_robust_to_single_outlier_order(spark, data):
    timestamps = [
        parse_utc("2025-11-02") - timedelta(days=days_ago) for days_ago in range(140)
    ]
    data.add_shop().add(
        store_orders=[
            (key, 1, 1, ts, "completed", ts) for key, ts in enumerate(timestamps)
        ],
        order_lines=[
            line(key, key, "90000.00" if key == 10 else "100.00")
            for key in range(len(timestamps))
        ],
    )
    forecasts = [
        forecast
        for (forecast,) in collect_rows(
            store_revenue_forecast(spark, data.path), "forecast_revenue"
        )
    ]
    assert forecasts == pytest.approx([100] * 28, rel=0.1)


def test_anomaly_detection_flags_missing_and_doubled_days_but_not_weekends_or_outlier_order(
    spark, data
):
    missing_day, doubled_orders_day, doubled_lines_day, outlier_day = (
        parse_utc("2025-02-03") + timedelta(days=n) for n in (0, 8, 16, 24)
    )
    orders, lines = [], []
    for ts in (parse_utc("2025-01-06") + timedelta(days=n) for n in range(84)):
        baseline_count = (60 if ts.weekday() == 5 else 40) + ts.day % 5
        for order_index in range(
            {missing_day: 0, doubled_orders_day: 2 * baseline_count}.get(
                ts, baseline_count
            )
        ):
            line_count = (3 + order_index % 3) * (2 if ts == doubled_lines_day else 1)
            line_count += 400 if (ts, order_index) == (outlier_day, 0) else 0
            lines += [line(len(lines) + n, len(orders)) for n in range(line_count)]
            orders.append((len(orders), 1, 1, ts, "completed", ts))

    scored_df = store_sales_anomalies(
        spark, data.add_shop().add(store_orders=orders, order_lines=lines).path
    )
    findings = {
        date: finding
        for date, finding in collect_rows(scored_df, "day", "finding")
        if finding
    }
    assert findings == {
        missing_day.date(): "missing",
        doubled_orders_day.date(): "doubled",
        doubled_lines_day.date(): "doubled",
    }


def test_anomaly_detection_flags_every_day_of_long_and_ongoing_outages_and_missing_last_load(
    spark, data
):
    start, num_days = parse_utc("2025-01-06"), 140
    outage_days = {1: range(40, 75), 2: range(num_days - 21, num_days), 3: ()}
    open_days = [
        (store, n)
        for store in outage_days
        for n in range(30 * (store == 3), num_days + 1)
        if n % 7 != 6 or store != 3
    ]
    sales = [
        (store, start + timedelta(days=n))
        for store, n in open_days
        if n < num_days and n not in outage_days[store]
    ] * 30
    data.add(
        stores=[(store, "Alder Quay", "North") for store in outage_days],
        store_orders=[
            (key, 1, store, ts, "completed", ts)
            for key, (store, ts) in enumerate(sales)
        ],
        order_lines=[line(key, key) for key in range(len(sales))],
    )
    scored_df = store_sales_anomalies(
        spark, data.path, last_day=start.date() + timedelta(days=num_days)
    ).dropna()
    assert {
        (row.store_id, (row.day - start.date()).days, row.finding)
        for row in scored_df.collect()
    } == {
        (store, n, "missing")
        for store, n in open_days
        if n == num_days or n in outage_days[store]
    }


def test_anomaly_detection_finds_reporting_copy_gaps_given_sufficient_order_volume(
    spark, sample_dir
):
    query = """SELECT store_id, (order_ts AT TIME ZONE 'UTC')::DATE, count_if(copied) / count_if(NOT copied)
        FROM (SELECT *, false AS copied FROM store_orders UNION ALL BY NAME SELECT *, true AS copied FROM loaded_orders)
        GROUP BY ALL HAVING count_if(NOT copied) >= 10"""
    load_ratios = {
        (store, date): ratio
        for store, date, ratio in query_duckdb_rows(sample_dir("sf0.1"), query)
    }
    scored_df = store_sales_anomalies(spark, sample_dir("sf0.1"), reporting_copy=True)
    flagged = {*collect_rows(scored_df.dropna(), "store_id", "day")}
    assert (
        np.mean([key in flagged for key, ratio in load_ratios.items() if ratio == 0])
        > 0.8
    )
    assert (
        np.mean([key in flagged for key, ratio in load_ratios.items() if ratio == 1])
        < 0.01
    )


def test_return_risk_is_calibrated_and_beats_store_rate_baseline_on_auc(
    spark, sample_dir
):
    query = "SELECT *, status = 'returned' AS returned FROM store_orders WHERE status IN ('completed', 'returned')"
    orders = (
        query_duckdb_table(sample_dir("sf0.01"), query)
        .to_pandas()
        .set_index("order_id")
    )
    training = orders[orders.order_ts < parse_utc("2025-09-01")]
    held_out = orders.drop(training.index)
    scores = (
        order_return_risk(spark, sample_dir("sf0.01"))
        .toArrow()
        .to_pandas()
        .set_index("order_id")
    )

    assert scores.was_returned.to_dict() == held_out.returned.to_dict()
    assert scores.return_probability.between(0, 1).all()
    assert scores.return_probability.mean() == pytest.approx(
        training.returned.mean(), rel=0.15
    )
    store_rates = held_out.store_id.map(
        training.groupby("store_id").returned.mean()
    ).fillna(0)
    baseline_auc = compute_roc_auc(store_rates, held_out.returned)
    assert (
        compute_roc_auc(scores.return_probability, scores.was_returned)
        > baseline_auc + 0.02
    )


def test_return_risk_has_no_label_leakage_from_scored_orders(spark, tmp_path):
    def score_orders(status):
        training = [
            order(
                n, "2025-01-01", n % 7, n % 3, "returned" if n % 7 == 0 else "completed"
            )
            for n in range(70)
        ]
        held_out = [
            order(70, "2025-09-01", 0, 0, status),
            order(71, "2025-09-01", 99, 99, status),
        ]
        folder = DataFolder(tmp_path / status).add(store_orders=training + held_out)
        return dict(
            collect_rows(
                order_return_risk(spark, folder.path), "order_id", "return_probability"
            )
        )

    completed_scores = score_orders("completed")
    assert completed_scores[70] > completed_scores[71]
    assert score_orders("returned") == pytest.approx(completed_scores)


def test_clusters_are_compact_and_cover_every_buyer(spark, folder):
    query = f"""SELECT customer_id, segment, (max(last) OVER () - last)::INTEGER, orders, revenue FROM (
        SELECT customer_id, max(order_ts AT TIME ZONE 'UTC')::DATE AS last, count(DISTINCT order_id) AS orders,
            sum(line_amount) AS revenue FROM {COMPLETED_SALES_SQL} GROUP BY ALL) JOIN customers USING (customer_id)"""
    result = customer_behaviour_clusters(spark, folder)
    rows = collect_rows(result)
    assert sorted(row[:-1] for row in rows) == sorted(query_duckdb_rows(folder, query))

    buyers = pd.DataFrame(rows, columns=result.columns)
    log_features = np.log1p(buyers[list(RFM_MEASURES)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(5))
    assert (squared_distances.argmin(axis=1) == buyers.cluster).mean() > 0.95
    assert (
        squared_distances[buyers.index, buyers.cluster].sum()
        < 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample_dir
):
    query = f"""SELECT DISTINCT customer_id, product_id, order_ts < TIMESTAMPTZ '2025-09-01 00:00:00+00'
        FROM (FROM {COMPLETED_SALES_SQL}) SEMI JOIN customers USING (customer_id) SEMI JOIN products USING (product_id)"""
    purchases = query_duckdb_rows(sample_dir("sf0.01"), query)
    training_pairs = {
        (buyer, item) for buyer, item, is_training in purchases if is_training
    }
    held_out_pairs = {
        (buyer, item) for buyer, item, is_training in purchases if not is_training
    }
    buyers = {buyer for buyer, _ in training_pairs}
    bestsellers = list(
        pd.Series([item for _, item in sorted(training_pairs)]).value_counts().index
    )
    rows = collect_rows(product_recommendations(spark, sample_dir("sf0.01")))

    assert sorted(row[:2] for row in rows) == sorted(
        (buyer, rank) for buyer in buyers for rank in range(1, 11)
    )
    recommendations = {(buyer, item): is_hit for buyer, _, item, is_hit in rows}
    assert len(recommendations) == len(rows)
    assert training_pairs.isdisjoint(recommendations)
    assert all(
        is_hit == (pair in held_out_pairs) for pair, is_hit in recommendations.items()
    )
    baseline_pairs = {
        (buyer, item)
        for buyer in buyers
        for item in [i for i in bestsellers if (buyer, i) not in training_pairs][:10]
    }
    assert sum(recommendations.values()) > len(baseline_pairs & held_out_pairs)


def test_recommends_unpurchased_product_from_preferred_group_to_most_customers(
    spark, data
):
    product_groups = [range(first_id, first_id + 6) for first_id in (10, 20, 30)]
    held_out_by_buyer = {
        buyer: product_groups[buyer % 3][buyer // 3 % 6] for buyer in range(90)
    }
    purchases = [
        (buyer, item)
        for buyer in held_out_by_buyer
        for item in (7, *product_groups[buyer % 3])
        if item != held_out_by_buyer[buyer]
    ]
    data.add(
        customers=map(customer, held_out_by_buyer),
        products=map(product, range(40)),
        store_orders=[order(buyer, "2025-01-01", buyer) for buyer in held_out_by_buyer],
        order_lines=[
            line(key, buyer, product_id=item)
            for key, (buyer, item) in enumerate(purchases + purchases[:50])
        ],
    )
    recommendations_df = product_recommendations(spark, data.path, count=1, groups=6)
    assert (
        sum(
            held_out_by_buyer[buyer] == item
            for buyer, item in collect_rows(
                recommendations_df, "customer_id", "product_id"
            )
        )
        >= 60
    )


def test_recommendations_are_limited_to_available_candidates(spark, data):
    data.add(
        customers=[customer(1), customer(2), customer(3)],
        products=[product(1), product(2), product(3)],
        store_orders=[
            order(1, "2025-01-01", 1),
            order(2, "2025-01-01", 2),
            order(3, "2025-09-01", 2),
        ],
        order_lines=[
            line(key, order_id, product_id=item)
            for key, (order_id, item) in enumerate(
                [(1, 1), (1, 2), (1, 99), (2, 1), (3, 2), (3, 3)]
            )
        ],
    )
    assert collect_rows(product_recommendations(spark, data.path)) == [(2, 1, 2, True)]


def test_models_handle_single_recent_order(spark, data):
    data.add_shop().add(
        store_orders=[order(1, "2025-10-01")], order_lines=[line(1, 1, "-2.50")]
    )
    assert collect_rows(order_return_risk(spark, data.path)) == [(1, False, 0.0)]
    assert collect_rows(customer_behaviour_clusters(spark, data.path)) == [
        (1, "Standard", 0, 1, money("-2.50"), 0)
    ]
    assert product_recommendations(spark, data.path).isEmpty()
