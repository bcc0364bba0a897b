"""Tests that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest

from orderloom.defaults import FORECAST_START, QUARTER_START, TRAINING_CUTOFF
from orderloom.models.completion_time import predict_completion_days
from orderloom.models.forecast import forecast_category_orders, forecast_daily
from orderloom.models.product_type import predict_product_type
from orderloom.models.recommendation import recommend, recommend_craftsmen
from orderloom.models.repeat_purchase import predict_repeat_purchase
from orderloom.models.segments import customer_segments, segment
from orderloom.network.dealings import build_interactions
from orderloom.sources import read_table
from orderloom.statements import load_statement
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.marketplace import (
    generate_edge_case_tables,
    make_df,
    make_order,
    make_product,
    write_tables,
)


def read_orders_as_pandas(data_dir: str) -> pd.DataFrame:
    orders = pd.read_parquet(f"{data_dir}/f_order.parquet")
    return orders.assign(
        created=pd.to_datetime(orders.order_created_date),
        completed=pd.to_datetime(orders.order_completion_date),
    )


def test_completion_days_model_beats_median_baseline(spark, medium_dir):
    orders = read_orders_as_pandas(medium_dir)
    cutoff = pd.Timestamp(TRAINING_CUTOFF)
    days = (orders.completed - orders.created).dt.days
    median_days = days[(days >= 0) & (orders.completed < cutoff)].median()
    predictions = predict_completion_days(spark, medium_dir).toPandas()
    assert sorted(predictions.order_id) == sorted(
        orders.order_id[orders.created >= cutoff]
    )
    mae = (predictions.predicted_days - predictions.actual_days).abs().mean()
    assert mae <= 0.8 * (median_days - predictions.actual_days).abs().mean()


def test_predicted_product_types_agree_with_external_labels(spark, medium_dir):
    predictions = (
        predict_product_type(spark, medium_dir).toPandas().dropna(subset="source_type")
    )
    assert (predictions.predicted_type == predictions.source_type).mean() >= 0.7


def test_product_type_uses_final_token_and_falls_back_to_majority_class(
    spark, tmp_path
):
    labeled_products = [
        make_product(product_id, "toys", name="Кукла") for product_id in range(3)
    ]
    labeled_products += [
        make_product(3, "Toys ", name="ball"),
        make_product(4, "art", name="mosaic"),
    ]
    labeled_products += [make_product(5, "art", name="mosaic")]
    external_products = [
        make_product(1, None, name=None, description="so " * 10_000 + "MOSAIC"),
        make_product(2, None, name=None, description=None),
        make_product(3, None, name="ball"),
    ]
    data_dir = write_tables(
        tmp_path,
        d_product=labeled_products * 10,
        ext_products_orders=external_products * 2,
    )
    predictions_df = predict_product_type(spark, data_dir).select(
        "product_id", "predicted_type"
    )
    assert_same_rows(predictions_df.collect(), [(1, "art"), (2, "toys"), (3, "toys")])


def test_repeat_purchase_model_meets_auc_and_brier_score_thresholds(spark, medium_dir):
    predictions = predict_repeat_purchase(spark, medium_dir).toPandas()
    labels = predictions.ordered_again
    ranks = predictions.probability.rank()
    area_under_curve = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert area_under_curve >= 0.8
    assert ((predictions.probability - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.mark.parametrize("returning", [0, 3, 10])
def test_repeat_purchase_model_handles_identical_initial_histories(
    spark, tmp_path, returning
):
    orders = [
        make_order(customer_id, customer_id, 1, 1, "2024-01-01")
        for customer_id in range(10)
    ]
    orders += [
        make_order(10 + customer_id, customer_id, 1, 1, "2024-08-01")
        for customer_id in range(returning)
    ]
    predictions = predict_repeat_purchase(
        spark, write_tables(tmp_path, f_order=orders)
    ).collect()
    assert len(predictions) == 10
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    orders = read_orders_as_pandas(large_dir).dropna(
        subset=["customer_id", "craftsman_id", "created"]
    )
    is_train = orders.created < pd.Timestamp(TRAINING_CUTOFF)
    train_history = orders[is_train].groupby("customer_id").craftsman_id.agg(set)
    test_history = orders[~is_train].groupby("customer_id").craftsman_id.agg(set)
    customer_counts = Counter(
        craftsman for craftsmen in train_history for craftsman in craftsmen
    )
    popular = sorted(
        customer_counts, key=lambda craftsman: (-customer_counts[craftsman], craftsman)
    )

    recommendations = defaultdict(set)
    for customer, _, craftsman in recommend_craftsmen(spark, large_dir).collect():
        recommendations[customer].add(craftsman)
    hits = baseline_hits = 0
    for customer, craftsmen in train_history.items():
        assert len(recommendations[customer] - craftsmen) == 5
        baseline = [
            craftsman
            for craftsman in popular[: len(craftsmen) + 5]
            if craftsman not in craftsmen
        ][:5]
        hits += not test_history.get(customer, set()).isdisjoint(
            recommendations[customer]
        )
        baseline_hits += not test_history.get(customer, set()).isdisjoint(baseline)
    assert hits >= 1.25 * baseline_hits


def test_recommend_returns_top_ranked_unseen_craftsmen(spark, awkward_dir):
    interactions_df = build_interactions(read_table(spark, awkward_dir, "f_order"))
    history = defaultdict(set)
    for row in interactions_df.collect():
        history[row.customer_id].add(row.craftsman_id)
    communities_df = make_df(
        spark, "customer_id long, community long", [(c, c % 3) for c in history]
    )

    def rank_key(customer: int, craftsman: int) -> tuple:
        customers = [
            other for other, craftsmen in history.items() if craftsman in craftsmen
        ]
        return (
            -sum(other % 3 == customer % 3 for other in customers),
            -len(customers),
            craftsman,
        )

    for top_k in (2, 20):
        expected = []
        for customer, craftsmen in history.items():
            candidates = sorted(
                set().union(*history.values()) - craftsmen,
                key=partial(rank_key, customer),
            )
            expected += [
                (customer, *ranked) for ranked in enumerate(candidates[:top_k], 1)
            ]
        assert_same_rows(
            recommend(interactions_df, communities_df, top_k).collect(), expected
        )


def test_december_forecast_beats_november_mean_baseline(spark, large_dir):
    product_types = pd.read_parquet(f"{large_dir}/d_product.parquet")[
        ["product_id", "product_type"]
    ]
    orders = read_orders_as_pandas(large_dir).merge(product_types)
    november_orders = orders[orders.created.between("2024-11-03", "2024-11-30")]
    forecast = forecast_category_orders(spark, large_dir).toPandas()
    baseline = forecast.product_type.map(
        november_orders.product_type.value_counts() / 28
    ).fillna(0)

    december_orders = orders[orders.created.between("2024-12-01", "2024-12-28")]
    assert (
        len(forecast)
        == 28 * orders[orders.created < "2024-12-01"].product_type.nunique()
    )
    assert forecast.actual_orders.sum() == december_orders.product_type.count()
    total_abs_error = (forecast.forecast_orders - forecast.actual_orders).abs().sum()
    assert total_abs_error <= 0.8 * (baseline - forecast.actual_orders).abs().sum()


@pytest.mark.parametrize("history_days", [14, 70, 400, 1100])
def test_constant_series_yields_constant_forecast(spark, history_days):
    start = date(2024, 12, 1)
    daily_counts = [
        ("toys", start - timedelta(offset + 1), 1000) for offset in range(history_days)
    ]
    counts_df = make_df(
        spark, "product_type string, seen_on date, count long", daily_counts
    )
    forecasts = [
        row.forecast_orders for row in forecast_daily(counts_df, start, 60).collect()
    ]
    assert forecasts == pytest.approx([1000] * 60, rel=0.02)


def test_segments_are_compact_and_converged(spark, medium_dir):
    result_df = customer_segments(spark, medium_dir)
    assert_matches_sql(
        result_df.drop("segment"), load_statement("buying_profiles"), medium_dir
    )
    customers = result_df.toPandas()
    spend = customers.spend.astype(float).clip(lower=0)
    features = np.column_stack(
        [customers.recency_days, np.log(customers.q_orders), np.log1p(spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [
            features[customers.segment == segment_id].mean(axis=0)
            for segment_id in range(5)
        ]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= (
        features**2
    ).sum() / 3


@pytest.mark.parametrize("kinds", [1, 2])
def test_segment_handles_fewer_distinct_points_than_clusters(spark, kinds):
    rows = [(i % kinds, 3, -5) for i in range(20)]
    result_df = segment(
        make_df(spark, "recency_days int, q_orders long, spend int", rows), 5
    )
    assert (
        result_df.distinct().count()
        == result_df.select("segment").distinct().count()
        == kinds
    )


def outcome_hidden(row: dict) -> dict:
    is_held_out = (row["order_created_date"] or date.min) >= TRAINING_CUTOFF
    masked_fields = dict.fromkeys(
        ["order_completion_date", "order_status", "load_dttm"]
    )
    return row | masked_fields if is_held_out else row


def mask_dates_from(cutoff: date):
    def mask_row(row: dict) -> dict:
        is_held_out = (row["order_created_date"] or date.min) >= cutoff
        return row | {"order_created_date": None} if is_held_out else row

    return mask_row


def type_hidden(row: dict) -> dict:
    return row | {"product_type": None}


@pytest.mark.parametrize(
    ("job", "truth", "table", "hide"),
    [
        (predict_completion_days, "actual_days", "f_order", outcome_hidden),
        (
            predict_repeat_purchase,
            "ordered_again",
            "f_order",
            mask_dates_from(QUARTER_START),
        ),
        (
            forecast_category_orders,
            "actual_orders",
            "f_order",
            mask_dates_from(FORECAST_START),
        ),
        (predict_product_type, "source_type", "ext_products_orders", type_hidden),
    ],
)
def test_predictions_on_edge_cases_have_no_label_leakage(
    spark, tmp_path, job, truth, table, hide
):
    tables = generate_edge_case_tables(seed=3)
    masked_tables = tables | {table: [hide(row) for row in tables[table]]}
    predictions = (
        job(spark, write_tables(tmp_path / "open", **tables)).drop(truth).collect()
    )
    masked_predictions = (
        job(spark, write_tables(tmp_path / "blind", **masked_tables))
        .drop(truth)
        .collect()
    )
    assert predictions
    assert_same_rows(predictions, masked_predictions)
    for *_, value in predictions:
        assert isinstance(value, str) or (math.isfinite(value) and value >= 0)
