"""Tests that compare models with simple baselines on holdout data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from martwright.functions.dates import moment
from martwright.models.customer_value import customer_future_value
from martwright.models.forecast import store_order_forecast
from martwright.models.marketing_mix import fit_marketing_mix, marketing_mix_model
from martwright.models.recommendations import TRAINING_CUTOFF, product_recommendations
from martwright.models.risk import (
    SCORE_FROM,
    cancellation_risk_model,
    return_risk_model,
)
from martwright.models.segments import customer_segments
from martwright.settings import PREVIOUS_RUN_DATE
from martwright.sources import Sources
from tests.support.compare import run_reference_sql, rows


@pytest.fixture(params=["sample", "large_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def assert_beats_group_rates(scored_pdf, labeled_pdf, label_col, group_col, tolerance):
    """Assert exactly the holdout rows are scored, about as well as by historical group rates."""
    is_train = labeled_pdf["created_at"] < pd.Timestamp(SCORE_FROM)
    groups = labeled_pdf[group_col].fillna("unknown")
    rates = labeled_pdf[is_train].groupby(groups)[label_col].mean()
    holdout_pdf = labeled_pdf.assign(rate=groups.map(rates))[~is_train].merge(
        scored_pdf, validate="1:1"
    )

    assert len(holdout_pdf) == len(scored_pdf) == (~is_train).sum()
    assert holdout_pdf["probability"].between(0, 1).all()
    assert holdout_pdf["probability"].mean() == pytest.approx(
        holdout_pdf[label_col].mean(), abs=0.02
    )
    baseline_auc = area_under_curve(holdout_pdf["rate"], holdout_pdf[label_col])
    assert (
        area_under_curve(holdout_pdf["probability"], holdout_pdf[label_col])
        >= baseline_auc - tolerance
        > 0.6
    )


def test_cancellation_risk_on_holdout_orders(spark, folder):
    orders_pdf = run_reference_sql(folder, "current_orders").to_pandas()
    orders_pdf["canceled"] = orders_pdf["status"] == "canceled"
    scored_pdf = cancellation_risk_model(spark, folder).toPandas()
    assert_beats_group_rates(
        scored_pdf, orders_pdf, "canceled", "payment_method", tolerance=0.01
    )


def test_return_risk_on_holdout_items(spark, folder):
    shipped_sql = (
        "SELECT *, qty_returned > 0 AS returned FROM defined WHERE qty_shipped > 0"
    )
    items_pdf = run_reference_sql(folder, "items_in_force", shipped_sql).to_pandas()
    scored_pdf = return_risk_model(spark, folder).toPandas()
    assert_beats_group_rates(
        scored_pdf, items_pdf, "returned", "attribute_set", tolerance=0.01
    )


def test_holdout_labels_do_not_leak_into_cancellation_scores(spark, sample):
    orders_df = Sources.from_folder(spark, sample).current("shop_orders")
    is_scored = col("created_at") >= moment(SCORE_FROM)
    relabeled_df = orders_df.withColumn(
        "status", when(is_scored, "canceled").otherwise(col("status"))
    )
    expected, actual = (
        rows(cancellation_risk_model(spark, Sources.from_frames({"shop_orders": df})))
        for df in (orders_df, relabeled_df)
    )
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-6
    )


def test_return_risk_scores_items_with_edge_case_values_or_missing_orders(spark, messy):
    holdout_sql = f"FROM defined WHERE qty_shipped > 0 AND created_at >= '{SCORE_FROM}'"
    scored_pdf = return_risk_model(spark, messy).toPandas()
    assert (
        len(scored_pdf)
        == run_reference_sql(messy, "items_in_force", holdout_sql).num_rows
    )
    assert scored_pdf["probability"].between(0, 1).all()


def test_risk_defaults_to_fifty_percent_without_training_data(spark, shop):
    shop.order(created_at="2022-01-01 00:00")
    assert rows(cancellation_risk_model(spark, shop.deliver()), "probability") == [
        (0.5,)
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample):
    orders = run_reference_sql(large_sample, "valued_orders").to_pydict()
    counts = Counter(zip(orders["storefront"], orders["date"]))
    stores = {store for store, day in counts if day < PREVIOUS_RUN_DATE}
    days = [PREVIOUS_RUN_DATE + timedelta(offset) for offset in range(28)]
    last_week = {
        day: days[offset % 7] - timedelta(7) for offset, day in enumerate(days)
    }

    forecast_rows = sorted(store_order_forecast(spark, large_sample).collect())
    actuals = [
        (store, day, counts[store, day]) for store in sorted(stores) for day in days
    ]
    assert [row[:3] for row in forecast_rows] == actuals
    model_sse = sum((actual - forecast) ** 2 for *_, actual, forecast in forecast_rows)
    baseline_sse = sum(
        (actual - counts[store, last_week[day]]) ** 2
        for store, day, actual, _ in forecast_rows
    )
    assert model_sse < 0.8 * baseline_sse


def test_holdout_orders_do_not_leak_into_forecast(spark, messy):
    orders_df = Sources.from_folder(spark, messy).current("shop_orders")
    history_df = orders_df.where(col("created_at") < moment(PREVIOUS_RUN_DATE))
    full_data_forecasts, history_only_forecasts = (
        [row[-1] for row in rows(store_order_forecast(spark, source))]
        for source in (messy, Sources.from_frames({"shop_orders": history_df}))
    )
    assert full_data_forecasts == pytest.approx(history_only_forecasts)
    assert all(0 <= forecast < np.inf for forecast in full_data_forecasts)


def test_forecast_tracks_level_shift_and_weekly_seasonality_of_high_volume_store(
    spark, shop
):
    shop.order("stray", created_at="1970-01-01")
    for weeks_ago in range(1, 9):
        for i in range(1_500 if weeks_ago <= 3 else 500):
            day = PREVIOUS_RUN_DATE - timedelta(weeks=weeks_ago)
            shop.order(f"{day} {i}", created_at=day)
    forecast = [row[-1] for row in rows(store_order_forecast(spark, shop.deliver()))]
    assert sum(forecast[:7]) == pytest.approx(1_500, rel=0.02)
    assert forecast[0] > 0.9 * sum(forecast[:7])


def test_segments_are_compact_and_non_empty(spark, folder):
    feature_cols = ["recency_days", "orders", "revenue"]
    segments_pdf = customer_segments(spark, folder).toPandas()
    rfm_pdf = run_reference_sql(folder, "customer_rfm_scores").to_pandas()
    assert (
        len(segments_pdf.merge(rfm_pdf, on=["customer_id", *feature_cols]))
        == len(segments_pdf)
        == len(rfm_pdf)
    )

    features, labels = (
        np.log1p(segments_pdf[feature_cols].to_numpy(float)),
        segments_pdf["segment"].to_numpy(),
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2


def test_customers_with_identical_features_share_segment(spark, shop):
    for customer_id, subtotal in enumerate([10, 10, 10, 9_000], start=1):
        shop.order(customer_id, customer_id=customer_id, subtotal=subtotal)
    *low_value_segments, high_value_segment = (
        row[-1] for row in rows(customer_segments(spark, shop.deliver()))
    )
    assert (
        len(set(low_value_segments)) == 1
        and high_value_segment not in low_value_segments
    )


def test_each_customer_gets_own_segment_when_fewer_customers_than_segments(spark, shop):
    shop.order(1, customer_id="once", created_at="2020-01-01")
    shop.order(2, customer_id="twice")
    shop.order(3, customer_id="twice")
    assert rows(customer_segments(spark, shop.deliver()), "segment") == [(0,), (1,)]


def test_future_value_beats_previous_period_and_mean_baselines(spark, large_sample):
    cutoff = date(2021, 9, 21)
    revenue_sql = f"""
        SELECT customer_id,
               sum(if(date - DATE '{cutoff}' BETWEEN -182 AND -1, revenue, 0))::DOUBLE AS past,
               sum(if(date - DATE '{cutoff}' BETWEEN 0 AND 181, revenue, 0))::DOUBLE AS future
        FROM defined GROUP BY customer_id HAVING min(date) < DATE '{cutoff}'
    """
    actuals_pdf = run_reference_sql(
        large_sample, "customer_orders", revenue_sql
    ).to_pandas()
    result_pdf = (
        customer_future_value(spark, large_sample, cutoff)
        .toPandas()
        .merge(actuals_pdf, how="outer")
    )

    def sum_squared_errors(predictions):
        return ((predictions - result_pdf["future"]) ** 2).sum(skipna=False)

    assert sum_squared_errors(result_pdf["expected_revenue"]) < sum_squared_errors(
        result_pdf["past"]
    )
    assert sum_squared_errors(result_pdf["expected_revenue"]) < sum_squared_errors(
        result_pdf["future"].mean()
    )


def test_future_value_handles_messy_data_and_single_customer(spark, messy, shop):
    assert np.isfinite(
        customer_future_value(spark, messy).toPandas()["expected_revenue"]
    ).all()
    shop.order(created_at="2022-03-01 12:00")
    assert rows(customer_future_value(spark, shop.deliver())) == [
        ("7", 1, "100.00", 0.0, 0.0)
    ]


def split_purchases_by_date(folder):
    orders_pdf = (
        run_reference_sql(folder, "current_orders")
        .to_pandas()
        .rename(columns={"entity_id": "order_id"})
    )
    items_pdf = (
        run_reference_sql(folder, "items_in_force")
        .to_pandas()
        .drop(columns="created_at")
    )
    purchases_pdf = items_pdf.merge(orders_pdf, on=["project", "order_id"])
    purchases_pdf = purchases_pdf.query(
        "is_gift != '1' and status != 'canceled' and customer_id != '0'"
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, created_at in purchases_pdf[
        ["customer_id", "product_id", "created_at"]
    ].to_numpy():
        (train if created_at.date() < TRAINING_CUTOFF else holdout)[customer].add(
            product
        )
    return train, holdout


def validate_and_get_offers(recommendations_df, purchases):
    """Check and return each customer's offers: five unpurchased products, or all that remain."""
    ranked_offers = defaultdict(list)
    for customer, *offer in rows(recommendations_df):
        ranked_offers[customer].append(offer)
    all_products = set().union(*purchases.values())
    assert ranked_offers.keys() <= purchases.keys()
    for customer, purchased in purchases.items():
        ranks, products, scores = (
            zip(*ranked_offers[customer]) if ranked_offers[customer] else ((), (), ())
        )
        assert ranks == (1, 2, 3, 4, 5)[: len(all_products) - len(purchased)]
        assert len(all_products.intersection(products) - purchased) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True) and all(
            0 < s <= 1 for s in scores
        )
    return {
        customer: {product for _, product, _ in offers}
        for customer, offers in ranked_offers.items()
    }


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_sample):
    train, holdout = split_purchases_by_date(large_sample)
    offers = validate_and_get_offers(
        product_recommendations(spark, large_sample), train
    )
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def get_baseline_offers(customer):
        return set(islice((p for p in bestsellers if p not in train[customer]), 5))

    hits = sum(bool(offers[customer] & holdout[customer]) for customer in train)
    assert hits > sum(
        bool(get_baseline_offers(customer) & holdout[customer]) for customer in train
    )


def test_recommendations_with_too_few_candidate_products(spark, messy, any_scale):
    train, _ = split_purchases_by_date(messy)
    assert validate_and_get_offers(product_recommendations(spark, messy), train)


def test_marketing_mix_recovers_known_effect_from_synthetic_data(spark):
    rng, num_days = np.random.default_rng(1), 600
    channels = ("works", "idle")
    spend = {
        name: rng.gamma(2, 50, num_days) * rng.integers(0, 2, num_days)
        for name in channels
    }
    adstock = np.convolve(spend["works"], 0.4 * 0.6 ** np.arange(num_days))[:num_days]
    incremental_revenue = 3_000 * adstock / (adstock + 100)
    baseline = 5_000 + 800 * (np.arange(num_days) % 7 == 0) + 2 * np.arange(num_days)
    revenue = baseline + incremental_revenue + rng.normal(0, 100, num_days)

    dates = [date(2020, 1, 1) + timedelta(offset) for offset in range(num_days)]
    records = [
        ("North", day, "direct", float(amount), 0.0)
        for day, amount in zip(dates, revenue)
    ]
    for channel, costs in spend.items():
        records += [
            ("North", day, channel, 0.0, float(cost)) for day, cost in zip(dates, costs)
        ]
    records += [
        ("Young", dates[0], "works", 10.0, 5.0),
        ("Unpaid", dates[0], "direct", 10.0, 0.0),
    ]
    records += [
        ("Young", dates[0], "unseen", 0.0, 9.0),
        ("Young", dates[1], "unseen", 0.0, -2.0),
    ]
    records += [("Young", dates[1], "works", 0.0, 5.0)]
    columns = ["store_group", "date", "channel", "grand_total", "cost"]
    mix_df = fit_marketing_mix(spark.createDataFrame(records, columns))

    ineffective, effective, unseen, pooled = sorted(mix_df.collect())
    assert effective.carry_over == 0.6 and effective.holdout_error_reduction > 0.9
    assert effective.added_revenue == pytest.approx(incremental_revenue.sum(), rel=0.1)
    assert ineffective.added_revenue < 0.05 * incremental_revenue.sum()
    assert effective.proposed_daily_spend > effective.daily_spend
    assert (pooled.proposed_daily_spend, pooled.holdout_error_reduction) == (5.0, None)
    assert pooled.is_pooled and pooled.return_on_spend == pytest.approx(
        effective.return_on_spend
    )
    assert (unseen.spend, unseen.added_revenue, unseen.marginal_return) == (
        7.0,
        None,
        None,
    )


@pytest.mark.parametrize("tables", ["large_sample", "messy"])
def test_proposed_budget_preserves_total_spend_with_non_negative_gain(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    mix_pdf = marketing_mix_model(spark, folder).toPandas()
    total_spend_sql = """
        SELECT sum(cost)::DOUBLE FROM defined
        WHERE store_group IS NOT NULL AND date >= '2020-01-01' AND date < '2022-03-22'
    """
    [total_spend] = run_reference_sql(folder, "channel_day_mart", total_spend_sql)[
        0
    ].to_pylist()
    assert mix_pdf["spend"].sum() == pytest.approx(total_spend)
    no_improvement_pdf = mix_pdf[~(mix_pdf["holdout_error_reduction"] > 0)]
    assert no_improvement_pdf["proposed_daily_spend"].equals(
        no_improvement_pdf["daily_spend"]
    )
    totals_pdf = mix_pdf.groupby("store_group").sum(numeric_only=True)
    assert len(totals_pdf) > 1 and (mix_pdf["proposed_daily_spend"] > 0).all()
    assert totals_pdf["proposed_daily_spend"].tolist() == pytest.approx(
        totals_pdf["daily_spend"].tolist()
    )
    assert (totals_pdf["expected_daily_gain"] > -1e-6).all()
