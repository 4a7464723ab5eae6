"""Edge case tests for reports and audits, with hand-calculated expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from martwright.audits.anomalies import session_anomalies
from martwright.audits.completeness import source_field_completeness
from martwright.audits.coverage import source_rule_coverage, store_name_suggestions
from martwright.audits.loads import feed_settling, source_load_audit
from martwright.plans.calendar import missing_calendar_days, with_complete_calendar
from martwright.plans.costs import daily_commission_cost
from martwright.reports.backlog import backlog_history, unshipped_backlog
from martwright.reports.customers import customer_rfm_scores, first_touch_value
from martwright.reports.loyalty import multi_touch_revenue, repeat_purchase_curve
from martwright.reports.margin import margin_bridge, margin_rollup
from martwright.reports.products import product_abc_classes
from martwright.reports.reserves import return_reserve
from martwright.reports.revenue import revenue_change_causes
from tests.support.compare import rows

SEEK_UTM_PARAMS = {"utm_source": "seek", "utm_medium": "cpc"}


def test_z_score_of_exactly_three_is_not_an_anomaly(spark, shop):
    for store, latest_sessions in (("On the limit", 14), ("Beyond", 15)):
        for offset, sessions in enumerate([10, 12] * 4 + [latest_sessions]):
            day = date(2021, 6, 1) + timedelta(2 * offset)
            shop.visits("a / b", store_name=store, date=day, sessions=sessions)
    assert rows(session_anomalies(spark, shop.deliver())) == [
        ("Beyond", "a / b", "2021-06-17", 15, 8, 11.0, 1.0, 4.0)
    ]


def test_rules_are_active_shadowed_or_unused(spark, shop):
    shop.visits("late / cpc")
    coverage_df = source_rule_coverage(spark, shop.deliver()).where("rule_id >= 50")
    assert rows(
        coverage_df, "rule_id", "sessions_matched", "sessions_won", "state"
    ) == [
        (50, 10, 10, "active"),
        (60, 10, 0, "shadowed"),
        (70, 0, 0, "unused"),
    ]


def test_suggests_canonical_name_for_misspelled_storefront(spark, shop):
    for order_id, name in enumerate([" North Shop", "north  shop\t", "West Shop"]):
        shop.order(order_id, store_name=name)
    assert rows(store_name_suggestions(spark, shop.deliver())) == [
        ("West Shop", 1, "100.00", None, None),
        ("north  shop\t", 1, "100.00", "North Shop", "North"),
    ]


def test_load_audit_and_feed_settling_track_restated_record(spark, shop):
    shop.visits("a / b", version_at="2021-06-12 03:00", sessions=7)
    shop.add(
        "web_sessions",
        **shop.visits("a / b", version_at="2021-06-12 03:00", sessions=8),
    )
    shop.visits("a / b", version_at="2021-06-10 15:00", sessions=2)
    folder = shop.deliver()
    assert rows(source_load_audit(spark, folder).where("records > 0")) == [
        ("web_sessions", 4, 1, 1, 2, 1, 1, "2021-06-12 03:00:00")
    ]
    settling_df = feed_settling(spark, folder)
    assert rows(settling_df, "days_after", "completeness") == [(0, 0.25), (2, 1.0)]


def test_order_spanning_two_months_is_counted_once_in_subtotals(spark, shop):
    shop.order()
    for item_id, month in ((1, "06"), (2, "07")):
        shop.item(item_id, created_at=f"2021-{month}-10 12:00")
        shop.shipment(item_id, item_id)
    assert rows(margin_rollup(spark, shop.deliver()), "level", "orders", "margin") == [
        *((level, 1, "80.00") for level in range(3)),
        *[(3, 1, "40.00")] * 2,
    ]


def test_margin_bridge_decomposes_change_into_four_effects(spark, shop):
    shop.order()
    sales = [
        ("kettle", 2021, 2, 100, 60),
        ("kettle", 2022, 3, 110, 65),
        ("lamp", 2022, 1, 50, 43),
    ]
    for item_id, (product, year, units, price, cost) in enumerate(sales):
        amounts = {"row_total_with_discount": units * price, "cost": cost}
        shop.item(item_id, product_id=product, qty_shipped=units, **amounts)
        shop.shipment(1, item_id, qty=units, created_at=f"{year}-02-01 12:00")
    # This prior-year shipment falls outside the quarter-to-date comparison window.
    shop.item("late")
    shop.shipment(1, "late", created_at="2021-03-22 12:00")
    assert rows(margin_bridge(spark, shop.deliver()).drop("store_name")) == [
        ("2021Q1", None, None, None, None, None, "120.00"),
        ("2022Q1", "80.00", "40.00", "30.00", "-15.00", "7.00", "142.00"),
    ]


def test_return_reserve_applies_historical_return_rate_to_recent_orders(spark, shop):
    shop.order()
    for item_id, day in (("old", "2022-01-10"), ("young", "2022-03-20")):
        shop.item(item_id, created_at=day, qty_returned=1, returned_amount=25)
        shop.shipment(1, item_id, created_at=day)
    shop.refund(2, "old", created_at="2022-01-20")
    assert rows(return_reserve(spark, shop.deliver())) == [
        (None, "202201", "100.00", "25.00", 0.0),
        (None, "202203", "100.00", "0.00", 25.0),
    ]


def test_backlog_includes_item_with_only_returns(spark, shop, any_scale):
    shop.order(status="processing")
    shop.item(qty_ordered=7, qty_shipped=0)
    for line_id in range(40):
        shop.refund(line_id)
    assert rows(backlog_history(spark, shop.deliver()), "open_units") == [(7,)]


def test_costs_outside_calendar_range_are_fully_allocated(spark, shop):
    shop.ad_cost("Seek Ads", 5, date="2023-03-05")
    shop.commission(
        1, 310, created_at="2023-01-10 12:00", updated_at="2023-01-11 12:00"
    )
    folder = shop.deliver()
    missing_days_df = missing_calendar_days(spark, folder).groupBy("yearmonth").count()
    assert rows(missing_days_df) == [("202301", 31), ("202303", 1)]
    daily_cost_df = daily_commission_cost(
        spark, with_complete_calendar(spark, folder), date(2023, 4, 1)
    )
    assert rows(daily_cost_df.agg(F.sum("cost"))) == [("310.0000",)]


def test_latest_backlog_history_matches_current_backlog(spark, messy):
    latest_df = (
        backlog_history(spark, messy)
        .groupBy("store_name")
        .agg(max_by("open_units", "date"))
    )
    current_df = unshipped_backlog(spark, messy).groupBy("store_name").sum("open_units")
    assert [row for row in rows(latest_df) if row[1]] == rows(current_df)


def test_region_growing_slower_than_store_has_negative_surprise(spark, shop):
    sales = [
        ("02", "East", 100),
        ("02", "West", 100),
        ("03", "East", 300),
        ("03", "West", 100),
    ]
    for order_id, (month, region, subtotal) in enumerate(sales):
        shop.order(
            order_id, created_at=f"2022-{month}-10", region=region, subtotal=subtotal
        )
    causes_df = revenue_change_causes(spark, shop.deliver())
    assert rows(causes_df, "value", "surprise") == [
        ("East", "100.00"),
        ("West", "-100.00"),
    ]


def test_null_and_empty_values_reduce_field_completeness(spark, shop):
    shop.order(1, version_at="2021-05-01", utm_source="seek")
    for order_id, utm_source in enumerate(["seek", "", None, None], start=2):
        shop.order(order_id, version_at="2021-06-01", utm_source=utm_source)
    completeness_df = source_field_completeness(spark, shop.deliver()).where(
        "column_name = 'utm_source'"
    )
    assert rows(completeness_df, "yearmonth", "filled_share", "earlier_share") == [
        ("202105", 1.0, None),
        ("202106", 0.25, 1.0),
    ]


def test_abc_class_b_starts_at_eighty_percent_cumulative_revenue(
    spark, shop, any_scale
):
    for product, revenue in zip("abcd", (80, 10, 5, 5)):
        shop.item(product, product_id=product, row_total_with_discount=revenue)
    classes = rows(
        product_abc_classes(spark, shop.deliver()), "rank", "product_id", "abc_class"
    )
    assert classes == list(zip(range(1, 5), "abcd", "ABBC"))


def test_customers_with_equal_revenue_get_equal_scores(spark, shop):
    for customer_id, subtotal in enumerate([1, 1, 1, 2, 3], start=1):
        shop.order(customer_id, customer_id=customer_id, subtotal=subtotal)
    scores = rows(
        customer_rfm_scores(spark, shop.deliver()), "frequency_score", "revenue_score"
    )
    assert scores == [(1, 1), (1, 1), (1, 1), (1, 4), (1, 5)]


def test_first_touch_last_touch_and_linear_attribution(spark, shop):
    shop.order(1, created_at="2020-06-10 12:00", subtotal=10, **SEEK_UTM_PARAMS)
    shop.order(2, created_at="2021-06-10 11:59", subtotal=20)
    shop.order(3, created_at="2021-06-10 12:00", subtotal=90)
    folder = shop.deliver()
    assert rows(first_touch_value(spark, folder)) == [
        ("Seek Ads", "202006", 1, 1, 2, "30.00")
    ]
    assert rows(multi_touch_revenue(spark, folder)) == [
        ("Seek Ads", 1, "10.00", "120.00", pytest.approx(10 + 20 / 2 + 90 / 3)),
        ("Остальное", 2, "110.00", "0.00", pytest.approx(20 / 2 + 2 * 90 / 3)),
    ]


def test_censored_customer_does_not_lower_repeat_rate_in_later_weeks(spark, shop):
    shop.order(1, customer_id="loyal", created_at="2022-01-04 12:00")
    shop.order(2, customer_id="loyal", created_at="2022-01-18 12:00")
    shop.order(3, customer_id="gone", created_at="2022-01-04 12:00")
    shop.order(4, customer_id="recent", created_at="2022-03-21 12:00")
    curve_df = repeat_purchase_curve(spark, shop.deliver())
    assert rows(curve_df, "week", "waiting", "repeat_rate") == [
        (0, 3, 0.0),
        (2, 2, 0.5),
        (11, 1, 0.5),
    ]
