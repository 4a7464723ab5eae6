"""Tests for audits, costs and streams on ties, nulls and boundaries, using hand-computed rows."""

import pytest

from martwright.catalog import QUERIES
from tests.support.compare import rows

EARLIER = "2021-06-01 00:00"
SEEK_UTM_PARAMS = {"utm_source": "seek", "utm_medium": "cpc"}


@pytest.fixture
def result(spark, shop):
    return lambda query_name, *columns: rows(
        QUERIES[query_name](spark, shop.deliver()), *columns
    )


def test_current_orders_break_ties_by_load_order_and_preserve_nulls(shop, result):
    shop.order(city="Tula")
    shop.add("shop_orders", **shop.order(status="holded"))
    shop.order(status="pending", version_at=EARLIER)
    shop.order(project="luxe", city="Omsk")
    assert result("current_orders", "project", "status", "city", "versions") == [
        ("core", "holded", None, 3),
        ("luxe", "complete", "Omsk", 1),
    ]


def test_monthly_commission_assigns_new_commissions_to_creation_month(shop, result):
    shop.commission(1, 10, created_at="2022-03-01 00:00", updated_at="2022-04-02 00:00")
    shop.commission(
        2, 20, created_at="2022-02-28 23:59:59", updated_at="2022-04-02 00:00"
    )
    shop.commission(3, -5, created_at="2021-03-10 00:00", updated_at="2022-04-30 23:00")
    shop.commission(4, None)
    assert result("monthly_commission", "yearmonth", "commission") == [
        ("202106", None),
        ("202203", "10.0000"),
        ("202204", "15.0000"),
    ]


def test_paid_click_cost_includes_restated_and_duplicate_rows(shop, result):
    shop.visits("addigital / cpc", sessions=3)
    shop.add("web_sessions", **shop.visits("addigital / cpc", sessions=4))
    shop.visits("Addigital / cpc", sessions=99)
    assert result("paid_click_cost") == [
        ("North", "2021-06-10", 11, "55.00", 4, "20.00", "35.00")
    ]


def test_platform_costs_use_latest_value_even_if_null(shop, result):
    shop.ad_cost("Seek Ads", 7)
    shop.ad_cost("Seek Ads", None, clicks=6)
    shop.ad_cost("seek ads", -2)
    assert result("platform_costs", "source", "clicks", "cost") == [
        ("Seek Ads", 6, None),
        ("seek ads", 5, "-2.0000"),
    ]


def test_streaming_mart_waits_for_order_and_replaces_unshipped_row(spark, shop, target):
    def run_mart_stream():
        mart_df = QUERIES["stream_order_item_mart"](spark, shop.deliver(), target)
        return rows(mart_df, "shipment_item_id", "shipment_type", "margin_rub")

    shop.item()
    assert run_mart_stream() == []
    shop.order()
    assert run_mart_stream() == [("", "w/o shipment", "40.00")]
    shop.shipment(8)
    shop.shipment(8, type=3, qty=50)
    assert run_mart_stream() == [("8", "shipment", "40.00")]
    shop.item(is_last_edition=0)
    assert run_mart_stream() == []


def test_resent_shipment_line_moves_streamed_units_to_new_date(spark, shop, target):
    shop.shipment(1, qty=2, created_at="2021-06-10 20:59:59")
    QUERIES["stream_shipped_units"](spark, shop.deliver(), target)
    shop.shipment(1, qty=3, created_at="2021-06-10 21:00")
    shop.refund(1, created_at="2021-06-11 12:00")
    units_df = QUERIES["stream_shipped_units"](spark, shop.deliver(), target)
    assert rows(units_df) == [("core", "2021-06-11", 1, 1, 3, 1, 2)]


def test_restated_daily_cost_updates_streamed_spend_for_same_month_only(
    spark, shop, target
):
    for day, cost in (("06-29", 10), ("06-30", None), ("07-01", 4)):
        shop.ad_cost("Seek Ads", cost, date=f"2021-{day}")
    QUERIES["stream_ad_spend"](spark, shop.deliver(), target)
    shop.ad_cost("Seek Ads", -3, date="2021-06-29")
    spend_df = QUERIES["stream_ad_spend"](spark, shop.deliver(), target)
    assert rows(spend_df, "date", "cost", "month_clicks", "month_cost") == [
        ("2021-06-29", "-3.00", 5, "-3.00"),
        ("2021-06-30", "0.00", 10, "-3.00"),
        ("2021-07-01", "4.00", 5, "4.00"),
    ]


def test_feed_gaps_reports_missing_dates_within_each_feed(shop, result):
    for day in ("2020-02-27", "2020-02-28", "2020-03-02"):
        shop.visits("a / b", date=day, sessions=0)
    shop.ad_cost("Seek Ads", 1, date="2021-06-01")
    shop.ad_cost("Seek Ads", 1, date="2021-06-09", store_name="North ")
    assert result("feed_gaps") == [
        ("web_sessions", "", "North", "2020-02-29", "2020-03-01", 2)
    ]


def test_orphan_records_are_detected_per_project(shop, result):
    shop.order("empty")
    shop.order("empty")
    shop.order("edited")
    shop.item("old", order_id="edited", is_last_edition=0)
    shop.item("lost", order_id="empty", project="luxe")
    shop.shipment(1, "lost")
    shop.shipment(2, "lost", type=2)
    shop.refund(1, "old")
    shop.refund(2, "none")
    assert result("orphan_records") == [
        ("item_without_order", "luxe", "lost", 1),
        ("order_without_items", "core", "empty", 2),
        ("return_without_item", "core", "none", 1),
        ("shipment_without_item", "core", "lost", 1),
    ]


def test_mart_key_collisions_are_classified_by_kind(shop, result):
    shop.add("shipment_items", **shop.shipment(1, qty=2))
    shop.shipment(2, qty=5)
    shop.shipment(2, qty=3)
    shop.refund(3, qty=1)
    shop.shipment(3, qty=4)
    shop.shipment(4)
    shop.shipment(4, type=1)
    assert result(
        "mart_key_collisions", "line_id", "kind", "kept_qty", "dropped_qty"
    ) == [
        (1, "repeat", 2, 2),
        (2, "resent", 3, 5),
        (3, "shipment_and_return", 1, 4),
    ]


def test_shipped_units_reconciliation_reports_first_failed_check(shop, result):
    cases = {"a": (1, 0, 0, 1), "b": (1, 1, 1, 0), "c": (2, 0, 2, 0), "d": (1, 2, 1, 2)}
    for item_id, (shipped, returned, ship_qty, refund_qty) in {
        **cases,
        "fine": (1, 1, 1, 1),
    }.items():
        shop.item(item_id, qty_shipped=shipped, qty_returned=returned)
        shop.shipment(1, item_id, qty=9)
        shop.shipment(1, item_id, qty=ship_qty)
        shop.refund(1, item_id, qty=refund_qty)
    assert result("shipped_units_reconciliation", "order_item_id", "problem") == [
        ("a", "shipped_differs"),
        ("b", "returned_differs"),
        ("c", "over_shipped"),
        ("d", "over_returned"),
    ]


def test_order_total_reconciliation_flags_one_cent_mismatch_and_null_subtotal(
    shop, result
):
    for order_id, subtotal in (("cent", "100.01"), ("null", None), ("fine", 100)):
        shop.order(order_id, subtotal=subtotal, discount_amount=10)
        shop.item(order_id, order_id=order_id, row_total_with_discount=90)
    shop.order("no items")
    assert result(
        "order_total_reconciliation", "entity_id", "subtotal_gap", "discount_gap"
    ) == [
        ("cent", "0.01", "0.00"),
        ("null", "-100.00", "0.00"),
    ]


def test_marts_assign_late_evening_order_to_different_dates(shop, result):
    shop.order(created_at="2021-06-10 21:00")
    shop.item(created_at="2021-06-10 21:00")
    shop.shipment(1)
    assert result("marts_revenue_reconciliation", "date", "item_revenue", "gap") == [
        ("2021-06-10", "0.00", "100.00"),
        ("2021-06-11", "100.00", "-100.00"),
    ]


def test_mart_refresh_changes_distinguish_null_from_empty_string(shop, result):
    shop.order()
    for item_id in ("edited", "same", "shipped"):
        shop.item(item_id)
    shop.item("edited", attribute_set="", name="Pot", version_at="2022-02-22 00:00")
    shop.shipment(7, "shipped", created_at="2022-02-22 00:00")
    assert [row[1:] for row in result("mart_refresh_changes")] == [
        ("edited", "", "changed", "attribute_set,name", "0.00", "0.00"),
        ("shipped", "", "removed", None, "-100.00", "-40.00"),
        ("shipped", "7", "added", None, "100.00", "40.00"),
    ]


def test_store_mapping_coverage_reports_failed_mapping_step(shop, result):
    for name in (
        " North Shop ",
        "North Shop",
        "north shop",
        "Pet Shop",
        "Odds Shop",
        "South Shop",
    ):
        shop.order(name, store_name=name)
    assert result(
        "store_mapping_coverage", "store_name", "orders", "project", "problem"
    ) == [
        ("North Shop", 2, "core", None),
        ("Odds Shop", 1, None, "no_project"),
        ("Pet Shop", 1, None, "no_view"),
        ("South Shop", 1, "bazaar", "repeated_view"),
        ("north shop", 1, None, "no_group"),
    ]


def test_crosswalk_shows_orders_reattributed_from_channel_to_coupon_partner(
    shop, result
):
    shop.order(1, coupon_code="xGET4", giftcard_amount=130, **SEEK_UTM_PARAMS)
    shop.order(2, subtotal=None, **SEEK_UTM_PARAMS)
    shop.order(3, project="luxe", **SEEK_UTM_PARAMS)
    shop.order(4, utm_source="seek")
    assert result("source_attribution_crosswalk") == [
        ("Get4Click", "Seek Ads", 1, "-30.00", 0.5),
        ("Seek", "Seek Ads", 1, "0.00", 0.5),
        ("Остальное", "Остальное", 1, "100.00", 1.0),
    ]
