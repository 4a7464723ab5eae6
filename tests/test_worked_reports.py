"""Tests for reports on ties, nulls and boundaries, using hand-computed expected rows."""

import pytest

from martwright.catalog import QUERIES
from tests.support.compare import rows

SEEK_UTM_PARAMS = {"utm_source": "seek", "utm_medium": "cpc"}


@pytest.fixture
def result(spark, shop):
    return lambda query_name, *columns: rows(
        QUERIES[query_name](spark, shop.deliver()), *columns
    )


def test_top_products_break_margin_ties_lexicographically(shop, result):
    shop.order()
    for product_id in range(11):
        shop.item(product_id, product_id=product_id, qty_returned=1)
        shop.shipment(1, product_id)
    shop.refund(2, 9, created_at="2021-06-30 21:00")
    ranked = result(
        "top_products_by_margin", "shipment_yearquarter", "rank", "product_id", "units"
    )
    assert [product_id for _, _, product_id, _ in ranked[:10]] == [
        "0",
        "1",
        "10",
        *"2345678",
    ]
    assert ranked[9:] == [("2021Q2", 10, "8", 1), ("2021Q3", 1, "9", -1)]


def test_channel_cost_is_split_evenly_across_orders_and_truncated(shop, result):
    for order_id in (1, 2, 3):
        shop.order(order_id, **SEEK_UTM_PARAMS)
    shop.order(4, status="canceled", **SEEK_UTM_PARAMS)
    shop.item()
    shop.shipment(1)
    shop.ad_cost("Seek Ads", 20)
    assert result(
        "order_margin_after_marketing", "entity_id", "marketing_cost", "net_margin"
    ) == [
        ("1", "6.6666", "33.3334"),
        ("2", "6.6666", "-6.6666"),
        ("3", "6.6666", "-6.6666"),
    ]


def test_return_rate_is_uncapped_and_null_without_shipments(shop, result):
    shop.order()
    for item_id, category in enumerate((None, "", "gifts")):
        shop.item(item_id, attribute_set=category, is_gift=int(category == "gifts"))
        shop.refund(2, item_id, qty=2, created_at="2022-01-01 00:00")
    shop.shipment(1, 0)
    columns = ("attribute_set", "order_yearquarter", "return_rate")
    rates = result("return_rate_by_manufacturer", *columns)
    assert rates == [(None, "2021Q2", 2.0), ("", "2021Q2", None)]


def test_price_period_spans_days_without_sales(shop, result):
    sales = [
        ("01 12:00", 9),
        ("01 12:00", 5),
        ("04 20:59", 5),
        ("04 21:00", 7),
        ("06 12:00", 5),
    ]
    for item_id, (sold_at, price) in enumerate(sales):
        shop.item(item_id, created_at=f"2021-06-{sold_at}", price=price)
    assert [row[2:] for row in result("product_price_periods")] == [
        ("2021-06-01", "2021-06-04", "5.00", None, 3),
        ("2021-06-05", "2021-06-05", "7.00", "5.00", 1),
        ("2021-06-06", "2021-06-06", "5.00", "7.00", 1),
    ]


def test_lead_times_use_whole_minutes_and_exact_percentiles(shop, result):
    for order_id, time in enumerate(
        ("11:59:59", "12:00", "12:01:59", "20:59", "21:00")
    ):
        shop.order(
            order_id,
            shipment_created_at=f"2021-06-10 {time}",
            delivery_date="2021-06-10",
        )
    assert result("shipping_lead_time") == [(None, "202106", 4, 1, 540, 540, 1)]


def test_order_month_units_are_split_by_shipment_month_in_local_time(shop, result):
    shop.order(delivery_date="2099-01-01")
    shop.item(qty_ordered=4, qty_shipped=4)
    shop.shipment(1, qty=3, created_at="2021-06-30 20:59")
    shop.shipment(2, qty=1, created_at="2021-06-30 21:00")
    assert result("order_to_shipment_months") == [
        ("core", "202106", "202106", None, "shipment", 1, 3, "75.00", 0.75),
        ("core", "202106", "202107", None, "shipment", 1, 1, "25.00", 0.25),
    ]


def test_status_flow_skips_repeated_and_superseded_statuses(shop, result):
    for order_id, time, status in [
        (1, "12:00", "pending"),
        (1, "12:10", "pending"),
        (1, "12:30", "holded"),
        (1, "12:30", "shipped"),
        (2, "12:00", "pending"),
        (2, "12:05", "canceled"),
    ]:
        shop.order(order_id, version_at=f"2021-06-10 {time}", status=status)
    assert result("order_status_flow") == [
        ("core", "pending", "canceled", 1, 0.5, 5, 5),
        ("core", "pending", "shipped", 1, 0.5, 30, 30),
    ]


def test_item_is_counted_once_per_promo_rule(shop, result):
    shop.order(rule_ids="5, ,5")
    shop.item(1, item_rule_ids=" 5,05", row_total_with_discount=80)
    shop.item(2)
    assert result("promo_rule_usage") == [
        ("core", "05", 1, 1, 0, "80.00", "20.00"),
        ("core", "5", 2, 1, 1, "180.00", "20.00"),
    ]


def test_coupon_customer_acquisition_excludes_guests_and_canceled_orders(shop, result):
    shop.order(1, coupon_code="save", status="canceled", discount_amount=50)
    shop.order(2, coupon_code=" SAVE ", discount_amount=10)
    shop.order(3, coupon_code="Save", discount_amount=None)
    shop.order(4, coupon_code="save", customer_id="0")
    shop.order(5, coupon_code="  ")
    assert result("coupon_effectiveness") == [("save", 4, 1, 1, "10.00", "190.00")]


def test_return_on_spend_breaks_cost_ties_by_channel_name(shop, result):
    shop.order(**SEEK_UTM_PARAMS)
    shop.ad_cost("Seek Ads", 20)
    shop.ad_cost("Banners", 20, clicks=0)
    shop.ad_cost("Refunded", -1)
    shop.ad_cost("Today", 5, date="2022-03-22")
    ratio_columns = ("cost_per_click", "cost_per_order", "return_on_spend")
    assert result("channel_return_on_spend", "rank", "channel", *ratio_columns) == [
        (1, "banners", None, None, 0.0),
        (2, "seek ads", 4.0, 20.0, 5.0),
    ]


def test_weekly_conversion_uses_iso_weeks_across_year_boundary(shop, result):
    shop.visits("seek / cpc", date="2020-12-28")
    shop.order(1, created_at="2021-01-03 23:59", **SEEK_UTM_PARAMS)
    shop.order(2, created_at="2021-01-04 00:00")
    shop.order(3, created_at="2021-01-04 00:00", store_name="Unlisted")
    assert result("weekly_source_conversion") == [
        ("North", "202053", "seek / cpc", 1, 10, 40, 0.1, 4.0),
        ("North", "202101", None, 1, 0, 0, None, None),
    ]


def test_spend_response_requires_nonzero_spend_variance(shop, result):
    for day, spend in ((1, None), (2, 1), (3, 2)):
        date_kwargs = {"date": f"2021-06-0{day}"}
        for store, cost, sessions in (
            ("a", spend, 3 * day),
            ("b", spend, 5),
            ("c", 4, day),
        ):
            shop.ad_cost("Seek Ads", cost, store_name=store, **date_kwargs)
            shop.visits(
                "seek / cpc", store_name=store, sessions=sessions, **date_kwargs
            )
    rising_row, flat_row = result("spend_response")
    assert rising_row == pytest.approx(("a", 3, 3.0, 3.0, 1.0))
    assert flat_row == pytest.approx(("b", 3, 0.0, 5.0, None))


def test_rolling_revenue_windows_span_exactly_7_and_28_days(shop, result):
    shop.order(1, created_at="2021-01-01 23:59")
    shop.order(2, created_at="2021-12-31 00:00", subtotal=5)
    by_day = {
        day[5:]: tuple(metrics)
        for _, day, _, *metrics in result("rolling_store_revenue")
    }
    assert len(by_day) == 365
    assert [by_day[day] for day in ("01-07", "01-08", "01-28", "01-29", "12-31")] == [
        ("100.00", "100.00", None),
        ("0.00", "100.00", None),
        ("0.00", "100.00", None),
        ("0.00", "0.00", None),
        ("5.00", "5.00", "100.00"),
    ]


def test_cohorts_count_calendar_months_from_first_valid_order(shop, result):
    shop.order(1, created_at="2020-11-30 12:00", status="closed")
    shop.order(2, created_at="2020-12-31 23:59")
    shop.order(3, created_at="2021-01-01 00:00", project="luxe")
    shop.order(4, created_at="2020-12-01 00:00", customer_id="8", giftcard_amount=500)
    shop.order(5, created_at="2020-12-01 00:00", customer_id="0")
    assert result("customer_cohorts") == [
        ("202012", 0, 2, 2, "100.00", 1.0),
        ("202012", 1, 1, 1, "100.00", 0.5),
    ]
