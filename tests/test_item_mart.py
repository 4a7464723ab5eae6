"""Tests for the order-item mart and its components, using hand-calculated expected values."""

from datetime import date

from martwright.plans.calendar import missing_calendar_days, with_complete_calendar
from martwright.plans.item_economics import item_line_economics
from martwright.plans.item_mart import order_item_mart
from martwright.plans.lines import (
    return_fifo_allocation,
    return_to_shipment_match,
    shipment_return_lines,
)
from martwright.plans.order_charges import item_charge_allocation
from martwright.plans.order_history import (
    order_status_history,
    orders_as_of_month_start,
)
from martwright.plans.orders import current_order_items
from tests.support.compare import rows

MEASURE_COLUMNS = (
    "qty",
    "shipped_qty",
    "row_total",
    "grand_total",
    "total_cost",
    "margin_rub",
)
ITEM_AMOUNTS = {
    "row_total": 100,
    "row_total_with_discount": 80,
    "returned_amount": 50,
    "cost": 10,
}


def test_allocates_revenue_and_cost_across_shipments_and_returns(spark, shop):
    shop.item(1, qty_ordered=3, qty_shipped=3, qty_returned=2, **ITEM_AMOUNTS)
    shop.shipment(11, qty=1)
    shop.shipment(12, qty=2)
    shop.shipment(13, qty=3, type=1)
    shop.refund(14, qty=1)
    assert rows(
        item_line_economics(spark, shop.deliver()), "line_id", *MEASURE_COLUMNS
    ) == [
        (11, 1, 1, "33.33", "26.66", "10.00", "16.66"),
        (12, 2, 2, "66.66", "53.33", "20.00", "33.33"),
        (14, 1, -1, "-25.00", "-16.66", "-10.00", "-6.66"),
    ]


def test_handles_mismatched_item_and_line_quantities(spark, shop):
    shop.item("counted only", qty_ordered=2, qty_shipped=2, **ITEM_AMOUNTS)
    shop.item("return not counted", qty_shipped=2, qty_returned=0, **ITEM_AMOUNTS)
    shop.refund(1, "return not counted")
    shop.item("shipment not counted", qty_shipped=0, **ITEM_AMOUNTS)
    shop.shipment(1, "shipment not counted")
    shop.item("waiting", qty_ordered=2, qty_shipped=0, **ITEM_AMOUNTS)
    assert rows(
        item_line_economics(spark, shop.deliver()), "order_item_id", *MEASURE_COLUMNS
    ) == [
        ("counted only", 2, 0, "100.00", "80.00", "20.00", "60.00"),
        ("return not counted", 1, -1, "0.00", "-25.00", "-10.00", "0.00"),
        ("shipment not counted", 1, 1, "0.00", "0.00", "10.00", "0.00"),
        ("waiting", 2, 0, "100.00", "0.00", "20.00", "-20.00"),
    ]


def test_last_edition_filter_applies_after_deduplication(spark, shop):
    shop.item(1, version_at="2021-06-11 00:00", is_last_edition=0)
    shop.item(1, version_at="2021-06-10 00:00", is_last_edition=1)
    assert current_order_items(spark, shop.deliver()).isEmpty()


def test_line_id_deduplication_prefers_returns_then_latest_load(spark, shop):
    shop.order()
    shop.item()
    shop.refund(5, qty=1)
    shop.shipment(5, qty=2)
    shop.shipment(0, qty=3)
    shop.shipment(0, qty=4)
    mart = order_item_mart(spark, shop.deliver())
    assert rows(mart, "shipment_item_id", "shipment_type", "qty") == [
        ("", "shipment", 4),
        ("5", "rma", 1),
    ]


def test_items_join_to_latest_order_version_in_same_project(spark, shop):
    shop.order(1, status="pending", city="Northtown")
    shop.order(1, status="canceled", store_name=" North Shop\t ", payment_method="card")
    shop.item(1)
    shop.item(2, project="luxe")
    mart = order_item_mart(spark, shop.deliver(), run_date=date(2022, 5, 1))
    columns = (
        "order_item_id",
        "status",
        "city",
        "store_name",
        "invoice_method",
        "updated_at",
    )
    assert len(mart.columns) == 79
    assert rows(mart, *columns) == [
        ("1", "canceled", None, "North Shop\t", "card", "2022-05-01")
    ]


def test_calendar_joins_on_order_shipment_and_delivery_dates(spark, shop):
    shop.order(1, delivery_date="2021-09-01")
    shop.item(1, created_at="2021-06-30 21:00")
    shop.shipment(1, created_at="2021-08-31 20:59")
    shop.order(2, delivery_date="2099-01-01")
    shop.item(2, order_id=2, created_at="1970-01-01 00:00")
    source_dir = shop.deliver()
    columns = ("order_yearmonth", "shipment_yearmonth", "delivery_yearmonth")
    assert rows(order_item_mart(spark, source_dir), *columns) == [
        ("", None, None),
        ("202107", "202108", "202109"),
    ]

    assert rows(missing_calendar_days(spark, source_dir), "date") == [
        ("1970-01-01",),
        ("2099-01-01",),
    ]
    utc_mart = order_item_mart(
        spark, with_complete_calendar(spark, source_dir), utc_offset_hours=0
    )
    assert rows(utc_mart, *columns) == [
        ("197001", None, "209901"),
        ("202106", "202108", "202109"),
    ]


def test_zero_fill_reports_unshipped_item_as_empty_shipment(spark, shop):
    shop.order()
    shop.item(qty_ordered=2, qty_shipped=0)
    mart = order_item_mart(spark, shop.deliver(), zero_fill=True)
    assert rows(
        mart,
        "shipment_type",
        "shipment_item_id",
        "shipment_created_at",
        *MEASURE_COLUMNS,
    ) == [("shipment", "", "1970-01-01", 0, 0, "0.00", "0.00", "0.00", "0.00")]


def test_order_charges_are_prorated_by_item_value_and_preserve_totals(spark, shop):
    for order_id, amounts in (("paid", (10, 20)), ("free", (0, 0))):
        shop.order(order_id, shipping_amount=1, giftcard_amount=None)
        for index, amount in enumerate(amounts):
            shop.item(
                f"{order_id} {index}", order_id=order_id, row_total_with_discount=amount
            )
    assert rows(
        item_charge_allocation(spark, shop.deliver()), "order_item_id", "paid_amount"
    ) == [
        ("free 0", "0.50"),
        ("free 1", "0.50"),
        ("paid 0", "10.33"),
        ("paid 1", "20.67"),
    ]


def test_running_balance_with_as_of_and_fifo_return_matching(spark, shop):
    shop.refund(7, qty=1, created_at="2021-06-01 12:00")
    shop.shipment(1, qty=9, created_at="2021-06-02 12:00")
    shop.shipment(1, qty=2, created_at="2021-06-02 12:00")
    shop.shipment(2, qty=2, created_at="2021-06-05 12:00")
    shop.refund(1, qty=4, created_at="2021-06-05 12:00")
    source_dir = shop.deliver()
    assert rows(
        shipment_return_lines(spark, source_dir), "created_at", "type", "balance"
    ) == [
        ("2021-06-01 12:00:00", 1, -1),
        ("2021-06-02 12:00:00", 0, 1),
        ("2021-06-05 12:00:00", 0, 3),
        ("2021-06-05 12:00:00", 1, -1),
    ]
    columns = ("return_id", "shipment_item_id", "days_kept")
    assert rows(return_to_shipment_match(spark, source_dir), *columns) == [
        (1, 2, 0),
        (7, None, None),
    ]
    assert rows(return_fifo_allocation(spark, source_dir), *columns, "units") == [
        (1, None, None, 1),
        (1, 1, 3, 1),
        (1, 2, 0, 2),
        (7, 1, -1, 1),
    ]


def test_history_and_snapshots_handle_out_of_order_versions(spark, shop):
    for version_at, status in [
        ("2022-02-01 00:00", "pending"),
        ("2021-12-20 08:00", "pending"),
        ("2021-12-21 08:00", "pending"),
        ("2022-01-05 08:00", "overruled by the next load"),
        ("2022-01-05 08:00", "holded"),
    ]:
        shop.order(version_at=version_at, status=status)
    source_dir = shop.deliver()
    history_df = order_status_history(spark, source_dir)
    assert rows(history_df, "step", "status", "previous_status", "valid_to") == [
        (1, "pending", None, "2022-01-05 08:00:00"),
        (2, "holded", "pending", "2022-02-01 00:00:00"),
        (3, "pending", "holded", None),
    ]
    assert rows(
        orders_as_of_month_start(spark, source_dir), "snapshot_date", "status", "orders"
    ) == [
        ("2022-01-01", "pending", 1),
        ("2022-02-01", "holded", 1),
        ("2022-03-01", "pending", 1),
    ]
