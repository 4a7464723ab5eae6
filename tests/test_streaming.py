"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
from pathlib import Path

import pytest

from martwright.catalog import QUERY_GROUPS
from martwright.storage import StoredTable
from martwright.streaming.item_mart import stream_order_item_mart
from martwright.streaming.orders import stream_current_orders, stream_daily_orders
from martwright.streaming.runner import Pace
from martwright.streaming.shipments import stream_item_shipments
from tests.support.compare import assert_matches_reference, rows
from tests.support.faults import stopped_at_commit
from tests.support.messy import add_messy_data
from tests.support.metrics import records_shuffled


@pytest.mark.parametrize(
    "stream", QUERY_GROUPS["Streams"], ids=lambda stream: stream.__name__
)
def test_stream_recovers_from_mid_batch_failure(spark, shop, target, stream):
    add_messy_data(shop, seed=2, size=120)
    stream(spark, shop.deliver(), target)

    add_messy_data(shop, seed=3, size=60)
    folder = shop.deliver(files=2)
    trigger = Pace(files_per_batch=1)
    with stopped_at_commit(1, after=True):
        stream(spark, folder, target, trigger)
    assert_matches_reference(
        stream(spark, folder, target, trigger), folder, stream.__name__
    )


@pytest.mark.parametrize(("commit", "after"), [(1, False), (2, False), (2, True)])
def test_daily_totals_are_idempotent_on_batch_replay(
    spark, shop, target, commit, after
):
    shop.order(1)
    shop.order(2, store_name="South Shop")
    stream_daily_orders(spark, shop.deliver(), target)

    shop.order(1, subtotal=30)
    shop.order(2, status="canceled")
    shop.order(3, subtotal=5)
    folder = shop.deliver()
    with stopped_at_commit(commit, after):
        stream_daily_orders(spark, folder, target)
    daily_df = stream_daily_orders(spark, folder, target)
    assert rows(daily_df, "store_name", "orders", "grand_total") == [
        ("North Shop", 2, "35.00")
    ]


def test_backdated_file_is_ingested_and_idle_restart_is_noop(spark, shop, target):
    shop.order(1)
    stream_current_orders(spark, shop.deliver(), target)
    shop.order(2)
    folder = shop.deliver()
    latest_file = max(
        Path(folder, "shop_orders.parquet").iterdir(), key=lambda f: int(f.stem)
    )
    os.utime(latest_file, (1e9, 1e9))
    assert rows(stream_current_orders(spark, folder, target), "entity_id") == [
        ("1",),
        ("2",),
    ]

    folders_before_restart = StoredTable(spark, target).folders
    stream_current_orders(spark, folder, target)
    assert StoredTable(spark, target).folders == folders_before_restart


def test_shipment_is_buffered_until_item_arrives_and_late_update_sets_on_time(
    spark, shop, target
):
    def stream_on_time_flags():
        return rows(stream_item_shipments(spark, shop.deliver(), target), "on_time")

    shop.shipment(1, created_at="2021-06-17 12:00")
    assert stream_on_time_flags() == []
    shop.item(created_at="2021-06-10 12:00")
    assert stream_on_time_flags() == [(True,)]
    shop.item(created_at="2021-06-10 11:59:59")
    assert stream_on_time_flags() == [(False,)]


def test_first_batch_write_adds_no_extra_shuffles(spark, shop, target):
    num_sales = 1_000
    for i in range(num_sales):
        shop.order(i)
        shop.item(i, order_id=i)
    folder = shop.deliver()
    shuffled_before = records_shuffled(spark)
    mart_df = stream_order_item_mart(spark, folder, target)
    # Items are shuffled twice (to join shipment lines, then orders); orders are shuffled once.
    assert records_shuffled(spark) - shuffled_before < 3.5 * num_sales
    assert_matches_reference(mart_df, folder, "stream_order_item_mart")


def test_item_reassigned_across_order_id_ranges_leaves_no_stale_row(
    spark, shop, target
):
    for order_id in (1, 90_000):
        shop.order(order_id)
    shop.item(7, order_id=1)
    stream_order_item_mart(spark, shop.deliver(), target)

    shop.item(7, order_id=90_000)
    folder = shop.deliver()
    with stopped_at_commit(2, after=True):
        stream_order_item_mart(spark, folder, target)
    assert rows(stream_order_item_mart(spark, folder, target), "order_id") == [
        ("90000",)
    ]
