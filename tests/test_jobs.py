"""Tests for batch jobs: stored output, failure recovery and idempotency."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.jobs.export import store_access_export
from martwright.jobs.incremental import update_channel_day_mart, update_order_item_mart
from martwright.jobs.quarantine import quarantine_mart_rows
from martwright.jobs.upsert import load_order_item_mart
from martwright.sources import Sources
from martwright.storage import StoredTable
from tests.support.compare import rows
from tests.support.faults import stopped_at_commit
from tests.support.metrics import records_shuffled

LATER = "2021-07-01 12:00"


def test_loads_are_idempotent_and_order_independent(spark, shop, target):
    for order_id in (1, 2):
        shop.order(order_id, status="pending")
        shop.item(order_id, order_id=order_id)
    shop.order(1, status="shipped", version_at=LATER)
    shop.item(2, order_id=2, name="Renamed", version_at=LATER)
    sources = Sources.from_folder(spark, shop.deliver())

    june, july = date(2021, 6, 30), date(2021, 7, 31)
    for run_date in (july, june, july):
        table = load_order_item_mart(spark, sources.before(run_date), target, run_date)
    assert rows(table.read(), "order_item_id", "status", "name", "updated_at") == [
        ("1", "pending", "Kettle", "2021-06-30"),
        ("1", "shipped", "Kettle", "2021-07-31"),
        ("2", "pending", "Renamed", "2021-07-31"),
    ]


def test_incremental_load_shuffles_only_changes_and_refreshes_updated_at(
    spark, shop, target
):
    for order_id in range(2_000):
        shop.order(order_id, status="pending")
        shop.item(order_id, order_id=order_id)
    load_order_item_mart(spark, shop.deliver(), target, date(2021, 6, 30))

    for order_id, run_date in ((1, date(2021, 7, 31)), (900, date(2021, 8, 31))):
        shop.order(order_id, status="shipped", version_at=LATER)
        folder = shop.deliver()
        shuffled_before = records_shuffled(spark)
        table = load_order_item_mart(spark, folder, target, run_date)
        assert records_shuffled(spark) - shuffled_before < 2_000
    assert rows(table.read().groupBy("updated_at", "status").count()) == [
        ("2021-06-30", "pending", 1),
        ("2021-07-31", "pending", 1),
        ("2021-08-31", "pending", 1_998),
        ("2021-08-31", "shipped", 2),
    ]


def test_update_rewrites_only_affected_items_and_recovers_from_interruption(
    spark, shop, target
):
    cases = (
        "edited",
        "moved",
        "order changed",
        "order late",
        "shipped",
        "stale",
        "5000",
    )
    for case in cases:
        shop.item(case, order_id=case)
        if case != "order late":
            shop.order(case, status="pending")
    initial_folders = update_order_item_mart(spark, shop.deliver(), target).folders

    shop.item("edited", order_id="edited", is_last_edition=0, version_at=LATER)
    shop.item("moved", order_id="order changed", version_at=LATER)
    shop.order("order changed", status="holded", version_at=LATER)
    shop.order("order late", status="pending", version_at="2020-01-01 00:00")
    shop.shipment(5, "shipped", created_at="2020-01-01 00:00")
    shop.order("stale", status="canceled", version_at="2020-01-01 00:00")
    folder = shop.deliver()
    with stopped_at_commit(1):
        update_order_item_mart(spark, folder, target)
    table = update_order_item_mart(spark, folder, target)

    assert rows(table.read(), "order_item_id", "status", "shipment_type") == [
        ("5000", "pending", "w/o shipment"),
        ("moved", "holded", "w/o shipment"),
        ("order changed", "holded", "w/o shipment"),
        ("order late", "pending", "w/o shipment"),
        ("shipped", "pending", "shipment"),
        ("stale", "pending", "w/o shipment"),
    ]
    unchanged_df = spark.read.parquet(*set(initial_folders) & set(table.folders))
    assert rows(unchanged_df, "order_item_id") == [("5000",)]
    updated_folders = table.folders
    assert update_order_item_mart(spark, folder, target).folders == updated_folders


def test_channel_update_clears_old_date_when_order_date_changes(spark, shop, target):
    shop.order("moves", created_at="2021-06-01 12:00", store_name="Unlisted")
    shop.order("stays", created_at="2021-06-02 12:00")
    shop.order("untouched", created_at="2021-05-03 12:00")
    may_folder, _ = update_channel_day_mart(
        spark, shop.deliver(), target, date(2021, 7, 1)
    ).folders

    shop.order("moves", created_at="2021-06-02 12:00", version_at=LATER)
    table = update_channel_day_mart(spark, shop.deliver(), target, date(2021, 7, 2))
    assert rows(table.read(), "date", "orders") == [
        ("2021-05-03", 1),
        ("2021-06-02", 2),
    ]
    assert may_folder in table.folders


def test_new_rule_backfills_previously_stored_dates(spark, shop, target):
    shop.visits("late / cpc")
    update_channel_day_mart(spark, shop.deliver(), target, date(2021, 7, 1))
    shop.add(
        "source_rules", rule_id=1, rule_set="channel", pattern="late%", label="Late"
    )
    table = update_channel_day_mart(spark, shop.deliver(), target, date(2021, 7, 1))
    assert rows(table.read(), "channel") == [("late",)]


def test_export_partitions_edge_case_store_names_and_drops_closed_stores(
    spark, shop, target
):
    names = [
        "",
        "Shop",
        "shop",
        "Shop\t",
        "a/b=c%20",
        "Магазин",
        "Лавка",
        "long " * 99 + "name",
    ]
    for order_id, name in enumerate(["Closing", *names]):
        shop.order(order_id, store_name=name)
        shop.item(order_id, order_id=order_id)
    store_access_export(spark, shop.deliver(), target, view="exported")
    shop.item(0, order_id=0, is_last_edition=0)
    manifest_df = store_access_export(spark, shop.deliver(), target, view="exported")
    assert rows(spark.table("exported"), "store_name") == [
        (name,) for name in sorted(names)
    ]

    assert rows(manifest_df, "store_name", "mart_rows") == [
        (name, 1) for name in sorted(names)
    ]
    [export_folder] = StoredTable(spark, target).folders
    partition_stores = [
        pq.read_table(folder)["store_name"].to_pylist()
        for folder in Path(export_folder).glob("*=*")
    ]
    assert sorted(partition_stores) == [[name] for name in sorted(names)]


def test_invalid_row_is_quarantined_once_with_all_failure_reasons(spark, shop, target):
    shop.order()
    shop.item("fits", qty_ordered=65_535)
    shop.item("huge and old", qty_ordered=65_536, created_at="1970-01-01 00:00")
    shop.item("returned")
    shop.refund(1, "returned")
    report = quarantine_mart_rows(spark, shop.deliver(), target)
    assert (report.passed_rows, report.failed_rows) == (1, 2)
    assert StoredTable(spark, target).progress == {"passed": 1, "failed": 2}
    assert rows(report.table.read(), "order_item_id", "reasons") == [
        ("huge and old", {"qty": "65536", "order_created_at": "1970-01-01"}),
        ("returned", {"shipped_qty": "-1"}),
    ]
