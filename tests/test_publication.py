"""Tests for repeated refreshes of a published view: data visibility and snapshot retention."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from martwright.jobs.publication import MartPublisher, mart_publication_cycle
from martwright.plans.item_mart import order_item_mart
from martwright.sources import Sources
from tests.support.compare import assert_matches_reference, rows
from tests.support.faults import stopped_at_commit
from tests.support.metrics import records_shuffled

MORNING = datetime(2022, 3, 22, 9)


def test_refreshes_read_rows_before_run_time_and_final_refresh_reads_all(
    spark, shop, target
):
    shop.order()
    for item_id, version_at in enumerate(
        ["2022-03-21 21:00", "2022-03-22 02:59", "2022-03-23 00:00"]
    ):
        shop.item(item_id, version_at=version_at)
    cycle_df = mart_publication_cycle(
        spark, shop.deliver(), target, view="replayed_mart"
    )
    assert rows(
        cycle_df, "run_at", "mart_rows", "orders", "updated_at", "stored_copies"
    ) == [
        ("2022-03-21 21:00:00", 0, 0, None, 1),
        ("2022-03-22 00:00:00", 1, 1, "2022-03-22", 2),
        ("2022-03-22 03:00:00", 2, 1, "2022-03-22", 2),
        ("2022-03-22 06:00:00", 2, 1, "2022-03-22", 2),
        ("2022-03-22 09:00:00", 3, 1, "2022-03-22", 2),
    ]
    assert len(spark.table("replayed_mart").columns) == 79


def test_failed_refreshes_preserve_published_rows_without_leaking_snapshots(
    spark, shop, target
):
    publisher = MartPublisher(spark, target, "troubled_mart")

    def get_rows_and_snapshot_count():
        snapshots = list(Path(target, "data").iterdir())
        return rows(spark.table("troubled_mart"), "order_item_id"), len(snapshots)

    shop.order()
    shop.item(1)
    publisher.refresh(shop.deliver(), MORNING)

    shop.item(2, cost="9999999999999999.99", qty_ordered=2)
    with pytest.raises(PySparkException, match="OUT_OF_RANGE"):
        publisher.refresh(shop.deliver(), MORNING)
    assert get_rows_and_snapshot_count() == ([("1",)], 2)

    shop.item(2)
    for after_commit in (False, True):
        with stopped_at_commit(1, after_commit):
            publisher.refresh(shop.deliver(), MORNING)
        assert get_rows_and_snapshot_count() == ([("1",)], 2)

    with stopped_at_commit(1):
        publisher.refresh(shop.deliver(), MORNING)
    assert get_rows_and_snapshot_count() == ([("1",), ("2",)], 2)


def test_snapshot_from_previous_publisher_is_counted_and_retained(spark, empty, target):
    MartPublisher(spark, target, "inherited_mart").refresh(empty, MORNING)
    [existing_snapshot] = Path(target, "data").iterdir()
    publisher = MartPublisher(spark, target, "inherited_mart")
    for _ in range(3):
        publisher.refresh(empty, MORNING)
    assert existing_snapshot.is_dir() and publisher.stored_copies() == 3


def test_incremental_refresh_stores_all_rows_but_shuffles_only_changes(
    spark, shop, target
):
    for order_id in range(2_000):
        shop.order(order_id)
        shop.item(order_id + 5_000, order_id=order_id)
    publisher = MartPublisher(spark, target, "carried_mart")
    publisher.refresh(shop.deliver(), datetime(2022, 3, 21, 21))

    shop.order(100, status="holded")
    shop.item(5_500, order_id=1_500)
    shop.item(5_700, order_id=700, is_last_edition=0)
    shop.shipment(1, 5_900)
    folder = shop.deliver()
    shuffled_before = records_shuffled(spark)
    publisher.refresh(folder, MORNING)
    assert records_shuffled(spark) - shuffled_before < 2_000
    assert_matches_reference(spark.table("carried_mart"), folder, "order_item_mart")


def test_refresh_reflects_hard_deletes_and_calendar_changes(spark, shop, target):
    shop.order()
    for item_id in (1, 100):
        shop.item(item_id)
    sources = Sources.from_folder(spark, shop.deliver())
    items_df = sources.stored("order_items")
    calendar_df = sources.stored("calendar_days")
    purged_sources = sources.replacing(
        {"order_items": items_df.where("order_item_id = '1'")}
    )
    edited_sources = purged_sources.replacing(
        {"calendar_days": calendar_df.withColumn("year", lit("any"))}
    )

    publisher = MartPublisher(spark, target, "corrected_mart")
    publisher.refresh(sources, MORNING)
    for current_sources in (purged_sources, edited_sources):
        publisher.refresh(current_sources, MORNING)
        assert rows(spark.table("corrected_mart")) == rows(
            order_item_mart(spark, current_sources)
        )
