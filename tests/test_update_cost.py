"""Tests that small incremental updates read and shuffle far less data than the full history."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from martwright.catalog import QUERY_GROUPS
from martwright.jobs.incremental import update_channel_day_mart, update_order_item_mart
from martwright.plans.item_mart_schema import select_summary_columns
from martwright.plans.order_charges import item_charge_allocation
from martwright.reports.loyalty import multi_touch_revenue
from martwright.settings import RUN_DATE, SMALL_TABLE_BYTES
from tests.support.compare import assert_matches_reference
from tests.support.metrics import records_read, records_shuffled
from tests.support.settings import overridden

NUM_ORDERS = 8_000


def update_channel_days(spark, source, target):
    return update_channel_day_mart(spark, source, target, RUN_DATE)


def add_sale(shop, index):
    """Add a sale. IDs increase over time and are spaced to simulate a shop ten times larger."""
    day = date(2020, 1, 1) + timedelta(index // 10)
    key = 10 * index
    shop.order(key, created_at=day)
    shop.item(key, order_id=key, created_at=day)
    shop.shipment(key, key, created_at=day)
    shop.ad_cost(f"Platform {index % 10}", 5, date=day)


@pytest.mark.parametrize(
    "job",
    [*QUERY_GROUPS["Streams"], update_order_item_mart, update_channel_days],
    ids=lambda job: job.__name__,
)
def test_single_sale_update_reads_small_fraction_of_stored_rows(
    spark, shop, target, job
):
    for i in range(NUM_ORDERS):
        add_sale(shop, i)
    job(spark, shop.deliver(), target)
    num_stored_rows = ds.dataset(list(Path(target).rglob("*.parquet"))).count_rows()

    add_sale(shop, NUM_ORDERS)
    folder = shop.deliver()
    read_before = records_read(spark)
    job(spark, folder, target)
    assert 0 < records_read(spark) - read_before < num_stored_rows / 5


def test_updates_in_every_folder_do_not_shuffle_unchanged_rows(spark, shop, target):
    for i in range(2_000):
        shop.order(i)
        shop.item(i, order_id=i)
    update_order_item_mart(spark, shop.deliver(), target)

    for i in range(0, 2_000, 100):
        shop.order(i, status="holded")
        shop.shipment(i + 1, i + 1)
        shop.item(i + 2, order_id=i + 2, is_last_edition=0)
    folder = shop.deliver()
    shuffled_before = records_shuffled(spark)
    with overridden(spark, {SMALL_TABLE_BYTES.name: "0"}):
        table = update_order_item_mart(spark, folder, target)
    assert records_shuffled(spark) - shuffled_before < 2_000
    assert_matches_reference(
        select_summary_columns(table.read()), folder, "order_item_mart_incremental"
    )


@pytest.mark.parametrize("report", [multi_touch_revenue, item_charge_allocation])
def test_running_aggregates_with_hot_key_do_not_rescan_sources(
    spark, shop, large_scale, report
):
    for i in range(60):
        shop.order(i)
        shop.item(i)
    folder = shop.deliver()
    result_df = report(spark, folder)
    assert result_df.count() and not [
        file for file in result_df.inputFiles() if folder in file
    ]
