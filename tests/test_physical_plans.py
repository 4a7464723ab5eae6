"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from martwright.catalog import QUERIES
from martwright.plans.channel_days import channel_day_mart
from martwright.plans.item_mart import order_item_mart
from martwright.sources import Sources
from tests.support.settings import overridden


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning the plan with auto-broadcast off, to mimic large fact tables."""

    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_physical_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("order_item_mart", 4),
        ("item_line_economics", 2),
        ("shipment_return_lines", 1),
        ("return_fifo_allocation", 1),
        ("order_status_history", 1),
        ("classify_channel", 1),
    ],
)
def test_query_has_expected_shuffle_count(spark, sample, plan_of, name, shuffles):
    assert (
        count_plan_nodes(plan_of(QUERIES[name](spark, sample)), "Exchange") == shuffles
    )


def test_order_item_mart_broadcasts_only_calendars(spark, sample, plan_of):
    assert (
        count_plan_nodes(plan_of(order_item_mart(spark, sample)), "BroadcastHashJoin")
        == 3
    )


def test_channel_day_mart_scans_orders_once(spark, sample, plan_of):
    assert plan_of(channel_day_mart(spark, sample)).count("shop_orders.parquet") == 1
