"""Current orders and daily order metrics from the stream of order versions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.operators.versions import VERSION_ORDER
from martwright.plans.traffic import DAILY_KEY, ORDER_MEASURES, order_contributions
from martwright.settings import FIRST_ORDER_DATE
from martwright.sources import ORDER_KEY
from martwright.storage import StoredTable, new_folder
from martwright.storage.ranges import id_range_expr, month_range_expr
from martwright.streaming.runner import AVAILABLE_NOW, Pace, run_stream, stream_sources
from martwright.streaming.upserts import RunningTotals

_AMOUNTS = ("subtotal", "shipping_amount", "discount_amount", "giftcard_amount")


def stream_current_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest version of each order and return the table."""
    versions = stream_sources(spark, source, pace).stored("shop_orders")
    versions = versions.select(
        "project",
        "entity_id",
        "status",
        "store_name",
        "customer_id",
        "created_at",
        "shipment_created_at",
        "rma_created_at",
        *_AMOUNTS,
        *VERSION_ORDER,
    )
    target = target or new_folder(spark, "current_orders")
    orders = StoredTable.create_if_missing(
        spark, target, versions.schema, ORDER_KEY, range_by=id_range_expr("entity_id")
    )
    run_stream(
        versions, orders, lambda batch, _: orders.keep_newest(batch, ORDER_KEY), pace
    )
    return orders.read()


def stream_daily_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    first_order_date: date = FIRST_ORDER_DATE,
) -> DataFrame:
    """Maintain order counts and revenue by store, day and traffic source, and return the table.

    Each new version retracts the previous version's contribution, so canceled or reassigned
    orders are subtracted from their old group. Groups with no remaining orders are deleted.
    """
    versions = stream_sources(spark, source, pace).stored("shop_orders")
    versions = versions.select(
        *ORDER_KEY,
        *VERSION_ORDER,
        *_AMOUNTS,
        "status",
        "store_name",
        "created_at",
        "shipment_created_at",
        "utm_source",
        "utm_medium",
    )
    schema = StructType.fromDDL("store_name string, date date, source_medium string")
    for name, data_type in ORDER_MEASURES.items():
        schema = schema.add(name, data_type)
    target = target or new_folder(spark, "daily_orders")
    daily = StoredTable.create_if_missing(
        spark, target, schema, DAILY_KEY, range_by=month_range_expr("date")
    )

    totals = RunningTotals(
        current=daily.companion(
            "orders", versions.schema, ORDER_KEY, id_range_expr("entity_id")
        ),
        totals=daily,
        order=VERSION_ORDER,
        contributions=partial(order_contributions, first_order_date=first_order_date),
    )
    run_stream(versions, daily, totals.apply, pace)
    return daily.read()
