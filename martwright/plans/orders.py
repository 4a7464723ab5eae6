"""Current state of orders and order items."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, count_distinct, size

from martwright.functions.orders import is_guest, is_lost
from martwright.operators.skew import combine_hot_keys, find_hot_keys, salted_join
from martwright.operators.versions import get_latest_versions
from martwright.sources import (
    ITEM_KEY,
    ITEM_ORDER_KEY,
    ORDER_KEY,
    TABLES,
    Source,
    Sources,
    once_per_sources,
    open_sources,
)

# Chronological order of a customer's orders; the load sequence number breaks timestamp ties.
PURCHASE_ORDER = ["created_at", "row_id"]


def get_valid_orders(sources: Sources) -> DataFrame:
    """Return current orders that were neither canceled nor refunded."""
    return sources.current("shop_orders").where(~is_lost())


def customer_orders(sources: Sources) -> DataFrame:
    """Return valid orders, excluding guest orders."""
    return get_valid_orders(sources).where(~is_guest())


def items_in_force(sources: Sources) -> DataFrame:
    """Return current order items, excluding those of orders superseded by an edit."""
    return sources.current("order_items").where(col("is_last_edition") == 1)


def find_hot_orders(
    sources: Sources, hot_items: DataFrame | None = None
) -> DataFrame | None:
    """Find hot order keys: orders with too many items for one task, such as standing orders.

    Orders containing any of `hot_items` are included, as joining items to lines skews them too.
    """
    hot_by_item_count = _find_hot_orders_by_item_count(sources)
    if hot_items is None:
        return hot_by_item_count
    hot_by_line_count = get_latest_versions(
        sources.stored("order_items").join(hot_items, ITEM_KEY), ITEM_KEY
    )
    return combine_hot_keys(ITEM_ORDER_KEY, hot_by_item_count, hot_by_line_count)


@once_per_sources
def _find_hot_orders_by_item_count(sources: Sources) -> DataFrame | None:
    return find_hot_keys(sources.stored("order_items"), ITEM_ORDER_KEY)


@once_per_sources
def busy_customers(sources: Sources) -> DataFrame | None:
    """Find hot customer keys: customers with too many orders for one task, such as resellers."""
    return find_hot_keys(
        sources.stored("shop_orders").where(~is_guest()), ["customer_id"]
    )


def join_orders(
    items: DataFrame,
    orders: DataFrame,
    hot_orders: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join items, or their lines, to `orders`, which has one row per `entity_id` and `project`."""
    renamed_orders = orders.withColumnRenamed("entity_id", "order_id")
    salt_cols = [name for name in ("order_item_id", "line_id") if name in items.columns]
    return salted_join(
        items, renamed_orders, ITEM_ORDER_KEY, how, hot_orders, salt_cols
    )


def current_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's latest version, unchanged, with its number of stored versions."""
    sources = open_sources(spark, source)
    order_versions = sources.stored("shop_orders")
    if find_hot_keys(order_versions, ORDER_KEY) is None:
        row_ids = collect_set("row_id").over(Window.partitionBy(*ORDER_KEY))
        return get_latest_versions(
            order_versions.withColumn("versions", size(row_ids).cast("long")), ORDER_KEY
        )
    version_counts = order_versions.groupBy(*ORDER_KEY).agg(
        count_distinct("row_id").alias("versions")
    )
    return (
        sources.current("shop_orders")
        .join(version_counts, ORDER_KEY)
        .select(*TABLES["shop_orders"].schema.names, "versions")
    )


def current_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's latest version if it belongs to its order's latest revision."""
    return items_in_force(open_sources(spark, source)).select(
        "project",
        "order_item_id",
        "order_id",
        "product_id",
        "sku",
        "name",
        "manufacturer",
        "attribute_set",
        "created_at",
        "qty_ordered",
        "qty_shipped",
        "qty_returned",
        "price",
        "cost",
        "row_total",
        "row_total_with_discount",
        "returned_amount",
        "version_at",
        "row_id",
    )
