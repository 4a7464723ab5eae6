"""Allocation of order-level amounts to order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from martwright.functions.money import MONEY, allocate_by_weight, zero_if_null
from martwright.operators.running import add_running_measures, sum_before, sum_of_all
from martwright.plans.orders import items_in_force, join_orders, find_hot_orders
from martwright.sources import ITEM_ORDER_KEY, ORDER_KEY, Source, open_sources

_CHARGES = ("shipping_amount", "giftcard_amount")


def item_charge_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate order shipping and gift card amounts to items and compute each item's paid amount.

    The order-item mart includes only the value of the goods, which is one reason its revenue
    differs from the traffic mart's. Amounts are prorated by that value, or split evenly if all
    items were free, and the allocations sum to the order's amounts to the cent.
    """
    sources = open_sources(spark, source)
    hot_orders = find_hot_orders(sources)
    goods_amount = col("goods_amount")
    items = items_in_force(sources).select(
        *ITEM_ORDER_KEY,
        "order_item_id",
        col("row_total_with_discount").alias("goods_amount")
    )
    orders = sources.current("shop_orders").select(*ORDER_KEY, *_CHARGES)

    cents = (greatest(goods_amount, lit(0)) * 100).cast("bigint")
    equal_weight = lit(1)
    measures = {
        "cents_before": sum_before(cents),
        "all_cents": sum_of_all(cents),
        "items_before": sum_before(equal_weight),
        "all_items": sum_of_all(equal_weight),
    }

    value_weights = {
        "earlier": col("cents_before"),
        "weight": cents,
        "whole": col("all_cents"),
    }
    count_weights = {
        "earlier": col("items_before"),
        "weight": equal_weight,
        "whole": col("all_items"),
    }
    weights = {
        name: when(col("all_cents") > 0, value_weights[name]).otherwise(
            count_weights[name]
        )
        for name in value_weights
    }

    items_with_charges = join_orders(items, orders, hot_orders)
    paid_amount = goods_amount + col("shipping_amount") - col("giftcard_amount")
    return (
        add_running_measures(
            items_with_charges, ITEM_ORDER_KEY, ["order_item_id"], measures, hot_orders
        )
        .withColumns(weights)
        .withColumns(
            {
                name: allocate_by_weight(zero_if_null(name), *map(col, weights))
                for name in _CHARGES
            }
        )
        .select("project", "order_item_id", "order_id", goods_amount, *_CHARGES)
        .withColumn("paid_amount", paid_amount.cast(MONEY))
    )
