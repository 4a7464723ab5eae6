"""Price waterfall from list price to net revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from martwright.functions.dates import local_date, yearmonth
from martwright.functions.money import safe_divide, total
from martwright.functions.orders import CANCELED, storefront
from martwright.plans.item_economics import with_economics
from martwright.plans.item_mart import get_deduplicated_item_lines
from martwright.plans.lines import busy_items, is_return, is_shipment
from martwright.plans.orders import join_orders, find_hot_orders
from martwright.sources import ITEM_KEY, ORDER_KEY, Source, open_sources


def price_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile list value exactly to net revenue by store and order month.

    The five deductions are markdowns, discounts, cancellations, unshipped goods and refunds.
    Lines are aggregated per item first to avoid double-counting item-level amounts.
    """
    sources = open_sources(spark, source)
    item_cols = {
        "yearmonth": yearmonth(local_date("created_at")),
        "listed": col("retail_price") * col("qty_ordered"),
        "asked": col("row_total"),
        "agreed": col("row_total_with_discount"),
    }

    def sum_revenue(condition: Column) -> Column:
        return total(when(condition, col("grand_total")))

    items = (
        with_economics(
            get_deduplicated_item_lines(sources, busy_items(sources)).withColumns(
                item_cols
            )
        )
        .groupBy(*ITEM_KEY, "order_id", *item_cols)
        .agg(
            sum_revenue(is_shipment()).alias("shipped"),
            sum_revenue(is_return()).alias("returned"),
        )
    )
    orders = sources.current("shop_orders").select(*ORDER_KEY, "status", "store_name")

    list_value, pre_discount, post_discount, shipped, returned = map(
        col, ("listed", "asked", "agreed", "shipped", "returned")
    )
    is_canceled = col("status") == CANCELED
    steps = {
        "list_value": list_value,
        "markdown": list_value - pre_discount,
        "discount": pre_discount - post_discount,
        "canceled_value": when(is_canceled, post_discount - shipped),
        "unshipped_value": when(~is_canceled, post_discount - shipped),
        "refunds": -returned,
        "revenue": shipped + returned,
    }
    return (
        join_orders(items, orders, find_hot_orders(sources))
        .groupBy("project", storefront().alias("store_name"), "yearmonth")
        .agg(*(total(amount).alias(name) for name, amount in steps.items()))
        .withColumn("realized_share", safe_divide("revenue", "list_value"))
    )
