"""Differences between order revisions. The marts show only the latest revision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, explode, when

from martwright.functions.money import COUNT, total
from martwright.operators.skew import salted_join, skew_safe_join
from martwright.plans.orders import find_hot_orders
from martwright.sources import ITEM_ORDER_KEY, ORDER_KEY, Source, open_sources
from martwright.storage import materialize

_LATEST_REVISION_KEY = ["last_order_id", "project"]


def order_edit_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List products added, removed or changed between each superseded order and its latest revision."""
    sources = open_sources(spark, source)
    orders = materialize(
        sources.current("shop_orders").select(*ORDER_KEY, "last_order_id")
    )
    superseded_orders = skew_safe_join(
        orders.where(col("last_order_id") != col("entity_id")),
        orders.select(*ORDER_KEY).toDF(*_LATEST_REVISION_KEY),
        _LATEST_REVISION_KEY,
        "left_semi",
    )
    revisions = superseded_orders.select(
        *_LATEST_REVISION_KEY,
        col("entity_id").alias("replaced_id"),
        explode(array("entity_id", "last_order_id")).alias("order_id"),
    )
    product_totals = (
        sources.current("order_items")
        .groupBy(*ITEM_ORDER_KEY, "product_id")
        .agg(
            F.sum("qty_ordered").alias("units"),
            total("row_total_with_discount").alias("value"),
        )
    )

    is_latest_revision = col("order_id") == col("last_order_id")
    revision_filters = {"before": ~is_latest_revision, "after": is_latest_revision}
    unit_sums = [
        total(when(condition, col("units")), COUNT)
        for condition in revision_filters.values()
    ]
    value_sums = [
        total(when(condition, col("value"))) for condition in revision_filters.values()
    ]
    change_type = (
        when(bool_and(is_latest_revision), "added")
        .when(bool_and(~is_latest_revision), "removed")
        .when(unit_sums[0] != unit_sums[1], "quantity")
        .when(value_sums[0] != value_sums[1], "value")
    )
    hot_orders = find_hot_orders(sources)
    return (
        salted_join(
            product_totals,
            revisions,
            ITEM_ORDER_KEY,
            "inner",
            hot_orders,
            ["product_id"],
        )
        .groupBy(
            "project",
            col("replaced_id").alias("entity_id"),
            "product_id",
            "last_order_id",
        )
        .agg(
            change_type.alias("change"),
            *(
                count.alias(f"units_{suffix}")
                for suffix, count in zip(revision_filters, unit_sums)
            ),
            *(
                amount.alias(f"value_{suffix}")
                for suffix, amount in zip(revision_filters, value_sums)
            ),
        )
        .where(col("change").isNotNull())
    )
