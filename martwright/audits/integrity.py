"""Integrity checks for key collisions and orphan records that the order-item mart drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from martwright.operators.unions import union_by_name
from martwright.operators.versions import VERSION_ORDER
from martwright.plans.lines import is_return, is_shipment, get_stored_lines
from martwright.plans.orders import join_orders, find_hot_orders
from martwright.sources import ITEM_KEY, ITEM_ORDER_KEY, ORDER_KEY, Source, open_sources
from martwright.storage import materialize


def mart_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate line ids per item, with the quantities that the mart keeps and drops."""

    def latest_qty(type_filter: Column) -> Column:
        return max_by("qty", when(type_filter, col("row_id")))

    shipment_count = count_if(is_shipment())
    return_count = count_if(is_return())
    kept_qty = coalesce(latest_qty(is_return()), latest_qty(is_shipment())).cast(
        "bigint"
    )
    collision_kind = (
        when((shipment_count > 0) & (return_count > 0), "shipment_and_return")
        .when(F.min("row_id") < F.max("row_id"), "resent")
        .otherwise("repeat")
    )
    return (
        get_stored_lines(open_sources(spark, source))
        .groupBy("project", "order_item_id", "line_id")
        .agg(
            shipment_count.alias("shipment_rows"),
            return_count.alias("return_rows"),
            collision_kind.alias("kind"),
            kept_qty.alias("kept_qty"),
            (F.sum("qty") - kept_qty).alias("dropped_qty"),
        )
        .where(col("shipment_rows") + col("return_rows") > 1)
    )


def orphan_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return items without an order, orders without items, and lines without an item."""
    sources = open_sources(spark, source)
    stored_rows = count("*").alias("stored_rows")
    latest_version = max_by(
        struct("order_id", "is_last_edition"), struct(*VERSION_ORDER)
    )
    items_df = materialize(
        sources.stored("order_items")
        .groupBy(*ITEM_KEY)
        .agg(stored_rows, latest_version.alias("current"))
        .select(*ITEM_KEY, "stored_rows", "current.*")
    )
    orders_df = sources.stored("shop_orders").groupBy(*ORDER_KEY).agg(stored_rows)
    lines_df = get_stored_lines(sources).groupBy(*ITEM_KEY, "type").agg(stored_rows)

    active_items_df = items_df.where(col("is_last_edition") == 1)
    referenced_orders_df = items_df.select(*ITEM_ORDER_KEY).toDF(*ORDER_KEY).distinct()
    line_kind = when(is_shipment(), "shipment_without_item").otherwise(
        "return_without_item"
    )

    def format_orphans(df: DataFrame, kind: Column, id_col: str) -> DataFrame:
        record_id = col(id_col).alias("record_id")
        return df.select(kind.alias("kind"), "project", record_id, "stored_rows")

    return union_by_name(
        format_orphans(
            join_orders(
                active_items_df,
                orders_df.select(*ORDER_KEY),
                find_hot_orders(sources),
                "left_anti",
            ),
            lit("item_without_order"),
            "order_item_id",
        ),
        format_orphans(
            orders_df.join(referenced_orders_df, ORDER_KEY, "left_anti"),
            lit("order_without_items"),
            "entity_id",
        ),
        format_orphans(
            lines_df.join(items_df, ITEM_KEY, "left_anti"), line_kind, "order_item_id"
        ),
    )
