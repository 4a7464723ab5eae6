"""Reconciliation checks for metrics that are recorded in two places and should match."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from martwright.functions.money import MONEY, zero_if_null, total
from martwright.functions.orders import is_lost
from martwright.operators.diff import diff_rows
from martwright.operators.unions import union_by_name
from martwright.plans.item_mart import build_mart_facts, mart_rows
from martwright.plans.item_mart_changes import get_affected_history
from martwright.plans.item_mart_schema import ROW_KEY
from martwright.plans.lines import is_return, sum_shipped_and_returned_units
from martwright.plans.orders import items_in_force
from martwright.plans.traffic import order_contributions
from martwright.settings import FIRST_ORDER_DATE, PREVIOUS_RUN_DATE
from martwright.sources import ITEM_KEY, ITEM_ORDER_KEY, ORDER_KEY, Source, open_sources


def shipped_units_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return items whose quantity counters, used to prorate revenue, do not match their lines."""
    sources = open_sources(spark, source)
    shipped = zero_if_null("line_shipped")
    returned = zero_if_null("line_returned")
    problem = (
        when(shipped != col("qty_shipped"), "shipped_differs")
        .when(returned != col("qty_returned"), "returned_differs")
        .when(shipped > col("qty_ordered"), "over_shipped")
        .when(returned > shipped, "over_returned")
    )
    return (
        items_in_force(sources)
        .join(sum_shipped_and_returned_units(sources), ITEM_KEY, "left")
        .select(
            "project",
            "order_item_id",
            "qty_ordered",
            "qty_shipped",
            "qty_returned",
            shipped.alias("line_shipped"),
            returned.alias("line_returned"),
            problem.alias("problem"),
        )
        .where(col("problem").isNotNull())
    )


def order_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose subtotal or discount differs from the sum over their items."""
    sources = open_sources(spark, source)
    item_totals_df = (
        items_in_force(sources)
        .groupBy(*ITEM_ORDER_KEY)
        .agg(
            count("*").alias("item_count"),
            total("row_total").alias("items_subtotal"),
            total(col("row_total") - col("row_total_with_discount")).alias(
                "items_discount"
            ),
        )
        .withColumnRenamed("order_id", "entity_id")
    )
    return (
        sources.current("shop_orders")
        .join(item_totals_df, ORDER_KEY)
        .select(
            "project",
            "entity_id",
            "item_count",
            "items_subtotal",
            "items_discount",
            _amount_difference("subtotal", "items_subtotal").alias("subtotal_gap"),
            _amount_difference("discount_amount", "items_discount").alias(
                "discount_gap"
            ),
        )
        .where((col("subtotal_gap") != 0) | (col("discount_gap") != 0))
    )


def marts_revenue_reconciliation(
    spark: SparkSession, source: Source, first_order_date: date = FIRST_ORDER_DATE
) -> DataFrame:
    """Compare revenue in the traffic mart and the order-item mart by store and day.

    They differ by design. The traffic mart counts whole orders by UTC date, including shipping and
    net of gift cards. The order-item mart counts shipped goods net of returns by warehouse date.
    """
    sources = open_sources(spark, source)
    amount = col("grand_total")
    order_revenue_df = order_contributions(
        sources.current("shop_orders"), first_order_date
    ).select("store_name", "date", amount.alias("order_revenue"))
    item_revenue_df = (
        build_mart_facts(sources)
        .where(~is_lost() & (col("order_created_at") >= lit(first_order_date)))
        .select(
            "store_name",
            col("order_created_at").alias("date"),
            amount.alias("item_revenue"),
            when(is_return(), amount).alias("returned_revenue"),
        )
    )
    measures = ("order_revenue", "item_revenue", "returned_revenue")
    return (
        union_by_name(order_revenue_df, item_revenue_df)
        .groupBy("store_name", "date")
        .agg(*(total(name).alias(name) for name in measures))
        .withColumn("gap", _amount_difference("order_revenue", "item_revenue"))
    )


def mart_refresh_changes(
    spark: SparkSession, source: Source, previous_run_date: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Return order-item mart rows added, removed or changed since the previous run, with deltas.

    Only items affected by newer source rows can differ, so the old and new rows are built for
    those items only.
    """
    sources = open_sources(spark, source)
    affected_sources = get_affected_history(sources, sources.since(previous_run_date))
    old_df = mart_rows(affected_sources.before(previous_run_date))
    new_df = mart_rows(affected_sources)
    return diff_rows(old_df, new_df, ROW_KEY).select(
        "project",
        "order_item_id",
        "shipment_item_id",
        "change",
        "changed_columns",
        _amount_difference("new.grand_total", "old.grand_total").alias(
            "grand_total_delta"
        ),
        _amount_difference("new.margin_rub", "old.margin_rub").alias("margin_delta"),
    )


def _amount_difference(left_col: str, right_col: str) -> Column:
    return (zero_if_null(left_col) - zero_if_null(right_col)).cast(MONEY)
