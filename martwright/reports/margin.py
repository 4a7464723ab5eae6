"""Realized margin reports for shipped goods."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    lower,
    posexplode,
    row_number,
    trunc,
    when,
)

from martwright.functions.dates import yearquarter
from martwright.functions.money import (
    COUNT,
    HIGH_PRECISION_MONEY,
    MONEY,
    divide_toward_zero,
    zero_if_null,
    prorate,
    safe_divide,
    total,
)
from martwright.operators.skew import find_hot_keys, salted_join
from martwright.operators.versions import get_top_n_per_key
from martwright.plans.channel_days import (
    CHANNEL_DAY_KEY,
    SESSIONS,
    build_channel_entries,
)
from martwright.plans.channels import channel_label
from martwright.plans.item_economics import with_economics
from martwright.plans.item_mart import (
    get_deduplicated_item_lines,
    build_realized_facts,
    with_labels,
)
from martwright.plans.lines import busy_items, has_line
from martwright.plans.stores import with_store_group
from martwright.plans.traffic import order_contributions
from martwright.settings import FIRST_ORDER_DATE, RUN_DATE
from martwright.sources import ITEM_ORDER_KEY, ORDER_KEY, Source, Sources, open_sources


def margin_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up realized units, revenue, cost and margin by project, store and order month.

    `level` is the number of columns a row is grouped by.
    """
    sources = open_sources(spark, source)
    per_order_month = (
        with_labels(build_realized_facts(sources), sources, "order", ["yearmonth"])
        .groupBy(*ITEM_ORDER_KEY, "store_name", "order_yearmonth")
        .agg(
            F.sum("shipped_qty").alias("units"),
            total("grand_total").alias("revenue"),
            total("total_cost").alias("total_cost"),
            total("margin_rub").alias("margin"),
        )
    )
    # An order has one store but may span months. Counting it only in its first month makes
    # order counts additive, which avoids a distinct count for the subtotals.
    order_window = Window.partitionBy(*ITEM_ORDER_KEY).orderBy("order_yearmonth")
    group_cols = ["project", "store_name", "order_yearmonth"]
    sum_exprs = [
        total("units", COUNT).alias("units"),
        *(total(name).alias(name) for name in ("revenue", "total_cost", "margin")),
    ]
    per_month = (
        per_order_month.withColumn("is_first", row_number().over(order_window) == 1)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("active"), count_if("is_first").alias("begun"), *sum_exprs
        )
    )
    level = sum(1 - grouping(name) for name in group_cols)
    order_count = when(level == len(group_cols), F.sum("active")).otherwise(
        F.sum("begun")
    )
    return (
        per_month.rollup(*group_cols)
        .agg(level.alias("level"), order_count.alias("orders"), *sum_exprs)
        .select(
            "level",
            *group_cols,
            "orders",
            "units",
            "revenue",
            "total_cost",
            "margin",
            safe_divide("margin", "revenue").alias("margin_share"),
        )
    )


def top_products_by_margin(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Rank top products by margin per store and quarter; returns count on their return date."""
    sources = open_sources(spark, source)
    group_cols = ["store_name", "shipment_yearquarter"]
    products = (
        with_labels(build_realized_facts(sources), sources, "shipment", ["yearquarter"])
        .groupBy(*group_cols, "product_id")
        .agg(
            F.sum("shipped_qty").alias("units"),
            total("grand_total").alias("revenue"),
            total("margin_rub").alias("margin"),
        )
    )
    ranked = get_top_n_per_key(
        products, group_cols, [desc("margin"), "product_id"], top, "rank"
    )
    return ranked.select(
        *group_cols, "rank", "product_id", "units", "revenue", "margin"
    )


def margin_bridge(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Decompose the year-over-year change in each store's quarterly margin.

    For products sold in both quarters, prior-year revenue and cost are scaled to current-year
    units to separate the volume, price and unit cost effects. All other products make up the
    assortment effect. The four effects sum exactly to the change.

    The current quarter to date is compared with the same days of the prior year. If a store had
    no sales in the prior-year quarter, there is no baseline and all measures but `margin` are null.
    """
    is_current = col("years_back") == 0
    measures = {
        "units": (col("shipped_qty"), COUNT),
        "revenue": (col("grand_total"), MONEY),
        "margin": (col("margin_rub"), MONEY),
    }
    shipment_date = col("shipment_created_at")
    comparison_dates = posexplode(array(shipment_date, add_months(shipment_date, 12)))
    products = (
        build_realized_facts(open_sources(spark, source))
        .select("*", comparison_dates.alias("years_back", "day"))
        .where(col("day") < lit(run_date))
        .groupBy("product_id", "store_name", trunc("day", "quarter").alias("quarter"))
        .agg(
            bool_or(~is_current).alias("has_base"),
            *(
                total(when(in_period, value), result_type).alias(prefix + name)
                for prefix, in_period in (("", is_current), ("old_", ~is_current))
                for name, (value, result_type) in measures.items()
            ),
        )
    )

    def compute_non_volume_change(name: str) -> Column:
        return col(name) - prorate(col(f"old_{name}"), col("units"), col("old_units"))

    is_comparable = (col("units") > 0) & (col("old_units") > 0)
    margin_change = col("margin") - col("old_margin")
    bridge = {
        "margin_year_ago": col("old_margin"),
        "volume_effect": when(
            is_comparable, margin_change - compute_non_volume_change("margin")
        ),
        "price_effect": when(is_comparable, compute_non_volume_change("revenue")),
        "cost_effect": when(
            is_comparable,
            compute_non_volume_change("margin") - compute_non_volume_change("revenue"),
        ),
        "assortment_effect": when(~is_comparable, margin_change),
    }
    return products.groupBy(
        "store_name", yearquarter("quarter").alias("yearquarter")
    ).agg(
        *(
            when(bool_or("has_base"), total(expr)).alias(name)
            for name, expr in bridge.items()
        ),
        total("margin").alias("margin"),
    )


def order_margin_after_marketing(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    first_order_date: date = FIRST_ORDER_DATE,
) -> DataFrame:
    """Compute each order's realized margin net of an equal share of its channel's daily cost."""
    sources = open_sources(spark, source)
    channel = lower(channel_label(sources)).alias("channel")

    def key_by_channel_day(df: DataFrame) -> DataFrame:
        contributions = with_store_group(
            order_contributions(df, first_order_date), sources
        )
        return contributions.select(*ORDER_KEY, "store_group", "date", channel)

    orders = key_by_channel_day(sources.current("shop_orders"))
    hot_keys = find_hot_keys(
        key_by_channel_day(sources.stored("shop_orders")), CHANNEL_DAY_KEY
    )
    cost_per_order = divide_toward_zero(
        col("cost"), col("orders"), HIGH_PRECISION_MONEY
    )
    costs = (
        build_channel_entries(spark, sources, run_date, first_order_date)
        .where(col("kind") != SESSIONS)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(
            F.sum("orders").alias("orders"),
            total("cost", HIGH_PRECISION_MONEY).alias("cost"),
        )
        .where((col("orders") > 0) & (col("cost") != 0))
        .select(*CHANNEL_DAY_KEY, cost_per_order.alias("marketing_cost"))
    )

    margin = zero_if_null("margin")
    marketing_cost = zero_if_null("marketing_cost")
    order_margins = orders.join(_compute_order_margins(sources), ORDER_KEY, "left")
    return salted_join(
        order_margins, costs, CHANNEL_DAY_KEY, "left", hot_keys, ORDER_KEY
    ).select(
        "project",
        "entity_id",
        *CHANNEL_DAY_KEY,
        margin.alias("margin"),
        marketing_cost.alias("marketing_cost"),
        (margin - marketing_cost).cast(HIGH_PRECISION_MONEY).alias("net_margin"),
    )


def _compute_order_margins(sources: Sources) -> DataFrame:
    return (
        with_economics(get_deduplicated_item_lines(sources, busy_items(sources)))
        .where(has_line())
        .groupBy(*ITEM_ORDER_KEY)
        .agg(total("margin_rub").alias("margin"))
        .withColumnRenamed("order_id", "entity_id")
    )
