"""Current and historical backlog of unshipped units."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from martwright.functions.dates import local_date
from martwright.functions.money import zero_if_null, total
from martwright.functions.orders import storefront
from martwright.operators.running import add_running_measures, sum_before
from martwright.operators.skew import salted_join
from martwright.plans.lines import (
    LINE_ORDER,
    busy_items,
    get_deduplicated_lines,
    is_shipment,
)
from martwright.plans.orders import (
    items_in_force,
    join_orders,
    get_valid_orders,
    find_hot_orders,
)
from martwright.settings import RUN_DATE
from martwright.sources import ITEM_KEY, ITEM_ORDER_KEY, ORDER_KEY, Source, open_sources

# Inclusive upper bound in days of each age band; the oldest band is unbounded.
AGE_BANDS = {"0-2": 2, "3-7": 7, "8-30": 30}
OLDEST_BAND = "31+"


def unshipped_backlog(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the unshipped units of open orders by storefront and age band.

    Shipped units come from the lines, because the items' own counters lag behind.
    """
    sources = open_sources(spark, source)
    shipped_totals = (
        get_deduplicated_lines(sources, busy_items(sources))
        .where(is_shipment())
        .groupBy(*ITEM_KEY)
        .agg(F.sum("qty").alias("shipped"))
    )
    open_items = (
        items_in_force(sources)
        .join(shipped_totals, ITEM_KEY, "left")
        .withColumn("open_units", col("qty_ordered") - zero_if_null("shipped"))
        .where(col("open_units") > 0)
    )
    orders = get_valid_orders(sources).select(
        *ORDER_KEY, storefront().alias("store_name")
    )

    age_days = datediff(lit(run_date), local_date("created_at"))
    bands = [when(age_days <= max_days, band) for band, max_days in AGE_BANDS.items()]
    return (
        join_orders(open_items, orders, find_hot_orders(sources))
        .groupBy("store_name", coalesce(*bands, lit(OLDEST_BAND)).alias("age_band"))
        .agg(
            count_distinct(*ITEM_ORDER_KEY).alias("orders"),
            count("*").alias("open_items"),
            F.sum("open_units").alias("open_units"),
            total(col("price") * col("open_units")).alias("open_value"),
        )
    )


def backlog_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ordered, shipped and open units per storefront for each day with activity.

    Only valid orders are included, and shipped units are capped at the ordered quantity. A
    store's latest `open_units` value is its current backlog.
    """
    sources = open_sources(spark, source)
    hot_items = busy_items(sources)
    running_totals = {
        "lines_before": sum_before(lit(1)),
        "units_before": sum_before(col("qty")),
    }
    shipments = add_running_measures(
        get_deduplicated_lines(sources, hot_items).where(is_shipment()),
        ITEM_KEY,
        LINE_ORDER,
        running_totals,
        hot_items,
    ).select(
        *ITEM_KEY, *running_totals, "qty", local_date("created_at").alias("shipped_on")
    )
    item_shipments = salted_join(
        shipments,
        items_in_force(sources),
        ITEM_KEY,
        "right",
        hot_items,
        ["lines_before"],
    )
    orders = get_valid_orders(sources).select(
        *ORDER_KEY, storefront().alias("store_name")
    )

    def get_open_units(shipped_units: Column) -> Column:
        return greatest(col("qty_ordered") - shipped_units, lit(0))

    def build_event(
        event_date: Column, ordered_units: Column, shipped_units: Column
    ) -> Column:
        return struct(
            event_date.alias("date"),
            ordered_units.alias("ordered"),
            shipped_units.alias("shipped"),
        )

    # An item has one row per shipment, so count its ordered units only on the first row.
    ordered_units = when(
        zero_if_null("lines_before") == 0, get_open_units(lit(0))
    ).otherwise(0)
    shipped_units = get_open_units(col("units_before")) - get_open_units(
        col("units_before") + col("qty")
    )
    ordered_on = local_date("created_at")
    zero = lit(0)
    events = array(
        build_event(ordered_on, ordered_units, zero),
        build_event(greatest("shipped_on", ordered_on), zero, shipped_units),
    )
    unit_sums = [F.sum(name).alias(name) for name in ("ordered", "shipped")]
    daily_order_totals = (
        item_shipments.select(*ITEM_ORDER_KEY, inline(events))
        .where((col("ordered") != 0) | (col("shipped") != 0))
        .groupBy(col("order_id").alias("entity_id"), "project", "date")
        .agg(*unit_sums)
    )
    # The join input has one row per order and day; the window input has one per store and day.
    store_window = Window.partitionBy("store_name").orderBy("date")
    return (
        daily_order_totals.join(orders, ORDER_KEY)
        .groupBy("store_name", "date")
        .agg(*unit_sums)
        .withColumn(
            "open_units", F.sum(col("ordered") - col("shipped")).over(store_window)
        )
    )
