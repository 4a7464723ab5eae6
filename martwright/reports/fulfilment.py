"""Fulfilment reports on shipping lead times and order status transitions."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from martwright.functions.dates import local_date, minutes_between, yearmonth
from martwright.functions.money import safe_divide, total
from martwright.operators.quantiles import histogram_quantiles
from martwright.plans.item_mart import build_mart_facts, with_labels
from martwright.plans.order_history import build_status_periods
from martwright.sources import Source, open_sources


def shipping_lead_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact median, p90 and maximum minutes to shipment by method and order month."""
    group_cols = ["shipping_method", "yearmonth"]
    is_late = local_date("shipment_created_at") > col("delivery_date")
    histogram = (
        open_sources(spark, source)
        .current("shop_orders")
        .where(col("shipment_created_at") >= col("created_at"))
        .groupBy(
            "shipping_method",
            yearmonth(local_date("created_at")).alias("yearmonth"),
            minutes_between("created_at", "shipment_created_at").alias("value"),
        )
        .agg(count("*").alias("count"), count_if(is_late).alias("late"))
    )
    quantiles = {
        "median_minutes": Fraction(1, 2),
        "p90_minutes": Fraction(9, 10),
        "max_minutes": Fraction(1),
    }
    # The number of distinct minute values is bounded by the date range, regardless of order volume.
    return histogram_quantiles(
        histogram,
        group_cols,
        quantiles,
        F.sum("count").alias("orders"),
        F.sum("late").alias("late_orders"),
        bounded_values=True,
    ).select(*group_cols, "orders", *quantiles, "late_orders")


def order_to_shipment_months(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's orders by month of shipment or return and of scheduled delivery."""
    sources = open_sources(spark, source)
    roles = ("order", "shipment", "delivery")
    facts = build_mart_facts(sources)
    for role in roles:
        facts = with_labels(facts, sources, role, ["yearmonth"])
    order_month_window = Window.partitionBy(
        "project", "order_yearmonth", "shipment_type"
    )
    return (
        facts.groupBy(
            "project", *(f"{role}_yearmonth" for role in roles), "shipment_type"
        )
        .agg(
            count("*").alias("mart_rows"),
            F.sum("qty").alias("units"),
            total("grand_total").alias("revenue"),
        )
        .withColumn(
            "unit_share", safe_divide("units", F.sum("units").over(order_month_window))
        )
    )


def order_status_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize order status transitions and the time spent in the source status, by project.

    `share` is the transition's fraction of all transitions out of that status. Rare transitions,
    such as from canceled back to processing, indicate manual intervention or errors.
    """
    transition_key = ["project", "status", "next_status"]
    histogram = (
        build_status_periods(open_sources(spark, source))
        .where(col("next_status").isNotNull())
        .groupBy(
            *transition_key, minutes_between("valid_from", "valid_to").alias("value")
        )
        .count()
    )
    quantiles = {"median_minutes": Fraction(1, 2), "p90_minutes": Fraction(9, 10)}
    outgoing_count = F.sum("moves").over(Window.partitionBy("project", "status"))
    return histogram_quantiles(
        histogram,
        transition_key,
        quantiles,
        F.sum("count").alias("moves"),
        bounded_values=True,
    ).select(
        *transition_key,
        "moves",
        safe_divide("moves", outgoing_count).alias("share"),
        *quantiles,
    )
