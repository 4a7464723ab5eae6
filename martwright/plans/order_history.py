"""Point-in-time snapshots and status history derived from stored order versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    make_ym_interval,
    sequence,
)

from martwright.functions.dates import moment, month_start
from martwright.functions.money import COUNT, total
from martwright.functions.orders import revenue
from martwright.operators.running import (
    lead_value,
    last_before,
    add_running_measures,
    sum_before,
)
from martwright.operators.skew import find_hot_keys, repartition_unless_skewed
from martwright.operators.versions import get_latest_versions
from martwright.settings import RUN_DATE
from martwright.sources import ORDER_KEY, Source, Sources, open_sources

FIRST_SNAPSHOT = date(2019, 11, 1)


def orders_as_of_month_start(
    spark: SparkSession,
    source: Source,
    first_snapshot: date = FIRST_SNAPSHOT,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Aggregate orders and revenue by project and status as of the start of each month."""
    first_month = first_snapshot.replace(day=1)
    last_month = run_date.replace(day=1)
    next_month = add_months(month_start("version_at"), 1)
    versions = (
        open_sources(spark, source)
        .stored("shop_orders")
        .where(col("version_at") < moment(last_month))
        .withColumn("seen_from", greatest(next_month, lit(first_month)))
    )
    # Deduplicate to at most one row per order and snapshot.
    snapshot_versions = get_latest_versions(versions, [*ORDER_KEY, "seen_from"])
    superseded_at = lead("seen_from").over(
        Window.partitionBy(*ORDER_KEY).orderBy("seen_from")
    )

    # Pre-aggregate versions with the same validity interval before exploding it into months.
    intervals = (
        snapshot_versions.withColumn(
            "seen_until", coalesce(add_months(superseded_at, -1), lit(last_month))
        )
        .where(col("seen_from") <= col("seen_until"))
        .groupBy("project", "status", "seen_from", "seen_until")
        .agg(count("*").alias("orders"), total(revenue()).alias("revenue"))
    )
    snapshot_dates = sequence(
        "seen_from", "seen_until", make_ym_interval(months=lit(1))
    )
    return (
        intervals.withColumn("snapshot_date", explode(snapshot_dates))
        .groupBy("snapshot_date", "project", "status")
        .agg(total("orders", COUNT).alias("orders"), total("revenue").alias("revenue"))
    )


def build_status_periods(sources: Sources) -> DataFrame:
    """Build one row per order and contiguous status period, with the previous and next status."""
    orders = sources.stored("shop_orders")
    hot_orders = find_hot_keys(orders, ORDER_KEY)
    orders = repartition_unless_skewed(orders, ORDER_KEY, hot_orders)
    versions = get_latest_versions(
        orders, [*ORDER_KEY, "version_at"], ["row_id"]
    ).select(*ORDER_KEY, "status", col("version_at").alias("valid_from"))

    lag_measures = {"previous_status": last_before(col("status"))}
    status_changes = add_running_measures(
        versions, ORDER_KEY, ["valid_from"], lag_measures, hot_orders
    ).where(~col("status").eqNullSafe(col("previous_status")))

    period_measures = {
        "earlier": sum_before(lit(1)),
        "valid_to": lead_value(col("valid_from")),
        "next_status": lead_value(col("status")),
    }
    return add_running_measures(
        status_changes, ORDER_KEY, ["valid_from"], period_measures, hot_orders
    )


def order_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's status periods (SCD Type 2); the current one has a null `valid_to`."""
    return build_status_periods(open_sources(spark, source)).select(
        "project",
        "entity_id",
        (col("earlier") + 1).cast("int").alias("step"),
        "status",
        "previous_status",
        "valid_from",
        "valid_to",
    )
