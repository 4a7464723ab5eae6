"""Reconciliation of affiliate network commissions against orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, make_dt_interval, struct, when

from martwright.functions.money import zero_if_null
from martwright.functions.orders import is_lost, source_medium
from martwright.operators.running import last_before, add_running_measures, sum_before
from martwright.operators.skew import find_hot_keys
from martwright.operators.unions import union_by_name
from martwright.plans.channels import channel_label
from martwright.plans.costs import AFFILIATE_NETWORK, owes_coupon_fee
from martwright.plans.stores import get_orders_with_store_group
from martwright.sources import Source, Sources, open_sources
from martwright.storage import materialize

# Tie-break order for events with the same timestamp, making both window bounds inclusive.
_OPENS, _CHARGED, _CLOSES = range(3)

_COMMISSION_COLUMNS = ("commission_id", "store_name", "created_at", "final_commission")


def commission_order_audit(
    spark: SparkSession, source: Source, window_minutes: int = 10
) -> DataFrame:
    """Match each affiliate commission to its most likely order and flag discrepancies.

    Commissions have no order id. Candidates are the store group's affiliate orders in the
    preceding `window_minutes`, and the latest is selected. A running count over the group's
    timeline avoids a range join, so a high-volume store causes no row explosion.
    """
    events_df = materialize(
        _build_event_timeline(open_sources(spark, source), window_minutes)
    )
    running_measures = {
        "candidates": sum_before(col("change")),
        "latest": last_before(col("order")),
    }
    hot_keys = find_hot_keys(events_df, ["store_name"])
    candidate_count = col("candidates")
    finding = (
        when(zero_if_null("final_commission") <= 0, "nothing_due")
        .when(candidate_count == 0, "no_order")
        .when(candidate_count > 1, "ambiguous")
        .when(is_lost(), "lost_order")
        .when(col("has_fee"), "coupon_fee_too")
        .otherwise("ok")
    )
    return (
        add_running_measures(
            events_df,
            ["store_name"],
            ["created_at", "step", "row_id"],
            running_measures,
            hot_keys,
        )
        .where(col("step") == _CHARGED)
        .withColumn("latest", when(candidate_count > 0, col("latest")))
        .select(*_COMMISSION_COLUMNS, candidate_count, "latest.*")
        .withColumn("finding", finding)
        .drop("has_fee")
    )


def _build_event_timeline(sources: Sources, window_minutes: int) -> DataFrame:
    """Union commissions with the start and end events of each affiliate order's match window."""
    is_window_start = col("step") == _OPENS
    offset = make_dt_interval(mins=when(is_window_start, 0).otherwise(window_minutes))
    order = struct("project", "entity_id", "status", owes_coupon_fee().alias("has_fee"))
    window_events_df = (
        get_orders_with_store_group(sources)
        .withColumn("source_medium", source_medium())
        .where(
            col("store_group").isNotNull()
            & (channel_label(sources) == AFFILIATE_NETWORK)
        )
        .withColumn("step", explode(lit([_OPENS, _CLOSES])))
        .select(
            col("store_group").alias("store_name"),
            (col("created_at") + offset).alias("created_at"),
            "step",
            "row_id",
            when(is_window_start, 1).otherwise(-1).alias("change"),
            when(is_window_start, order).alias("order"),
        )
    )
    commissions_df = sources.current("affiliate_commissions").select(
        *_COMMISSION_COLUMNS, "row_id"
    )
    return union_by_name(
        window_events_df, commissions_df.withColumn("step", lit(_CHARGED))
    )
