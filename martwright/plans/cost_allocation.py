"""Allocation of marketing costs to traffic sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, when

from martwright.functions.money import (
    HIGH_PRECISION_MONEY,
    allocate_by_weight,
    zero_if_null,
)
from martwright.operators.running import add_running_measures, sum_before, sum_of_all
from martwright.operators.skew import find_hot_keys
from martwright.operators.unions import union_by_name
from martwright.plans.channels import channel_label
from martwright.plans.costs import all_channel_costs
from martwright.plans.traffic_mart import COST_KEY, keyed_costs, merged_costs
from martwright.settings import RUN_DATE
from martwright.sources import Source, open_sources


def source_cost_allocation(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Allocate each channel's daily cost to its source/medium values, weighted by sessions.

    The traffic mart duplicates a cost across every source of its channel and drops it on days
    without sessions. Here the allocations sum exactly to the cost, and the cost of a day without
    sessions is kept in a row with a null `source_medium`.
    """
    sources = open_sources(spark, source)
    channel = lower(channel_label(sources)).alias("channel")
    sessions = col("sessions")

    def select_sessions(df: DataFrame) -> DataFrame:
        store_group = col("store_name").alias("short_store_name")
        return df.where(sessions > 0).select(
            "date", store_group, channel, "source_medium", sessions
        )

    entries = add_running_measures(
        union_by_name(
            select_sessions(sources.current("web_sessions")),
            merged_costs(keyed_costs(all_channel_costs(spark, sources, run_date))),
        ),
        COST_KEY,
        ["source_medium"],
        {
            "earlier": sum_before(sessions),
            "all_sessions": sum_of_all(sessions),
            "all_cost": sum_of_all(col("cost")),
        },
        find_hot_keys(select_sessions(sources.stored("web_sessions")), COST_KEY),
    )

    allocated_cost = allocate_by_weight(
        col("all_cost"),
        col("earlier"),
        sessions,
        col("all_sessions"),
        HIGH_PRECISION_MONEY,
    )
    cost = when(col("all_sessions").isNull(), col("cost")).otherwise(allocated_cost)
    return entries.where(cost.isNotNull()).select(
        col("short_store_name").alias("store_group"),
        "date",
        "channel",
        "source_medium",
        zero_if_null(sessions).alias("sessions"),
        cost.cast(HIGH_PRECISION_MONEY).alias("cost"),
    )
