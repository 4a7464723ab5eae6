"""Marketing channel costs by store group and day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, to_date, when

from martwright.functions.dates import month_start, yearmonth
from martwright.functions.money import (
    COUNT,
    HIGH_PRECISION_MONEY,
    MONEY,
    divide_toward_zero,
)
from martwright.functions.orders import has_partner_coupon, is_lost, net_total
from martwright.operators.calendar import spread_over_days
from martwright.operators.unions import union_by_name
from martwright.operators.versions import VERSION_ORDER
from martwright.plans.channels import COUPON_PARTNER
from martwright.plans.stores import get_orders_with_store_group, is_marketed
from martwright.settings import RUN_DATE
from martwright.sources import TABLES, Source, Sources, open_sources

# Contract terms for partners that do not provide a daily cost feed.
AFFILIATE_NETWORK = "Advcake"
CLICK_NETWORK = "Addigital"
CLICK_NETWORK_KEYWORD = "addigital"
PRICE_PER_SESSION = 5
COUPON_FEE_PERCENT = 4
COUPON_FEE_PERCENT_BY_GROUP = {"Purina": 6}


def booking_month(run_date: date) -> Column:
    """Return the month a commission is booked to.

    Commissions created in the month of `run_date` use that month; others use their last update.
    """
    is_new = month_start("created_at") == lit(run_date.replace(day=1))
    return yearmonth(when(is_new, col("created_at")).otherwise(col("updated_at")))


def monthly_commission(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Sum affiliate commission by store group and booking month; null if all amounts are null."""
    return (
        open_sources(spark, source)
        .current("affiliate_commissions")
        .groupBy("store_name", booking_month(run_date).alias("yearmonth"))
        .agg(F.sum("final_commission").cast(HIGH_PRECISION_MONEY).alias("commission"))
    )


def daily_commission_cost(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Allocate each month's affiliate commission evenly across its elapsed days."""
    sources = open_sources(spark, source)
    monthly = monthly_commission(spark, sources, run_date)
    daily = spread_over_days(
        monthly, sources.lookup("calendar_days"), "commission", run_date
    )
    return daily.select(
        "store_name", "date", _zero_clicks(), col("commission").alias("cost")
    )


def owes_coupon_fee() -> Column:
    return is_marketed() & has_partner_coupon()


def coupon_fee() -> Column:
    """Return the order's net total times its store group's fee rate, or 0 for a lost order."""
    percent = lit(COUPON_FEE_PERCENT)
    for group, group_percent in COUPON_FEE_PERCENT_BY_GROUP.items():
        percent = when(col("store_group") == group, group_percent).otherwise(percent)
    return when(is_lost(), 0).otherwise(
        divide_toward_zero(net_total() * percent, lit(100))
    )


def coupon_partner_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the coupon partner's percentage fees on attributed orders by store group and day."""
    return (
        get_orders_with_store_group(open_sources(spark, source))
        .where(owes_coupon_fee())
        .groupBy(
            col("store_group").alias("store_name"), to_date("created_at").alias("date")
        )
        .agg(_zero_clicks(), F.sum(coupon_fee()).cast(MONEY).alias("cost"))
    )


def is_paid_session() -> Column:
    return col("source_medium").contains(CLICK_NETWORK_KEYWORD)


def paid_click_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return pay-per-session costs by store group and day, before and after deduplication.

    `cost` covers every stored row of the sessions feed, as the marts do. `current_cost` covers
    only the latest versions, and `overcharge` is the difference due to restatements and duplicates.
    """
    sessions_per_key = (
        _get_paid_sessions(open_sources(spark, source))
        .groupBy(*TABLES["web_sessions"].key)
        .agg(
            F.sum("sessions").alias("stored"),
            max_by("sessions", struct(*VERSION_ORDER)).alias("current"),
        )
    )
    stored_sessions = F.sum("stored")
    current_sessions = F.sum("current")
    return sessions_per_key.groupBy("store_name", "date").agg(
        stored_sessions.alias("clicks"),
        _session_cost(stored_sessions).alias("cost"),
        current_sessions.alias("current_clicks"),
        _session_cost(current_sessions).alias("current_cost"),
        _session_cost(stored_sessions - current_sessions).alias("overcharge"),
    )


def platform_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest reported daily clicks and cost for each ad platform."""
    return _select_cost_columns(
        open_sources(spark, source).current("ad_costs"), col("source")
    )


def build_session_costs(sources: Sources) -> DataFrame:
    """Build one cost row, including `row_id`, for each stored row of pay-per-session traffic."""
    session_costs = _get_paid_sessions(sources).withColumns(
        {"clicks": col("sessions"), "cost": _session_cost(col("sessions"))}
    )
    return _select_cost_columns(session_costs, lit(CLICK_NETWORK), "row_id")


def build_traffic_costs(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Union the traffic costs from ad platforms, paid sessions and affiliates."""
    sources = open_sources(spark, source)
    return union_by_name(
        platform_costs(spark, sources),
        build_session_costs(sources),
        _select_cost_columns(
            daily_commission_cost(spark, sources, run_date), lit(AFFILIATE_NETWORK)
        ),
    )


def all_channel_costs(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Union all daily marketing costs. A channel may have multiple rows per day."""
    sources = open_sources(spark, source)
    coupon_fees = _select_cost_columns(
        coupon_partner_cost(spark, sources), lit(COUPON_PARTNER)
    )
    return union_by_name(
        build_traffic_costs(spark, sources, run_date).drop("row_id"), coupon_fees
    )


def _get_paid_sessions(sources: Sources) -> DataFrame:
    return sources.stored("web_sessions").where(is_paid_session())


def _session_cost(sessions: Column) -> Column:
    return (sessions * PRICE_PER_SESSION).cast(MONEY)


def _zero_clicks() -> Column:
    return lit(0).cast(COUNT).alias("clicks")


def _select_cost_columns(df: DataFrame, channel: Column, *extra_cols: str) -> DataFrame:
    cost = col("cost").cast(HIGH_PRECISION_MONEY).alias("cost")
    return df.select(
        channel.alias("source"), "store_name", "date", "clicks", cost, *extra_cols
    )
