"""The channel-day mart, which counts every order, session and cost exactly once."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, lower, when
from pyspark.sql.types import StructType

from martwright.functions.money import COUNT, HIGH_PRECISION_MONEY, MONEY, total
from martwright.operators.unions import union_by_name
from martwright.plans.channels import COUPON_PARTNER, channel_label
from martwright.plans.costs import coupon_fee, owes_coupon_fee, build_traffic_costs
from martwright.plans.stores import get_orders_with_store_group
from martwright.plans.traffic import is_reported, with_daily_figures
from martwright.settings import FIRST_ORDER_DATE, RUN_DATE
from martwright.sources import Source, Sources, open_sources

CHANNEL_DAY_KEY = ["store_group", "date", "channel"]
CHANNEL_DAY_MEASURES = {
    "orders": COUNT,
    "orders_shipped": COUNT,
    "grand_total": MONEY,
    "sessions": COUNT,
    "clicks": COUNT,
    "cost": HIGH_PRECISION_MONEY,
}

# Values of `kind`: an order, its coupon fee, a sessions feed row, or any other cost row.
ORDER = "order"
FEE = "fee"
SESSIONS = "sessions"
COST = "cost"


def channel_day_schema() -> StructType:
    schema = StructType.fromDDL(
        "store_group string, date date not null, channel string not null"
    )
    for name, data_type in CHANNEL_DAY_MEASURES.items():
        schema = schema.add(name, data_type, nullable=False)
    return schema


def build_channel_entries(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    first_order_date: date = FIRST_ORDER_DATE,
) -> DataFrame:
    """Return order, session and cost rows with the mart's key columns and a lowercase channel.

    Entries are unioned rather than joined to avoid fan-out. `kind` identifies the entry type.
    """
    sources = open_sources(spark, source)
    channel = lower(channel_label(sources))
    store_group = col("store_name").alias("store_group")
    sessions = sources.current("web_sessions").select(
        lit(SESSIONS).alias("kind"),
        store_group,
        "date",
        channel.alias("channel"),
        "sessions",
    )
    costs = build_traffic_costs(spark, sources, run_date).select(
        lit(COST).alias("kind"),
        store_group,
        "date",
        lower("source").alias("channel"),
        "clicks",
        "cost",
    )
    return union_by_name(
        _build_order_entries(sources, channel, first_order_date), sessions, costs
    )


def _build_order_entries(
    sources: Sources, channel: Column, first_order_date: date
) -> DataFrame:
    """Explode orders into order and coupon fee entries, so that orders are read only once."""
    kinds = array(
        when(is_reported(first_order_date), ORDER), when(owes_coupon_fee(), FEE)
    )
    is_order = col("kind") == ORDER
    measure_cols = ("orders", "orders_shipped", "grand_total")
    return (
        with_daily_figures(get_orders_with_store_group(sources))
        .withColumn("kind", explode(kinds))
        .where(col("kind").isNotNull())
        .select(
            "kind",
            "store_group",
            "date",
            when(is_order, channel).otherwise(COUPON_PARTNER.lower()).alias("channel"),
            *(when(is_order, col(name)).alias(name) for name in measure_cols),
            when(~is_order, coupon_fee()).cast(HIGH_PRECISION_MONEY).alias("cost"),
        )
    )


def channel_day_mart(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    first_order_date: date = FIRST_ORDER_DATE,
) -> DataFrame:
    """Aggregate orders, revenue, sessions, clicks and cost by store group, day and channel."""
    return (
        build_channel_entries(spark, source, run_date, first_order_date)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(
            *(
                total(name, data_type).alias(name)
                for name, data_type in CHANNEL_DAY_MEASURES.items()
            )
        )
    )
