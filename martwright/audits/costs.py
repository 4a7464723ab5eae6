"""Audits of marketing costs that are dropped, duplicated or restated in the traffic mart."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    when,
)

from martwright.functions.money import COUNT, HIGH_PRECISION_MONEY, total
from martwright.plans.channel_days import (
    CHANNEL_DAY_KEY,
    COST,
    FEE,
    ORDER,
    SESSIONS,
    build_channel_entries,
)
from martwright.plans.channels import channel_label
from martwright.plans.costs import all_channel_costs, booking_month
from martwright.settings import RUN_DATE
from martwright.sources import Source, open_sources


def unattached_costs(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return spend that the traffic mart omits because its channel has no session row that day."""
    sources = open_sources(spark, source)
    # All versions of a session row share a store, date and source, so any version can be used.
    session_keys_df = (
        sources.stored("web_sessions")
        .select("date", "store_name", lower(channel_label(sources)).alias("channel"))
        .distinct()
    )
    return (
        all_channel_costs(spark, sources, run_date)
        .groupBy("source", "store_name", "date")
        .agg(
            count("*").alias("cost_rows"),
            total("clicks", COUNT).alias("clicks"),
            total("cost", HIGH_PRECISION_MONEY).alias("cost"),
        )
        .withColumn("channel", lower("source"))
        # Avoid an anti join, which Spark would push down and run once per cost type.
        .join(
            session_keys_df.withColumn("is_visited", lit(True)),
            session_keys_df.columns,
            "left",
        )
        .where(col("is_visited").isNull())
        .select("source", "store_name", "date", "cost_rows", "clicks", "cost")
    )


def cost_fanout_audit(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare true and reported metrics for channel days with join fan-out in the traffic mart.

    Reported metrics are derived from row counts, without materializing the duplicated rows.
    """
    kind = col("kind")
    cost_rows = col("cost_rows")
    session_rows = col("session_rows")
    # All coupon fees for a day are billed as one cost row.
    billed_row_count = count_if(kind == COST) + bool_or(kind == FEE).cast("int")
    return (
        build_channel_entries(spark, source, run_date)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(
            bool_or(kind.isin(ORDER, SESSIONS)).alias("has_traffic"),
            billed_row_count.alias("cost_rows"),
            count_if(kind == SESSIONS).alias("session_rows"),
            total("cost", HIGH_PRECISION_MONEY).alias("true_cost"),
            total("orders", COUNT).alias("true_orders"),
            total("sessions", COUNT).alias("true_sessions"),
        )
        .where(col("has_traffic") & (cost_rows > 0))
        .where((cost_rows > 1) | (session_rows > 1))
        .select(
            *CHANNEL_DAY_KEY,
            "cost_rows",
            "session_rows",
            "true_cost",
            (col("true_cost") * session_rows)
            .cast(HIGH_PRECISION_MONEY)
            .alias("reported_cost"),
            "true_orders",
            (col("true_orders") * cost_rows).alias("reported_orders"),
            "true_sessions",
            (col("true_sessions") * cost_rows).alias("reported_sessions"),
        )
    )


def commission_restatement(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute how booked commission will be restated across months at the next month-end close."""
    next_month = (run_date.replace(day=1) + timedelta(days=31)).replace(day=1)
    booking_months = array(booking_month(run_date), booking_month(next_month))
    is_after_close = col("booking") == 1
    amount = col("final_commission")
    total_before = total(when(~is_after_close, amount), HIGH_PRECISION_MONEY)
    total_after = total(when(is_after_close, amount), HIGH_PRECISION_MONEY)
    return (
        open_sources(spark, source)
        .current("affiliate_commissions")
        .withColumn("moves", booking_months[0] != booking_months[1])
        .select("*", posexplode(booking_months).alias("booking", "yearmonth"))
        .groupBy("store_name", "yearmonth")
        .agg(
            total_before.alias("commission_before"),
            total_after.alias("commission_after"),
            (total_after - total_before).cast(HIGH_PRECISION_MONEY).alias("delta"),
            count_if(col("moves") & ~is_after_close).alias("moved_out"),
            count_if(col("moves") & is_after_close).alias("moved_in"),
        )
    )
