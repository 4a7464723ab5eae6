"""Marketing performance reports: return on ad spend, conversion and spend response."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    var_pop,
    when,
)

from martwright.functions.dates import yearmonth
from martwright.functions.money import (
    COUNT,
    HIGH_PRECISION_MONEY,
    zero_if_null,
    safe_divide,
    total,
)
from martwright.operators.unions import union_by_name
from martwright.plans.channel_days import build_channel_entries
from martwright.plans.traffic import order_session_stack
from martwright.settings import FIRST_ORDER_DATE, RUN_DATE
from martwright.sources import Source, open_sources


def channel_return_on_spend(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    first_order_date: date = FIRST_ORDER_DATE,
) -> DataFrame:
    """Compute monthly cost per click, cost per order and ROAS by store group and paid channel."""
    by_cost = Window.partitionBy("store_group", "yearmonth").orderBy(
        desc("cost"), "channel"
    )
    return (
        build_channel_entries(spark, source, run_date, first_order_date)
        .where((col("date") >= lit(first_order_date)) & (col("date") < lit(run_date)))
        .groupBy("store_group", yearmonth("date").alias("yearmonth"), "channel")
        .agg(
            total("orders", COUNT).alias("orders"),
            total("grand_total").alias("revenue"),
            total("sessions", COUNT).alias("sessions"),
            total("clicks", COUNT).alias("clicks"),
            total("cost", HIGH_PRECISION_MONEY).alias("cost"),
        )
        .where(col("cost") > 0)
        .withColumns(
            {
                "cost_per_click": safe_divide("cost", "clicks"),
                "cost_per_order": safe_divide("cost", "orders"),
                "return_on_spend": safe_divide("revenue", "cost"),
                "rank": row_number().over(by_cost),
            }
        )
    )


def weekly_source_conversion(
    spark: SparkSession, source: Source, first_order_date: date = FIRST_ORDER_DATE
) -> DataFrame:
    """Compute conversion and pages per session by store group, calendar week and traffic source."""
    sources = open_sources(spark, source)
    return (
        order_session_stack(spark, sources, first_order_date)
        .where(
            col("short_store_name").isNotNull() & (col("date") >= lit(first_order_date))
        )
        .join(sources.lookup("calendar_days"), "date")
        .groupBy(
            col("short_store_name").alias("store_group"), "yearweek", "source_medium"
        )
        .agg(
            *(
                total(name, COUNT).alias(name)
                for name in ("orders", "sessions", "pageviews")
            )
        )
        .withColumns(
            {
                "conversion": safe_divide("orders", "sessions"),
                "pages_per_session": safe_divide("pageviews", "sessions"),
            }
        )
    )


def spend_response(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, min_days: int = 3
) -> DataFrame:
    """Fit a least-squares regression of daily sessions on ad platform spend per store group.

    Uses only complete days present in both feeds, and excludes stores with constant spend.
    """
    sources = open_sources(spark, source)
    spend = sources.current("ad_costs").select(
        "store_name", "date", zero_if_null("cost").alias("spend")
    )
    sessions = sources.current("web_sessions").select("store_name", "date", "sessions")
    daily_totals = (
        union_by_name(spend, sessions)
        .where(col("date") < lit(run_date))
        .groupBy("store_name", "date")
        .agg(F.sum("spend").alias("spend"), F.sum("sessions").alias("sessions"))
        .dropna()
    )
    x, y = col("spend"), col("sessions")
    r_squared = safe_divide(covar_pop(x, y) ** 2, var_pop(x) * var_pop(y))
    return (
        daily_totals.groupBy("store_name")
        .agg(
            count("*").alias("days"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            when(F.min(y) < F.max(y), r_squared).alias("r_squared"),
            (F.min(x) < F.max(x)).alias("spend_varies"),
        )
        .where((col("days") >= min_days) & col("spend_varies"))
        .drop("spend_varies")
    )
