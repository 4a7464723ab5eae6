"""Revenue trends and drivers of change by storefront."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    sequence,
    to_date,
    when,
)

from martwright.functions.dates import moment
from martwright.functions.money import MONEY, zero_if_null, prorate, total
from martwright.functions.orders import revenue, source_medium, storefront
from martwright.operators.skew import skew_safe_join
from martwright.operators.versions import get_top_n_per_key
from martwright.plans.orders import get_valid_orders
from martwright.settings import RUN_DATE
from martwright.sources import Source, open_sources
from martwright.storage import materialize

# 52 weeks, so that year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 364

# Order columns used to break down revenue changes.
DIMENSIONS = (
    "source_medium",
    "payment_method",
    "shipping_method",
    "region",
    "customer_group",
)


def rolling_store_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily, trailing and year-ago revenue from each store's first order to its last."""
    # Window partitions stay small: each store has one row per day, regardless of order volume.
    by_day = Window.partitionBy("store_name").orderBy("date")
    daily_sales = (
        get_valid_orders(open_sources(spark, source))
        .groupBy(storefront().alias("store_name"), to_date("created_at").alias("date"))
        .agg(total(revenue()).alias("revenue"))
    )
    fill_end_date = coalesce(date_sub(lead("date").over(by_day), 1), "date")
    running_totals = daily_sales.withColumns(
        {"to_date": F.sum("revenue").over(by_day), "until": fill_end_date}
    ).select("store_name", explode(sequence("date", "until")).alias("date"), "to_date")

    def sum_trailing_days(length: int, offset: int = 0) -> Column:
        end, start = (
            F.lag("to_date", lag).over(by_day) for lag in (offset, offset + length)
        )
        return (end - zero_if_null(start)).cast(MONEY)

    return running_totals.select(
        "store_name",
        "date",
        sum_trailing_days(1).alias("revenue"),
        sum_trailing_days(7).alias("revenue_7d"),
        sum_trailing_days(28).alias("revenue_28d"),
        sum_trailing_days(28, offset=YEAR_DAYS).alias("revenue_28d_year_ago"),
    )


def revenue_change_causes(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    days: int = 28,
    top: int = 5,
) -> DataFrame:
    """Find the order segments that best explain each store's period-over-period revenue change.

    Compares the last `days` days with the preceding period. Each segment (traffic source, region,
    etc.) is expected to grow at its store's overall rate. `surprise` is actual minus expected
    revenue; the `top` segments by absolute `surprise` are returned for each store.
    """
    prior_start, current_start = (
        moment(run_date - timedelta(n * days)) for n in (2, 1)
    )
    is_current = col("created_at") >= current_start
    segments = materialize(
        get_valid_orders(open_sources(spark, source))
        .where(
            (col("created_at") >= prior_start) & (col("created_at") < moment(run_date))
        )
        .withColumns(
            {
                "store_name": storefront(),
                "source_medium": source_medium(),
                "amount": revenue(),
            }
        )
        .unpivot(
            ["store_name", "created_at", "amount"], DIMENSIONS, "dimension", "value"
        )
        .groupBy("store_name", "dimension", "value")
        .agg(
            total(when(~is_current, col("amount"))).alias("revenue_before"),
            total(when(is_current, col("amount"))).alias("revenue"),
        )
    )
    cents = {
        name: (F.sum(name) * 100).cast("bigint")
        for name in ("revenue_before", "revenue")
    }
    store_totals = (
        segments.where(col("dimension") == DIMENSIONS[0])
        .groupBy("store_name")
        .agg(*(amount.alias(f"store_{name}") for name, amount in cents.items()))
    )
    expected = prorate(
        *map(col, ("revenue_before", "store_revenue", "store_revenue_before"))
    )
    scored = skew_safe_join(segments, store_totals, ["store_name"]).select(
        *segments.columns, (col("revenue") - expected).cast(MONEY).alias("surprise")
    )
    order_by = [F.abs("surprise").desc(), "dimension", "value"]
    return get_top_n_per_key(
        scored.where(col("surprise") != 0), ["store_name"], order_by, top, "rank"
    )
