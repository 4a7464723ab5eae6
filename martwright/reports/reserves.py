"""Return reserves: expected future refunds on shipped goods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_sub,
    datediff,
    desc,
    greatest,
    lit,
    posexplode,
    when,
)

from martwright.functions.dates import yearmonth
from martwright.functions.money import zero_if_null, safe_divide, total
from martwright.plans.item_mart import build_realized_facts
from martwright.plans.lines import is_return, is_shipment
from martwright.settings import RUN_DATE
from martwright.sources import Source, open_sources


def return_reserve(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute shipped revenue, refunds to date and expected refunds by category and order month.

    Returns lag orders, so net revenue is overstated for recent months. The refund rate for each
    lag in days is estimated from orders old enough to have been observed at that lag. An order's
    reserve is its shipped revenue times the sum of the rates for its remaining lags.
    """
    order_date = col("order_created_at")
    line_date = col("shipment_created_at")
    age_days = datediff(lit(run_date), order_date)
    lag_days = greatest(datediff(line_date, order_date), lit(0))

    # Bucket all lines by order age, and returns again by lag, in a shared `days` column.
    is_age_row = col("placing") == 0
    amount = col("grand_total")
    daily_totals = (
        build_realized_facts(open_sources(spark, source))
        .where(greatest(order_date, line_date) < lit(run_date))
        .select("*", posexplode(array(age_days, lag_days)).alias("placing", "days"))
        .where(is_age_row | is_return())
        .groupBy("attribute_set", "days")
        .agg(
            bool_or(is_age_row).alias("has_orders"),
            total(when(is_shipment(), amount)).alias("shipped"),
            total(when(is_return() & is_age_row, -amount)).alias("refunded"),
            total(when(~is_age_row, -amount)).alias("refunded_with_delay"),
        )
    )

    # Window partitions stay small: each category has one row per day.
    oldest_first = Window.partitionBy("attribute_set").orderBy(desc("days"))
    matured_revenue = F.sum("shipped").over(oldest_first) - col("shipped")
    return (
        daily_totals.withColumn(
            "rate", safe_divide("refunded_with_delay", matured_revenue)
        )
        .withColumn("rate_ahead", zero_if_null(F.sum("rate").over(oldest_first)))
        .where("has_orders")
        .groupBy(
            "attribute_set",
            yearmonth(date_sub(lit(run_date), "days")).alias("yearmonth"),
        )
        .agg(
            total("shipped").alias("shipped_revenue"),
            total("refunded").alias("refunds"),
            F.sum(col("shipped") * col("rate_ahead")).alias("expected_refunds"),
        )
    )
