"""Customer retention, first-year value and RFM reports. Guest orders are excluded."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    first,
    lit,
    months_between,
    struct,
    to_date,
)

from martwright.functions.dates import hours_interval, moment, month_start, yearmonth
from martwright.functions.money import safe_divide, total
from martwright.functions.orders import revenue, source_medium
from martwright.operators.quantiles import histogram_quantiles
from martwright.operators.running import first_before, add_running_measures
from martwright.plans.channels import channel_label
from martwright.plans.orders import PURCHASE_ORDER, busy_customers, customer_orders
from martwright.settings import RUN_DATE
from martwright.sources import Source, Sources, open_sources
from martwright.storage import checkpoint

FIRST_YEAR_HOURS = 365 * 24
TOP_SCORE = 5


def build_customer_profiles(sources: Sources, run_date: date) -> DataFrame:
    """Compute each customer's recency, order count and revenue from orders before `run_date`."""
    return (
        customer_orders(sources)
        .where(col("created_at") < moment(run_date))
        .groupBy("customer_id")
        .agg(
            datediff(lit(run_date), to_date(F.max("created_at"))).alias("recency_days"),
            count("*").alias("orders"),
            total(revenue()).alias("revenue"),
        )
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate active customers, orders and revenue by first-order month and months since then."""
    # Pre-aggregate to at most one row per customer and month.
    monthly_activity = (
        customer_orders(open_sources(spark, source))
        .groupBy("customer_id", month_start("created_at").alias("month"))
        .agg(count("*").alias("orders"), total(revenue()).alias("revenue"))
    )
    cohort_size = first("customers").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return (
        monthly_activity.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            yearmonth("first_month").alias("cohort"),
            months_between("month", "first_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
        )
        .withColumn("retention", safe_divide("customers", cohort_size))
    )


def first_touch_value(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate customers' first-year orders and revenue by acquisition channel and month."""
    sources = open_sources(spark, source)
    orders = customer_orders(sources).select(
        "customer_id",
        *PURCHASE_ORDER,
        source_medium().alias("source_medium"),
        revenue().alias("revenue"),
    )
    touchpoint = struct("created_at", "source_medium")
    measures = {"first": first_before(touchpoint)}
    customers = (
        add_running_measures(
            orders, ["customer_id"], PURCHASE_ORDER, measures, busy_customers(sources)
        )
        .withColumn("first", coalesce("first", touchpoint))
        .where(
            col("created_at")
            < col("first.created_at") + hours_interval(FIRST_YEAR_HOURS)
        )
        .withColumn("cohort", yearmonth("first.created_at"))
        .groupBy("customer_id", "first.source_medium", "cohort")
        .agg(count("*").alias("orders"), total("revenue").alias("revenue"))
    )
    return customers.groupBy(channel_label(sources).alias("channel"), "cohort").agg(
        count("*").alias("customers"),
        count_if(col("orders") > 1).alias("repeat_customers"),
        F.sum("orders").alias("orders"),
        total("revenue").alias("revenue"),
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and revenue; ties get equal scores.

    A customer gains a point for each full 20% of customers with a strictly worse value. This is
    equivalent to counting the quintile thresholds their value exceeds, so twelve thresholds
    (four per metric) are enough to score everyone without a global ranking.
    """
    customers = checkpoint(
        build_customer_profiles(open_sources(spark, source), run_date)
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "revenue_score": col("revenue"),
    }
    histogram = (
        customers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "value")
        .groupBy("score", "value")
        .count()
    )
    quintiles = {f"limit_{n}": Fraction(n, TOP_SCORE) for n in range(1, TOP_SCORE)}
    quantile_rows = histogram_quantiles(histogram, ["score"], quintiles).take(
        len(metrics)
    )
    thresholds = {score_col: values for score_col, *values in quantile_rows}
    return customers.withColumns(
        {
            score_col: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(score_col, [])
                ),
                lit(1),
            )
            for score_col, metric in metrics.items()
        }
    )
