"""Customer retention and revenue attribution by marketing channel."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    lit,
    product,
    to_date,
    when,
)

from martwright.functions.dates import moment
from martwright.functions.money import safe_divide, total
from martwright.functions.orders import revenue, source_medium
from martwright.operators.running import add_running_measures, sum_before, sum_of_all
from martwright.operators.versions import get_top_n_per_key
from martwright.plans.channels import channel_label
from martwright.plans.orders import PURCHASE_ORDER, busy_customers, customer_orders
from martwright.settings import RUN_DATE
from martwright.sources import Source, open_sources


def repeat_purchase_curve(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the cumulative repeat rate by acquisition channel and week since the first order.

    Uses the Kaplan-Meier estimator: customers without a second order are right-censored at
    `run_date`, so that retention is not underestimated for newer channels.
    """
    sources = open_sources(spark, source)
    orders = customer_orders(sources).where(col("created_at") < moment(run_date))

    def get_nth_order_value(n: int, value: Column) -> Column:
        return F.max(when(col("number") == n, value))

    first_date, second_date = (
        get_nth_order_value(n, to_date("created_at")) for n in (1, 2)
    )
    observed_days = datediff(coalesce(second_date, lit(run_date)), first_date)
    weekly_counts = (
        get_top_n_per_key(orders, ["customer_id"], PURCHASE_ORDER, 2, "number")
        .groupBy("customer_id")
        .agg(
            get_nth_order_value(1, source_medium()).alias("source_medium"),
            floor(observed_days / 7).cast("int").alias("week"),
            second_date.isNotNull().alias("came_back"),
        )
        .groupBy(channel_label(sources).alias("channel"), "week")
        .agg(count("*").alias("leaving"), count_if("came_back").alias("second_orders"))
    )
    # Window partitions stay small: each channel has one row per week.
    window = Window.partitionBy("channel")
    survival = product(1 - safe_divide("second_orders", "waiting")).over(
        window.orderBy("week")
    )
    return weekly_counts.withColumn(
        "waiting", F.sum("leaving").over(window.orderBy(desc("week")))
    ).select(
        "channel",
        "week",
        "waiting",
        "second_orders",
        (1 - survival).alias("repeat_rate"),
    )


def multi_touch_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute identified customers' revenue to channels using three attribution models.

    An order is credited to its own channel (last touch), to that of the customer's first order
    (first touch), or equally to the channels of all their orders to date (linear). All models
    have the same total; the differences show which channels acquire and which convert.
    """
    sources = open_sources(spark, source)
    hot_keys = busy_customers(sources)
    amount = col("revenue")
    orders = customer_orders(sources).select(
        "customer_id",
        *PURCHASE_ORDER,
        source_medium().alias("source_medium"),
        revenue().alias("revenue"),
    )
    measures = {"earlier": sum_before(lit(1)), "lifetime": sum_of_all(amount)}
    numbered = add_running_measures(
        orders, ["customer_id"], PURCHASE_ORDER, measures, hot_keys
    )

    # An order's linear credit is one share of its own revenue and of each later order's,
    # so it can be computed as a running sum.
    credit = safe_divide(amount, col("earlier") + 1)
    credit_measures = {"missed": sum_before(credit), "all_parts": sum_of_all(credit)}
    return (
        add_running_measures(
            numbered, ["customer_id"], PURCHASE_ORDER, credit_measures, hot_keys
        )
        .groupBy(channel_label(sources).alias("channel"))
        .agg(
            count("*").alias("orders"),
            total(amount).alias("last_touch"),
            total(when(col("earlier") == 0, col("lifetime"))).alias("first_touch"),
            F.sum(col("all_parts") - col("missed")).alias("linear"),
        )
    )
