"""Usage and discount reports for promotions and coupons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    min_by,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from martwright.functions.money import COUNT, total
from martwright.functions.orders import is_guest, is_lost, revenue
from martwright.operators.unions import union_by_name
from martwright.plans.orders import (
    items_in_force,
    join_orders,
    get_valid_orders,
    find_hot_orders,
)
from martwright.sources import ORDER_KEY, Source, open_sources


def promo_rule_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate items, orders, revenue and discount by item-level or order-level promotion.

    An item counts in full under each of its promotions; `sole_items` counts items with only one.
    """
    sources = open_sources(spark, source)
    orders = get_valid_orders(sources).select(*ORDER_KEY, "rule_ids")
    rule_ids = split(concat_ws(",", "item_rule_ids", "rule_ids"), ",")
    trimmed_ids = transform(rule_ids, lambda rule_id: trim(rule_id))
    return (
        join_orders(items_in_force(sources), orders, find_hot_orders(sources))
        .withColumn("promotions", array_remove(array_distinct(trimmed_ids), ""))
        .withColumn("is_sole", size("promotions") == 1)
        .withColumn("promotion", explode("promotions"))
        .groupBy("project", "promotion")
        .agg(
            count("*").alias("item_count"),
            count_distinct("order_id").alias("orders"),
            count_if("is_sole").alias("sole_items"),
            total("row_total_with_discount").alias("revenue"),
            total(col("row_total") - col("row_total_with_discount")).alias("discount"),
        )
    )


def coupon_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Sum orders, lost orders, discount, revenue and new customers by case-insensitive coupon."""
    orders = (
        open_sources(spark, source)
        .current("shop_orders")
        .withColumn("coupon", lower(trim("coupon_code")))
    )
    coupon_usage = orders.select(
        "coupon",
        lit(1).alias("orders"),
        is_lost().cast("int").alias("lost_orders"),
        when(~is_lost(), col("discount_amount")).alias("discount"),
        when(~is_lost(), revenue()).alias("revenue"),
    )
    first_orders = (
        orders.where(~is_lost() & ~is_guest())
        .groupBy("customer_id")
        .agg(min_by("coupon", struct("created_at", "row_id")).alias("coupon"))
        .select("coupon", lit(1).alias("first_orders"))
    )
    return (
        union_by_name(coupon_usage, first_orders)
        .where(col("coupon") != "")
        .groupBy("coupon")
        .agg(
            *(
                total(name, COUNT).alias(name)
                for name in ("orders", "lost_orders", "first_orders")
            ),
            *(total(name).alias(name) for name in ("discount", "revenue")),
        )
    )
