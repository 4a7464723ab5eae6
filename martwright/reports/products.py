"""Product reports: ABC classification, return rates, price history and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lag,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from martwright.functions.dates import local_date
from martwright.functions.money import COUNT, safe_divide, total
from martwright.functions.orders import is_gift
from martwright.operators.pairs import find_frequent_pairs
from martwright.operators.running import (
    add_running_measures_by_slice,
    sum_before,
    sum_of_all,
)
from martwright.operators.skew import find_hot_keys, salted_join
from martwright.plans.item_mart import build_realized_facts, with_labels
from martwright.plans.lines import is_return, is_shipment
from martwright.plans.orders import items_in_force
from martwright.sources import Source, open_sources
from martwright.storage import materialize

# A product is in a class if higher-ranked products total less than this percentage of revenue.
ABC_LIMITS = {"A": 80, "B": 95}


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products with positive revenue net of returns and classify them by cumulative share."""
    revenue = col("revenue")
    products = (
        items_in_force(open_sources(spark, source))
        .where(col("qty_shipped") > 0)
        .groupBy("product_id")
        .agg(
            total(col("row_total_with_discount") - col("returned_amount")).alias(
                "revenue"
            )
        )
        .where(revenue > 0)
    )
    measures = {
        "products_ahead": sum_before(lit(1)),
        "revenue_ahead": sum_before(revenue),
        "all_revenue": sum_of_all(revenue),
    }
    ranked = add_running_measures_by_slice(
        products, [], [revenue.desc(), "product_id"], measures
    )

    preceding_revenue = col("revenue_ahead")
    total_revenue = col("all_revenue")
    classes = [
        when(preceding_revenue * 100 < total_revenue * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return ranked.select(
        "product_id",
        "revenue",
        (col("products_ahead") + 1).alias("rank"),
        safe_divide(preceding_revenue + revenue, total_revenue).alias(
            "cumulative_share"
        ),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def return_rate_by_manufacturer(spark: SparkSession, source: Source) -> DataFrame:
    """Compare returned to shipped units and amounts by manufacturer, category and order quarter."""
    sources = open_sources(spark, source)
    qty, amount = col("qty"), col("grand_total")
    return (
        with_labels(
            build_realized_facts(sources).where(~is_gift()),
            sources,
            "order",
            ["yearquarter"],
        )
        .groupBy("manufacturer", "attribute_set", "order_yearquarter")
        .agg(
            total(when(is_shipment(), qty), COUNT).alias("shipped_units"),
            total(when(is_return(), qty), COUNT).alias("returned_units"),
            total(when(is_shipment(), amount)).alias("shipped_revenue"),
            total(when(is_return(), -amount)).alias("refunds"),
        )
        .withColumn("return_rate", safe_divide("returned_units", "shipped_units"))
    )


def product_price_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Find each product's constant-price periods, using the price of each day's last sale."""
    product_key = ["product_id", "project"]
    # Aggregate to one row per day so that window size does not grow with sales volume.
    daily_prices = (
        items_in_force(open_sources(spark, source))
        .groupBy(*product_key, local_date("created_at").alias("day"))
        .agg(
            max_by("price", struct("created_at", "row_id")).alias("price"),
            F.sum("qty_ordered").alias("units"),
        )
    )
    by_day = Window.partitionBy(*product_key).orderBy("day")
    is_period_start = ~col("price").eqNullSafe(col("price_before"))
    return (
        daily_prices.withColumn("price_before", lag("price").over(by_day))
        .withColumn("first_day", F.max(when(is_period_start, col("day"))).over(by_day))
        .groupBy(*product_key, "first_day", "price")
        .agg(
            F.max("day").alias("last_day"),
            min_by("price_before", "day").alias("previous_price"),
            F.sum("units").alias("units"),
        )
        .select(
            "project",
            "product_id",
            "first_day",
            "last_day",
            "price",
            "previous_price",
            "units",
        )
    )


def products_bought_together(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` orders and compute their lift.

    A lift above 1 means that the pair co-occurs more often than expected under independence.
    """
    basket_id = concat_ws(":", length("order_id"), "order_id", "project")
    basket_items = materialize(
        items_in_force(open_sources(spark, source))
        .where(~is_gift())
        .select(basket_id.alias("basket"), col("product_id").alias("item"))
        .distinct()
    )
    item_counts = basket_items.groupBy("item").count()
    hot_items = find_hot_keys(basket_items, ["item"])

    pairs = find_frequent_pairs(basket_items, min_baskets)
    for side in "ab":
        hot_keys = (
            None if hot_items is None else hot_items.withColumnRenamed("item", side)
        )
        side_counts = item_counts.toDF(side, f"baskets_{side}")
        pairs = salted_join(pairs, side_counts, [side], "inner", hot_keys, ["a", "b"])

    total_baskets = basket_items.select(count_distinct("basket")).scalar()
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "baskets",
        "baskets_a",
        "baskets_b",
        safe_divide(
            col("baskets").cast("double") * total_baskets,
            col("baskets_a").cast("double") * col("baskets_b"),
        ).alias("lift"),
    )
