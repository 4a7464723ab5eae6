"""Recommend products that each customer has not purchased yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from martwright.functions.dates import moment
from martwright.functions.money import safe_divide
from martwright.functions.orders import CANCELED, is_gift, is_guest
from martwright.operators.running import add_running_measures, sum_before, sum_of_all
from martwright.operators.skew import find_hot_keys, skew_safe_join
from martwright.operators.versions import get_top_n_per_key
from martwright.plans.orders import items_in_force, join_orders, find_hot_orders
from martwright.sources import ORDER_KEY, Source, Sources, open_sources
from martwright.storage import materialize

TRAINING_CUTOFF = date(2022, 1, 1)

# Each product is ranked in two scopes (the `shelf` column): its category and this global scope.
_ALL_CATEGORIES = "*"

# Weight of the global popularity prior, expressed as a number of the customer's own purchases.
_PRIOR_PURCHASES = 2.0


def product_recommendations(
    spark: SparkSession,
    source: Source,
    learn_before: date = TRAINING_CUTOFF,
    offers: int = 5,
) -> DataFrame:
    """Return the top `offers` unpurchased products for each customer with a purchase history.

    The model assumes that a customer picks a category in proportion to their past purchases, or
    occasionally the whole catalog, and then picks a product by its popularity in that scope. The
    score is the resulting probability.

    Within a scope, the score decreases with popularity rank, so only the top few unpurchased
    products in each of the customer's scopes are candidates. This keeps the cost linear in the
    number of purchases and avoids a cross join of customers and products.
    """
    purchases = materialize(_get_purchases(open_sources(spark, source), learn_before))
    products = materialize(
        purchases.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(F.sum("count").alias("buyers"), F.min("category").alias("category"))
    )
    # A customer has one row per scope; the maximum is the global scope's count of all purchases.
    total_purchases = F.max("bought").over(Window.partitionBy("customer_id"))
    preferences = materialize(
        _explode_category_scopes(
            skew_safe_join(purchases.drop("category"), products, ["product_id"])
        )
        .groupBy("customer_id", "shelf")
        .agg(count("*").alias("bought"))
        .withColumn("all_weights", total_purchases + _PRIOR_PURCHASES)
    )
    candidate_ranks = preferences.withColumn(
        "place", explode(sequence(lit(1), col("bought") + offers))
    )

    # A candidate found only in the global scope is scored without its category term. If the
    # customer buys in that category, enough products outrank it that the result is unaffected.
    category_weight = when(col("shelf") == _ALL_CATEGORIES, 0).otherwise(col("bought"))
    raw_score = category_weight * col("share") + _PRIOR_PURCHASES * col("overall_share")
    candidates = (
        skew_safe_join(
            candidate_ranks, _rank_by_popularity(products), ["place", "shelf"]
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max(raw_score / col("all_weights")).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = get_top_n_per_key(
        candidates, ["customer_id"], [desc("score"), "product_id"], offers, "rank"
    )
    return recommendations.select("customer_id", "rank", "product_id", "score")


def _get_purchases(sources: Sources, learn_before: date) -> DataFrame:
    """Return one row per customer and purchased product, with one of the product's categories."""
    orders = (
        sources.current("shop_orders")
        .where((col("status") != CANCELED) & ~is_guest())
        .where(col("created_at") < moment(learn_before))
        .select(*ORDER_KEY, "customer_id")
    )
    category = concat_ws(":", lit("category"), "attribute_set")
    return (
        join_orders(
            items_in_force(sources).where(~is_gift()), orders, find_hot_orders(sources)
        )
        .groupBy("customer_id", "product_id")
        .agg(F.min(category).alias("category"))
    )


def _explode_category_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", explode(array("category", lit(_ALL_CATEGORIES))))


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Compute each product's popularity rank (`place`) and buyer `share` in both of its scopes."""
    scoped_products = _explode_category_scopes(products)
    hot_scopes = find_hot_keys(scoped_products, ["shelf"])
    measures = {"ahead": sum_before(lit(1)), "shelf_buyers": sum_of_all(col("buyers"))}
    order_by = [desc("buyers"), "product_id"]
    return add_running_measures(
        scoped_products, ["shelf"], order_by, measures, hot_scopes
    ).select(
        "shelf",
        "product_id",
        (col("ahead") + 1).alias("place"),
        safe_divide("buyers", "shelf_buyers").alias("share"),
        safe_divide("buyers", products.select(F.sum("buyers")).scalar()).alias(
            "overall_share"
        ),
    )
