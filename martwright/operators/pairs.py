"""Exact co-occurrence counts for frequent item pairs in baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from martwright.operators.skew import skew_safe_join
from martwright.operators.unions import union_by_name
from martwright.operators.versions import get_top_n_per_key
from martwright.settings import get_shuffle_partitions
from martwright.storage.workspace import materialize

# Approximate maximum number of items per join key on each side of a basket's self-join.
ITEMS_PER_BLOCK = 256


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return pairs `a` < `b` found in at least `min_baskets` baskets, with their `baskets` count.

    `basket_items` is a materialized table with one row per `basket` and `item`. Baskets of up to
    `block` items are self-joined directly, which is linear in the input size.

    Larger baskets use prefix filtering. Each item is excluded from its `min_baskets - 1` largest
    baskets. A frequent pair still co-occurs in at least one other basket, so the excluded baskets
    only need to be checked for candidate pairs. A very large basket therefore costs one lookup
    per candidate instead of a quadratic self-join, and no frequent pair is missed.
    """
    large_baskets = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > block)
    )
    if large_baskets.isEmpty():
        return _sum_pair_counts(_generate_pairs_by_self_join(basket_items)).where(
            col("baskets") >= min_baskets
        )

    with_size = skew_safe_join(basket_items, large_baskets, ["basket"], "left")
    small_basket_items = with_size.where(col("size").isNull())
    large_basket_items = materialize(with_size.where(col("size").isNotNull()))
    size_order = [desc("size"), col("basket")]
    excluded_items = materialize(
        get_top_n_per_key(
            large_basket_items, ["item"], size_order, min_baskets - 1, "place"
        ).select("basket", "item")
    )
    prefix_items = large_basket_items.join(
        excluded_items, ["basket", "item"], "left_anti"
    )

    candidates = materialize(
        _sum_pair_counts(
            union_by_name(
                _generate_pairs_by_self_join(small_basket_items),
                _generate_pairs_by_blocks(prefix_items, block),
            )
        )
    )
    return _sum_pair_counts(
        union_by_name(
            candidates,
            _get_excluded_cooccurrences(candidates, excluded_items, large_basket_items),
        )
    ).where(col("baskets") >= min_baskets)


def _sum_pair_counts(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))


def _generate_pairs_by_self_join(basket_items: DataFrame) -> DataFrame:
    left, right = (
        basket_items.select("basket", col("item").alias(side)) for side in "ab"
    )
    return (
        left.join(right, "basket")
        .where(col("a") < col("b"))
        .select("a", "b", lit(1).alias("baskets"))
    )


def _generate_pairs_by_blocks(basket_items: DataFrame, block: int) -> DataFrame:
    """Generate item pairs with a blocked self-join, using one join key per basket and block pair."""
    num_blocks = ceil(col("size") / block)
    with_block = basket_items.select(
        "basket",
        "item",
        num_blocks.alias("blocks"),
        pmod(xxhash64("item"), num_blocks).alias("own"),
    )
    left = with_block.select(
        "basket",
        col("own").alias("low"),
        explode(sequence("own", col("blocks") - 1)).alias("high"),
        col("item").alias("x"),
    )
    right = with_block.select(
        "basket",
        explode(sequence(lit(0), "own")).alias("low"),
        col("own").alias("high"),
        col("item").alias("y"),
    )
    # The join output is much larger than its input, so set the partition count explicitly.
    join_key = ["basket", "low", "high"]
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    return (
        left.repartition(num_partitions, *join_key)
        .join(right.repartition(num_partitions, *join_key), join_key)
        .where((col("low") < col("high")) | (col("x") < col("y")))
        .select(
            least("x", "y").alias("a"),
            greatest("x", "y").alias("b"),
            lit(1).alias("baskets"),
        )
    )


def _get_excluded_cooccurrences(
    candidates: DataFrame, excluded_items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket from which either item was excluded."""

    def join_excluded_baskets(side: str, other_side: str) -> DataFrame:
        baskets = skew_safe_join(
            candidates, excluded_items.withColumnRenamed("item", side), [side]
        )
        return baskets.select("a", "b", "basket", col(other_side).alias("item"))

    return (
        union_by_name(join_excluded_baskets("a", "b"), join_excluded_baskets("b", "a"))
        .join(basket_items, ["basket", "item"], "left_semi")
        .select("a", "b", "basket")
        .distinct()
        .select("a", "b", lit(1).alias("baskets"))
    )
