"""Approximate aggregates using fixed-size, mergeable sketches to avoid shuffling raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)
from pyspark.sql.types import StructType

from martwright.functions.dates import yearmonth, yearquarter
from martwright.functions.money import MONEY
from martwright.functions.orders import revenue, storefront
from martwright.plans.orders import customer_orders, items_in_force, get_valid_orders
from martwright.sources import Source, open_sources
from martwright.storage import StoredTable, new_folder

# 2^14 registers give a standard error of 0.8% in about 16 KB.
_CUSTOMER_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This many counters keep the estimation error below 0.05% of the total item count.
_TRACKED_PRODUCTS = 10_000


def approx_distinct_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers per store and month (level 2), per store (1) and overall (0).

    Writes one HyperLogLog sketch per store and month to `target`. Totals are computed by merging
    the stored sketches, which also works for any other set of stores or months.
    """
    group_cols = ["store_name", "yearmonth"]
    schema = StructType.fromDDL(
        "store_name string, yearmonth string, orders bigint, sketch binary"
    )
    table = StoredTable.create_if_missing(
        spark, target or new_folder(spark, "customer_sketches"), schema, group_cols
    )
    # Ids are hashed first because the sketch would skip an empty string.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _CUSTOMER_SKETCH_BITS)
    table.replace(
        customer_orders(open_sources(spark, source))
        .groupBy(
            storefront().alias("store_name"), yearmonth("created_at").alias("yearmonth")
        )
        .agg(count("*").alias("orders"), sketch.alias("sketch"))
    )
    return (
        table.read()
        .rollup(*group_cols)
        .agg(
            sum(1 - grouping(name) for name in group_cols).alias("level"),
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .select("level", *group_cols, "orders", "customers")
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order revenue per project and quarter."""
    estimates = percentile_approx(
        revenue(), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_valid_orders(open_sources(spark, source))
        .groupBy("project", yearquarter("created_at").alias("yearquarter"))
        .agg(
            count("*").alias("orders"),
            *(
                estimates[i].cast(MONEY).alias(name)
                for i, name in enumerate(_QUANTILES)
            ),
        )
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find products that make up at least `min_share` of a project's items, with estimated counts.

    The threshold is 25% below `min_share` to avoid false negatives from underestimated counts.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    max_tracked = max(_TRACKED_PRODUCTS, 20 * k)
    top_k = call_function("approx_top_k", col("product_id"), lit(k), lit(max_tracked))
    return (
        items_in_force(open_sources(spark, source))
        .groupBy("project")
        .agg(count("*").alias("project_items"), top_k.alias("leaders"))
        .select(
            "project",
            inline("leaders").alias("product_id", "estimated_items"),
            "project_items",
        )
        .where(col("estimated_items") >= threshold * col("project_items"))
    )
