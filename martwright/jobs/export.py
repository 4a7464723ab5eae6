"""Export of the order-item mart partitioned by store, the column used for access control."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    left,
    lit,
    regexp_replace,
    sha2,
)
from pyspark.sql.types import StructType

from martwright.functions.money import total
from martwright.jobs.refresh import published
from martwright.plans.item_mart import order_item_mart
from martwright.plans.item_mart_schema import MART_SORT, mart_schema
from martwright.settings import RUN_DATE
from martwright.sources import ITEM_ORDER_KEY, Source, open_sources
from martwright.storage import StoredTable, new_folder


def store_folder(store_name: Column) -> Column:
    """Return a deterministic, unique partition folder name for a store.

    Raw names are unsafe: they may be empty, too long, or differ only in case. The name prefix
    is for readability, and the hash prevents collisions.
    """
    slug = left(regexp_replace(store_name, "[^A-Za-z0-9]+", "-"), lit(40))
    return concat_ws("-", slug, left(sha2(store_name, 256), lit(32)))


def store_access_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = RUN_DATE,
    view: str | None = None,
) -> DataFrame:
    """Write the mart with one partition per store and return a manifest of the written files.

    Each run publishes a complete new set of partitions, which drops any removed stores. `view`
    is repointed to that set; grant access through views on it that filter on one `store_folder`.
    """
    table = StoredTable.create_if_missing(
        spark,
        target or new_folder(spark, "store_export"),
        StructType(list(mart_schema())).add("store_folder", "string"),
        partition_by=["store_folder"],
        sort_by=MART_SORT,
    )
    mart = order_item_mart(spark, open_sources(spark, source, verify=True), run_date)
    # Rebalancing coalesces a small store into one file and splits a large one across many tasks.
    table.replace(
        mart.withColumn("store_folder", store_folder(col("store_name"))).hint(
            "rebalance", "store_folder"
        )
    )
    return (
        published(table, view)
        .groupBy("store_name")
        .agg(
            count("*").alias("mart_rows"),
            count_distinct(*ITEM_ORDER_KEY).alias("orders"),
            total("grand_total").alias("grand_total"),
            total("margin_rub").alias("margin_rub"),
            F.min("order_created_at").alias("first_day"),
            F.max("order_created_at").alias("last_day"),
        )
    )
