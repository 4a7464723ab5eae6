"""Partition rows by ID range without an extra shuffle before writing.

`range_by` is a SQL expression over the ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    first,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from martwright.operators.skew import combine_hot_keys, find_hot_keys, with_salt
from martwright.operators.unions import union_by_name
from martwright.operators.versions import VERSION_ORDER, get_latest_versions

# Writing up to this many files per range or task is cheaper than shuffling to compact them.
_MAX_FILES_PER_RANGE = 32


def find_large_ranges(df: DataFrame, range_by: str) -> DataFrame | None:
    """Find the ranges that have too many rows for a single task."""
    return find_hot_keys(df.select(expr(range_by).alias("_range")), ["_range"])


def is_clustered_by_range(df: DataFrame, range_by: str) -> bool:
    """Return whether writing `df` by range without a shuffle stays within the file count limit.

    This is typical when files are in ingestion order and IDs increase over time. The check reads
    only the IDs, and its result only determines whether the rows are shuffled.
    """
    task_ranges = (
        df.select(spark_partition_id(), expr(range_by)).toDF("task", "range").distinct()
    )
    num_files, *distinct_counts = task_ranges.agg(
        count("*"), *map(count_distinct, task_ranges.columns)
    ).first()
    return num_files <= _MAX_FILES_PER_RANGE * sum(distinct_counts)


def join_by_range(
    df: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    range_by: str,
    large_ranges: DataFrame | None,
    hot_keys: DataFrame | None,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Inner join `df` to the latest row per key in `versions`, partitioning by key range.

    A regular join would partition by the full join key, so this unions both sides and forward-fills
    the latest version over a window instead. `large_ranges` are split by key, and hot keys are
    salted as in `salted_join`.
    """
    left_cols, right_cols = (
        [name for name in side.columns if name not in key] for side in (df, versions)
    )
    versions, join_key = versions.dropna(subset=list(key)), list(key)
    if find_hot_keys(versions, key) is not None:
        versions = get_latest_versions(versions, key)
    if hot_keys is not None:
        df, versions = with_salt(df, versions, key, hot_keys, salt_cols)
        large_ranges = combine_hot_keys(
            ["_range"], large_ranges, hot_keys.withColumn("_range", expr(range_by))
        )
        join_key.append("_salt")

    version_structs = versions.select(*join_key, struct(*right_cols).alias("_version"))
    unioned_df = union_by_name(df.select(*join_key, *left_cols), version_structs)
    latest_first = (desc(f"_version.{name}") for name in VERSION_ORDER)
    key_window = Window.partitionBy("_part", *join_key).orderBy(*latest_first)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    right_fields = (
        f"_partner.{name}" for name in right_cols if name not in VERSION_ORDER
    )
    return (
        _repartition_by_key_range(unioned_df, join_key, range_by, large_ranges)
        .withColumn("_partner", first("_version").over(running_window))
        .where(col("_version").isNull() & col("_partner").isNotNull())
        .select(*key, *left_cols, *right_fields)
    )


def _repartition_by_key_range(
    df: DataFrame, key: Sequence[str], range_by: str, large_ranges: DataFrame | None
) -> DataFrame:
    df = df.withColumn("_range", expr(range_by))
    partition_key = col("_range")
    if large_ranges is not None:
        df = df.join(large_ranges, "_range", "left")
        partition_key = xxhash64(
            "_range", pmod(xxhash64(*key), coalesce("_ways", lit(1)))
        )
    return (
        df.withColumn("_part", partition_key)
        .drop("_range", "_ways")
        .repartition("_part")
    )
