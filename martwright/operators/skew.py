"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
and never on the nullable side of an outer join. Joins to the current version of a table meet
neither condition, so their hot keys are salted here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    grouping_id,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from martwright.operators.joins import join_null_safe
from martwright.operators.sizing import is_small_input
from martwright.operators.unions import union_by_name
from martwright.settings import HOT_KEY_ROWS, get_shuffle_partitions

# Keys with less than this fraction of an average task's rows are not worth salting.
_HOT_KEY_TASK_FRACTION = 0.25

# Salt buckets can hash to the same task, so make them this many times smaller than the threshold.
SPLITS_PER_THRESHOLD = 8

# Expected sample count for the smallest possible hot key, giving about 10% sampling error.
_MIN_SAMPLE_COUNT = 100


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, with their salt bucket count in `_ways`.

    Returns None if there are no hot keys. Runs one job over the key columns and estimates the
    counts from a sample. Hot keys only affect partitioning, never query results. The list is
    complete but still small enough to broadcast, since at most four keys per shuffle partition
    can exceed a quarter of an average task's rows.
    """
    if is_small_input(df):
        return None
    spark = df.sparkSession
    sample_count = col("_seen")
    min_rows = HOT_KEY_ROWS.value(spark)
    min_sample_count = min(min_rows, _MIN_SAMPLE_COUNT)
    counts = (
        df.select(*key)
        .sample(min_sample_count / min_rows, seed=1)
        .groupingSets([key, []], *key)
        .agg(F.count("*").alias("_seen"), grouping_id().alias("_is_total"))
        .where(sample_count > min_sample_count)
        .orderBy(desc("_is_total"), sample_count.desc())
        .limit(1 + int(get_shuffle_partitions(spark) / _HOT_KEY_TASK_FRACTION))
        .toArrow()
    )
    total, *top_counts = counts["_seen"].to_pylist() or [0]
    threshold = max(
        min_sample_count, _HOT_KEY_TASK_FRACTION * total / get_shuffle_partitions(spark)
    )
    hot_counts = counts.slice(1, sum(count > threshold for count in top_counts))
    if not hot_counts.num_rows:
        return None
    num_salts = (
        ceil(SPLITS_PER_THRESHOLD * sample_count / threshold).cast("int").alias("_ways")
    )
    return broadcast(spark.createDataFrame(hot_counts).select(*key, num_salts))


def combine_hot_keys(key: Sequence[str], *hot_key_dfs: DataFrame | None) -> DataFrame:
    """Merge hot key lists, summing `_ways` per key. Each must be small enough to broadcast."""
    combined = union_by_name(
        *(df.select(*key, "_ways") for df in hot_key_dfs if df is not None)
    )
    return broadcast(
        combined.groupBy(*key).agg(F.sum("_ways").cast("int").alias("_ways"))
    )


def repartition_unless_skewed(
    df: DataFrame, key: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Repartition by `key` so later steps on these columns, or a superset, share one shuffle.

    If there are hot keys, return `df` unchanged so each step can reduce rows before its shuffle.
    """
    return df.repartition(*key) if hot_keys is None else df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Join `left` to `right`, salting the hot keys of `left` to spread them across tasks.

    `salt_cols` are columns of `left` that vary within a key. `how` is 'inner', 'left',
    'left_semi', 'left_anti' or 'right'.
    """
    if hot_keys is None:
        return left.join(right, list(key), how)
    if how == "right":
        # Salt only keys present in `left`, so unmatched rows of `right` are never replicated.
        hot_keys = broadcast(left.select(*key).join(hot_keys, list(key)).distinct())

    salted, replicated = with_salt(left, right, key, hot_keys, salt_cols)
    joined = salted.withColumn("_matched", lit(True)).join(
        replicated, [*key, "_salt"], how
    )
    if how == "right":
        # Drop unmatched replicas: the original row has a match under another salt value.
        joined = joined.where(col("_ways").isNull() | col("_matched"))
    return joined.drop("_salt", "_ways", "_matched")


def with_salt(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    hot_keys: DataFrame,
    salt_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return `left` with a `_salt` that splits its hot keys, and `right` replicated per salt."""
    num_salts = coalesce("_ways", lit(1))
    # Hashing the input partition id spreads even exact duplicates. Unlike a random number, it
    # produces the same salts when a task is recomputed after an executor is lost.
    salt = pmod(xxhash64(spark_partition_id(), *salt_cols), num_salts).cast("int")
    salted = (
        join_null_safe(left, hot_keys, key, "left")
        .withColumn("_salt", salt)
        .drop("_ways")
    )
    replicated = join_null_safe(right, hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted, replicated


def skew_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and run a salted join. `left` should be narrow and may be read twice."""
    return salted_join(left, right, key, how, find_hot_keys(left, key), left.columns)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a stored lookup table, using a broadcast if it is small and salting otherwise."""
    if is_small_input(lookup):
        return df.join(broadcast(lookup), list(key), how)
    return skew_safe_join(df, lookup, key, how)
