"""Joins that filter one table by the keys of another."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on `key` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = reduce(
        and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `keys_df`."""
    return join_null_safe(df, keys_df.select(*key), key, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `keys_df`."""
    return join_null_safe(df, keys_df.select(*key), key, "left_anti")


def split_by_hash(
    df: DataFrame, hash_expr: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `hash_expr` is in `hashes` and all other rows, without a shuffle.

    The caller must ensure that `hashes` has a single column and is small enough to broadcast.
    """
    hash_lookup = broadcast(hashes.toDF("_listed"))
    condition = hash_expr == col("_listed")
    return df.join(hash_lookup, condition, "left_semi"), df.join(
        hash_lookup, condition, "left_anti"
    )
