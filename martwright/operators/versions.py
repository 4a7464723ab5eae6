"""Ranking and deduplication for tables that store multiple versions of a record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

# The latest version timestamp takes precedence; ties go to the most recently loaded row.
VERSION_ORDER = ("version_at", "row_id")


def get_top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based row number in `rank_col`.

    Spark applies a row number limit both before and after the shuffle, so each key shuffles
    at most `n` rows per input partition, regardless of its size.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def get_latest_versions(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest row for each key, according to the `order_by` columns.

    Filter on non-key columns only after this call, or superseded versions may be returned.
    Columns that the caller does not use are still pruned from the scan.
    """
    return get_top_n_per_key(
        df, key, [desc(name) for name in order_by], 1, "_age"
    ).drop("_age")
