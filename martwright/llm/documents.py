"""Helpers to read corpus tables, build document keys, and join results back to documents."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from martwright.operators.sizing import broadcast_if_small


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str | Column = "text") -> Column:
    text = col(column) if isinstance(column, str) else column
    return coalesce(text.cast("string"), lit(""))


def document_key() -> Column:
    """Return a non-null document key that distinguishes different texts with the same id.

    The key sorts by `doc_id`, nulls last, and then by a hash of the text.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the original `doc_id` from a `document_key`."""
    return when(~key["unnamed"], key["id"])


def hash128(value: Column) -> Column:
    """Return a 128-bit hash with negligible collision risk across trillions of values."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex[:12]}"


def join_results(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` to `df` and add or replace the columns returned by `build_columns`.

    `results` must be a materialised table whose first column is unique and matches `join_key`.
    `build_columns` receives each row's result as a struct, which is null for unmatched rows. The
    texts in `df` are shuffled only if `results` is too large to broadcast.
    """
    temp_col = temp_column_name()
    lookup = broadcast_if_small(results.select(struct("*").alias(temp_col)))
    joined = df.join(lookup, join_key == col(temp_col)[results.columns[0]], "left")
    return joined.withColumns(build_columns(col(temp_col))).drop(temp_col)
