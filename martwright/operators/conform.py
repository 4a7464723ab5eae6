"""Validate DataFrames and conform them to a declared schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its declared schema."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the input"
) -> None:
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing_cols)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    A missing column raises immediately. An invalid cast fails the job at execution time,
    whether or not ANSI mode is enabled.
    """
    require_columns(df, schema.names)
    return df.to(schema.toNullable())


def reject_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a check that fails the job at execution time if any of `columns` contains a null."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} must not be null"))
            for name in columns
        }
    )
