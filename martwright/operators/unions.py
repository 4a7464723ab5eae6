"""Unions of DataFrames with different schemas."""

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a groupBy replaces a full outer join of aggregates with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
