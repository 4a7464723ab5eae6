"""Unified access to the source tables, regardless of where they are stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cache, wraps
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.dates import moment
from martwright.operators.conform import conform_to_schema, require_columns
from martwright.operators.sizing import broadcast_if_small
from martwright.operators.unions import union_by_name
from martwright.operators.versions import get_latest_versions
from martwright.sources.tables import TABLES, SourceTable

_Finding = TypeVar("_Finding")


class Sources:
    """Provides the source tables as DataFrames with their declared schemas.

    Each table is loaded lazily and only once, so every step of a job sees the same file
    snapshot even while new loads arrive.
    """

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = cache(load)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        base_dir: str,
        file_format: str = "parquet",
        verify: bool = False,
    ) -> Sources:
        """Read tables from `<base_dir>/<table>.<file_format>`, each a file or a directory.

        Spark reads columns missing from the files as null. Set `verify` to fail on missing
        columns instead, at the cost of one small extra job per table.
        """

        def load(name: str) -> DataFrame:
            path = f"{base_dir}/{name}.{file_format}"
            schema = TABLES[name].schema
            if verify:
                require_columns(spark.read.load(path, file_format), schema.names, path)
            return spark.read.load(path, file_format, schema)

        return cls(load)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Sources:
        """Read tables or views named `<namespace>.<table>` from any Spark catalog."""
        return cls(
            lambda name: conform_to_schema(
                spark.table(f"{namespace}.{name}"), TABLES[name].schema
            )
        )

    @classmethod
    def from_frames(cls, dfs: Mapping[str, DataFrame]) -> Sources:
        """Wrap DataFrames keyed by table name. Only the tables a job reads are required."""
        return cls(lambda name: conform_to_schema(dfs[name], TABLES[name].schema))

    def stored(self, name: str) -> DataFrame:
        """Return all rows of a table, including superseded versions and duplicates."""
        return self._load(name)

    def current(self, name: str) -> DataFrame:
        """Return the latest row for each key of a versioned table."""
        return get_latest_versions(self.stored(name), TABLES[name].key)

    def lookup(self, name: str) -> DataFrame:
        """Return a static lookup table, broadcast if it is small enough."""
        return broadcast_if_small(self.stored(name))

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self.stored(name)
        )

    def tagged(self, names: Iterable[str]) -> DataFrame:
        """Union the named tables, adding a `table` column with each row's source table."""
        return union_by_name(
            *(self.stored(name).withColumn("table", lit(name)) for name in names)
        )

    def untagged(self, tagged_df: DataFrame, names: Iterable[str]) -> Sources:
        """Return a copy of these sources with the named tables split out of a `tagged` union."""
        dfs = {name: tagged_df.where(col("table") == name) for name in names}
        return self.replacing(
            {n: df.select(TABLES[n].schema.names) for n, df in dfs.items()}
        )

    def where(self, condition: Callable[[SourceTable], Column]) -> Sources:
        """Return a copy of these sources with a filter applied to each append-only table."""

        def load(name: str) -> DataFrame:
            table, df = TABLES[name], self.stored(name)
            return df.where(condition(table)) if table.time_column else df

        return Sources(load)

    def before(self, cutoff: date) -> Sources:
        """Return a point-in-time view with only the versions and lines created before `cutoff`."""
        return self.where(lambda table: col(table.time_column) < moment(cutoff))

    def since(self, cutoff: date) -> Sources:
        """Return a view with only the versions and lines created at or after `cutoff`."""
        return self.where(lambda table: col(table.time_column) >= moment(cutoff))


def once_per_sources(
    search: Callable[[Sources], _Finding],
) -> Callable[[Sources], _Finding]:
    """Memoize `search` per `Sources` instance, for the lifetime of that instance."""
    results: WeakKeyDictionary[Sources, _Finding] = WeakKeyDictionary()

    @wraps(search)
    def wrapper(sources: Sources) -> _Finding:
        if sources not in results:
            results[sources] = search(sources)
        return results[sources]

    return wrapper


# Input accepted by every query: a directory of Parquet tables or a `Sources` instance.
Source = str | Sources


def open_sources(spark: SparkSession, source: Source, verify: bool = False) -> Sources:
    if isinstance(source, Sources):
        return source
    return Sources.from_folder(spark, str(source), verify=verify)
