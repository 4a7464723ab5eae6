"""A table of plain Parquet directories with atomic commits.

Each write goes to a new directory under `data/`. It becomes visible once a numbered file in
`_commits/` references it, so an interrupted run leaves the previous snapshot readable.
A table can be range-partitioned by key, with one directory per range; an update then rewrites
only the affected partitions.

A run cleans up only the directories it both wrote and superseded. Data from earlier runs is never
deleted; `unused_folders` lists deletion candidates for a retention job.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, expr, lit, xxhash64
from pyspark.sql.types import StructType

from martwright.operators.conform import conform_to_schema, reject_nulls
from martwright.operators.joins import semi_join_keys, split_by_hash, anti_join_keys
from martwright.operators.sizing import is_small_input
from martwright.operators.versions import get_latest_versions
from martwright.settings import BROADCAST_KEYS
from martwright.storage.commits import Commit, CommitLog
from martwright.storage.files import OwnedDirectory, HadoopPath

# Retain a superseded directory for this many more writes, since readers may still be using it.
GRACE_WRITES = 8

Progress = dict[str, Any]

# Rows that need a shuffle, and optional passthrough rows that can be written without one.
_Parts = tuple[DataFrame, DataFrame | None]


class RowCountDropError(RuntimeError):
    """Raised when an overwrite would sharply reduce the row count, e.g. after a partial load."""


class StoredTable:
    """A table at `path` that supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = HadoopPath(spark, str(path))
        self._commits = CommitLog(self.path)
        self._written: dict[str, OwnedDirectory] = {}
        self._replaced: deque[list[OwnedDirectory]] = deque()

    @classmethod
    def create_if_missing(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        range_by: str | None = None,
    ) -> StoredTable:
        """Open the table, creating an empty one if it does not exist.

        `key` is the merge key. `range_by` is an expression from `ranges` over the key columns; any
        other columns it uses must be supplied along with the keys. `partition_by` columns must be
        non-null strings. Filters on `partition_by` prune whole partitions, and filters on `sort_by`
        skip most of each file.
        """
        if partition_by and range_by:
            raise ValueError(
                "a table has folders either for columns or for ranges of its key"
            )
        table = cls(spark, path)
        initial = Commit(
            0, schema.jsonValue(), [*key], [*partition_by], [*sort_by], range_by
        )
        if not table._commits.exist():
            table._commits.add(initial)
        elif table._commits.head().layout != initial.layout:
            raise ValueError(
                f"{path} holds a table with another schema, key or partitioning"
            )
        return table

    def companion(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        range_by: str | None = None,
    ) -> StoredTable:
        """Open or create a nested state table for the job that writes this table."""
        path = f"{self.path}/_state/{name}"
        return self.create_if_missing(
            self.spark, path, schema.toNullable(), key, range_by=range_by
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._commits.head().schema)

    @property
    def key(self) -> list[str]:
        return self._commits.head().key

    @property
    def progress(self) -> Progress:
        """Input progress recorded by the last write, committed atomically with the data."""
        return self._commits.head().progress

    @property
    def is_new(self) -> bool:
        """Whether nothing has been written since the table was created."""
        return self._commits.head().number == 0

    @property
    def folders(self) -> list[str]:
        """The Parquet directories of the current snapshot. Each row appears exactly once."""
        return sorted(map(self._data, self._commits.head().folders.values()))

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old snapshots, aborted runs and in-progress writes."""
        writes = (self.path / "data").names()
        paths = {
            self._data(subdir)
            for name in writes
            for subdir in self._ranges_in(name).values()
        }
        return sorted(paths - set(self.folders))

    def read(self) -> DataFrame:
        return self._read(self._commits.head().folders.values())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys`, reading only their range partitions."""
        dirs = self._commits.head().folders
        pruned_df = self._read(
            [dirs[name] for name in self._ranges_of(keys) & dirs.keys()]
        )
        candidates, _ = self._split(pruned_df, keys)
        return semi_join_keys(candidates, keys.select(*self.key).distinct(), self.key)

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        min_row_ratio: float = 0.0,
        carried: DataFrame | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the table with `df`, requiring at least `min_row_ratio` of the old row count.

        `carried` holds additional rows, read from this table, to copy over without a shuffle.
        Set `gathered` to skip the shuffle when `df` is already partitioned by the table's ranges.
        """
        head = self._commits.head()
        dirs = self._write(df, head, carried, gathered)
        if min_row_ratio:
            new_count = self._read(dirs.values()).count()
            old_count = self.read().count()
            if new_count < min_row_ratio * old_count:
                raise RowCountDropError(
                    f"{self.path} would go from {old_count} to {new_count} rows"
                )
        self._commit(head, dirs, progress)

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Rewrite the range partitions covering `keys` by applying `transform` to their rows."""
        self._rewrite(keys, lambda existing: (transform(existing), None), progress)

    def merge(
        self,
        updates: DataFrame,
        keys: DataFrame,
        progress: Progress | None = None,
        gathered: bool = False,
    ) -> None:
        """Upsert `updates` for the given `keys`. Keys with no row in `updates` are deleted."""

        def apply_updates(existing: DataFrame) -> _Parts:
            candidates, carried = self._split(existing, keys)
            unmatched = anti_join_keys(
                candidates, keys.select(*self.key).distinct(), self.key
            )
            if gathered and carried is not None:
                return unmatched, carried.unionByName(
                    conform_to_schema(updates, self.schema)
                )
            return (
                unmatched.unionByName(conform_to_schema(updates, self.schema)),
                carried,
            )

        self._rewrite(keys, apply_updates, progress)

    def keep_newest(self, versions: DataFrame, dedup_key: Sequence[str]) -> None:
        """Upsert versioned rows, keeping only the latest version per `dedup_key`."""

        def deduplicate(existing: DataFrame) -> _Parts:
            covers_key = set(self.key) <= set(dedup_key)
            candidates, carried = (
                self._split(existing, versions) if covers_key else (existing, None)
            )
            return (
                get_latest_versions(candidates.unionByName(versions), dedup_key),
                carried,
            )

        self._rewrite(versions, deduplicate, None)

    def record(self, progress: Progress) -> None:
        """Commit progress metadata without changing the data."""
        head = self._commits.head()
        self._commit(head, head.folders, progress)

    def free_replaced(self, grace_writes: int = 0) -> None:
        """Delete directories written by this instance that the table no longer references.

        Directories superseded in the last `grace_writes` writes, or from other writers, are kept.
        """
        superseded = self._written.keys() - self._commits.head().folders.values()
        self._replaced.append([self._written.pop(subdir) for subdir in superseded])
        while len(self._replaced) > grace_writes:
            for subdir in self._replaced.popleft():
                subdir.remove()

    def publish(self, view: str) -> None:
        """Create or replace a catalog view over the current snapshot for SQL clients."""
        head = self._commits.head()
        if head.folders:
            # Partition values in directory names are untyped, and an empty value reads as null.
            casts = {
                name: f"coalesce(string(`{name}`), '') " for name in head.partition_by
            }
            columns = (f"{casts.get(name, '')}`{name}`" for name in self.schema.names)
            source = (
                "parquet.`"
                + self._data("{" + ",".join(head.folders.values()) + "}")
                + "`"
            )
        else:
            columns = (
                f"CAST(NULL AS {c.dataType.simpleString()}) `{c.name}`"
                for c in self.schema
            )
            source = "range(0)"
        query = f"SELECT {', '.join(columns)} FROM {source}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], _Parts],
        progress: Progress | None,
    ) -> None:
        head = self._commits.head()
        affected = self._ranges_of(keys) & head.folders.keys()
        df, carried = transform(self._read([head.folders[name] for name in affected]))
        new_dirs = self._write(df, head, carried)
        unchanged_dirs = {
            name: head.folders[name] for name in head.folders.keys() - affected
        }
        if unchanged_dirs.keys() & new_dirs.keys():
            raise ValueError(
                "the changed rows reach beyond the ranges of the given keys"
            )
        self._commit(head, unchanged_dirs | new_dirs, progress)

    def _split(self, existing: DataFrame, keys: DataFrame) -> _Parts:
        """Split rows by key hash into possible matches for `keys` and definite non-matches.

        All rows are possible matches if the key types differ, the input is small, or there are
        too many keys to broadcast.
        """
        key_hash = xxhash64(*self.key)
        types_match = [
            keys.schema[c].dataType == existing.schema[c].dataType for c in self.key
        ]
        if not all(types_match) or is_small_input(existing):
            return existing, None
        if keys.agg(approx_count_distinct(key_hash)).first()[0] > BROADCAST_KEYS.value(
            self.spark
        ):
            return existing, None
        return split_by_hash(existing, key_hash, keys.select(key_hash).distinct())

    def _data(self, subdir: str) -> str:
        return f"{self.path}/data/{subdir}"

    def _ranges_of(self, keys: DataFrame) -> set[str]:
        head = self._commits.head()
        if not head.range_by or not head.folders:
            return {""}
        return {
            f"range={n}" for (n,) in keys.selectExpr(head.range_by).distinct().collect()
        }

    def _ranges_in(self, subdir: str) -> dict[str, str]:
        if not self._commits.head().range_by:
            return {"": subdir}
        names = (self.path / "data" / subdir).names()
        return {
            name: f"{subdir}/{name}"
            for name in names
            if name.startswith(("range=", "_temp"))
        }

    def _read(self, dirs: Collection[str]) -> DataFrame:
        schema = self.schema
        partition_cols = self._commits.head().partition_by
        if not dirs:
            nulls = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).limit(0).select(nulls)
        df = self.spark.read.schema(schema).parquet(*map(self._data, dirs))
        return (
            df.fillna("", partition_cols).select(schema.names) if partition_cols else df
        )

    def _write(
        self,
        df: DataFrame,
        head: Commit,
        carried: DataFrame | None = None,
        gathered: bool = False,
    ) -> dict[str, str]:
        df, partition_cols = conform_to_schema(df, self.schema), head.partition_by
        if head.range_by:
            df, partition_cols = df.withColumn("range", expr(head.range_by)), ["range"]
            if not gathered:
                # Rebalancing puts a small range in one file and splits a large one across tasks.
                df = df.hint("rebalance", "range")
        # `carried` is already sorted, but a partitioned write has to sort all rows anyway.
        if head.sort_by and not partition_cols:
            df = df.sortWithinPartitions(*head.sort_by)
        if carried is not None:
            range_cols = {"range": expr(head.range_by)} if head.range_by else {}
            df = df.unionByName(
                conform_to_schema(carried, self.schema).withColumns(range_cols)
            )
        if head.sort_by and partition_cols:
            df = df.sortWithinPartitions(*partition_cols, *head.sort_by)
        # Check nulls after the sort. Otherwise codegen fuses the checks with the upstream joins,
        # and on a wide table the generated method becomes too large for the JVM to compile.
        required = [
            c.name
            for c in self.schema
            if not c.nullable and c.name not in partition_cols
        ]

        out_dir = (self.path / "data").make_child(f"{head.number + 1:010d}")
        # If the write fails, its partial output stays tracked and is cleaned up as if superseded.
        self._written[out_dir.name] = out_dir
        reject_nulls(df, required).write.parquet(
            str(out_dir), "append", partition_cols or None, "zstd"
        )
        del self._written[out_dir.name]
        dirs = self._ranges_in(out_dir.name)
        self._written |= {subdir: out_dir / name for name, subdir in dirs.items()}
        return dirs

    def _commit(
        self, head: Commit, dirs: dict[str, str], progress: Progress | None
    ) -> None:
        self._commits.advance(head, folders=dirs, progress=progress or {})
        self.free_replaced(GRACE_WRITES)
