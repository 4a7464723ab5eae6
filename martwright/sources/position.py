"""High-water marks for incremental reads of append-only tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.operators.unions import union_by_name
from martwright.sources.reader import Sources
from martwright.sources.tables import TABLES, SourceTable


@dataclass(frozen=True)
class SourcePosition:
    """A high-water mark per table, with an optional exclusive event-time cutoff, `until`.

    Tracking load ids captures late-arriving rows, even weeks after their event time.
    Static tables have no load ids, so changes to them are detected by checksum.
    """

    last_loads: dict[str, int]
    until: str | None
    checksums: dict[str, int]

    @classmethod
    def at_end_of(
        cls,
        sources: Sources,
        tables: Sequence[str],
        until: date | None = None,
        previous: SourcePosition | None = None,
    ) -> SourcePosition:
        """Return the latest position, with a cutoff no earlier than that of `previous`.

        Only loads after `previous` are read, so that the scan skips older files.
        """
        cutoffs = [until and until.isoformat(), *([previous.until] if previous else [])]
        prev_loads = previous.last_loads if previous else {}
        stats = (
            union_by_name(
                *(
                    _get_row_positions(sources, name, prev_loads.get(name))
                    for name in tables
                )
            )
            .groupBy("name")
            .agg(F.max("row_id"), F.sum("row_hash"))
            .collect()
        )
        return cls(
            last_loads=prev_loads
            | {name: load for name, load, _ in stats if load is not None},
            until=None if None in cutoffs else max(cutoffs),
            checksums={
                name: checksum for name, _, checksum in stats if checksum is not None
            },
        )

    def can_advance_to(self, target: SourcePosition) -> bool:
        """Return whether static tables are unchanged, so `target` only adds appended rows."""
        return self.checksums == target.checksums

    def covers(self, table: SourceTable) -> Column:
        if table.name not in self.last_loads:
            return lit(False)
        is_loaded = col("row_id") <= self.last_loads[table.name]
        if self.until is None:
            return is_loaded
        return is_loaded & (
            col(table.time_column) < lit(self.until).cast("timestamp_ntz")
        )

    def misses(self, table: SourceTable) -> Column:
        return ~self.covers(table)


def _get_row_positions(sources: Sources, name: str, last_load: int | None) -> DataFrame:
    is_append_only = TABLES[name].time_column is not None
    null_bigint = lit(None).cast("bigint")
    df = sources.stored(name)
    return (df if last_load is None else df.where(col("row_id") > last_load)).select(
        lit(name).alias("name"),
        (col("row_id") if is_append_only else null_bigint).alias("row_id"),
        (null_bigint if is_append_only else F.hash("*")).alias("row_hash"),
    )
