"""Checksum-based change detection between a stored order-item mart and its sources.

A checksum of the source rows of each small group of items or orders is stored alongside the mart.
Any inserted, duplicated, updated or deleted row changes its group's checksum, so nothing is
assumed about how the sources change. Only the checksums are shuffled to find the changed groups.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from martwright.operators.joins import split_by_hash
from martwright.operators.unions import union_by_name
from martwright.plans.item_mart_changes import ITEM_TABLES
from martwright.settings import BROADCAST_KEYS
from martwright.sources import TABLES, Sources
from martwright.storage import Scratch, StoredTable

# Larger groups mean fewer checksums, but each change recomputes more unchanged items.
_IDS_PER_GROUP = 16

_DIGEST_DDL = "kind string, group bigint, checksum decimal(38,0)"
_DIGEST_KEY = ["group", "kind"]


@dataclass(frozen=True)
class RecomputePlan:
    """A stored mart split into stale and valid rows, plus the sources of the items to recompute."""

    stale: DataFrame
    valid: DataFrame
    sources: Sources


def compute_source_digests(sources: Sources) -> DataFrame:
    """Compute a checksum for each item group, each order group and the calendar."""

    def hash_rows(table_name: str, kind: str, group: Column) -> DataFrame:
        columns = TABLES[table_name].schema.names
        # xxhash64 skips nulls, so include a null flag for each column.
        checksum = xxhash64(lit(table_name), *columns, *map(isnull, columns)).cast(
            "decimal(28,0)"
        )
        rows = sources.stored(table_name).select(lit(kind), group, checksum)
        return rows.toDF("kind", "group", "checksum")

    row_hashes = union_by_name(
        *(
            hash_rows(name, "item", _digest_group("order_item_id"))
            for name in ITEM_TABLES
        ),
        hash_rows("shop_orders", "order", _digest_group("entity_id")),
        hash_rows("calendar_days", "calendar", lit(0).cast("bigint")),
    )
    return row_hashes.groupBy(*_DIGEST_KEY).agg(F.sum("checksum").alias("checksum"))


class SourceDigests:
    """Stores the checksums of the sources used for the latest load of `mart`."""

    def __init__(self, mart: StoredTable):
        self._mart = mart
        self._stored = mart.companion(
            "digests", StructType.fromDDL(_DIGEST_DDL), _DIGEST_KEY
        )

    def remember(self, digests: DataFrame) -> None:
        """Save `digests` for the mart's current snapshot. They are valid for that snapshot only."""
        self._stored.replace(digests, self._content())
        self._stored.free_replaced()

    def outdated(
        self, sources: Sources, digests: DataFrame, scratch: Scratch
    ) -> RecomputePlan | None:
        """Plan a partial recompute from the `digests` of `sources`. None means recompute all."""
        if self._stored.progress != self._content():
            return None
        changed_groups = scratch.keep(
            union_by_name(
                digests, self._stored.read().withColumn("checksum", -col("checksum"))
            )
            .groupBy(*_DIGEST_KEY)
            .agg(F.sum("checksum").alias("checksum"))
            .where(col("checksum") != 0)
            .drop("checksum")
        )
        counts_by_kind = dict(changed_groups.groupBy("kind").count().collect())
        broadcast_limit = BROADCAST_KEYS.value(self._mart.spark)
        if (
            "calendar" in counts_by_kind
            or sum(counts_by_kind.values()) > broadcast_limit
        ):
            return None

        def get_changed_groups(kind: str) -> DataFrame:
            return changed_groups.where(col("kind") == kind).select("group")

        def filter_by_groups(
            table_name: str, id_col: str, groups: DataFrame
        ) -> DataFrame:
            return split_by_hash(
                sources.stored(table_name), _digest_group(id_col), groups
            )[0]

        def get_linked_groups(
            id_col: str, groups: DataFrame, linked_id_col: str
        ) -> DataFrame:
            return filter_by_groups("order_items", id_col, groups).select(
                _digest_group(linked_id_col).alias("group")
            )

        linked_item_groups = get_linked_groups(
            "order_id", get_changed_groups("order"), "order_item_id"
        )
        item_groups = scratch.keep(
            union_by_name(get_changed_groups("item"), linked_item_groups).distinct()
        )
        if item_groups.count() > broadcast_limit:
            return None
        order_groups = scratch.keep(
            get_linked_groups("order_item_id", item_groups, "order_id").distinct()
        )
        if order_groups.count() > broadcast_limit:
            return None
        tables = {
            name: filter_by_groups(name, "order_item_id", item_groups)
            for name in ITEM_TABLES
        }
        tables["shop_orders"] = filter_by_groups(
            "shop_orders", "entity_id", order_groups
        )
        affected_sources = sources.replacing(
            {name: scratch.keep(rows) for name, rows in tables.items()}
        )
        return RecomputePlan(
            *split_by_hash(
                self._mart.read(), _digest_group("order_item_id"), item_groups
            ),
            affected_sources,
        )

    def _content(self) -> dict[str, list[str]]:
        return {"folders": self._mart.folders}


def _digest_group(id_col: str) -> Column:
    """Group consecutive numeric ids within a project. Each non-numeric id gets its own group."""
    bucket = expr(f"try_cast({id_col} AS bigint) div {_IDS_PER_GROUP}")
    return xxhash64("project", coalesce(bucket, xxhash64(id_col)))
