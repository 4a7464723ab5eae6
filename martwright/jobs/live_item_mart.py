"""Incremental maintenance of the order-item mart by item.

An item, its order and its lines may arrive arbitrarily far apart. Their source rows are therefore
kept in two companion tables partitioned by id range, and a change reads and rewrites only the
partitions containing its ids. The mart itself is partitioned by order id range, which matches the
output partitioning of the join to orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.by_range import is_clustered_by_range
from martwright.operators.unions import union_by_name
from martwright.plans.item_mart import build_mart_rows_by_range
from martwright.plans.item_mart_changes import ITEM_TABLES
from martwright.plans.item_mart_schema import MART_SORT, mart_schema
from martwright.sources import ITEM_KEY, ITEM_ORDER_KEY, ORDER_KEY, Sources
from martwright.storage import Scratch, StoredTable
from martwright.storage.ranges import id_range_expr
from martwright.storage.table import Progress

# Record keys of the companion tables. Columns that a record lacks are null. An item keeps one
# version per order it has referenced, since its mart rows may be stored under any of them.
_ITEM_RECORD_KEY = [*ITEM_KEY, "table", "order_id", "type", "shipment_item_id", "id"]
_ORDER_RECORD_KEY = [*ORDER_KEY, "order_item_id"]

_ITEM_RANGES = id_range_expr("order_item_id")
_ORDER_RANGES = id_range_expr("entity_id")
_MART_RANGES = id_range_expr("order_id")


class LiveItemMart:
    """Maintains the mart at `target`, without a load date column. `sources` supply the calendar."""

    def __init__(self, spark: SparkSession, target: str, sources: Sources):
        schema = mart_schema(stamped=False)
        self.table = StoredTable.create_if_missing(
            spark, target, schema, ITEM_KEY, sort_by=MART_SORT, range_by=_MART_RANGES
        )
        self._sources = sources
        self._items = self.table.companion(
            "items", _build_item_records(sources).schema, ITEM_KEY, _ITEM_RANGES
        )
        self._orders = self.table.companion(
            "orders", _build_order_records(sources).schema, ORDER_KEY, _ORDER_RANGES
        )

    def rebuild(self, history: Sources, progress: Progress | None = None) -> None:
        """Rebuild all three tables. Superseded source rows remain until their key next changes."""
        item_records = _build_item_records(history)
        order_records = _build_order_records(history)
        self._items.replace(
            item_records, gathered=is_clustered_by_range(item_records, _ITEM_RANGES)
        )
        self._orders.replace(
            order_records, gathered=is_clustered_by_range(order_records, _ORDER_RANGES)
        )
        self.table.replace(
            build_mart_rows_by_range(history, _MART_RANGES), progress, gathered=True
        )

    def apply(self, changes: Sources, progress: Progress | None = None) -> None:
        """Replace all mart rows of the items affected by `changes`.

        Replacing an entire item handles inserts, updates and deletes alike. Every step is
        idempotent, so the changes of an interrupted run can simply be reapplied.
        """
        with Scratch(self.table.spark) as scratch:
            item_changes = scratch.keep(_build_item_records(changes))
            order_changes = scratch.keep(_build_order_records(changes))
            self._items.keep_newest(item_changes, _ITEM_RECORD_KEY)
            self._orders.keep_newest(order_changes, _ORDER_RECORD_KEY)

            is_link = col("order_item_id").isNotNull()
            changed_order_links = self._orders.lookup(
                order_changes.where(~is_link)
            ).where(is_link)
            affected_keys = scratch.keep(
                union_by_name(item_changes, changed_order_links).select(*ITEM_KEY)
            )
            items = scratch.keep(self._items.lookup(affected_keys))
            item_versions = items.where(col("order_id").isNotNull())
            orders = self._orders.lookup(
                item_versions.select(*ITEM_ORDER_KEY).toDF(*ORDER_KEY)
            )
            orders = scratch.keep(orders.where(~is_link))
            history = self._sources.untagged(items, ITEM_TABLES).untagged(
                orders, ["shop_orders"]
            )
            mart_rows = build_mart_rows_by_range(history, _MART_RANGES)
            self.table.merge(mart_rows, item_versions, progress, gathered=True)


def _build_item_records(sources: Sources) -> DataFrame:
    return sources.tagged(ITEM_TABLES)


def _build_order_records(sources: Sources) -> DataFrame:
    """Return the order rows, plus an order-to-item link row for every item version."""
    links = sources.stored("order_items").select(
        col("order_id").alias("entity_id"), *ITEM_KEY
    )
    return union_by_name(sources.tagged(["shop_orders"]), links)
