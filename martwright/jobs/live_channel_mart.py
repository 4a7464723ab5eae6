"""Incremental maintenance of the channel-day mart by store group and day.

Two companion tables hold the inputs for recomputing a day: feeds partitioned by month, and orders
by id range. Orders from one day have nearby ids, so file statistics prune most order files.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from martwright.functions.orders import storefront
from martwright.operators.joins import semi_join_keys
from martwright.operators.unions import union_by_name
from martwright.operators.versions import VERSION_ORDER, get_latest_versions
from martwright.plans.channel_days import channel_day_mart, channel_day_schema
from martwright.plans.costs import daily_commission_cost, is_paid_session
from martwright.plans.stores import with_store_group
from martwright.sources import ORDER_KEY, Sources
from martwright.storage import Scratch, StoredTable
from martwright.storage.ranges import id_range_expr, month_range_expr
from martwright.storage.table import Progress

# Source tables of the channel-day mart.
_FEED_TABLES = ("web_sessions", "ad_costs")
_STATIC_TABLES = ("calendar_days", "store_groups", "source_rules")
CHANNEL_TABLES = (
    "shop_orders",
    "affiliate_commissions",
    *_FEED_TABLES,
    *_STATIC_TABLES,
)

_STORE_DAY_KEY = ["date", "store_group"]
_FEED_DAY_KEY = ["date", "store_name"]
_FEED_RECORD_KEY = [*_FEED_DAY_KEY, "source_medium", "source"]

# Keep an order's latest version for every store and creation time it has had, to identify the
# store days it may have moved out of.
_ORDER_RECORD_KEY = [*ORDER_KEY, "store_name", "created_at"]
_ORDER_COLUMNS = [*_ORDER_RECORD_KEY, *VERSION_ORDER] + (
    """status shipment_created_at utm_source utm_medium coupon_code
    subtotal shipping_amount discount_amount giftcard_amount""".split()
)


class LiveChannelMart:
    """Maintains the mart in a table from `table_at` to reflect the source rows in `history`."""

    def __init__(self, table: StoredTable, history: Sources):
        self._table, self._history = table, history
        feed_schema = history.tagged(_FEED_TABLES).schema
        order_schema = _orders(history).schema
        self._feeds = table.companion(
            "feeds", feed_schema, _FEED_DAY_KEY, month_range_expr("date")
        )
        self._orders = table.companion(
            "orders", order_schema, ORDER_KEY, id_range_expr("entity_id")
        )

    @staticmethod
    def table_at(spark: SparkSession, target: str) -> StoredTable:
        schema = channel_day_schema()
        return StoredTable.create_if_missing(
            spark,
            target,
            schema,
            _STORE_DAY_KEY,
            sort_by=["date"],
            range_by=month_range_expr("date"),
        )

    def rebuild(self, run_date: date, progress: Progress) -> None:
        self._feeds.replace(_compact_feeds(self._history.tagged(_FEED_TABLES)))
        self._orders.replace(
            get_latest_versions(_orders(self._history), _ORDER_RECORD_KEY)
        )
        self._table.replace(
            channel_day_mart(self._table.spark, self._history, run_date), progress
        )

    def apply(
        self,
        changes: Sources,
        changed_paid_dates: Collection[date],
        changed_commission_days: DataFrame,
        run_date: date,
        progress: Progress,
    ) -> None:
        """Recompute the store days affected by `changes`. Every step is idempotent.

        Also recomputes store days with paid sessions on `changed_paid_dates`, and those returned
        by `find_changed_commission_days`.
        """
        needs_reload = _is_paid_session_row() & col("date").isin(
            list(changed_paid_dates)
        )
        incoming_feeds = changes.tagged(_FEED_TABLES).where(~_is_paid_session_row())
        if changed_paid_dates:
            incoming_feeds = union_by_name(
                incoming_feeds, self._history.tagged(_FEED_TABLES).where(needs_reload)
            )
        with Scratch(self._table.spark) as scratch:
            feeds = scratch.keep(incoming_feeds)
            orders = scratch.keep(_orders(changes))
            self._feeds.rewrite(
                feeds,
                lambda existing: _compact_feeds(
                    union_by_name(existing.where(~needs_reload), feeds)
                ),
            )
            self._orders.keep_newest(orders, _ORDER_RECORD_KEY)

            feed_days = (
                union_by_name(feeds, changed_commission_days)
                .select(*_FEED_DAY_KEY)
                .toDF(*_STORE_DAY_KEY)
            )
            order_days = self._store_days(self._orders.lookup(orders)).select(
                *_STORE_DAY_KEY
            )
            affected_days = scratch.keep(
                union_by_name(feed_days, order_days).distinct()
            )
            mart_rows = channel_day_mart(
                self._table.spark, self._sources_of(affected_days, scratch), run_date
            )
            self._table.merge(
                semi_join_keys(mart_rows, affected_days, _STORE_DAY_KEY),
                affected_days,
                progress,
            )

    def _sources_of(self, store_days: DataFrame, scratch: Scratch) -> Sources:
        """Return pruned sources that produce correct mart rows for `store_days` only."""
        min_date, max_date = store_days.agg(F.min("date"), F.max("date")).first()
        orders_in_range = self._orders.read().where(
            col("date").between(min_date, max_date)
        )
        order_keys = scratch.keep(
            semi_join_keys(
                self._store_days(orders_in_range), store_days, _STORE_DAY_KEY
            )
        )
        feeds = self._feeds.lookup(store_days.toDF(*_FEED_DAY_KEY))
        return self._history.untagged(feeds, _FEED_TABLES).replacing(
            {"shop_orders": self._orders.lookup(order_keys)}
        )

    def _store_days(self, orders: DataFrame) -> DataFrame:
        orders_with_group = with_store_group(
            orders.withColumn("store_name", storefront()), self._history
        )
        return orders_with_group.select(*ORDER_KEY, *_STORE_DAY_KEY)


def count_paid_session_rows_by_date(history: Sources) -> dict[str, int]:
    """Count the stored paid-session rows for each date.

    Every row is charged, including retried deliveries, which have no new load number to detect.
    """
    paid_sessions = history.stored("web_sessions").where(is_paid_session())
    return dict(paid_sessions.groupBy(col("date").cast("string")).count().collect())


def find_changed_commission_days(
    spark: SparkSession,
    old_sources: Sources,
    old_run_date: date,
    new_sources: Sources,
    new_run_date: date,
) -> DataFrame:
    """Return each `date` and `store_name` whose allocated affiliate commission has changed.

    The allocation depends on the run date as well as the rows. Both allocations are compared in
    full, which is cheap because commissions are by far the smallest source.
    """
    commission_costs = union_by_name(
        daily_commission_cost(spark, old_sources, old_run_date),
        daily_commission_cost(spark, new_sources, new_run_date),
    )
    return (
        commission_costs.groupBy(*_FEED_DAY_KEY, "cost")
        .count()
        .where("count = 1")
        .select(*_FEED_DAY_KEY)
    )


def _orders(sources: Sources) -> DataFrame:
    order_date = to_date("created_at").alias("date")
    return sources.stored("shop_orders").select(*_ORDER_COLUMNS, order_date)


def _is_paid_session_row() -> Column:
    return (col("table") == "web_sessions") & is_paid_session()


def _compact_feeds(feeds: DataFrame) -> DataFrame:
    """Deduplicate feed rows to their latest versions, but keep every paid-session row."""
    latest_rows = get_latest_versions(
        feeds.where(~_is_paid_session_row()), _FEED_RECORD_KEY
    )
    return union_by_name(latest_rows, feeds.where(_is_paid_session_row()))
