"""The order-item mart: one row per item and shipment or return line, with its order's fields."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from martwright.functions.dates import local_date
from martwright.functions.orders import storefront
from martwright.operators.by_range import join_by_range, find_large_ranges
from martwright.operators.calendar import CALENDAR_LABELS, with_calendar_labels
from martwright.operators.skew import repartition_unless_skewed
from martwright.operators.versions import VERSION_ORDER, get_latest_versions
from martwright.plans.item_economics import (
    join_item_lines,
    fill_missing_lines,
    with_economics,
)
from martwright.plans.item_mart_schema import mart_schema
from martwright.plans.lines import busy_items, has_line, get_stored_lines
from martwright.plans.orders import items_in_force, join_orders, find_hot_orders
from martwright.settings import RUN_DATE, UTC_OFFSET_HOURS
from martwright.sources import ITEM_KEY, ITEM_ORDER_KEY, Source, Sources, open_sources

# Calendar dimension role -> (date column, default label for unknown dates).
_CALENDAR_ROLES = {
    "order": ("order_created_at", ""),
    "shipment": ("shipment_created_at", None),
    "delivery": ("delivery_date", None),
}


def get_deduplicated_item_lines(
    sources: Sources, hot_items: DataFrame | None
) -> DataFrame:
    """Join active items to their lines, deduplicated by item and line id.

    Returns take precedence over shipments, with ties broken by the highest `row_id`.
    Deduplicating the narrow lines before the join avoids a shuffle of the wide mart rows.
    """
    stored_lines = repartition_unless_skewed(
        get_stored_lines(sources), ITEM_KEY, hot_items
    )
    lines = get_latest_versions(
        stored_lines, [*ITEM_KEY, "line_id"], ["type", "row_id"]
    )
    return join_item_lines(items_in_force(sources), lines, hot_items)


def build_mart_facts(
    sources: Sources, utc_offset_hours: int = UTC_OFFSET_HOURS, zero_fill: bool = False
) -> DataFrame:
    """Build the mart rows without calendar labels, so reports can add only those they need.

    `zero_fill` represents items without lines as empty shipments; see `fill_missing_lines`.
    """
    hot_items = busy_items(sources)
    item_lines = get_deduplicated_item_lines(sources, hot_items)
    if zero_fill:
        item_lines = fill_missing_lines(item_lines)

    hot_orders = find_hot_orders(sources, hot_items)
    orders = sources.current("shop_orders").drop(
        "row_id", "version_at", "created_at", "shipment_created_at"
    )
    return _add_fact_columns(
        join_orders(with_economics(item_lines), orders, hot_orders), utc_offset_hours
    )


def _add_fact_columns(joined: DataFrame, utc_offset_hours: int) -> DataFrame:
    line_id = col("line_id")
    return joined.withColumns(
        {
            "shipment_item_id": when(line_id != 0, line_id.cast("string")).otherwise(
                ""
            ),
            "order_created_at": local_date("created_at", utc_offset_hours),
            "shipment_created_at": local_date("line_created_at", utc_offset_hours),
            "store_name": storefront(),
            "real_cost": col("total_cost"),
            "fifo_cost": col("total_cost"),
            "invoice_method": col("payment_method"),
        }
    )


def build_realized_facts(sources: Sources) -> DataFrame:
    """Build the mart's shipment and return rows, excluding items that have no lines yet."""
    return build_mart_facts(sources).where(has_line())


def with_labels(
    facts: DataFrame,
    sources: Sources,
    role: str,
    labels: Sequence[str] = CALENDAR_LABELS,
) -> DataFrame:
    """Add the calendar labels of the 'order', 'shipment' or 'delivery' date."""
    date_col, default_label = _CALENDAR_ROLES[role]
    calendar = sources.lookup("calendar_days")
    return with_calendar_labels(
        facts, calendar, date_col, f"{role}_", labels, default_label
    )


def mart_rows(
    sources: Sources, utc_offset_hours: int = UTC_OFFSET_HOURS, zero_fill: bool = False
) -> DataFrame:
    """Build the mart with every column except the load date, `updated_at`."""
    return _add_labels_and_select_columns(
        build_mart_facts(sources, utc_offset_hours, zero_fill), sources
    )


def build_mart_rows_by_range(sources: Sources, order_ranges: str) -> DataFrame:
    """Build the same rows as `mart_rows`, partitioning the order join by `order_id` range."""
    hot_items = busy_items(sources)
    joined = join_by_range(
        with_economics(get_deduplicated_item_lines(sources, hot_items)),
        _select_order_columns(sources.stored("shop_orders")),
        ITEM_ORDER_KEY,
        order_ranges,
        find_large_ranges(sources.stored("order_items"), order_ranges),
        find_hot_orders(sources, hot_items),
        ["order_item_id", "line_id"],
    )
    return _add_labels_and_select_columns(
        _add_fact_columns(joined, UTC_OFFSET_HOURS), sources
    )


def _select_order_columns(orders: DataFrame) -> DataFrame:
    orders = orders.drop("shipment_created_at").withColumnRenamed(
        "entity_id", "order_id"
    )
    required_cols = {*mart_schema().names, *VERSION_ORDER}
    return orders.select([name for name in orders.columns if name in required_cols])


def _add_labels_and_select_columns(facts: DataFrame, sources: Sources) -> DataFrame:
    for role in _CALENDAR_ROLES:
        facts = with_labels(facts, sources, role)
    return facts.select(mart_schema(stamped=False).names)


def order_item_mart(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    utc_offset_hours: int = UTC_OFFSET_HOURS,
    zero_fill: bool = False,
) -> DataFrame:
    """Compute all 79 columns of the order-item mart from the sources without storing the result."""
    mart = mart_rows(open_sources(spark, source), utc_offset_hours, zero_fill)
    return mart.withColumn("updated_at", lit(run_date))
