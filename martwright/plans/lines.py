"""Shipment and return lines: the inventory movements for each order item."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, desc, lit, struct, when

from martwright.functions.dates import local_date
from martwright.functions.money import zero_if_null
from martwright.operators.running import (
    RunningMeasure,
    lead_value,
    last_before,
    add_running_measures,
    sum_before,
    sum_of_all,
)
from martwright.operators.skew import find_hot_keys, repartition_unless_skewed
from martwright.operators.versions import get_latest_versions
from martwright.sources import ITEM_KEY, Source, Sources, once_per_sources, open_sources

# Values of a line's `type`. Shipment rows of any other type are transfers between warehouses.
SHIPMENT = 0
RETURN = 1

# Shipments and returns are numbered independently, so the type is part of the line key.
LINE_KEY = [*ITEM_KEY, "type", "line_id"]

# Chronological order of an item's lines; shipments sort before returns on equal timestamps.
LINE_ORDER = ["created_at", "type", "line_id"]


def is_shipment() -> Column:
    return col("type") == SHIPMENT


def is_return() -> Column:
    return col("type") == RETURN


def has_line() -> Column:
    """Check whether a row of the item-to-line join has a matching line."""
    return col("type").isNotNull()


def get_stored_lines(sources: Sources) -> DataFrame:
    """Union all stored customer shipments and returns into a common schema."""
    shipments = (
        sources.stored("shipment_items")
        .where(is_shipment())
        .withColumnRenamed("shipment_item_id", "line_id")
    )
    returns = (
        sources.stored("return_items")
        .withColumnRenamed("id", "line_id")
        .withColumn("type", lit(RETURN))
    )
    return shipments.unionByName(returns)


@once_per_sources
def busy_items(sources: Sources) -> DataFrame | None:
    """Find hot item keys: items with too many lines for one task."""
    return find_hot_keys(get_stored_lines(sources), ITEM_KEY)


def get_deduplicated_lines(sources: Sources, hot_items: DataFrame | None) -> DataFrame:
    """Return the latest version of each line, partitioned by item unless the data is skewed."""
    lines = repartition_unless_skewed(get_stored_lines(sources), ITEM_KEY, hot_items)
    return get_latest_versions(lines, LINE_KEY, ["row_id"])


def get_lines_with_running_measures(
    sources: Sources, measures: Mapping[str, RunningMeasure]
) -> DataFrame:
    """Return deduplicated lines with running measures computed per item in chronological order."""
    hot_items = busy_items(sources)
    lines = get_deduplicated_lines(sources, hot_items)
    return add_running_measures(lines, ITEM_KEY, LINE_ORDER, measures, hot_items)


def sum_shipped_and_returned_units(sources: Sources) -> DataFrame:
    """Sum shipped and returned units per item; a sum is null if there are no lines of that type."""
    return (
        get_deduplicated_lines(sources, busy_items(sources))
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum(when(is_shipment(), col("qty"))).alias("line_shipped"),
            F.sum(when(is_return(), col("qty"))).alias("line_returned"),
        )
    )


def shipment_return_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Build a ledger of all lines with each item's running balance of net shipped units."""
    signed_qty = when(is_return(), -col("qty")).otherwise(col("qty"))
    ledger = get_lines_with_running_measures(
        open_sources(spark, source), {"held": sum_before(signed_qty)}
    )
    return ledger.select(
        "project",
        "order_item_id",
        "type",
        "line_id",
        "qty",
        "created_at",
        local_date("created_at").alias("local_date"),
        signed_qty.alias("signed_qty"),
        (col("held") + signed_qty).alias("balance"),
    )


def return_to_shipment_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match each return to its item's latest shipment as of that time, with the days elapsed.

    The shipment is forward-filled over the item's lines, which avoids joining each return to
    all of the item's shipments.
    """
    shipment = when(is_shipment(), struct("line_id", "created_at"))
    lines = get_lines_with_running_measures(
        open_sources(spark, source), {"shipment": last_before(shipment)}
    )
    return lines.where(is_return()).select(
        "project",
        "order_item_id",
        col("line_id").alias("return_id"),
        col("created_at").alias("returned_at"),
        "qty",
        col("shipment.line_id").alias("shipment_item_id"),
        col("shipment.created_at").alias("shipped_at"),
        datediff(local_date("created_at"), local_date("shipment.created_at")).alias(
            "days_kept"
        ),
    )


def return_fifo_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate the units of each return to shipments in FIFO order.

    An item's shipped and returned units are numbered separately in chronological order, then
    matched by number. Returned units in excess of those shipped get a row with a null shipment.
    """
    sources = open_sources(spark, source)
    hot_items = busy_items(sources)
    qty = col("qty")
    type_filters = {"shipment": is_shipment(), "return": is_return()}

    qty_measures = {
        name: sum_before(when(condition, qty))
        for name, condition in type_filters.items()
    }
    qty_measures["returned"] = sum_of_all(when(is_return(), qty))
    lines = get_deduplicated_lines(sources, hot_items).where(qty > 0)
    preceding_units = when(is_return(), col("return")).otherwise(col("shipment"))
    unit_ranges = (
        add_running_measures(lines, ITEM_KEY, LINE_ORDER, qty_measures, hot_items)
        .where(col("returned") > 0)
        .select(*ITEM_KEY, *LINE_ORDER, (preceding_units + qty).alias("last_unit"))
    )

    # In descending unit order, forward-fill the shipment and the return that cover each range.
    # This finds all overlaps in one pass, without joining an item's returns to its shipments.
    line = struct("line_id", local_date("created_at").alias("day"))
    line_by_type = {
        name: when(condition, line) for name, condition in type_filters.items()
    }
    range_measures = {name: last_before(value) for name, value in line_by_type.items()}
    range_measures["next_end"] = lead_value(col("last_unit"))
    return (
        add_running_measures(
            unit_ranges,
            ITEM_KEY,
            [desc("last_unit"), "type"],
            range_measures,
            hot_items,
        )
        .withColumns(
            {name: coalesce(value, name) for name, value in line_by_type.items()}
        )
        .select(
            "project",
            "order_item_id",
            col("return.line_id").alias("return_id"),
            col("shipment.line_id").alias("shipment_item_id"),
            (col("last_unit") - zero_if_null("next_end")).alias("units"),
            datediff("return.day", "shipment.day").alias("days_kept"),
        )
        .where(col("return_id").isNotNull() & (col("units") > 0))
    )
