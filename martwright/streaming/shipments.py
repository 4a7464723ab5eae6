"""Shipped units and on-time shipping from the streams of items, shipments and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from martwright.functions.dates import hours_interval, local_date
from martwright.operators.skew import skew_safe_join
from martwright.operators.unions import union_by_name
from martwright.plans.lines import LINE_KEY, is_return, is_shipment, get_stored_lines
from martwright.sources import ITEM_KEY
from martwright.storage import StoredTable, new_folder
from martwright.storage.ranges import id_range_expr, month_range_expr
from martwright.streaming.runner import AVAILABLE_NOW, Pace, run_stream, stream_sources
from martwright.streaming.upserts import RunningTotals

PROMISED_HOURS = 7 * 24

_SHIPPED_UNITS_DDL = """
    project string, local_date date, shipment_lines bigint, return_lines bigint,
    shipped_units bigint, returned_units bigint, net_units bigint
"""
_ITEM_SHIPMENTS_DDL = """
    project string, order_item_id string,
    ordered_at timestamp_ntz, first_shipped_at timestamp_ntz, on_time boolean
"""


def stream_shipped_units(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain shipped and returned lines and units by project and local date; return the table.

    A redelivered line replaces its previous version, even if that moves it to another date.
    """
    lines = get_stored_lines(stream_sources(spark, source, pace))
    daily = StoredTable.create_if_missing(
        spark,
        target or new_folder(spark, "shipped_units"),
        StructType.fromDDL(_SHIPPED_UNITS_DDL),
        ["local_date", "project"],
        range_by=month_range_expr("local_date"),
    )
    state = daily.companion(
        "lines", lines.schema, LINE_KEY, id_range_expr("order_item_id")
    )
    run_stream(
        lines,
        daily,
        RunningTotals(state, daily, ["row_id"], _add_line_measures).apply,
        pace,
    )
    return daily.read()


def _add_line_measures(lines: DataFrame) -> DataFrame:
    shipment_flag = is_shipment().cast("bigint")
    return_flag = is_return().cast("bigint")
    return lines.withColumns(
        {
            "local_date": local_date("created_at"),
            "shipment_lines": shipment_flag,
            "return_lines": return_flag,
            "shipped_units": shipment_flag * col("qty"),
            "returned_units": return_flag * col("qty"),
            "net_units": (shipment_flag - return_flag) * col("qty"),
        }
    )


def stream_item_shipments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track whether each item first shipped within seven days, and return the table.

    A shipment line can arrive before its item, and a late version can move the order time earlier.
    Distinct event times are therefore kept as state, and each batch recomputes the affected items.
    """
    streams = stream_sources(spark, source, pace)
    shipments = streams.stored("shipment_items").where(is_shipment())
    events = union_by_name(
        streams.stored("order_items").select(
            *ITEM_KEY, col("created_at").alias("ordered_at")
        ),
        shipments.select(*ITEM_KEY, col("created_at").alias("shipped_at")),
    )
    target = target or new_folder(spark, "item_shipments")
    schema = StructType.fromDDL(_ITEM_SHIPMENTS_DDL)
    range_expr = id_range_expr("order_item_id")
    items = StoredTable.create_if_missing(
        spark, target, schema, ITEM_KEY, range_by=range_expr
    )
    state = items.companion("times", events.schema, ITEM_KEY, range_expr)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        state.rewrite(batch, lambda existing: union_by_name(existing, batch).distinct())
        items.merge(
            _get_first_shipments(state.read() if items.is_new else state.lookup(batch)),
            batch,
        )

    run_stream(events, items, process_batch, pace)
    return items.read()


def _get_first_shipments(events: DataFrame) -> DataFrame:
    ordered_at = col("ordered_at")
    shipped_at = col("shipped_at")
    items = (
        events.where(ordered_at.isNotNull())
        .groupBy(*ITEM_KEY)
        .agg(F.min(ordered_at).alias("ordered_at"))
    )
    shipments = events.where(shipped_at.isNotNull()).drop("ordered_at")
    is_on_time = shipped_at.between(
        ordered_at, ordered_at + hours_interval(PROMISED_HOURS)
    )
    return (
        skew_safe_join(shipments, items, ITEM_KEY, "right")
        .groupBy(*ITEM_KEY, "ordered_at")
        .agg(F.min(when(is_on_time, shipped_at)).alias("first_shipped_at"))
        .withColumn("on_time", col("first_shipped_at").isNotNull())
    )
