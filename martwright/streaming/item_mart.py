"""Incremental updates to the order-item mart from the order, item, shipment and return streams."""

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.live_item_mart import LiveItemMart
from martwright.plans.item_mart_changes import MART_TABLES
from martwright.plans.item_mart_schema import select_summary_columns
from martwright.storage import new_folder
from martwright.streaming.runner import AVAILABLE_NOW, Pace, run_stream, stream_sources


def stream_order_item_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge each batch's inserts, updates and deletes into the mart; return its summary columns.

    The four streams run as a single query and share one checkpoint.
    """
    streams = stream_sources(spark, source, pace)
    mart = LiveItemMart(
        spark, target or new_folder(spark, "live_order_item_mart"), streams
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        update_mart = mart.rebuild if mart.table.is_new else mart.apply
        update_mart(streams.untagged(batch, MART_TABLES))

    run_stream(streams.tagged(MART_TABLES), mart.table, process_batch, pace)
    return select_summary_columns(mart.table.read())
