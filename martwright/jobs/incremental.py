"""Incremental mart updates that recompute only the rows affected by new source data.

Each table commits its source position atomically with its rows. The first run does a full
rebuild, as does the first run after a static table changes.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.live_channel_mart import (
    CHANNEL_TABLES,
    LiveChannelMart,
    count_paid_session_rows_by_date,
    find_changed_commission_days,
)
from martwright.jobs.live_item_mart import LiveItemMart
from martwright.plans.item_mart_changes import MART_TABLES
from martwright.plans.item_mart_schema import select_summary_columns
from martwright.settings import PREVIOUS_RUN_DATE, RUN_DATE
from martwright.sources import Source, open_sources
from martwright.sources.position import SourcePosition
from martwright.storage import StoredTable, new_folder


def update_order_item_mart(
    spark: SparkSession, source: Source, target: str, until: date | None = None
) -> StoredTable:
    """Apply unprocessed source rows to the mart, optionally only those before `until`."""
    sources = open_sources(spark, source, verify=True)
    mart = LiveItemMart(spark, target, sources)
    applied_position = _get_applied_position(mart.table)
    end_position = SourcePosition.at_end_of(
        sources, [*MART_TABLES, "calendar_days"], until, applied_position
    )
    history = sources.where(end_position.covers)
    progress = {"position": asdict(end_position)}

    if applied_position is None or not applied_position.can_advance_to(end_position):
        mart.rebuild(history, progress)
    elif progress != mart.table.progress:
        mart.apply(history.where(applied_position.misses), progress)
    return mart.table


def order_item_mart_incremental(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    previous_run_date: date = PREVIOUS_RUN_DATE,
) -> DataFrame:
    """Build the mart as of the previous run, merge later rows and return its summary columns."""
    sources = open_sources(spark, source, verify=True)
    target = target or new_folder(spark, "live_order_item_mart")
    update_order_item_mart(spark, sources, target, until=previous_run_date)
    return select_summary_columns(update_order_item_mart(spark, sources, target).read())


def update_channel_day_mart(
    spark: SparkSession,
    source: Source,
    target: str,
    run_date: date,
    until: date | None = None,
) -> StoredTable:
    """Update the channel-day mart to `run_date`, optionally using only rows before `until`."""
    sources = open_sources(spark, source, verify=True)
    table = LiveChannelMart.table_at(spark, target)
    applied_position = _get_applied_position(table)
    end_position = SourcePosition.at_end_of(
        sources, CHANNEL_TABLES, until, applied_position
    )
    history = sources.where(end_position.covers)
    mart = LiveChannelMart(table, history)
    paid_row_counts = count_paid_session_rows_by_date(history)
    progress = {
        "position": asdict(end_position),
        "run_date": run_date.isoformat(),
        "charges": paid_row_counts,
    }

    if applied_position is None or not applied_position.can_advance_to(end_position):
        mart.rebuild(run_date, progress)
    elif progress != table.progress:
        changed_counts = paid_row_counts.items() - table.progress["charges"].items()
        changed_paid_dates = [date.fromisoformat(day) for day, _ in changed_counts]
        last_run_date = date.fromisoformat(table.progress["run_date"])
        changed_commission_days = find_changed_commission_days(
            spark,
            sources.where(applied_position.covers),
            last_run_date,
            history,
            run_date,
        )
        mart.apply(
            history.where(applied_position.misses),
            changed_paid_dates,
            changed_commission_days,
            run_date,
            progress,
        )
    return table


def channel_day_mart_incremental(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    previous_run_date: date = PREVIOUS_RUN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the channel-day mart as of the previous run, merge later changes and return it."""
    sources = open_sources(spark, source, verify=True)
    target = target or new_folder(spark, "live_channel_day_mart")
    update_channel_day_mart(
        spark, sources, target, previous_run_date, until=previous_run_date
    )
    return update_channel_day_mart(spark, sources, target, run_date).read()


def _get_applied_position(table: StoredTable) -> SourcePosition | None:
    return None if table.is_new else SourcePosition(**table.progress["position"])
