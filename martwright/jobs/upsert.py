"""Upsert loads for the order-item mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martwright.jobs.refresh import item_mart_table
from martwright.jobs.source_digests import SourceDigests, compute_source_digests
from martwright.operators.unions import union_by_name
from martwright.operators.versions import get_latest_versions
from martwright.plans.item_mart import order_item_mart
from martwright.plans.item_mart_schema import MART_KEY, select_summary_columns
from martwright.settings import PREVIOUS_RUN_DATE, RUN_DATE
from martwright.sources import Source, open_sources
from martwright.storage import Scratch, StoredTable, new_folder


def load_order_item_mart(
    spark: SparkSession,
    source: Source,
    target: str,
    run_date: date,
    recompute: bool = False,
) -> StoredTable:
    """Upsert one load into the table, keeping the row with the latest `updated_at` per mart key.

    Rows whose key is missing from the load are retained, which preserves earlier statuses.
    Loads are idempotent and may run in any order.

    A load that is newer than all others computes and shuffles only the items whose source rows
    changed since the latest load. For unchanged items, it reuses that load's rows and updates
    their date. After a logic change, set `recompute` to recompute all items.
    """
    table = item_mart_table(spark, target)
    sources = open_sources(spark, source, verify=True)
    digest_store = SourceDigests(table)
    existing_rows = table.read()
    unchanged_rows = None
    updated_at = col("updated_at")
    [max_updated_at] = existing_rows.agg(F.max(updated_at)).first()
    is_latest = (
        max_updated_at is None or max_updated_at.toordinal() < run_date.toordinal()
    )

    with Scratch(spark) as scratch:
        digests = scratch.keep(compute_source_digests(sources)) if is_latest else None
        if (
            is_latest
            and not recompute
            and (plan := digest_store.outdated(sources, digests, scratch))
        ):
            new_updated_at = when(
                updated_at == lit(max_updated_at), lit(run_date)
            ).otherwise(updated_at)
            sources, existing_rows = plan.sources, plan.stale
            unchanged_rows = plan.valid.withColumn("updated_at", new_updated_at)
        mart_rows = order_item_mart(spark, sources, run_date)
        if not table.is_new:
            combined_rows = union_by_name(
                existing_rows, mart_rows.withColumn("is_load", lit(True))
            )
            mart_rows = get_latest_versions(
                combined_rows, MART_KEY, ["updated_at", "is_load"]
            )
        table.replace(mart_rows, carried=unchanged_rows)
        if is_latest:
            digest_store.remember(digests)
    return table


def order_item_mart_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    previous_run_date: date = PREVIOUS_RUN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert the previous and current runs into one table and return its summary columns."""
    sources = open_sources(spark, source, verify=True)
    target = target or new_folder(spark, "order_item_mart")
    load_order_item_mart(
        spark, sources.before(previous_run_date), target, previous_run_date
    )
    return select_summary_columns(
        load_order_item_mart(spark, sources, target, run_date).read()
    )
