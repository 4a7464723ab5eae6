"""Quarantine for mart rows that do not fit a target's narrower column types."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    greatest,
    lit,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType

from martwright.plans.item_mart import order_item_mart
from martwright.plans.item_mart_schema import ROW_KEY, mart_schema
from martwright.settings import RUN_DATE
from martwright.sources import Source, open_sources
from martwright.storage import StoredTable, new_folder

_log = logging.getLogger(__name__)

# The legacy target stores these columns as unsigned 16-bit integers.
UNSIGNED_COLUMNS = ("qty", "shipped_qty", "qty_shipped", "qty_returned")
UNSIGNED_MAX = 65_535


@dataclass(frozen=True)
class QuarantineReport:
    table: StoredTable
    passed_rows: int
    failed_rows: int


def failed_checks() -> dict[str, Column]:
    """Map column names to predicates that are true when a value does not fit the legacy target."""
    checks = {name: ~col(name).between(0, UNSIGNED_MAX) for name in UNSIGNED_COLUMNS}
    # A date missing from the calendar leaves the required order labels empty.
    return {**checks, "order_created_at": col("order_yearmonth") == ""}


def _failure_reasons() -> Column:
    """Build a map from each failing column to its value as a string."""
    entries = [
        when(
            is_invalid,
            struct(lit(name).alias("key"), col(name).cast("string").alias("value")),
        )
        for name, is_invalid in failed_checks().items()
    ]
    return map_from_entries(array_compact(array(*entries)))


def quarantine_mart_rows(
    spark: SparkSession, source: Source, target: str, run_date: date = RUN_DATE
) -> QuarantineReport:
    """Write each failing mart row once with its `reasons`, counting all rows in the same pass.

    The counts are also persisted as the table's `progress`.
    """
    schema = StructType(list(mart_schema())).add(
        "reasons", MapType(StringType(), StringType())
    )
    table = StoredTable.create_if_missing(spark, target, schema, ROW_KEY)
    mart = order_item_mart(spark, open_sources(spark, source, verify=True), run_date)

    is_invalid, counts = col("fails"), Observation()
    table.replace(
        mart.withColumn("fails", greatest(*failed_checks().values()))
        .observe(
            counts,
            count_if(~is_invalid).alias("passed"),
            count_if(is_invalid).alias("failed"),
        )
        .where(is_invalid)
        .withColumn("reasons", _failure_reasons())
    )
    table.record(counts.get)
    report = QuarantineReport(table, counts.get["passed"], counts.get["failed"])
    _log.info(
        "%d mart rows passed, %d are in %s",
        report.passed_rows,
        report.failed_rows,
        target,
    )
    return report


def mart_type_violations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Quarantine mart rows that do not fit the legacy target; return one row per failed check."""
    target = target or new_folder(spark, "mart_quarantine")
    quarantined_rows = quarantine_mart_rows(
        spark, source, target, run_date
    ).table.read()
    return quarantined_rows.select(
        "*", explode("reasons").alias("column_name", "value")
    ).select(
        "project",
        "order_item_id",
        "shipment_item_id",
        "column_name",
        "shipment_type",
        "value",
    )
