"""Recurring refreshes of the order-item mart behind one catalog view, with bounded storage."""

from datetime import date, datetime, time, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from martwright.functions.dates import moment
from martwright.functions.money import total
from martwright.jobs.refresh import item_mart_table
from martwright.jobs.source_digests import SourceDigests, compute_source_digests
from martwright.operators.unions import union_by_name
from martwright.plans.item_mart import order_item_mart
from martwright.settings import RUN_DATE
from martwright.sources import ITEM_ORDER_KEY, Source, open_sources
from martwright.storage.workspace import Scratch, materialize, new_folder

# Overnight refresh schedule, as hour offsets from midnight at the start of the run date.
REFRESH_HOURS = (-3, 0, 3, 6, 9)


class MartPublisher:
    """Publishes the mart at `target` as `view` from a long-running application.

    A publisher retains at most two of its own snapshots: the one the view points to, and either
    the previous one or the one being written. Snapshots left at the target by an earlier process
    are counted by `stored_copies`, but must be removed by a retention job.

    The first refresh computes every row. Later ones compare all source rows by checksum, recompute
    the changed items, and copy the unchanged rows into the new snapshot without a shuffle.
    """

    def __init__(self, spark: SparkSession, target: str, view: str):
        self._spark, self._view = spark, view
        self._table = item_mart_table(spark, target)
        self._digests = SourceDigests(self._table)
        self._has_refreshed = False

    def refresh(self, source: Source, run_at: datetime) -> None:
        """Write a full snapshot and repoint the view. On failure, the view keeps the old rows.

        In-flight queries on the old snapshot have until the next refresh to finish.
        """
        # The last refresh may have failed after committing but before repointing the view.
        # Publish first so that cleanup cannot delete a snapshot the view still points to.
        self._table.publish(self._view)
        self._table.free_replaced()
        sources = open_sources(self._spark, source, verify=True)
        with Scratch(self._spark) as scratch:
            digests, unchanged_rows = (
                scratch.keep(compute_source_digests(sources)),
                None,
            )
            if self._has_refreshed and (
                plan := self._digests.outdated(sources, digests, scratch)
            ):
                sources = plan.sources
                unchanged_rows = plan.valid.withColumn("updated_at", lit(run_at.date()))
            recomputed_rows = order_item_mart(self._spark, sources, run_at.date())
            self._table.replace(recomputed_rows, carried=unchanged_rows)
            self._table.publish(self._view)
            self._digests.remember(digests)
        self._has_refreshed = True

    def stored_copies(self) -> int:
        """Count the complete and partial mart snapshots in storage, from any writer."""
        return len(self._table.folders) + len(self._table.unused_folders())


def mart_publication_cycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = RUN_DATE,
    view: str | None = None,
) -> DataFrame:
    """Replay one night's three-hourly refreshes and return the view's totals after each.

    Each refresh reads the source rows created before its run time; the last reads all rows.
    """
    sources = open_sources(spark, source, verify=True)
    view = view or f"order_item_mart_{uuid4().hex}"
    publisher = MartPublisher(
        spark, target or new_folder(spark, "order_item_mart"), view
    )
    run_times = [
        datetime.combine(run_date, time()) + timedelta(hours=hour)
        for hour in REFRESH_HOURS
    ]

    def refresh_and_summarize(run_at: datetime) -> DataFrame:
        publisher.refresh(
            sources if run_at == run_times[-1] else sources.before(run_at), run_at
        )
        # Materialize the totals now, since a later refresh deletes the underlying files.
        return materialize(
            spark.table(view).agg(
                moment(run_at).alias("run_at"),
                count("*").alias("mart_rows"),
                count_distinct(*ITEM_ORDER_KEY).alias("orders"),
                total("grand_total").alias("grand_total"),
                total("margin_rub").alias("margin_rub"),
                F.max("updated_at").alias("updated_at"),
                lit(publisher.stored_copies()).alias("stored_copies"),
            )
        )

    return union_by_name(*map(refresh_and_summarize, run_times))
