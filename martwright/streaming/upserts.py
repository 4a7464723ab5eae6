"""Micro-batch upserts for versioned records, with incrementally maintained aggregates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from martwright.operators.unions import union_by_name
from martwright.operators.versions import get_latest_versions
from martwright.storage import Scratch, StoredTable
from martwright.streaming.runner import batch_progress, is_batch_committed


def compute_version_deltas(
    current: StoredTable, batch_df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert (`sign` 1) and the stored rows they replace (`sign` -1).

    Duplicates and rows older than the stored version produce no deltas.
    """
    key_cols = current.key
    columns = current.schema.names
    incoming_df = get_latest_versions(batch_df, key_cols, order_cols).select(columns)
    if current.is_new:
        return incoming_df.withColumn("sign", lit(1))

    def prepare_join_side(df: DataFrame, side: str, sign: int) -> DataFrame:
        row_struct = struct(*columns, lit(sign).alias("sign"))
        return df.select(
            *key_cols,
            row_struct.alias(side),
            struct(*order_cols).alias(f"{side}_order"),
        )

    stored_df = current.lookup(batch_df)
    return (
        prepare_join_side(incoming_df, "new", 1)
        .join(prepare_join_side(stored_df, "old", -1), key_cols, "left")
        .where(col("old").isNull() | (col("new_order") > col("old_order")))
        .select(inline(array("new", "old")))
        .where(col("sign").isNotNull())
    )


@dataclass(frozen=True)
class RunningTotals:
    """Incrementally maintains `totals` as the grouped sums of `current` as new versions arrive.

    `contributions` adds the key and measure columns of `totals` to a DataFrame, and may filter
    out rows that should not be aggregated. The measures must include a row count, so that they
    are all 0 only when a group is empty.
    """

    current: StoredTable
    totals: StoredTable
    order: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch into `current` and update `totals`.

        Totals are committed first so that a retried batch can still look up the rows it replaces.
        """
        if is_batch_committed(self.current, batch_id):
            return
        with Scratch(self.current.spark) as scratch:
            changes_df = scratch.keep(
                compute_version_deltas(self.current, batch_df, self.order)
            )
            if not is_batch_committed(self.totals, batch_id):
                self._add(self.contributions(changes_df), batch_id)
            self.current.merge(
                changes_df.where(col("sign") > 0), changes_df, batch_progress(batch_id)
            )

    def _add(self, signed_df: DataFrame, batch_id: int) -> None:
        key_cols = self.totals.key
        measures = [name for name in self.totals.schema.names if name not in key_cols]
        deltas_df = signed_df.select(
            *key_cols, *((col(m) * col("sign")).alias(m) for m in measures)
        )
        updated_df = (
            union_by_name(deltas_df, self.totals.lookup(deltas_df))
            .groupBy(*key_cols)
            .agg(*(F.sum(name).alias(name) for name in measures))
            .where(greatest(*(col(name) != 0 for name in measures)))
        )
        self.totals.merge(updated_df, deltas_df, batch_progress(batch_id))
