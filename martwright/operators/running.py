"""Running measures over ordered rows, for window partitions of any size.

A window function processes all rows of a key in one task. To avoid that, large keys are
range-partitioned into consecutive slices. Each slice is scanned independently, and a one-row
summary per slice propagates the result across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from martwright.operators.joins import semi_join_keys, join_null_safe, anti_join_keys
from martwright.storage.workspace import checkpoint, materialize


@dataclass(frozen=True)
class RunningMeasure:
    """A window calculation that can be computed slice by slice.

    `scan` evaluates it over an ordered window of either rows or slice summaries. `summarize`
    aggregates a slice, given the value and the row's position. `combine` merges the slice's
    local result with the result carried over from the other slices.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningMeasure:
    """Return a measure for the sum of all preceding rows, which is 0 on the first row."""
    return RunningMeasure(
        value,
        scan=lambda v, window: coalesce(
            F.sum(v).over(_preceding_rows_frame(window)), lit(0)
        ),
        summarize=lambda v, _: F.sum(v),
        combine=lambda local, carry: local + carry,
    )


def sum_of_all(value: Column) -> RunningMeasure:
    """Return a measure for the sum over all rows of the key."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return RunningMeasure(
        value,
        scan=lambda v, window: F.sum(v).over(window.rowsBetween(*unbounded_frame)),
        summarize=lambda v, _: F.sum(v),
        combine=lambda _, carry: carry,
    )


def max_before(value: Column) -> RunningMeasure:
    """Return a measure for the maximum value in the preceding rows."""
    return RunningMeasure(
        value,
        scan=lambda v, window: F.max(v).over(_preceding_rows_frame(window)),
        summarize=lambda v, _: F.max(v),
        combine=greatest,
    )


def first_before(value: Column) -> RunningMeasure:
    """Return a measure for the first non-null value in the preceding rows."""
    return RunningMeasure(
        value,
        scan=lambda v, window: first(v, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda v, position: min_by(v, when(v.isNotNull(), position)),
        combine=lambda local, carry: coalesce(carry, local),
    )


def last_before(value: Column) -> RunningMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return RunningMeasure(
        value,
        scan=lambda v, window: last(v, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda v, position: max_by(v, when(v.isNotNull(), position)),
        combine=coalesce,
    )


def lead_value(value: Column) -> RunningMeasure:
    """Return a measure for the next row's value. `value` must never be null."""
    return RunningMeasure(
        value,
        scan=lambda v, window: lead(v).over(window),
        summarize=min_by,
        combine=coalesce,
    )


def add_running_measures(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, RunningMeasure],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Add running measures per key. `order_by` must have no ties within a key.

    Regular keys use a single window; only the rows of `hot_keys` are sliced. If there are hot
    keys, the input is materialized first to avoid computing it once for each branch.
    """
    window = Window.partitionBy(*key).orderBy(*order_by)
    columns = {
        name: measure.scan(measure.value, window) for name, measure in measures.items()
    }
    if hot_keys is None:
        return df.withColumns(columns)
    df = materialize(df)
    regular_rows = anti_join_keys(df, hot_keys, key).withColumns(columns)
    hot_rows = add_running_measures_by_slice(
        semi_join_keys(df, hot_keys, key), key, order_by, measures
    )
    return regular_rows.unionByName(hot_rows)


def add_running_measures_by_slice(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, RunningMeasure],
) -> DataFrame:
    """Add running measures for a bounded number of large keys, or globally if `key` is empty."""
    # Range boundaries are nondeterministic, so checkpoint to give both branches the same slices.
    sliced = checkpoint(
        df.repartitionByRange(*key, *order_by)
        .sortWithinPartitions(*key, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_at": monotonically_increasing_id()}
        )
    )
    slice_key = ["_slice", *key]

    # One row per slice plus at most one per key, regardless of the input row count.
    summaries = sliced.groupBy(*slice_key).agg(
        *(m.summarize(m.value, col("_at")).alias(name) for name, m in measures.items())
    )
    summary_window = Window.partitionBy(*key).orderBy("_slice")
    carry_values = summaries.select(
        *slice_key,
        struct(
            *(
                m.scan(col(name), summary_window).alias(name)
                for name, m in measures.items()
            )
        ).alias("_carried"),
    )

    slice_window = Window.partitionBy(*slice_key).orderBy("_at")
    local_results = sliced.withColumns(
        {name: m.scan(m.value, slice_window) for name, m in measures.items()}
    )
    return (
        join_null_safe(local_results, broadcast(carry_values), slice_key, "inner")
        .withColumns(
            {
                name: m.combine(col(name), col("_carried")[name])
                for name, m in measures.items()
            }
        )
        .drop("_slice", "_at", "_carried")
    )
