"""Document sharding by best-fit decreasing bin packing, without splitting groups.

Groups of equal weight are interchangeable, so the packing is computed on a histogram of their
weights. The resulting plan maps ranges of groups, ranked by descending weight, to shards; Spark
then ranks the groups and looks up each one's shard.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    crc32,
    desc,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
)

from martwright.llm.balanced_tree import BalancedTree
from martwright.llm.documents import text_or_empty, hash128, join_results
from martwright.operators.running import add_running_measures_by_slice, sum_before
from martwright.operators.skew import skew_safe_join
from martwright.storage.workspace import materialize

# Bytes that each row occupies in a shard in addition to its text.
ROW_OVERHEAD_BYTES = 16

# Weights are rounded up to this many significant bits. Those below 64 KiB stay exact, and the
# histogram grows by at most 32,768 entries each time the maximum group weight doubles.
_WEIGHT_DIGITS = 16

# (weight, group count) pairs, sorted by descending weight.
Histogram = Sequence[tuple[int, int]]


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    group: str = "text",
) -> DataFrame:
    """Return a manifest of each row's `doc_id`, `size` in bytes, `text_crc32`, `shard` and `slot`.

    Rows with the same value in the `group` column share a shard and get consecutive slots, ordered
    by `doc_id`. Pass either a `capacity` in bytes, to use as few shards as best fit allows, or a
    number of `shards`, whose sizes then differ by at most one group. An oversized group gets its
    own shard.

    A null text or group is treated as empty. Duplicate rows and rows with a null id each get a
    slot, other columns are ignored, and empty input gives an empty manifest.
    """
    rows = materialize(
        docs.select(
            "doc_id",
            _row_size_bytes().alias("size"),
            crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            _group_key(group).alias("group"),
            monotonically_increasing_id().alias("row"),
        )
    )
    assigned = skew_safe_join(
        rows, _assign_groups_to_shards(rows, shards, capacity), ["group"]
    )
    slots = {"slot": sum_before(lit(1))}
    return add_running_measures_by_slice(
        assigned, ["shard"], ["group", "doc_id", "row"], slots
    ).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int | None = None,
    capacity: int | None = None,
    group: str = "text",
) -> None:
    """Write all columns as Parquet to a new `output_dir`, partitioned by `shard`.

    Shards are assigned as in `assign_shards`. An existing `shard` column is replaced.
    """
    rows = docs.select(
        _group_key(group).alias("group"), _row_size_bytes().alias("size")
    )
    group_shards = _assign_groups_to_shards(rows, shards, capacity)
    assigned = join_results(
        docs, _group_key(group), group_shards, lambda result: {"shard": result["shard"]}
    )
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def best_fit_decreasing(
    histogram: Histogram, capacity: int, max_shards: int | None = None
) -> Iterator[tuple[int, int]]:
    """Yield (shard, count) pairs, each assigning the next `count` groups to that shard.

    Each group goes to the shard with the least free space that fits it, or else to a new shard.
    Once `max_shards` is reached, a group that fits nowhere goes to the least loaded shard.
    """
    by_free_space, num_shards = BalancedTree(), 0
    for weight, remaining in histogram:
        while remaining:
            best_fit = by_free_space.pop_ceiling((weight,))
            if best_fit is None and num_shards != max_shards:
                best_fit = (capacity, num_shards)
                num_shards = num_shards + 1
            free_space, shard = best_fit or by_free_space.pop_greatest()
            # This shard remains the best fit as long as another group of the same weight fits.
            count = max(1, min(remaining, free_space // weight))
            by_free_space.add((free_space - count * weight, shard))
            remaining -= count
            yield shard, count


def balanced_capacity(histogram: Histogram, shards: int) -> int:
    """Return the mean shard size, excluding groups that exceed it and their dedicated shards."""
    total = sum(weight * count for weight, count in histogram)
    for weight, count in histogram:
        if weight * shards <= total:
            break
        total = total - weight * count
        shards = shards - count
    return total // shards


def _row_size_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def _group_key(group: str) -> Column:
    return hash128(text_or_empty(group))


def _assign_groups_to_shards(
    rows: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    """Return the `shard` assigned to each `group`."""
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or a positive capacity"
        )
    size = F.sum("size")
    step = F.pow(2, greatest(length(F.bin(size)) - _WEIGHT_DIGITS, lit(0))).cast("long")
    groups = materialize(
        rows.groupBy("group").agg((size + pmod(-size, step)).alias("weight"))
    )
    histogram = sorted(
        map(tuple, groups.groupBy("weight").count().collect()), reverse=True
    )

    runs = best_fit_decreasing(
        histogram, capacity or balanced_capacity(histogram, shards), shards
    )
    run_shards, run_lengths = np.array(list(runs), np.int64).reshape(-1, 2).T
    plan = rows.sparkSession.sparkContext.broadcast(
        (run_shards.astype(np.int32), run_lengths.cumsum())
    )

    @arrow_udf("int")
    def lookup_shard(rank: pa.Array) -> pa.Array:
        shard_ids, run_ends = plan.value
        return pa.array(shard_ids[run_ends.searchsorted(rank.to_numpy(), side="right")])

    order_by = [desc("weight"), "group"]
    ranked = add_running_measures_by_slice(
        groups, [], order_by, {"rank": sum_before(lit(1))}
    )
    return materialize(ranked.select("group", lookup_shard("rank").alias("shard")))
