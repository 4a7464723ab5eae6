import random
import zlib
from collections import Counter, defaultdict

from martwright.llm.queries import shard_manifest
from martwright.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    balanced_capacity,
    write_shards,
)
from tests.llm.corpus import make_documents, sample_rows, with_conflicting_columns
from tests.support.compare import sort_rows, rows


def compute_shard_loads(weights, capacity, max_shards=None):
    histogram = sorted(Counter(weights).items())[::-1]
    weights_desc = iter(sorted(weights)[::-1])
    capacity = capacity or balanced_capacity(histogram, max_shards)
    loads = Counter()
    for shard, item_count in best_fit_decreasing(histogram, capacity, max_shards):
        loads[shard] += sum(next(weights_desc) for _ in range(item_count))
    assert loads.total() == sum(weights)
    return sorted(loads.values())


def validate_and_get_shard_sizes(manifest, records):
    """Return shard sizes, asserting no missing rows, contiguous slots and no split groups."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in records]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]
    actual = rows(manifest, "shard", "slot", "doc_id", "size", "text_crc32")
    assert sort_rows(row[2:] for row in actual) == sort_rows(expected)
    sizes, group_shards = defaultdict(list), {}
    for shard, slot, _, size, checksum in actual:
        assert (
            slot == len(sizes[shard])
            and group_shards.setdefault((size, checksum), shard) == shard
        )
        sizes[shard].append(size)
    assert list(sizes) == list(range(len(sizes)))
    return [sum(row_sizes) for row_sizes in sizes.values()]


def test_histogram_packing_matches_per_item_best_fit():
    weights = random.Random(1).choices(range(1, 110), k=3_000)
    loads = []
    for weight in sorted(weights, reverse=True):
        best_fit_load = max((load for load in loads if load + weight <= 100), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + weight)
    assert compute_shard_loads(weights, 100) == sorted(loads)


def test_fixed_shard_count_balances_loads_within_one_group():
    assert compute_shard_loads([10] * 100, None, 40) == [20] * 20 + [30] * 20
    assert compute_shard_loads([900, *[10] * 30], None, 4) == [100, 100, 100, 900]
    assert compute_shard_loads([5, 7], None, 40) == [5, 7]
    rng = random.Random(2)
    for _ in range(200):
        weights = rng.choices(range(16, 90), k=rng.randint(12, 80))
        loads = compute_shard_loads(weights, None, 6)
        assert len(loads) == 6 and loads[-1] - loads[0] <= max(weights)


def test_handles_edge_case_rows_skewed_group_and_conflicting_columns(spark, any_scale):
    records = [(n, "hot") for n in range(200)] + [
        (n, f"{n:04}") for n in range(200, 394)
    ]
    records += [(0, "hot"), (None, "é€"), (None, None), (7, ""), (8, "long" * 300_000)]
    docs = with_conflicting_columns(
        make_documents(spark, records), "size shard slot group row weight"
    )
    oversized, skewed, *others = validate_and_get_shard_sizes(
        assign_shards(docs, shards=6), records
    )
    assert (oversized, skewed) == (1_200_016, 201 * 19)
    assert len(others) == 4 and max(others) - min(others) <= 32


def test_write_shards_colocates_sources_within_capacity(spark, target):
    records = [(n, "x" * 4, source) for n, source in enumerate("aaabbcccdd")]
    docs = spark.createDataFrame(records, "doc_id long, text string, source string")
    write_shards(docs, target, capacity=100, group="source")
    written_df = spark.read.parquet(target)
    assert rows(written_df.drop("shard")) == records
    assert rows(written_df.groupBy("shard", "source").count(), "shard", "count") == [
        (shard, count) for shard in (0, 1) for count in (2, 3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), shards=3).collect() == []


def test_sample_splits_into_forty_balanced_shards(spark, large_sample):
    sizes = validate_and_get_shard_sizes(
        shard_manifest(spark, large_sample), sample_rows(large_sample)
    )
    assert len(sizes) == 40 and max(sizes) < 1.001 * min(sizes)
