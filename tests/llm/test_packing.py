import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm.bin_completion import best_fit, count_packed_items, pack_bins
from martwright.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_sequences,
)
from martwright.llm.queries import TOKENIZER_FILE, packed_pieces
from martwright.llm.word_cache import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, rows


def expected_pieces(input_rows, capacity, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(tokenizer_file)))
    for doc_id, text in input_rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_idx, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_idx, start, end - start, ids[start:end].tobytes()


def count_gapless_sequences(packed_df, capacity):
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return len(lengths)


def min_bin_count(sizes, capacity):
    @cache
    def solve(item_mask):
        options = []
        for idx, size in enumerate(sizes):
            if item_mask >> idx & 1:
                bins, load = solve(item_mask ^ 1 << idx)
                options.append(
                    (bins, load + size) if load + size <= capacity else (bins + 1, size)
                )
        return min(options, default=(1, 0))

    return solve(2 ** len(sizes) - 1)[0]


def test_small_packings_are_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(1), 0
    for _ in range(400):
        sizes = [
            rng.randint(rng.choice([1, 6]), rng.choice([14, 14, 30])) for _ in range(10)
        ]
        packing = pack_bins(Counter(sizes), 30)
        assert (
            count_packed_items(packing) == Counter(sizes)
            and max(map(sum, packing)) <= 30
        )
        assert packing.total() == min_bin_count(sizes, 30), sizes
        num_improved += packing.total() < best_fit(Counter(sizes), 30).total()
    assert num_improved > 3


def test_histogram_best_fit_matches_per_item_best_fit():
    sizes = random.Random(2).choices(range(1, 60), k=500)
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 100), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(map(sum, best_fit(Counter(sizes), 100).elements())) == sorted(loads)


def test_packs_billions_of_items_and_falls_back_to_best_fit_without_search():
    counts = {4: 2 * 10**9, 3: 4 * 10**9}
    assert pack_bins(counts, 10) == {(4, 3, 3): 2 * 10**9}
    assert pack_bins(counts, 10, steps=0) == best_fit(counts, 10)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_splits_edge_case_and_long_texts_with_partial_chunk_first(spark, file):
    rng = random.Random(3)
    alphabet = [*"aeZ19's.,! \n\t\x85\xa0\u2003\u3000é’、", "  ", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=40)) for _ in range(1_000)
    ]
    texts += [" a" * 63, " a" * 64, " a" * 127, "long text, " * 100_000]
    input_rows = [*enumerate(texts), (4, texts[4]), (4, "another"), (None, "no id")]
    docs_df = with_conflicting_columns(
        make_documents(spark, input_rows), "ids piece start length"
    )
    chunks_df = tokenize_and_chunk(docs_df, vocabulary_path(file), 64, end_id=2)
    assert rows(chunks_df) == sort_rows(expected_pieces(input_rows, 64, file))


def test_assigns_all_duplicate_chunks_with_skewed_lengths(spark, any_scale):
    input_rows = (
        [(1, 0, 4)] * 200 + [(None, 0, 3)] * 100 + [(n, 0, 3) for n in range(300)]
    )
    chunks_df = spark.createDataFrame(input_rows, "doc_id long, piece int, length long")
    packed_df = assign_sequences(
        with_conflicting_columns(chunks_df, "rank order offset places"), 10
    )
    assert rows(packed_df, "doc_id", "piece", "length") == sort_rows(input_rows)
    assert count_gapless_sequences(packed_df, 10) == 200


def test_rejects_oversized_and_null_chunk_lengths(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 11), (2, 0, None)], "doc_id int, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        assign_sequences(chunks_df, 10)


def test_concatenates_documents_into_sequences(spark):
    docs_df = make_documents(spark, [(1, "a"), (2, "a b"), (3, None)])
    packed_df = assign_sequences(
        tokenize_and_chunk(docs_df, vocabulary_path(TOKENIZER_FILE), 6, 2), 6
    )
    [sequence] = assemble_sequences(packed_df).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [64, 275, 2, 64, 2, 2]
    assert (sequence.doc_ids, sequence.offsets) == ([2, 1, 3], [0, 3, 5])


def test_empty_input_returns_no_sequences(spark):
    chunks_df = tokenize_and_chunk(
        make_documents(spark, []), vocabulary_path(TOKENIZER_FILE), 8, 2
    )
    assert assign_sequences(chunks_df, 8).collect() == []


def test_sample_packing_overhead_is_below_one_percent(spark, sample):
    packed_df = packed_pieces(spark, sample)
    expected = [
        (*c[:4], zlib.crc32(c[4])) for c in expected_pieces(sample_rows(sample), 1024)
    ]
    assert rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert count_gapless_sequences(packed_df, 1024) * 1024 < 1.01 * sum(
        c[3] for c in expected
    )
