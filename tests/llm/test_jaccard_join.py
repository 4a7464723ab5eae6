import random
import re
from itertools import combinations

import pytest

from martwright.llm.jaccard_join import (
    BLOCK_SETS,
    drop_near_duplicates,
    near_duplicate_groups,
)
from martwright.llm.jaccard_tiles import JaccardConfig
from martwright.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    make_documents,
    sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support.compare import rows
from tests.support.settings import LARGE_SCALE, overridden


def brute_force_jaccard_groups(input_rows, shingle_size=5, threshold_pct=80):
    shingles = {}
    for doc_id, text in input_rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            b" ".join(tokens[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        min_size, max_size = sorted([len(shingles[left]), len(shingles[right])])
        overlap = 100 * min_size >= threshold_pct * max_size and len(
            shingles[left] & shingles[right]
        )
        if overlap and 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(doc_shingles), min(groups[doc_id]))
        for doc_id, doc_shingles in shingles.items()
    )


def near_duplicate_texts(rng, cluster_sizes):
    """Generate clusters of texts that differ by a few word edits, many with a common footer."""
    footer = words(rng, 12)
    for size in cluster_sizes:
        cluster = [words(rng, rng.randint(20, 120)) + footer * rng.randrange(2)]
        while len(cluster) < size:
            variant = list(rng.choice(cluster[:8]))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + 1] = words(rng, rng.randrange(3), 3)
            cluster.append(variant)
        yield from map(" ".join, cluster)


@pytest.mark.parametrize(
    "similarity, settings",
    [
        (JaccardConfig(), {}),
        (JaccardConfig(), {**LARGE_SCALE, BLOCK_SETS.name: "8"}),
        (JaccardConfig(words=2, percent=93), {BLOCK_SETS.name: "8"}),
    ],
)
def test_clusters_near_threshold_match_brute_force(spark, similarity, settings):
    rng = random.Random(len(settings))
    texts = list(near_duplicate_texts(rng, [150, 40, *[4] * 40, *[1] * 50]))
    input_rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with overridden(spark, settings):
        actual = rows(
            near_duplicate_groups(make_documents(spark, input_rows), similarity)
        )
    assert actual == brute_force_jaccard_groups(
        input_rows, similarity.words, similarity.percent
    )


def test_threshold_is_inclusive_and_compares_full_text(spark):
    rng = random.Random(1)
    doc_a = words(rng, 104)
    doc_b = words(rng, 104)
    long_doc = words(rng, 200_000)
    texts = [
        doc_a,
        doc_a[:84],
        doc_b,
        doc_b[:83],
        long_doc,
        long_doc[30_000:],
        long_doc[:9_000] + long_doc[::-1],
    ]
    groups_df = near_duplicate_groups(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert [group for _, _, group in rows(groups_df)] == [0, 0, 2, 3, 4, 4, 6]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two words"),
    (5, " two\tWORDS\r"),
    (6, "two"),
]
EDGE_CASE_ROWS += [
    (7, "É"),
    (8, "é"),
    (None, "two"),
    (None, "alone"),
    (9, "a\u00a0b"),
    (9, "a\u00a0b"),
]
EDGE_CASE_ROWS += [(9, "two words")]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "doc set size digest component_id"
    )
    assert rows(near_duplicate_groups(docs_df)) == [
        (None, 1, None),
        (None, 1, 6),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
        (9, 1, 4),
        (9, 1, 9),
        (9, 1, 9),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "doc stays rows first"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id") == [(n,) for n in (None, 1, 2, 3, 4, 6, 7, 8, 9)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample):
    assert rows(near_duplicate_components(spark, sample)) == brute_force_jaccard_groups(
        sample_rows(sample)
    )
