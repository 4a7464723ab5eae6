import random
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from martwright.llm.fingerprints import (
    OrderMinHash,
    signature_to_hex,
    fingerprint,
    signature_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    words,
)
from tests.support.compare import rows


def agreement(left, right, **settings):
    hasher = OrderMinHash(places=4_000, **settings)
    return np.equal(*hasher.signatures(pa.array([left, right])).to_pylist()).mean()


def numbered_kmers(text, k):
    counts = Counter()
    for start in range(len(text) - k + 1):
        counts[kmer := text[start : start + k]] += 1
        yield kmer, counts[kmer]


def test_single_selected_kmer_estimates_weighted_jaccard_similarity():
    rng = random.Random(1)
    left = "".join(rng.choices("abé", k=400))
    right = left[:250] + "a" * 200
    left_kmers = set(numbered_kmers(left, 3))
    right_kmers = set(numbered_kmers(right, 3))
    expected = len(left_kmers & right_kmers) / len(left_kmers | right_kmers)
    assert agreement(left, right, k=3, selected=1) == pytest.approx(expected, abs=0.03)


def test_similarity_of_reordered_kmers_matches_concordant_pair_fraction():
    left = "".join(map(chr, range(0x400, 0x460)))
    right = left[60:] + left[30:60] + left[:30]
    concordant = sum(right.index(a) < right.index(b) for a, b in combinations(left, 2))
    assert agreement(left, right, k=1, selected=1) == 1
    assert agreement(left, right, k=1) == pytest.approx(
        concordant / comb(len(left), 2), abs=0.03
    )


def test_similarity_decreases_with_edit_count():
    rng = random.Random(2)
    text = " ".join(words(rng, 300))

    def apply_random_edits(num_edits):
        positions = set(rng.sample(range(len(text)), num_edits))
        return "".join(
            "#" if pos in positions else char for pos, char in enumerate(text)
        )

    scores = [
        agreement(text, apply_random_edits(num_edits))
        for num_edits in (0, 5, 25, 100, 900)
    ]
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[-1] < 0.01
    )


def test_edge_case_and_long_texts_have_distinct_fingerprints(spark):
    long_text = " ".join(words(random.Random(3), 200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "y",
        "xy",
        long_text,
        long_text[:600_000] + long_text[:600_000:-1],
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (None, "x")]), "print"
    )
    actual = dict(
        docs_df.select("doc_id", signature_to_hex(fingerprint("text"))).collect()
    )
    assert actual[0] == actual[1] == "0" * 512 and actual[None] == actual[3]
    assert len(set(actual.values())) == len(texts) - 1


def test_similarity_is_fraction_of_matching_positions(spark):
    similarity = signature_similarity(lit([1, 2, 3, 4]), lit([1, 3, 2, 5]))
    assert rows(spark.range(1).select(similarity)) == [(0.25,)]


def test_empty_input_returns_no_rows(spark):
    assert make_documents(spark, []).select(fingerprint("text")).collect() == []
