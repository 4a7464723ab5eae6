from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.kd_tree import KdTree, ShellSearch
from martwright.llm.neighbours import (
    ProjectedSearch,
    chi_square_quantile,
    nearest_neighbours,
    recall,
)
from martwright.llm.queries import embedding_neighbours
from tests.llm.corpus import sample_rows, with_conflicting_columns
from tests.support.compare import rows

VECTORS_DDL = "vec_id long, embedding array<double>"


def brute_force_neighbours(input_rows, query_stride, k=5):
    ids, vectors = (np.array(column) for column in zip(*sorted(input_rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = (unit_vectors * unit_vectors[query_idx]).sum(axis=1)
        nearest = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        for rank, idx in enumerate(nearest, 1):
            yield int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx])


@pytest.mark.parametrize("count", [0, 3, 3_000])
def test_kd_tree_returns_all_points_in_distance_order(count):
    rng = np.random.default_rng(1)
    points = rng.integers(0, 9, (count, 3)).astype(float)
    query = rng.normal(4, 2, 3)
    tree = KdTree(points, depth=5)
    sq_dists = ((points - query) ** 2).sum(axis=1)
    search = ShellSearch(tree, query[None])
    indices = []
    while np.isfinite(frontier := search.frontier()).all():
        shell_indices = tree.numbers[search.take(frontier)[0]]
        assert sq_dists[shell_indices] == pytest.approx(frontier[0])
        indices += shell_indices.tolist()
    assert sorted(indices) == list(range(count)) and sq_dists[indices] == pytest.approx(
        np.sort(sq_dists)
    )
    nearby_leaves = set(tree.leaves_near(query, 4))
    assert set(tree.leaves_of(points[sq_dists <= 4])) <= nearby_leaves and (
        len(nearby_leaves) < 20 or count < 10
    )


def test_batched_search_tracks_shells_per_query():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2_000, 4))
    centres = rng.normal(size=(9, 4))
    tree = KdTree(points, depth=6)
    sq_dists = ((tree.points - centres[:, None]) ** 2).sum(axis=2)
    search = ShellSearch(tree, centres)
    radii = rng.uniform(0.1, 2, 9)
    assert (search.take(radii) == (sq_dists <= radii[:, None])).all()
    active_mask = np.arange(9) % 2 == 0
    search.keep(active_mask)
    outer_shell = (sq_dists > radii[:, None]) & (sq_dists <= 3 * radii[:, None])
    assert (search.take(3 * radii[active_mask]) == outer_shell[active_mask]).all()
    assert (search.frontier() > 3 * radii[active_mask]).all()


def test_chi_square_quantiles_match_published_tables():
    actual = [chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 6), (0.99, 16))]
    assert actual == pytest.approx([3.841, 5.348, 32.000], abs=1e-3)


def test_full_confidence_search_is_exact_with_many_cells_and_skewed_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1_200, 12))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(0, 1e-3, (200, 12))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(1_200), "embedding": list(vectors)})
    )
    search = ProjectedSearch(confidence=1, sample_rows=100, block_rows=64)
    actual = rows(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id % 7 = 0"), 5, search)
    )
    assert actual == [
        pytest.approx(row)
        for row in brute_force_neighbours(enumerate(vectors.tolist()), 7)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    input_rows = [(0, [1.0, 0.0])] * 2 + [
        (1, [2.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [0.0, 5.0]),
    ]
    input_rows += [
        (2, [0.0, -1.0]),
        (4, None),
        (5, []),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
    ]
    input_rows += [
        (8, [nan, 1.0]),
        (9, [inf, 1.0]),
        (10, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(input_rows, VECTORS_DDL), "cell score rank query_id"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id > 3"), 5
    )
    assert rows(neighbours_df) == [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (0, 3, 3, 0.0)]


def test_empty_input_returns_no_rows(spark):
    vectors_df = spark.createDataFrame([], VECTORS_DDL)
    assert nearest_neighbours(vectors_df, vectors_df, 5).collect() == []


def test_recall_and_scores_on_sample(spark, large_sample):
    expected = list(brute_force_neighbours(sample_rows(large_sample, "embeddings"), 50))
    neighbours_df = embedding_neighbours(spark, large_sample)
    assert rows(neighbours_df, "query_id", "rank") == [row[:2] for row in expected]
    assert (
        recall(neighbours_df, spark.createDataFrame(expected, neighbours_df.schema))
        >= 0.95
    )
    scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }
    for query_id, _, neighbour_id, score in neighbours_df.collect():
        assert score == pytest.approx(
            scores.get((query_id, neighbour_id), score), abs=1e-12
        )
