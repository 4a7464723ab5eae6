"""Cosine nearest-neighbour search using a few stable projections (Sun et al., "SRS", 2014).

Unit vectors are projected onto a few Gaussian directions. A projected squared distance is the true
one times a chi-square variable. A search reads points from a kd-tree in shells of increasing
projected distance and computes their exact cosine. It stops once any point closer than its k-th
best would have been found with the requested confidence. Searches are batched as matrix operations.

The upper levels of the tree partition the rows into cells, and each task builds the lower levels
for one block of a cell. A query searches its own cell first, then only the other cells that the
stopping condition cannot prune.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from martwright.llm.batches import to_list_array
from martwright.llm.documents import hash128
from martwright.llm.kd_tree import KdTree, ShellSearch
from martwright.operators.unions import union_by_name
from martwright.storage.workspace import Scratch, materialize

_LEAF_POINTS = 512
_SAMPLES_PER_CELL = 512
# Queries are searched in batches, each doubling its squared radius from one shell to the next.
_QUERIES_PER_BATCH = 128
_SHELL_GROWTH = 2
# Upper bound on the floating-point error in a cosine.
_ROUNDING_TOLERANCE = 1e-12
_RESULT_SCHEMA = pa.schema(
    dict(
        query_no=pa.int64(), query_id=pa.int64(), vec_id=pa.int64(), score=pa.float64()
    )
)
_RESULT_DDL = "query_no long, query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ProjectedSearch:
    """Search settings. Each true neighbour is found with probability `confidence`; 1 is exact.

    Cell boundaries are fitted on at most `sample_rows` vectors, but every row is indexed. A task
    holds about `block_rows` indexed vectors and the same number of queries.
    """

    projections: int = 16
    confidence: float = 0.98
    sample_rows: int = 50_000
    block_rows: int = 16_384
    seed: int = 1


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: ProjectedSearch = ProjectedSearch(),
) -> DataFrame:
    """Return the `k` nearest vectors found per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the cosine
    similarity in double precision, and ties go to the smaller id. A query never matches its own id.

    Rows are skipped if their id is null, or if their vector is null, zero, has a null or
    non-finite component, or differs from the most common dimension of the indexed vectors.
    Duplicate rows count once, and an id with several vectors gets its best score.
    """
    if k < 1 or not 0 < config.confidence <= 1:
        raise ValueError("k must be positive, and confidence above 0 and at most 1")
    with Scratch(vectors.sparkSession) as scratch:
        valid_vectors = _filter_valid_vectors(vectors)
        dim_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
        dim, count = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        valid_vectors, valid_queries = (
            df.where(size("embedding") == dim)
            for df in (valid_vectors, _filter_valid_vectors(queries))
        )

        space = _ProjectedSpace(dim, config)
        num_cells = ceil(count / config.block_rows)
        sample_size = min(config.sample_rows, num_cells * _SAMPLES_PER_CELL)
        sample = valid_vectors.where(_sampling_hash() * count <= sample_size).limit(
            sample_size
        )
        points = space.project(sample.toArrow()["embedding"].combine_chunks())
        router = KdTree(points, max(min(num_cells, len(points)) - 1, 0).bit_length())
        router.forget_points()

        @arrow_udf("int")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(router.leaves_of(space.project(embeddings)))

        @arrow_udf("array<int>")
        def find_nearby_cells(embeddings: pa.Array, thresholds: pa.Array) -> pa.Array:
            searches = zip(
                space.project(embeddings), space.reach(thresholds.to_numpy())
            )
            return to_list_array(
                [router.leaves_near(point, radius) for point, radius in searches]
            )

        # Among identical vectors, only the k + 1 smallest ids can be in any query's top k.
        copy_no = dense_rank().over(
            Window.partitionBy("hash.high", "hash.low").orderBy("vec_id")
        )
        indexed = scratch.keep(
            valid_vectors.withColumn("cell", assign_cell("embedding"))
            .distinct()
            .withColumn("hash", hash128(col("embedding")))
            .withColumn("copy_no", copy_no)
            .where(col("copy_no") <= k + 1)
            .select("vec_id", "embedding", "cell")
        )

        def run_search(probes: DataFrame) -> DataFrame:
            return _search_cells(
                indexed, probes, partial(_search_block, space, k), config
            )

        no_threshold = lit(-np.inf)
        primary_probes = scratch.keep(
            valid_queries.withColumns(
                {"cell": assign_cell("embedding"), "bar": no_threshold}
            )
            .distinct()
            .withColumn("query_no", monotonically_increasing_id())
        )
        primary_hits = scratch.keep(_best(run_search(primary_probes), "query_no", k))
        thresholds = primary_hits.where(col("rank") == k).select("query_no", "score")
        secondary_probes = scratch.keep(
            primary_probes.join(thresholds, "query_no", "left")
            .withColumn("bar", coalesce("score", no_threshold))
            .withColumn(
                "cell", array_remove(find_nearby_cells("embedding", "bar"), col("cell"))
            )
        )
        secondary_hits = run_search(
            secondary_probes.withColumn("cell", explode("cell"))
        )
        scores = (
            union_by_name(primary_hits, secondary_hits)
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        nearest = _best(scores, "query_id", k)
        return materialize(nearest.select("query_id", "rank", "vec_id", "score"))


def recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the `exact` neighbours (from a confidence-1 search) in `results`."""
    total = exact.count()
    hits = exact.join(results, ["query_id", "vec_id"], "left_semi").count()
    return hits / total if total else 1.0


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the inverse CDF of the chi-square distribution at `probability`."""
    if probability >= 1:
        return np.inf

    def cdf(value: float) -> float:
        shapes = (degrees / 2 + n for n in range(200 + int(value)))
        return sum(
            exp(shape * log(value / 2) - value / 2 - lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class _ProjectedSpace:
    """A Gaussian random projection and its stopping condition."""

    def __init__(self, dim: int, config: ProjectedSearch):
        rng = np.random.default_rng(config.seed)
        self._directions = rng.normal(size=(dim, config.projections))
        self._quantile = chi_square_quantile(config.confidence, config.projections)

    def unpack(self, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings as a matrix of row vectors, along with their norms."""
        rows = (
            embeddings.flatten()
            .to_numpy()
            .reshape(-1, len(self._directions))
            .astype(float)
        )
        return rows, np.sqrt((rows * rows).sum(axis=1))

    def project(self, embeddings: pa.Array) -> np.ndarray:
        rows, norms = self.unpack(embeddings)
        return rows / norms[:, None] @ self._directions

    def reach(self, cosines: np.ndarray) -> np.ndarray:
        """Convert cosines to squared search radii in projected space at the chosen confidence."""
        # The tolerance stops rounding errors from excluding vectors in the query's own direction.
        return self._quantile * (np.maximum(2 - 2 * cosines, 0) + _ROUNDING_TOLERANCE)


@dataclass(frozen=True)
class _Vectors:
    """Vectors stored as matrix `rows`, with their `ids` and `norms`."""

    ids: np.ndarray
    rows: np.ndarray
    norms: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "_Vectors":
        return _Vectors(self.ids[indices], self.rows[indices], self.norms[indices])

    @cached_property
    def units(self) -> np.ndarray:
        return self.rows / self.norms[:, None]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    has_valid_norm = aggregate(
        "embedding",
        lit(0.0),
        lambda acc, x: acc + F.pow(x, 2),
        lambda squared_norm: (squared_norm > 0) & (squared_norm < np.inf),
    )
    with_ids = vectors.select(col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    return with_ids.where(has_valid_norm)


def _sampling_hash() -> Column:
    """Hash each row to a value from 0 to 1 for deterministic sampling."""
    return xxhash64("vec_id", "embedding") / 2.0**64 + 0.5


def _best(scores: DataFrame, query_col: str, k: int) -> DataFrame:
    nearest_first = Window.partitionBy(query_col).orderBy(desc("score"), "vec_id")
    return scores.withColumn("rank", row_number().over(nearest_first)).where(
        col("rank") <= k
    )


def _search_cells(
    indexed: DataFrame,
    probes: DataFrame,
    search_block: partial,
    config: ProjectedSearch,
) -> DataFrame:
    """Run `search_block` on every pair of vector block and query batch within each cell."""

    def count_buckets(side: str) -> Column:
        return F.ceil(count_if(col("side") == side) / config.block_rows).alias(side)

    sides = {"block": indexed, "batch": probes}
    combined = union_by_name(
        *(df.select("cell", lit(side).alias("side")) for side, df in sides.items())
    )
    bucket_counts = combined.groupBy("cell").agg(*map(count_buckets, sides))
    # Safe to broadcast: there are at most twice as many cells as sampled rows.
    active_cells = broadcast(bucket_counts.where(least(*sides) > 0))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replicate_col: str
    ) -> DataFrame:
        return (
            df.join(active_cells, "cell")
            .withColumn(salt_col, pmod(xxhash64("vec_id", "embedding"), col(salt_col)))
            .withColumn(
                replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
            )
        )

    group_keys = "cell", "block", "batch"
    blocks = salt_and_replicate(indexed, "block", "batch").groupBy(*group_keys)
    batches = salt_and_replicate(probes, "batch", "block").groupBy(*group_keys)
    return blocks.cogroup(batches).applyInArrow(search_block, _RESULT_DDL)


def _search_block(
    space: _ProjectedSpace, k: int, block: pa.Table, queries: pa.Table
) -> pa.Table:
    """Find up to k neighbours per query that meet its score threshold (the `bar` column)."""
    block_embeddings, query_embeddings = (
        table["embedding"].combine_chunks() for table in (block, queries)
    )
    tree = KdTree(
        space.project(block_embeddings), (len(block) // _LEAF_POINTS).bit_length()
    )
    indexed = _Vectors(block["vec_id"].to_numpy(), *space.unpack(block_embeddings))[
        tree.numbers
    ]
    query_vectors = _Vectors(
        queries["vec_id"].to_numpy(), *space.unpack(query_embeddings)
    )
    query_nos = queries["query_no"].to_numpy()
    thresholds = queries["bar"].to_numpy()
    centres = space.project(query_embeddings)

    results = {name: [] for name in _RESULT_SCHEMA.names}
    # Sort by leaf, since nearby queries scan the same leaves and verify the same vectors.
    by_leaf = tree.leaves_of(centres).argsort(kind="stable")
    for start in range(0, len(by_leaf), _QUERIES_PER_BATCH):
        batch = by_leaf[start : start + _QUERIES_PER_BATCH]
        search = ShellSearch(tree, centres[batch])
        for query, top_k in zip(
            batch,
            _verify_candidates(
                space, k, search, indexed, query_vectors[batch], thresholds[batch]
            ),
        ):
            results["query_no"] += [query_nos[query]] * len(top_k)
            results["query_id"] += [query_vectors.ids[query]] * len(top_k)
            results["vec_id"] += top_k.keys()
            results["score"] += top_k.values()
    return pa.table(results, schema=_RESULT_SCHEMA)


def _verify_candidates(
    space: _ProjectedSpace,
    k: int,
    search: ShellSearch,
    indexed: _Vectors,
    queries: _Vectors,
    thresholds: np.ndarray,
) -> list[dict[int, float]]:
    """Return each query's top-k scores by id, expanding shells until the stopping condition."""
    top_k: list[dict[int, float]] = [{} for _ in thresholds]
    thresholds, active = thresholds.copy(), np.arange(len(thresholds))
    while True:
        frontier = search.frontier()
        radii = space.reach(thresholds[active])
        is_active = np.isfinite(frontier) & (frontier <= radii)
        if not is_active.any():
            return top_k
        search.keep(is_active)
        active = active[is_active]
        shell = search.take(
            np.minimum(_SHELL_GROWTH * search.next_in_sight(), radii[is_active])
        )

        # A matrix product may round identical vectors differently, so use it only as a prefilter.
        shell_indices = np.flatnonzero(shell.any(axis=0))
        approx_scores = queries.units[active] @ indexed.units[shell_indices].T
        is_candidate = shell.take(shell_indices, axis=1) & (
            approx_scores >= thresholds[active, None] - _ROUNDING_TOLERANCE
        )
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            query = active[i]
            candidates = indexed[shell_indices[is_candidate[i]]]
            dot_products = np.einsum("ij,j->i", candidates.rows, queries.rows[query])
            scores = dot_products / (candidates.norms * queries.norms[query])
            is_match = (scores >= thresholds[query]) & (
                candidates.ids != queries.ids[query]
            )
            top_k[query] = _merge_top_k(
                top_k[query], candidates.ids[is_match], scores[is_match], k
            )
            if len(top_k[query]) == k:
                thresholds[query] = min(top_k[query].values())


def _merge_top_k(
    current: dict[int, float], ids: np.ndarray, scores: np.ndarray, k: int
) -> dict[int, float]:
    """Merge new results into the current top k, keeping the best score for each id."""
    ids = np.append(ids, np.fromiter(current, np.int64))
    scores = np.append(scores, list(current.values()))
    top_k: dict[int, float] = {}
    for i in np.lexsort((ids, -scores)):
        top_k.setdefault(int(ids[i]), float(scores[i]))
        if len(top_k) == k:
            break
    return top_k
