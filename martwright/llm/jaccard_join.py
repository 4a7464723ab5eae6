"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Under any global ordering of shingles, two similar sets share a shingle in their prefixes. The join
applies this prefix filter under several orderings and verifies the remaining candidates:

1. Hash order, with extended prefixes. A set that shares too few prefix shingles with all other
   sets combined has no match. This prunes most documents, and identical sets are deduplicated.
2. Ascending frequency. Each shingle has a leader, one of the sets with it in their prefix, and each
   set joins its shingles' leader groups. Boilerplate sorts last, so it generates no candidates.
3. Several random orderings, for each candidate pair in a leader group; see `jaccard_tiles`.

Large leader groups are split into blocks. Sets connected to the leader within their own block are
resolved and are not compared with each other, so the cost for a cluster of near-duplicates is
roughly linear in its size.

Shingles are compared as 64-bit hashes, and whole sets as 128-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.batches import to_list_array, map_texts
from martwright.llm.documents import (
    doc_id_from_key,
    document_key,
    temp_column_name,
    join_results,
)
from martwright.llm.jaccard_tiles import JaccardConfig, Tile
from martwright.llm.shingles import shingle_sets
from martwright.operators.components import connected_components
from martwright.operators.sizing import broadcast_if_small
from martwright.operators.skew import lookup_join, skew_safe_join
from martwright.operators.unions import union_by_name
from martwright.settings import IntSetting
from martwright.storage.workspace import Scratch, materialize

# Target number of sets per block, fewer if the sets are large. A task holds two blocks at a time.
BLOCK_SETS = IntSetting("spark.martwright.llm.blockSets", 256)
_SHINGLES_PER_SET = 2048

_PROFILE_DDL = (
    "digest struct<high: long, low: long>, size long, front array<long>, may_own long"
)
_TILE_DDL = "leader long, set_no long, reaches long, size long"


def near_duplicate_groups(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Texts are compared in full, regardless of length. A text that is null or has no words has no
    shingles and no matches. Repeated rows count as duplicates, and different texts with the same
    id are separate documents. Null ids sort last. Other columns are ignored.
    """
    return _assign_components(docs, similarity).select(
        doc_id_from_key(col("doc")).alias("doc_id"),
        col("size").alias("n_shingles"),
        doc_id_from_key(col("first")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each `near_duplicate_groups` group, with all its columns.

    Ties on id are broken by text hash. Rows with the same id and text are deduplicated.
    """
    duplicates = materialize(
        _assign_components(docs, similarity)
        .groupBy("doc")
        .agg(
            bool_and(col("doc") == col("first")).alias("stays"),
            count("*").alias("rows"),
        )
        .where(~col("stays") | (col("rows") > 1))
    )
    temp_col = temp_column_name()
    flagged = join_results(
        docs, document_key(), duplicates, lambda result: {temp_col: result}
    )
    deduped = flagged.where(col(temp_col).isNull())
    if not duplicates.where("stays").isEmpty():
        deduped = deduped.union(
            flagged.where(col(temp_col)["stays"]).dropDuplicates([temp_col])
        )
    return deduped.drop(temp_col)


def _assign_components(docs: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return each row's key (`doc`), its set's `size` and its component's minimum key (`first`)."""
    profiles, candidates = _screen_candidates(docs, similarity)
    with Scratch(docs.sparkSession) as scratch:
        sets = scratch.keep(_build_candidate_sets(candidates, docs, similarity))
        leader_groups = _assign_leaders(
            scratch.keep(_build_rare_first_prefixes(sets, similarity, scratch)), scratch
        )
        components = connected_components(
            _find_spanning_edges(leader_groups, sets, similarity, scratch)
        )
        members = scratch.keep(
            sets.select("digest", "doc", col("set_no").alias("node")).join(
                broadcast_if_small(components), "node"
            )
        )
        min_keys = scratch.keep(
            members.groupBy("component").agg(F.min("doc").alias("linked"))
        )
        near_matches = lookup_join(members, min_keys, ["component"]).select(
            "digest", "linked"
        )
        exact_matches = (
            profiles.where(col("size") > 0)
            .groupBy("digest")
            .agg(F.min("doc").alias("linked"), count("*").alias("rows"))
            .where(col("rows") > 1)
        )
        min_key = F.min("linked").alias("earliest")
        min_keys = materialize(
            union_by_name(near_matches, exact_matches).groupBy("digest").agg(min_key)
        )
    return lookup_join(profiles, min_keys, ["digest"], "left").select(
        "doc", "size", coalesce("earliest", "doc").alias("first")
    )


def _screen_candidates(
    docs: DataFrame, similarity: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the `digest` and `size` of each row's set, and one `doc` per distinct candidate set."""
    profile = map_texts(
        "text", _PROFILE_DDL, lambda: partial(_profile_shingle_sets, similarity)
    )
    with Scratch(docs.sparkSession) as scratch:
        profiles = scratch.keep(
            docs.select(document_key().alias("doc"), profile.alias("set")).select(
                "doc", "set.*"
            )
        )
        set_hash = col("digest.high")
        unshared_counts = (
            profiles.select(set_hash.alias("owner"), explode("front").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("rival"))
            .where(col("owner") == col("rival"))
            .groupBy("owner")
            .agg(count("*").alias("owned"))
        )
        candidates = (
            profiles.where(col("size") > 0)
            .groupBy("digest", "may_own")
            .agg(F.min("doc").alias("doc"))
            .join(unshared_counts, set_hash == col("owner"), "left")
            .where(coalesce("owned", lit(0)) <= col("may_own"))
        )
        return (
            materialize(profiles.select("doc", "digest", "size")),
            materialize(candidates.select("doc", "digest")),
        )


def _profile_shingle_sets(similarity: JaccardConfig, texts: pa.Array) -> pa.StructArray:
    """Compute each set's digest, size, extended prefix (`front`) and pruning bound (`may_own`).

    A set with a match has at most `may_own` prefix shingles that appear in no other set's prefix:
    if both prefixes of a matching pair are extended by n - 1 shingles, they share n. A matching set
    is at least as large as the minimum overlap, which gives a lower bound on its prefix extension.
    """

    def prefix_extension(size: np.ndarray) -> np.ndarray:
        return size // 16 + 8

    sets = shingle_sets(texts, similarity.words)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    min_overlap = similarity.least_overlap(sizes)
    prefix_sizes = np.minimum(
        sizes, similarity.prefix_size(sizes) + prefix_extension(sizes)
    )
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(shingles) for shingles in sets), "<i8"
    )
    return pa.StructArray.from_arrays(
        [
            pa.StructArray.from_arrays([digests[::2], digests[1::2]], ["high", "low"]),
            sizes,
            to_list_array(
                [shingles[:length] for shingles, length in zip(sets, prefix_sizes)]
            ),
            prefix_sizes - np.minimum(min_overlap, prefix_extension(min_overlap) + 1),
        ],
        ["digest", "size", "front", "may_own"],
    )


def _build_candidate_sets(
    candidates: DataFrame, docs: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> pa.ListArray:
        return to_list_array(shingle_sets(texts, similarity.words))

    shingles = map_texts("text", "array<long>", lambda: compute_shingles).alias(
        "shingles"
    )
    return (
        docs.select(document_key().alias("doc"), "text")
        .join(broadcast_if_small(candidates), "doc")
        .dropDuplicates(["doc"])
        .select("doc", "digest", shingles)
        .withColumn("set_no", monotonically_increasing_id())
    )


def _build_rare_first_prefixes(
    sets: DataFrame, similarity: JaccardConfig, scratch: Scratch
) -> DataFrame:
    """Build each set's `prefix`, ordering shingles by ascending document frequency, then by hash.

    Shingles unique to a set sort first. They cannot match, so only their count is kept, in `own`.
    """
    size = col("size")
    postings = sets.select(
        "set_no", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    postings = postings.select("set_no", size, explode("shingles").alias("shingle"))
    shared_shingles = scratch.keep(
        postings.groupBy("shingle").count().where(col("count") > 1)
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    remaining_size = (
        size - ceil(size * similarity.percent / 100) + 1 - col("own")
    ).cast("int")
    return (
        skew_safe_join(postings, shared_shingles, ["shingle"])
        .groupBy("set_no", "size")
        .agg(rarest_first.alias("shared"), (size - count("*")).alias("own"))
        .where(remaining_size > 0)
        .select(
            "set_no",
            "size",
            "own",
            F.slice("shared", 1, remaining_size).alias("prefix"),
        )
    )


def _assign_leaders(prefixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (`leader`, `set_no`) assignments where sets with overlapping prefixes share a leader.

    The leader is the set with the fewest unshared shingles, the most central among near-duplicates.
    """
    postings = prefixes.select(
        "set_no", "size", "own", explode("prefix").alias("shingle")
    )
    leader = F.min(struct("own", "set_no"))["set_no"].alias("leader")
    leaders = scratch.keep(
        postings.groupBy("shingle")
        .agg(leader, count("*").alias("sets"))
        .where("sets > 1")
    )
    return scratch.keep(
        skew_safe_join(postings, leaders, ["shingle"])
        .select("leader", "set_no", "size")
        .distinct()
    )


def _find_spanning_edges(
    leader_groups: DataFrame,
    sets: DataFrame,
    similarity: JaccardConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return edges between sets that span each connected component of the similarity graph."""
    is_leader = col("set_no") == col("leader")
    is_unresolved = col("reaches") != col("leader")

    def label_tile(tile: pa.Table) -> pa.Table:
        return _propagate_labels(similarity, tile)

    def compare_within_tiles(assignments: DataFrame) -> DataFrame:
        set_ids = scratch.keep(assignments.select("set_no").distinct())
        tile_sets = lookup_join(
            sets.select("set_no", "shingles"), set_ids, ["set_no"], "left_semi"
        )
        with_shingles = skew_safe_join(assignments, tile_sets, ["set_no"])
        tiles = with_shingles.select("leader", "tile", "set_no", "reaches", "shingles")
        return scratch.keep(
            tiles.groupBy("leader", "tile").applyInArrow(label_tile, _TILE_DDL)
        )

    block_counts = scratch.keep(
        leader_groups.groupBy("leader").agg(_block_count(sets, lit(True)).alias("all"))
    )
    first_pass_tiles = when(is_leader, _all_blocks("all")).otherwise(
        array(_assigned_block("all"))
    )
    first_pass = compare_within_tiles(
        lookup_join(leader_groups, block_counts, ["leader"])
        .withColumn("tile", explode(first_pass_tiles))
        .withColumn("reaches", col("set_no"))
    )
    unresolved_groups = scratch.keep(
        first_pass.groupBy("leader")
        .agg(
            _block_count(sets, is_unresolved).alias("open"),
            _block_count(sets, ~is_unresolved).alias("settled"),
        )
        .where(col("open") > 0)
        .join(broadcast_if_small(block_counts).where(col("all") > 1), "leader")
    )
    if unresolved_groups.isEmpty():
        return first_pass.select("set_no", "reaches")

    # Pair each unresolved block with every block in its group. Resolved blocks have negative ids.
    block_id = when(is_unresolved, _assigned_block("open")).otherwise(
        -1 - _assigned_block("settled")
    )
    paired_blocks = sequence(
        when(is_unresolved, -col("settled")).otherwise(0), col("open") - 1
    )
    second_pass_tiles = transform(
        paired_blocks, lambda other: sort_array(array(block_id, other))
    )
    second_pass = compare_within_tiles(
        lookup_join(
            first_pass.where(~is_leader), unresolved_groups, ["leader"]
        ).withColumn("tile", explode(second_pass_tiles))
    )
    return union_by_name(first_pass, second_pass).select("set_no", "reaches")


def _block_count(sets: DataFrame, condition: Column) -> Column:
    """Return the number of blocks needed for the sets in a group that satisfy `condition`."""
    weight = when(
        condition, greatest(col("size") / _SHINGLES_PER_SET, lit(1))
    ).otherwise(0)
    return ceil(F.sum(weight) / BLOCK_SETS.value(sets.sparkSession))


def _assigned_block(block_count_col: str) -> Column:
    return pmod(xxhash64("set_no"), col(block_count_col))


def _all_blocks(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _propagate_labels(similarity: JaccardConfig, tile: pa.Table) -> pa.Table:
    """Update each set's `reaches` label to the leader if connected, else its component's minimum."""
    leader = tile["leader"][0].as_py()
    initial_labels = tile["reaches"].to_numpy()
    shingles = tile["shingles"].combine_chunks()
    labels = Tile(shingles, similarity).components(
        np.where(initial_labels == leader, -1, initial_labels)
    )
    return pa.table(
        {
            "leader": tile["leader"],
            "set_no": tile["set_no"],
            "reaches": np.where(labels < 0, leader, labels),
            "size": shingles.value_lengths().cast(pa.int64()),
        }
    )
