"""Connected components for graphs with arbitrarily long paths and high-degree nodes.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which converge in roughly log(path length) iterations and never
increase the edge count. Before each iteration, every task contracts its local subgraph.
Edges are range-partitioned by ID, so connected nodes with nearby IDs are merged in one step.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from martwright.operators.skew import skew_safe_join
from martwright.operators.unions import union_by_name
from martwright.settings import IntSetting
from martwright.storage.workspace import Scratch, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate limit on edges per task, since contraction loads the whole partition into memory.
EDGES_PER_TASK = IntSetting("spark.martwright.edgesPerTask", 500_000)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the smallest node ID in it.

    `input_edges` has two string or two integer columns. Edge direction and duplicates are ignored.
    Nodes that only have self-loops are excluded.
    """
    src, dst = input_edges.columns
    edges = input_edges.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    with Scratch(input_edges.sparkSession) as scratch:
        edges = _contract_edges(edges, scratch)
        while not _is_star_forest(edges):
            edges = _contract_edges(
                _small_star(scratch.keep(_large_star(edges))), scratch
            )
        roots = edges.select(col("parent").alias("node"), "parent").distinct()
        return materialize(
            union_by_name(edges, roots).withColumnRenamed("parent", "component")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = union_by_name(
        edges.select("node", lit(1).alias("parents")),
        edges.select(col("parent").alias("node"), lit(0).alias("parents")),
    )
    return (
        endpoints.groupBy("node")
        .agg(F.sum("parents").alias("parents"), count("*").alias("edges"))
        .where((col("parents") > 0) & (col("edges") > 1))
        .isEmpty()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return (
        skew_safe_join(edges, grandparents, ["parent"], "left")
        .select("node", coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and attach its other parents to that one."""
    is_min_parent = col("parent") == col("least")
    return skew_safe_join(edges, _get_min_parents(edges), ["node"]).select(
        when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
        col("least").alias("parent"),
    )


def _contract_edges(edges: DataFrame, scratch: Scratch) -> DataFrame:
    edges = scratch.keep(edges.distinct())
    num_partitions = 1 + edges.count() // EDGES_PER_TASK.value(edges.sparkSession)
    partitioned_edges = edges.repartitionByRange(num_partitions, "parent", "node")
    return scratch.keep(partitioned_edges.mapInArrow(_contract_partition, edges.schema))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its smallest reachable node."""
    batch_list = list(batches)
    if not batch_list:
        return
    edges = pa.Table.from_batches(batch_list)
    node_ids = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[name], node_ids).to_numpy() for name in ("node", "parent")
    )
    roots = find_min_reachable_nodes(len(node_ids), src, dst)
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    yield pa.record_batch(
        {"node": node_ids.take(non_roots), "parent": node_ids.take(roots[non_roots])}
    )


def find_min_reachable_nodes(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node, given zero-based edge endpoints."""
    parents = np.arange(num_nodes)
    while (is_unmerged := parents[src] != parents[dst]).any():
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents
