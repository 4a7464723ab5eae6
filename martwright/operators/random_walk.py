"""Stationary distribution of a random walk on a weighted graph (PageRank).

Each iteration joins node scores to their outgoing edges and sums the inflow per node. Self-loops
are solved in closed form, so nodes with heavy self-loops do not slow down convergence.
"""

from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from martwright.functions.money import zero_if_null, safe_divide
from martwright.operators.sizing import broadcast_if_small
from martwright.operators.skew import find_hot_keys, salted_join
from martwright.operators.unions import union_by_name
from martwright.storage.workspace import Scratch, materialize

# Convergence threshold for the L1 change per iteration, as a fraction of the total share.
_TOLERANCE = 1e-10


def compute_stationary_distribution(edges: DataFrame, follow: float) -> DataFrame:
    """Return the weighted out-degree (`moves_out`) and stationary probability (`share`) per `node`.

    `edges` has a `count` per `origin` and `target`. `follow` is the damping factor: the
    probability of following an outgoing edge. Otherwise, or if the node has no outgoing edges,
    the walk teleports to a uniformly random node.
    """
    if not 0 <= follow < 1:
        raise ValueError("follow must be at least 0 and below 1")
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        non_loop_edges = edges.where(col("origin") != col("target"))
        hot_keys = find_hot_keys(non_loop_edges, ["origin"])
        state, metrics = _stored(_initialize_state(edges), scratch)
        while metrics["nodes"] and metrics["moved"] > _TOLERANCE * metrics["share"]:
            teleport_share = (metrics["share"] - follow * metrics["walking"]) / metrics[
                "nodes"
            ]
            state, metrics = _stored(
                _run_iteration(state, non_loop_edges, follow, teleport_share, hot_keys),
                scratch,
            )
        share = safe_divide("share", lit(metrics["share"])).alias("share")
        return materialize(state.select("node", "moves_out", share))


def _initialize_state(edges: DataFrame) -> DataFrame:
    self_loops = when(col("origin") == col("target"), col("count")).alias("loops")
    endpoints = union_by_name(
        edges.select(
            col("origin").alias("node"), col("count").alias("moves_out"), self_loops
        ),
        edges.select(col("target").alias("node")),
    )
    return (
        endpoints.groupBy("node")
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in ("moves_out", "loops"))
        )
        .withColumns({"previous": lit(0.0), "share": col("moves_out") + 1.0})
    )


def _stored(state: DataFrame, scratch: Scratch) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the state and return it with the metrics observed during the write."""
    observation = Observation()
    observed = state.observe(
        observation,
        count("*").alias("nodes"),
        F.sum("share").alias("share"),
        F.sum(when(col("moves_out") > 0, col("share"))).alias("walking"),
        F.sum(F.abs(col("share") - col("previous"))).alias("moved"),
    )
    return scratch.keep(observed), observation.get


def _run_iteration(
    state: DataFrame,
    non_loop_edges: DataFrame,
    follow: float,
    teleport_share: float,
    hot_keys: DataFrame | None,
) -> DataFrame:
    share_per_move = (follow * safe_divide("share", "moves_out")).alias("per_move")
    origins = broadcast_if_small(
        state.select(col("node").alias("origin"), share_per_move)
    )
    inflows = salted_join(
        non_loop_edges, origins, ["origin"], "inner", hot_keys, ["target"]
    ).select(
        col("target").alias("node"), (col("per_move") * col("count")).alias("inflow")
    )
    self_loop_prob = follow * zero_if_null(safe_divide("loops", "moves_out"))
    return (
        union_by_name(
            state.withColumns(
                {"previous": col("share"), "inflow": lit(teleport_share)}
            ),
            inflows,
        )
        .groupBy("node")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("moves_out", "loops", "previous", "inflow")
            )
        )
        .withColumn("share", col("inflow") / (1 - self_loop_prob))
    )
