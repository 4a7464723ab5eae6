"""Tests comparing connected components, frequent pairs and random walks with brute force."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from martwright.operators.components import connected_components
from martwright.operators.pairs import find_frequent_pairs
from martwright.operators.random_walk import compute_stationary_distribution
from martwright.reports.networks import related_order_groups, source_switching_shares
from martwright.storage import materialize
from tests.support.compare import run_reference_sql, rows, to_tuples


def brute_force_components(edges):
    """Map each node to its connected component by merging sets one edge at a time."""
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


def solve_stationary_distribution(transitions, damping):
    """Compute the stationary distribution by solving its linear system directly."""
    nodes = sorted(
        {node for origin, target, _ in transitions for node in (origin, target)}
    )
    n = len(nodes)
    counts = np.zeros((n, n))
    for origin, target, count in transitions:
        counts[nodes.index(origin), nodes.index(target)] = count
    out_weights = counts.sum(axis=1)
    counts[out_weights == 0] = 1
    damped_matrix = damping * counts / counts.sum(axis=1, keepdims=True)
    probabilities = np.linalg.solve(
        np.eye(n) - damped_matrix.T, np.full(n, (1 - damping) / n)
    )
    return list(
        zip(nodes, out_weights, (pytest.approx(p, abs=1e-10) for p in probabilities))
    )


def test_connected_components_on_chain_star_cycle_and_random_edges(spark, large_scale):
    rng = Random(1)
    chain = [f"c{n}" for n in rng.sample(range(400), 400)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"h{n}") for n in range(200)),
        *[("", "🙂"), ("🙂", "￮"), ("￮", ""), ("", "🙂")],
        *(
            (f"r{a}", f"r{b}")
            for a, b in (rng.sample(range(200), 2) for _ in range(90))
        ),
    ]
    result_df = connected_components(
        spark.createDataFrame([*edges, ("self", "self")], ["a", "b"])
    )
    assert rows(result_df) == sorted(
        (node, min(group)) for node, group in brute_force_components(edges).items()
    )


def test_order_groups_follow_edits_and_references_within_project(spark, shop):
    shop.order(9, last_order_id=10, last_increment_id="N10")
    shop.order(10)
    shop.order(11)
    shop.item(1, order_id=11, related_order_increment_id="N10", is_last_edition=0)
    shop.order(10, project="luxe")
    # References to or from the same missing order must not connect two orders.
    for order_id in (20, 21):
        shop.order(order_id, last_order_id=99)
        shop.item(order_id, order_id=order_id, related_order_increment_id="N99")
        shop.item(-order_id, order_id=98, related_order_increment_id=f"N{order_id}")
    assert rows(related_order_groups(spark, shop.deliver())) == [
        ("core", "10", "10", 3),
        ("core", "11", "10", 3),
        ("core", "20", "20", 1),
        ("core", "21", "21", 1),
        ("core", "9", "10", 3),
        ("luxe", "10", "10", 1),
    ]


def test_order_groups_match_brute_force_on_messy_data(spark, messy, any_scale):
    assert rows(related_order_groups(spark, messy)) == brute_force_order_groups(messy)


def test_order_groups_match_brute_force_on_sample_data(spark, sample):
    assert rows(related_order_groups(spark, sample)) == brute_force_order_groups(sample)


def brute_force_order_groups(source_dir):
    orders = run_reference_sql(source_dir, "current_orders").to_pylist()
    nodes = {(order["project"], order["entity_id"]): order for order in orders}
    keys_by_ref = defaultdict(list)
    for key, order in nodes.items():
        keys_by_ref[order["project"], order["last_increment_id"]].append(key)

    edges = [(key, key) for key in nodes]
    edges += [
        (key, (order["project"], order["last_order_id"]))
        for key, order in nodes.items()
    ]
    for item in run_reference_sql(source_dir, "latest_items").to_pylist():
        project, ref = item["project"], item["related_order_increment_id"]
        edges += [
            ((project, item["order_id"]), key)
            for key in keys_by_ref[project, ref]
            if ref
        ]
    groups = brute_force_components(
        edge for edge in edges if all(node in nodes for node in edge)
    )
    return sorted((*key, min(group)[1], len(group)) for key, group in groups.items())


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force_with_large_baskets(
    spark, large_scale, min_baskets
):
    rng = Random(1)
    sizes = [40, 40, 30, 25, 12, 9, *(rng.randint(1, 6) for _ in range(80))]
    baskets = [sorted(map(str, rng.sample(range(45), size))) for size in sizes]
    records = [
        (str(index), item) for index, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    df = materialize(spark.createDataFrame(records, ["basket", "item"]))
    assert rows(find_frequent_pairs(df, min_baskets, block=8)) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_random_walk_converges_with_dangling_nodes_and_cycles(spark, large_scale):
    transitions = [
        ("a", "a", 1),
        ("a", "b", 3),
        ("a", "end", 2),
        ("b", "a", 1),
        ("b", "end", 4),
    ]
    transitions += [("b", f"leaf {n}", 1) for n in range(30)]
    df = spark.createDataFrame(transitions, ["origin", "target", "count"])
    assert rows(
        compute_stationary_distribution(df, 0.85)
    ) == solve_stationary_distribution(transitions, 0.85)


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_source_switching_shares_match_stationary_distribution(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    transitions_sql = """
        SELECT origin, source_medium, count(*)
        FROM (
            SELECT lag(source_medium) OVER (PARTITION BY customer_id ORDER BY order_number) origin,
                   source_medium
            FROM defined WHERE source_medium IS NOT NULL)
        WHERE origin IS NOT NULL
        GROUP BY ALL
    """
    expected = solve_stationary_distribution(
        to_tuples(run_reference_sql(source_dir, "customer_orders", transitions_sql)),
        0.85,
    )
    assert rows(source_switching_shares(spark, source_dir)) == expected
