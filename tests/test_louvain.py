"""Tests that Louvain is deterministic, assigns consecutive IDs and reaches modularity close to sequential Louvain."""

import random
from itertools import combinations

import pytest

from ringwatch.graph.louvain import assign_consecutive_ids, louvain
from ringwatch.graph.marketplace import logistics_graph, order_graph
from ringwatch.graph.metrics import modularity_by_group
from ringwatch.runtime.literals import create_local_df
from ringwatch.runtime.scratch import materialize
from ringwatch.sources.tables import Marketplace
from tests import brute_force
from tests.builders import (
    make_homogeneous_graph,
    collect_sorted_rows,
    make_bipartite_graph,
)


def generate_regional_orders(hub_share=0.0, stray_share=0.1, seed=0):
    """Generate order edges for eight regions of 20 sellers and 5 warehouses, redirecting ``hub_share`` of the endpoints to a hub."""
    rng = random.Random(seed)
    edges = []
    for _ in range(3000):
        source = rng.randrange(160)
        target = (
            rng.randrange(40)
            if rng.random() < stray_share
            else source // 20 * 5 + rng.randrange(5)
        )
        edges.append(
            (
                0 if rng.random() < hub_share else source,
                1000 + (0 if rng.random() < hub_share else target),
            )
        )
    return edges


def communities(graph):
    return dict(collect_sorted_rows(louvain(graph), "node_id", "community"))


def assert_modularity_near_sequential(edges, community_by_node):
    sequential_modularity = brute_force.modularity(
        edges, brute_force.sequential_louvain(edges)
    )
    assert (
        brute_force.modularity(edges, community_by_node) >= 0.97 * sequential_modularity
    )


def test_separates_bridged_triangles_and_isolated_nodes(spark):
    graph = make_homogeneous_graph(
        spark, [(1, 2), (2, 3), (1, 3), (4, 5), (5, 6), (4, 6), (3, 4)], isolated=[0, 7]
    )
    communities_df = louvain(graph)
    assert [
        community
        for _, community in collect_sorted_rows(communities_df, "node_id", "community")
    ] == [0, 1, 1, 1, 2, 2, 2, 3]
    contributions = collect_sorted_rows(
        modularity_by_group(graph, communities_df, "community"), "modularity"
    )
    assert sum(contribution for (contribution,) in contributions) == pytest.approx(
        5 / 14
    )


def test_sweep_shuffles_candidate_moves_once(spark, monkeypatch, capsys):
    def explain_and_materialize(df, **metrics):
        if "open_gain" in metrics:
            df.explain()
        return materialize(df, **metrics)

    monkeypatch.setattr("ringwatch.graph.louvain.materialize", explain_and_materialize)
    assert communities(make_homogeneous_graph(spark, [(1, 2), (3, 4)])) == {
        1: 0,
        2: 0,
        3: 1,
        4: 1,
    }
    first_plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert first_plan.count("Exchange hashpartitioning") == 1


def test_disjoint_pairs_converge_without_oscillating(spark):
    actual = communities(
        make_homogeneous_graph(
            spark, [(2 * pair, 2 * pair + 1) for pair in range(1000)]
        )
    )
    assert actual == {node: node // 2 for node in range(2000)}


def test_recovers_planted_communities(either):
    actual = communities(make_bipartite_graph(either, generate_regional_orders()))
    assert actual == {
        node: node // 20 if node < 1000 else (node - 1000) // 5 for node in actual
    }


@pytest.mark.parametrize(
    "shape", [{"hub_share": 1 / 3}, {"stray_share": 1.0}], ids=["hubs", "no structure"]
)
def test_modularity_is_near_sequential_on_skewed_and_random_graphs(spark, shape):
    edges = generate_regional_orders(**shape)
    assert_modularity_near_sequential(
        edges, communities(make_bipartite_graph(spark, edges))
    )


@pytest.mark.parametrize("project", [order_graph, logistics_graph])
def test_modularity_is_near_sequential_on_sample_data(spark, sample_data, project):
    graph = project(Marketplace(spark, str(sample_data / "sf0.01")))
    edges = [
        (src, dst)
        for src, dst, weight in collect_sorted_rows(graph.links, "src", "dst", "weight")
        for _ in range(weight)
    ]
    community_by_node = dict(collect_sorted_rows(louvain(graph), "id", "community"))
    assert_modularity_near_sequential(edges, community_by_node)
    component_by_node = brute_force.connected_components(list(set(edges)))
    assert len(
        {
            (community, component_by_node.get(node, node))
            for node, community in community_by_node.items()
        }
    ) == len(set(community_by_node.values()))


def test_result_is_independent_of_row_order_partitioning_and_size_limits(
    spark, cramped
):
    edges = generate_regional_orders(hub_share=0.2, stray_share=0.6)
    assert communities(make_bipartite_graph(spark, edges)) == communities(
        make_bipartite_graph(cramped, edges[::-1])
    )


def test_modularity_is_near_sequential_on_ring_of_cliques_and_grid(spark):
    ring = [
        (5 * clique + a, (5 * clique + b) % 200)
        for clique in range(40)
        for a, b in [*combinations(range(5), 2), (4, 5)]
    ]
    grid = [
        (node, node + step)
        for node in range(1000, 1400)
        for step in (1, 20)
        if step == 20 or node % 20 < 19
    ]
    assert_modularity_near_sequential(
        ring + grid, communities(make_homogeneous_graph(spark, ring + grid))
    )


def test_raises_if_not_converged_within_max_levels(spark, monkeypatch):
    monkeypatch.setattr("ringwatch.graph.louvain.MAX_LEVELS", 1)
    with pytest.raises(RuntimeError, match="has not settled"):
        louvain(make_bipartite_graph(spark, generate_regional_orders()))


def test_labels_are_renumbered_in_order_of_lowest_node_id(either):
    members = [
        (5, 70),
        (1, 90),
        (2, -3),
        (3, None),
        *[(node, 70) for node in range(10, 40)],
    ]
    actual = dict(
        collect_sorted_rows(
            assign_consecutive_ids(
                create_local_df(either, members, "node_id long, label long"), "label"
            )
        )
    )
    assert actual == {1: 0, 2: 1, 3: None, 5: 2, **dict.fromkeys(range(10, 40), 2)}
