"""Tests for graph projection, PageRank, connected components, k-cores and shortest paths, with and without broadcast joins."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ringwatch.graph.components import (
    compute_component_labels,
    weakly_connected_components,
)
from ringwatch.graph.cores import k_core
from ringwatch.graph.marketplace import build_identity_graph
from ringwatch.graph.metrics import compute_degrees, graph_size
from ringwatch.graph.pagerank import page_rank
from ringwatch.graph.paths import find_nearest_sources
from ringwatch.graph.projection import NATURAL, UNDIRECTED, Relationship, project_graph
from ringwatch.operators.identity import (
    compute_hops_to_flagged_seller,
    resolve_entities,
)
from ringwatch.runtime.literals import create_local_df
from ringwatch.sources.tables import Marketplace
from tests import brute_force
from tests.builders import (
    make_timestamp,
    make_edge_df,
    make_input_df,
    make_homogeneous_graph,
    collect_sorted_rows,
    seller,
    make_bipartite_graph,
)


def generate_random_edges(edge_count, source_count, target_count, seed=0):
    """Generate random edges, skewed so that node 0 is a hub as both source and target."""
    rng = random.Random(seed)
    return [
        tuple(
            rng.randrange(size) * (rng.random() > 0.3)
            for size in (source_count, target_count)
        )
        for _ in range(edge_count)
    ]


def test_projection_merges_parallel_edges_drops_dangling_edges_and_separates_node_types(
    spark,
):
    nodes_df = create_local_df(spark, [(1,), (2,)], "node_id long")
    orders_df = make_edge_df(spark, [(1, 1), (1, 1), (1, 9), (9, 1), (None, 1)])
    graph = project_graph(
        {"seller": nodes_df, "warehouse": nodes_df},
        {"orders": Relationship(orders_df, "seller", "warehouse")},
    )
    assert graph.vertices.select("id").distinct().count() == graph.vertex_count == 4
    assert collect_sorted_rows(graph.edges, "source_type", "weight") == [("seller", 2)]
    assert collect_sorted_rows(graph.undirected().edges, "source_type", "weight") == [
        ("seller", 2),
        ("warehouse", 2),
    ]


@pytest.mark.parametrize("ids", [[(1,), (1,)], [(1,), (None,)]])
def test_projection_rejects_null_or_duplicate_node_keys(spark, ids):
    relationships = {"link": Relationship(make_edge_df(spark, []), "node", "node")}
    with pytest.raises(ValueError, match="null or occur twice"):
        project_graph(
            {"node": create_local_df(spark, ids, "node_id long")}, relationships
        )


def test_size_and_degree_count_distinct_neighbours(spark):
    graph = make_homogeneous_graph(
        spark, [(1, 2), (1, 2), (2, 1), (2, 3), (3, 3)], isolated=[9]
    )
    assert collect_sorted_rows(graph_size(graph)) == [(4, 3)]
    assert collect_sorted_rows(compute_degrees(graph), "node_id", "connections") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (9, 0),
    ]


def test_page_rank_skips_edge_scan_for_node_type_without_incoming_edges(spark):
    graph = make_bipartite_graph(spark, [(1, 8), (1, 9), (2, 9)])
    ranks = page_rank(graph)
    assert dict(collect_sorted_rows(ranks, "node_id", "pagerank")) == pytest.approx(
        {1: 0.15, 2: 0.15, 8: 0.21375, 9: 0.34125}
    )
    assert set(
        ranks.filter(ranks.node_type == graph.node_types[0]).inputFiles()
    ) == set(graph.vertices.inputFiles())


def test_page_rank_matches_hand_computed_values(spark):
    ranks = page_rank(make_bipartite_graph(spark, [(1, 10), (1, 10), (1, 11), (2, 10)]))
    assert dict(collect_sorted_rows(ranks, "node_id", "pagerank")) == pytest.approx(
        {1: 0.15, 2: 0.15, 10: 0.3625, 11: 0.1925}
    )


@pytest.mark.parametrize("orientation", [NATURAL, UNDIRECTED])
def test_page_rank_handles_self_loops_dangling_nodes_and_hubs(cramped, orientation):
    edges = generate_random_edges(150, 30, 40)
    ranks = page_rank(
        make_homogeneous_graph(cramped, edges, range(45), orientation),
        damping=0.7,
        iterations=8,
    )
    directed_edges = edges + [edge[::-1] for edge in edges if orientation == UNDIRECTED]
    expected = brute_force.page_rank(
        dict.fromkeys(range(45), 0.3), directed_edges, 0.7, 8
    )
    assert dict(collect_sorted_rows(ranks, "node_id", "pagerank")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("iterations", [1, 2, 7])
def test_alternating_bipartite_updates_match_synchronous_page_rank(either, iterations):
    edges = [(a, 100 + b) for a, b in generate_random_edges(120, 30, 10)]
    graph = make_bipartite_graph(either, edges, UNDIRECTED)
    ranks = page_rank(graph, iterations=iterations, seeds=F.col("node_id") % 3 == 1)
    base_ranks = {node: 0.15 * (node % 3 == 1) for edge in edges for node in edge}
    expected = brute_force.page_rank(
        base_ranks, edges + [edge[::-1] for edge in edges], iterations=iterations
    )
    assert dict(collect_sorted_rows(ranks, "node_id", "pagerank")) == pytest.approx(
        expected
    )


def test_components_match_brute_force_for_long_chain_star_and_isolated_nodes(either):
    chain = random.Random(0).sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(450, 499)],
        *generate_random_edges(90, 200, 200),
        (-5, -5),
    ]
    expected = brute_force.connected_components(edges, [999])
    actual = collect_sorted_rows(
        weakly_connected_components(make_homogeneous_graph(either, edges, [999])),
        "node_id",
        "component",
        "node_count",
    )
    assert actual == [
        (node, component, list(expected.values()).count(component))
        for node, component in sorted(expected.items())
    ]


def test_stars_of_any_size_contract_in_one_pass(spark, written):
    star_edges_df = spark.range(5000).selectExpr(
        "id AS src", "-1 - bigint(sqrt(id)) AS dst"
    )
    labels = compute_component_labels(star_edges_df, 5000)
    assert labels.rows.select("label").distinct().count() == 71
    assert written == [5071, 0, 5071]


def test_resolved_entities_match_components_of_pairwise_identity_graph(
    spark, sample_data
):
    tables = Marketplace(spark, str(sample_data / "sf0.01"))
    assert collect_sorted_rows(resolve_entities(tables.sellers)) == collect_sorted_rows(
        weakly_connected_components(build_identity_graph(tables)),
        "node_id",
        "component",
        "seller_count",
    )


def test_k_core_handles_cascading_removals(either):
    edges = sorted({(a, 100 + b) for a, b in generate_random_edges(260, 45, 30)})
    core_edges = brute_force.core(edges, 3)
    expected = [
        (node, sum(node in edge for edge in core_edges))
        for node in sorted({endpoint for edge in core_edges for endpoint in edge})
    ]
    assert 20 < len(core_edges) < len(edges)
    assert (
        collect_sorted_rows(
            k_core(make_bipartite_graph(either, edges), 3), "node_id", "core_partners"
        )
        == expected
    )


def test_k_core_peels_long_chain_without_rewriting_edges(spark, written):
    graph = make_homogeneous_graph(
        spark,
        [*combinations(range(30), 2), *[(node, node + 1) for node in range(29, 41)]],
    )
    written.clear()
    assert collect_sorted_rows(k_core(graph, 2), "node_id", "core_partners") == [
        (node, 29) for node in range(30)
    ]
    assert written == list(range(42, 29, -1))


def test_distances_match_brute_force_and_each_member_is_written_once(cramped, written):
    memberships = sorted(set(generate_random_edges(110, 70, 60)))
    sources = [3, 17, 40, 99]
    edges = [(member, f"group {group}") for member, group in memberships]
    paths = [
        (node, distance // 2, source)
        for source in sources
        for node, distance in brute_force.shortest_path_lengths(edges, source).items()
        if distance % 2 == 0
    ]
    expected = {path[0]: path for path in sorted(paths, reverse=True)}
    memberships_df = create_local_df(cramped, memberships, "id long, group long")
    result_df = find_nearest_sources(
        memberships_df,
        len(memberships),
        create_local_df(cramped, zip(sources), "id long"),
    )
    assert collect_sorted_rows(result_df) == sorted(expected.values())
    assert sum(written) == len(expected) > 20


def test_hops_follow_historical_accounts_and_break_ties_by_lowest_seller_id(either):
    chained_sellers = [
        seller(
            node,
            f"A{node + step}",
            flag=int(node in (0, 36)),
            loaded_at=make_timestamp(step),
        )
        for node in range(37)
        for step in (0, 1)
    ]
    other_sellers = [
        seller(50, "B", flag=1),
        seller(50, "B", loaded_at=make_timestamp(1)),
        seller(51, "B"),
        seller(52, None, flag=1),
    ]
    assert collect_sorted_rows(
        compute_hops_to_flagged_seller(
            make_input_df(either, "sellers", chained_sellers + other_sellers)
        )
    ) == [
        *[(node, min(node, 36 - node), 0 if node <= 18 else 36) for node in range(37)],
        (50, None, None),
        (51, None, None),
        (52, 0, 52),
    ]
