"""Tests for reports and views, using a risk table small enough to verify by hand."""

import pytest

from ringwatch.operators import communities, reports, rings, views
from ringwatch.operators.identity import shared_bank_edges
from ringwatch.operators.orders import edge_sample
from ringwatch.operators.scoring import seller_risk_master
from ringwatch.runtime.literals import create_local_df
from tests.builders import (
    make_edge_df,
    make_input_df,
    make_order,
    collect_sorted_rows,
    seller,
    warehouse,
)

# Seller 7 is newer than the last graph refresh, so it has no scores.
SELLERS = [
    seller(1, "A", 0.5, 1, seller_name="A name of more than fourteen letters"),
    seller(2, "A", 0.2334, 1, platform="Kirabazo"),
    seller(3, "A", 0.2, 1, seller_name=None),
    seller(4, "B", 0.9, 0, city=None),
    seller(5, "B", 0.9001, 0),
    seller(6, None, None, 0),
    seller(7, None, 0.99, 1),
]
SCORES = [
    (1, 0.15, 0, 1),
    (2, 0.15, 0, 1),
    (3, 0.2, 1, 1),
    (4, 0.15, 1, 4),
    (5, 0.15, 1, 4),
    (6, 0.15, 2, 6),
]


@pytest.fixture
def sellers(spark):
    return make_input_df(spark, "sellers", SELLERS)


@pytest.fixture
def risk(spark, sellers):
    scores_df = create_local_df(
        spark, SCORES, "node_id long, pagerank double, community long, component long"
    )
    return seller_risk_master(sellers, scores_df, scores_df, scores_df)


def ids(df):
    return [node_id for (node_id,) in collect_sorted_rows(df, "node_id")]


def test_unscored_seller_is_kept_as_low_risk_even_if_flagged(risk):
    assert collect_sorted_rows(
        risk.filter("node_id = 7"),
        "pagerank_score",
        "wcc_entity",
        "risk_score",
        "risk_level",
    ) == [(None, None, None, "LOW")]


def test_filters_can_be_disabled(risk):
    assert ids(reports.filter_risk_levels(risk)) == [1, 2, 3, 5]
    assert (
        reports.filter_risk_levels(risk, []).count()
        == reports.filter_risk_table(risk).count()
        == 7
    )
    assert collect_sorted_rows(
        reports.filter_risk_table(risk, "Zentrova", "HIGH"), "risk_score"
    ) == [(68.0,)]
    assert reports.filter_risk_table(risk, level="HIGH").count() == 2


def test_centrality_vs_risk_drops_only_rows_with_nulls_in_required_columns(risk):
    assert ids(reports.centrality_vs_risk(risk)) == [1, 2, 3, 4, 5]
    assert reports.centrality_vs_risk(risk, required=()).count() == 7


def test_rankings_break_ties_by_id_and_sort_null_scores_last(risk):
    assert collect_sorted_rows(reports.rank_sellers(risk), "risk_rank", "node_id") == [
        (rank, rank) for rank in range(1, 8)
    ]
    pagerank_ranking = collect_sorted_rows(
        reports.top_pagerank_sellers(risk), "pagerank_rank", "node_id"
    )
    assert [node_id for _, node_id in pagerank_ranking] == [3, 1, 2, 4, 5, 6]


def test_summary_kpis(risk, sellers):
    assert collect_sorted_rows(shared_bank_edges(sellers)) == [
        (1, 2, "A"),
        (1, 3, "A"),
        (2, 3, "A"),
        (4, 5, "B"),
    ]
    assert collect_sorted_rows(reports.risk_kpis(risk, sellers)) == [(7, 2, 2, 3, 4, 4)]
    assert collect_sorted_rows(reports.last_refreshed(risk)) == [(None,)]


def test_group_reports_exclude_null_group_keys(risk):
    duplicated_unscored_df = risk.union(risk.filter("node_id = 7"))
    assert collect_sorted_rows(
        rings.duplicate_identity_groups(duplicated_unscored_df),
        "wcc_entity",
        "accounts",
        "names",
    ) == [
        (1, 3, "A name of more than fourteen letters | Seller 2"),
        (4, 2, "Seller 4 | Seller 5"),
    ]
    assert collect_sorted_rows(communities.community_risk(risk)) == [
        (0, 2, 64.0, 2, 1),
        (1, 3, 40.0, 0, 2),
        (2, 1, None, 0, 3),
    ]
    assert collect_sorted_rows(
        communities.top_communities(risk), "risk_rank", "avg_risk"
    )[-1] == (3, 0.0)


def test_community_members_are_numbered_consecutively_across_partitions(cramped):
    risk_df = cramped.range(90).selectExpr(
        "id AS node_id", "string(id) AS seller_name", "id DIV 85 AS louvain_community"
    )
    actual = collect_sorted_rows(
        communities.list_community_members(risk_df),
        "node_id",
        "member_no",
        "seller_count",
    )
    assert actual == [
        (node_id, node_id % 85 + 1, 85 if node_id < 85 else 5) for node_id in range(90)
    ]


def test_communities_are_matched_to_predecessors_by_largest_overlap(either):
    previous_df = create_local_df(
        either,
        [(1, 8), (2, 8), (3, 5), (4, 5), (5, 4), (9, 4)],
        "node_id long, community long",
    )
    current_df = create_local_df(
        either,
        [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1), (7, 2)],
        previous_df.schema,
    )
    assert collect_sorted_rows(
        communities.track_communities(previous_df, current_df),
        "node_id",
        "is_new",
        "predecessor",
        "moved",
    ) == [
        (1, False, 8, False),
        (2, False, 8, False),
        (3, False, 8, True),
        (4, False, 4, True),
        (5, False, 4, False),
        (6, True, 4, False),
        (7, True, None, False),
    ]


def test_induced_edges_require_both_endpoints(spark):
    edges_df = make_edge_df(spark, [(0, 1), (0, 1), (1, 5), (5, 0), (None, 1)])
    assert collect_sorted_rows(
        views.get_induced_edges(edges_df, spark.range(3).toDF("node_id"))
    ) == [(0, 1)]


def test_fraud_ring_subgraph_keeps_isolated_flagged_sellers(risk, sellers):
    subgraph = views.fraud_ring_subgraph(risk, sellers)
    short_names = collect_sorted_rows(subgraph.nodes, "node_id", "short_name")
    assert short_names == [
        (1, "A name of more"),
        (2, "Seller 2"),
        (3, None),
        (7, "Seller 7"),
    ]
    assert collect_sorted_rows(subgraph.edges) == [(1, 2), (1, 3), (2, 3)]


def test_top_risk_subgraph_accepts_full_or_sampled_orders(spark, risk):
    warehouses_df = make_input_df(
        spark, "warehouses", [warehouse(1), warehouse(1), warehouse(20)]
    )
    orders_df = make_input_df(
        spark,
        "seller_orders",
        [
            make_order(1, 1),
            make_order(1, 1),
            make_order(2, 1),
            make_order(2, 99),
            make_order(3, 20),
        ],
    )
    subgraph = views.top_risk_subgraph(risk, warehouses_df, orders_df, k=2)
    assert collect_sorted_rows(subgraph.edges, "source_node_id", "target_node_id") == [
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_rows(
        subgraph.nodes.filter("node_type = 'warehouse'"), "node_id", "connections"
    ) == [(1, 2), (20, 0)]
    assert (
        views.top_risk_subgraph(
            risk, warehouses_df, edge_sample(orders_df, 1), k=2
        ).edges.count()
        <= 1
    )
