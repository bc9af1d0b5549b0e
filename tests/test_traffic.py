"""Test order sampling, approximate aggregates and graph searches against exact results and synthetic patterns."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from fractions import Fraction
from itertools import combinations, islice

import pytest

from ringwatch.operators import sketches
from ringwatch.operators.collusion import CollusionRule, find_collusion_groups
from ringwatch.operators.orders import edge_sample
from ringwatch.operators.similarity import find_similar_seller_pairs
from ringwatch.queries import orders as queries
from ringwatch.queries.shared_sql import RISK_CTE
from ringwatch.operators.skew import tiled_join
from ringwatch.runtime.limits import TILE_ROWS
from ringwatch.runtime.literals import create_local_df
from ringwatch.runtime.scratch import materialize
from ringwatch.sources.tables import Marketplace
from tests.builders import (
    generate_edge_case_tables,
    make_edge_df,
    make_input_df,
    collect_sorted_rows,
)
from tests.comparison import connect_duckdb

COMPLETE_ORDERS_SQL = "(FROM seller_orders WHERE source_node_id IS NOT NULL AND target_node_id IS NOT NULL)"


@pytest.fixture(scope="module")
def largest(sample_data):
    return str(sample_data / "sf0.1")


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_edge_sample_is_subset_of_input_and_independent_of_row_order(spark):
    rows = generate_edge_case_tables()["seller_orders"]
    orders_df = make_input_df(spark, "seller_orders", rows)
    sampled_rows = collect_sorted_rows(edge_sample(orders_df))
    all_rows = collect_sorted_rows(
        orders_df, "source_node_id", "target_node_id", "order_value"
    )
    assert len(sampled_rows) == 300 and Counter(sampled_rows) <= Counter(all_rows)
    assert (
        collect_sorted_rows(
            edge_sample(
                make_input_df(spark, "seller_orders", rows[::-1]).repartition(3)
            )
        )
        == sampled_rows
    )
    assert collect_sorted_rows(edge_sample(orders_df, 10_000)) == all_rows


def test_approx_warehouse_degree_is_within_tolerance_and_ignores_duplicates(
    spark, largest
):
    exact = connect_duckdb(largest).sql(
        f"SELECT target_node_id, count(*), count(DISTINCT source_node_id) FROM {COMPLETE_ORDERS_SQL} GROUP BY 1 ORDER BY 1"
    )
    actual_rows = collect_sorted_rows(queries.approx_warehouse_degree(spark, largest))
    for row, expected in zip(actual_rows, exact.fetchall(), strict=True):
        assert row[:2] == expected[:2] and close(row[2], expected[2])
    orders_df = Marketplace(spark, largest).orders
    baseline_df, duplicated_df = [
        sketches.approx_warehouse_degree(df, 6)
        for df in (orders_df, orders_df.union(orders_df).repartition(5))
    ]
    assert collect_sorted_rows(baseline_df.drop("order_count")) == collect_sorted_rows(
        duplicated_df.drop("order_count")
    )


def test_approx_graph_growth_deduplicates_edges_across_days(spark, largest):
    exact = connect_duckdb(largest).sql(
        f"""
        WITH dated AS (SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS day FROM {COMPLETE_ORDERS_SQL})
        SELECT days.day, count(*), count(DISTINCT source_node_id), count(DISTINCT target_node_id),
               count(DISTINCT hash(source_node_id, target_node_id))
        FROM (SELECT DISTINCT day FROM dated) days JOIN dated ON dated.day <= days.day GROUP BY 1 ORDER BY 1"""
    )
    for row, expected in zip(
        collect_sorted_rows(queries.approx_graph_growth(spark, largest)),
        exact.fetchall(),
        strict=True,
    ):
        assert row[:2] == expected[:2] and all(map(close, row[2:], expected[2:]))


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, largest):
    exact = connect_duckdb(largest).sql(
        f"""
        WITH {RISK_CTE}
        SELECT platform, risk_level, list(order_value ORDER BY order_value)
        FROM seller_orders JOIN risk ON source_node_id = node_id
        WHERE platform IS NOT NULL AND order_value IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    )
    actual_rows = collect_sorted_rows(
        queries.approx_order_value_quantiles(spark, largest)
    )
    for row, (platform, risk_level, values) in zip(
        actual_rows, exact.fetchall(), strict=True
    ):
        assert row[:3] == (platform, risk_level, len(values))
        for value, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize(("similarity", "shared"), [("0.75", 3), ("0.3", 1)])
def test_similarity_join_matches_brute_force_jaccard(either, similarity, shared):
    rng = random.Random(0)
    neighbors = {
        seller: {0, *rng.sample(range(8), rng.randrange(6))} for seller in range(50)
    }
    neighbors.update({100: set(range(200)), 101: set(range(150)), 102: set(range(149))})
    expected = [
        (
            a,
            b,
            len(neighbors[a] & neighbors[b]),
            len(neighbors[a] & neighbors[b]) / len(neighbors[a] | neighbors[b]),
        )
        for a, b in combinations(neighbors, 2)
        if len(neighbors[a] & neighbors[b])
        >= max(shared, Fraction(similarity) * len(neighbors[a] | neighbors[b]))
    ]
    edges_df = make_edge_df(
        either,
        [
            (seller, warehouse)
            for seller, warehouses in neighbors.items()
            for warehouse in warehouses
        ],
    )
    assert (
        collect_sorted_rows(
            find_similar_seller_pairs(edges_df, float(similarity), shared)
        )
        == expected
    )


def collect_groups_by_rank(groups_df):
    groups = {}
    for rank, node_type, node_id in collect_sorted_rows(
        groups_df, "group_rank", "node_type", "node_id"
    ):
        groups.setdefault(rank, {"seller": [], "warehouse": []})[node_type].append(
            node_id
        )
    return [
        (nodes_by_type["seller"], nodes_by_type["warehouse"])
        for nodes_by_type in groups.values()
    ]


def test_collusion_groups_of_varied_sizes_outrank_popular_routes_and_exclude_non_members_and_rings(
    either,
):
    rng = random.Random(0)
    seller_ids = iter(range(3000))
    warehouse_ids = iter(range(5000, 5600))
    order_counts = Counter(
        (rng.randrange(3000), rng.randrange(5000, 5600)) for _ in range(30_000)
    )
    group_sizes = [
        (5, 3),
        (20, 3),
        (21, 3),
        (5, 7),
        (5, 11),
        (5, 2),
        (60, 4),
        (3, 35),
        (4, 2),
        (80, 2),
    ]
    *expected_groups, single_entity_group, popular_route = [
        (list(islice(seller_ids, n)), list(islice(warehouse_ids, m)))
        for n, m in group_sizes
    ]
    expected_groups.append(
        (
            [expected_groups[0][0][-1], *islice(seller_ids, 3)],
            list(islice(warehouse_ids, 2)),
        )
    )
    for sellers, warehouses in (*expected_groups, single_entity_group, popular_route):
        order_counts.update(
            {(seller, warehouse): 40 for seller in sellers for warehouse in warehouses}
        )
    order_counts.update(
        {
            (non_member, warehouse): 3
            for non_member in islice(seller_ids, 16)
            for warehouse in expected_groups[5][1]
        }
    )
    rows = [(*edge, count) for edge, count in order_counts.items()]
    edges_df = create_local_df(
        either, rows, "source_node_id long, target_node_id long, order_count long"
    )
    rings_df = create_local_df(
        either,
        [(seller, single_entity_group[0][0]) for seller in single_entity_group[0]],
        "node_id long, wcc_entity long",
    )
    *top_groups, last_group = collect_groups_by_rank(
        find_collusion_groups(materialize(edges_df).rows, rings_df)
    )
    assert (sorted(top_groups), last_group) == (sorted(expected_groups), popular_route)


def test_seller_in_every_group_does_not_cause_join_fan_out(spark, monkeypatch):
    session, join_row_counts = spark.newSession(), []
    session.conf.set(TILE_ROWS.setting, "50")

    def spy_tiled_join(*args):
        joined_df = tiled_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr("ringwatch.operators.collusion.tiled_join", spy_tiled_join)
    expected_groups = [
        ([0, 1, *range(10 * n, 10 * n + 3)], [10 * n, 10 * n + 1])
        for n in range(1, 101)
    ]
    rows = [
        (seller, warehouse, 10)
        for sellers, warehouses in expected_groups
        for seller in sellers
        for warehouse in warehouses
    ]
    rows.append((5000, 5000, 100_000))
    edges_df = create_local_df(
        session, rows, "source_node_id long, target_node_id long, order_count long"
    )
    rings_df = create_local_df(session, [], "node_id long, wcc_entity long")
    # Sellers 0 and 1 ship to every group's warehouses, so each group accounts for only 100 of its sellers' 4,060 orders.
    groups_df = find_collusion_groups(
        materialize(edges_df).rows, rings_df, CollusionRule(min_seller_share=0.02)
    )
    assert sorted(collect_groups_by_rank(groups_df)) == expected_groups
    assert max(join_row_counts) <= len(rows)


def test_detects_overlapping_collusion_groups_that_dominate_a_channel(
    spark, sample_data
):
    groups = collect_groups_by_rank(
        queries.channel_collusion_groups(spark, str(sample_data / "sf0.001"))
    )
    assert sorted(
        (len(sellers), len(warehouses)) for sellers, warehouses in groups
    ) == [(4, 7), (6, 4), (8, 3)]
