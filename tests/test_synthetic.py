"""Tests for synthetic marketplace data generation and fraud ring injection."""

import pytest

from ringwatch.operators.identity import account_holdings, find_ring_members
from ringwatch.sources.schemas import validate_schema
from ringwatch.sources.synthetic import (
    DELIVERY_DELAY_DISTRIBUTION,
    generate_tables,
    inject_rings,
)
from tests.builders import generate_edge_case_tables, make_input_df, collect_sorted_rows


def test_tables_match_schemas_and_have_referential_integrity(spark):
    tables = generate_tables(spark)
    for name, df in tables.items():
        validate_schema(df.schema, name)
    assert [df.count() for df in tables.values()] == [500, 30, 10_000, 2_000]
    seller_ids, warehouse_ids = [
        set(collect_sorted_rows(tables[name], "node_id"))
        for name in ("sellers", "warehouses")
    ]
    assert seller_ids.isdisjoint(warehouse_ids)
    assert (
        set(collect_sorted_rows(tables["seller_orders"], "source_node_id"))
        == seller_ids
    )
    assert (
        set(collect_sorted_rows(tables["seller_orders"], "target_node_id"))
        == warehouse_ids
    )
    assert (
        set(collect_sorted_rows(tables["logistics"], "source_node_id")) == warehouse_ids
    )


def test_values_follow_expected_distributions(spark):
    tables = generate_tables(spark, n_sellers=50_000, n_orders=50_000)
    seller_stats = (
        tables["sellers"]
        .selectExpr("avg(return_rate)", "stddev(return_rate)", "avg(fraud_flag)")
        .first()
    )
    assert tuple(seller_stats) == pytest.approx((0.2, 0.1206, 0.08), abs=0.005)
    orders_df = tables["seller_orders"]
    order_stats = orders_df.selectExpr(
        "avg(ln(order_value))", "stddev(ln(order_value))", "avg(return_claimed)"
    ).first()
    assert tuple(order_stats) == pytest.approx((8, 1.2, 0.15), abs=0.02)
    delay_frequencies = {
        delay: count / 50_000
        for delay, count in collect_sorted_rows(
            orders_df.groupBy("delivery_delay").count()
        )
    }
    assert delay_frequencies == pytest.approx(DELIVERY_DELAY_DISTRIBUTION, abs=0.01)


def test_generated_rows_depend_on_seed_but_not_parallelism(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    assert collect_sorted_rows(
        generate_tables(spark)["sellers"]
    ) == collect_sorted_rows(generate_tables(other_session)["sellers"])
    assert collect_sorted_rows(
        generate_tables(spark)["sellers"]
    ) != collect_sorted_rows(generate_tables(spark, seed=1)["sellers"])


def test_injected_rings_are_disjoint_flagged_and_detected(spark):
    sellers_df = inject_rings(generate_tables(spark)["sellers"])
    members_df = find_ring_members(account_holdings(sellers_df)).join(
        sellers_df, "node_id"
    )
    assert collect_sorted_rows(members_df, "accounts", "fraud_flag") == [(5, 1)] * 50


def test_inject_rings_updates_all_member_versions_and_preserves_other_data(either):
    sellers_df = make_input_df(
        either, "sellers", generate_edge_case_tables()["sellers"]
    )
    injected_df = inject_rings(sellers_df, n_rings=2, ring_size=3)
    members_df = (
        injected_df.filter("bank_account LIKE 'RING%'").select("node_id").distinct()
    )
    assert members_df.count() == 6
    assert collect_sorted_rows(
        injected_df.drop("bank_account", "fraud_flag")
    ) == collect_sorted_rows(sellers_df.drop("bank_account", "fraud_flag"))
    non_members_df = injected_df.filter(
        "bank_account IS NULL OR bank_account NOT LIKE 'RING%'"
    )
    assert collect_sorted_rows(non_members_df) == collect_sorted_rows(
        sellers_df.join(members_df, "node_id", "left_anti")
    )
