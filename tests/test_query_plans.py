"""Tests that physical plans retain the optimizations needed on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from ringwatch.operators import reports
from ringwatch.operators.scoring import compute_current_risk
from ringwatch.queries.catalog import QUERIES
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace
from tests.builders import (
    make_order,
    collect_sorted_rows,
    seller,
    warehouse,
    write_tables,
)


@pytest.fixture
def plan(spark, sample_data, capsys):
    def explain(query) -> str:
        df = (
            QUERIES[query](spark, str(sample_data / "sf0.001"))
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_read_schema_columns(plan_text):
    return set(
        re.findall(
            r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan_text))
        )
    )


def test_latest_record_lookup_prunes_columns_and_aggregates_before_shuffle(plan):
    plan_text = plan("risk_distribution")
    assert parse_read_schema_columns(plan_text) == {
        "node_id",
        "return_rate",
        "fraud_flag",
        "loaded_at",
    }
    assert "partial_max_by" in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "order_flows",
        "courier_lane_losses",
        "approx_warehouse_degree",
        "flagged_sellers",
    ],
)
def test_query_uses_single_shuffle(plan, name):
    assert len(re.findall(r"\(\d+\) Exchange", plan(name))) == 1


@pytest.mark.parametrize("name", ["top_risk_sellers", "recent_alerts", "edge_sample"])
def test_top_k_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_filters_are_pushed_down_to_scan(spark, sample_data, store, plan):
    assert "GreaterThanOrEqual(alert_time" in plan("alert_digest")
    risk_df = store.replace_table(
        "risk",
        compute_current_risk(Marketplace(spark, str(sample_data / "sf0.001")).sellers),
    )
    assert "In(risk_level, [HIGH,MEDIUM])" in plan(reports.filter_risk_levels(risk_df))
    full_risk_df = risk_df.withColumns(
        {"louvain_community": F.lit(0), "wcc_entity": F.lit(0)}
    )
    plan_text = plan(reports.filter_by_requests(full_risk_df, [("Olmishop", "LOW")]))
    assert "EqualTo(platform,Olmishop), EqualTo(risk_level,LOW)" in plan_text


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("graph_size", 1),
        ("seller_risk_master", 1),
        ("network_view", 2),
        ("warehouse_risk_exposure", 1),
    ],
)
def test_orders_are_scanned_once_per_use_even_without_broadcasts(
    cramped, tmp_path, monkeypatch, name, scans
):
    orders = [make_order(1, 9)] * 30
    data_dir = write_tables(
        tmp_path, sellers=[seller(1)], warehouses=[warehouse(9)], seller_orders=orders
    )
    rows_read = cramped.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    instrumented_df = Marketplace(cramped, data_dir).orders.filter(count_row_udf())
    monkeypatch.setattr(Marketplace, "orders", instrumented_df)
    QUERIES[name](cramped, data_dir).collect()
    assert rows_read.value == scans * len(orders)


def test_accumulated_table_read_reaggregates_only_changed_keys(spark, store, plan):
    for keys_df in (spark.range(1000), spark.range(998, 1002)):
        store.table("totals").accumulate(
            keys_df.withColumn("total", F.lit(1).cast("long")), {"total": "sum"}
        )
    plan_text = plan(store.read("totals"))
    assert len(re.findall(r"\(\d+\) Exchange", plan_text)) == 1
    assert re.search(
        "BroadcastHashJoin LeftAnti.*HashAggregate.*BroadcastHashJoin LeftSemi",
        plan_text,
        re.DOTALL,
    )


def test_accumulated_table_read_with_many_changes_shuffles_once(cramped, plan):
    totals = Store(cramped).table("totals")
    for keys_df in (cramped.range(100), cramped.range(50, 150)):
        totals.accumulate(
            keys_df.withColumn("total", F.lit(1).cast("long")), {"total": "sum"}
        )
    assert len(re.findall(r"\(\d+\) Exchange", plan(totals.read()))) == 1
    assert collect_sorted_rows(totals.read()) == [
        (key, 2 if 50 <= key < 100 else 1) for key in range(150)
    ]


def test_names_per_entity_are_limited_before_shuffle(plan):
    assert re.search(r"row_number\(\), 3, Partial", plan("duplicate_identity_groups"))


@pytest.mark.parametrize(
    "name",
    [
        "risk_kpis",
        "risk_threshold_backtest",
        "daily_orders_by_risk",
        "shared_bank_edges",
    ],
)
def test_query_avoids_cross_joins_and_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan(name))
