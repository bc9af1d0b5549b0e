"""Tests for the tables that batch jobs write to the store, including after reruns and failures."""

from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringwatch.functions.risk import RiskPolicy
from ringwatch.graph.projection import UNDIRECTED
from ringwatch.operators.alerts import alert_digest, has_new_high_risk
from ringwatch.plans import alerting, dashboards, graph_tables, loading, scores, serving
from ringwatch.queries.catalog import QUERIES
from ringwatch.runtime import files
from ringwatch.sources.schemas import BASE_TABLES, SchemaMismatchError
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace
from tests.builders import (
    generate_edge_case_tables,
    make_timestamp,
    make_input_df,
    collect_sorted_rows,
    seller,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Marketplace(
        spark,
        write_tables(tmp_path_factory.mktemp("input"), **generate_edge_case_tables()),
    )


@pytest.fixture(scope="module")
def risk(tables):
    return scores.build_risk_master(tables, Store(tables.spark))


def test_loaded_tables_match_delivered_rows(spark, tables, store):
    for period in ({"before": make_timestamp(31)}, {"since": make_timestamp(31)}):
        loading.load_delivery(Marketplace(spark, tables.folder, **period), store)
    for name in BASE_TABLES:
        assert collect_sorted_rows(store.read(name)) == collect_sorted_rows(
            tables.table(name)
        )


@pytest.mark.parametrize("step", ["create_text", "move"])
def test_load_is_idempotent_after_partial_failure(
    spark, store, tmp_path, monkeypatch, step
):
    delivery = Marketplace(
        spark,
        write_tables(tmp_path / "delivery", files=2, **generate_edge_case_tables()),
    )
    call_counter = count()
    original_step = getattr(files, step)

    def fail_after_three_calls(*args):
        if next(call_counter) >= 3:
            raise OSError("made-up failure")
        original_step(*args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(files, step, fail_after_three_calls)
        loading.load_delivery(delivery, store)
    reports = [
        loading.load_delivery(delivery, Store(spark, store.root)) for _ in range(2)
    ]
    assert reports == [{name: delivery.table(name).count() for name in BASE_TABLES}] * 2
    assert all(
        collect_sorted_rows(store.read(name))
        == collect_sorted_rows(delivery.table(name))
        for name in BASE_TABLES
    )


def test_same_files_are_loaded_once_per_delivery_id(tables, store):
    for delivery_id in ("monday/1", "tuesday", "monday/1"):
        loading.load_delivery(tables, store, ["warehouses"], delivery_id)
    assert store.read("warehouses").count() == 2 * tables.warehouses.count()


@pytest.mark.parametrize(
    "misfit",
    [{"courier": [1]}, {"carrier": ["x"]}],
    ids=["wrong type", "unknown column"],
)
def test_schema_mismatch_in_one_file_rejects_entire_delivery(
    spark, store, tmp_path, misfit
):
    delivery_dir = write_tables(tmp_path / "delivery", sellers=[seller(1)])
    pq.write_table(
        pa.table(misfit), Path(delivery_dir, "logistics.parquet", "misfit.parquet")
    )
    with pytest.raises(SchemaMismatchError):
        loading.load_delivery(Marketplace(spark, delivery_dir), store)
    assert store.read("sellers").isEmpty()


def test_merge_ignores_stale_and_duplicate_rows(spark, store):
    initial_df = make_input_df(
        spark,
        "sellers",
        [
            seller(1, "A", loaded_at=make_timestamp(5)),
            seller(2, "B", loaded_at=make_timestamp(5)),
        ],
    )
    update_rows = [
        seller(1, None, loaded_at=make_timestamp(6)),
        seller(2, "late", loaded_at=make_timestamp(4)),
        seller(3, "C"),
    ]
    updates_df = make_input_df(spark, "sellers", update_rows)
    versions = [
        loading.merge_sellers(delivery, store)
        for delivery in (initial_df, updates_df, initial_df, updates_df)
    ]
    assert collect_sorted_rows(
        loading.get_sellers_with_merge_outcome(store, versions[0]),
        "node_id",
        "bank_account",
        "outcome",
    ) == [
        (1, None, "updated"),
        (2, "B", "kept"),
        (3, "C", "inserted"),
    ]


def test_union_of_valid_and_quarantined_rows_equals_input(tables, store):
    outputs = loading.validate_edges(tables, store)
    for name in ("seller_orders", "logistics"):
        quarantined_df = (
            outputs[loading.QUARANTINE]
            .filter(f"table_name = '{name}'")
            .select(outputs[name].columns)
        )
        assert collect_sorted_rows(
            outputs[name].union(quarantined_df)
        ) == collect_sorted_rows(tables.table(name))


def test_exports_are_overwritten_on_rerun_and_keep_isolated_nodes(tables, store):
    first_run, second_run = [
        graph_tables.build_graph_tables(tables, store) for _ in range(2)
    ]
    assert all(
        collect_sorted_rows(first_run[name]) == collect_sorted_rows(second_run[name])
        for name in first_run
    )
    nodes_df = graph_tables.export_property_graph(tables, store)["nodes"]
    assert (
        nodes_df.count()
        == first_run["sellers_graph"].count() + first_run["warehouses_graph"].count()
    )


def test_pairs_for_skewed_account_skip_intermediate_materialization(
    spark, store, tmp_path, written
):
    account_holders = [seller(node, "AGENT", flag=1) for node in range(3000)]
    second_account_holders = [
        seller(node, "OTHER", flag=1, loaded_at=make_timestamp(1)) for node in (1, 2)
    ]
    input_dir = write_tables(
        tmp_path / "input", sellers=account_holders + second_account_holders
    )
    pair_count = 3000 * 2999 // 2
    edges_df = QUERIES["project_graph"](spark, input_dir)
    assert collect_sorted_rows(edges_df.groupBy("weight").count()) == [
        (1, 2 * pair_count - 2),
        (2, 2),
    ]
    assert collect_sorted_rows(
        edges_df.filter("weight = 2"), "source_node_id", "target_node_id"
    ) == [(1, 2), (2, 1)]
    row_counts = dict(
        collect_sorted_rows(QUERIES["build_graph_tables"](spark, input_dir))
    )
    assert (
        row_counts["shared_bank_edges"]
        == row_counts["shared_bank_edges_graph"]
        == pair_count + 1
    )
    assert (
        QUERIES["fraud_ring_subgraph"](spark, input_dir).filter("kind = 'edge'").count()
        == pair_count
    )
    assert max(written) == 3002


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("order_graph_pagerank", scores.PAGERANK),
        ("order_graph_communities", scores.COMMUNITIES),
    ],
)
def test_graph_algorithm_stores_only_sellers_and_overwrites_on_rerun(
    spark, tables, store, tmp_path, name, table
):
    QUERIES[name](
        spark, write_tables(tmp_path / "earlier", sellers=[seller(12345)]), store.root
    )
    result_df = QUERIES[name](spark, tables.folder, store.root)
    assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
        result_df.filter("node_type = 'seller'").drop("node_type")
    )


def test_failed_refresh_keeps_previous_scores_and_retries_once(
    spark, tables, store, tmp_path
):
    published = store.table_set(scores.GRAPH_SCORES)
    old_scores = scores.refresh_graph_scores(
        lambda: Marketplace(spark, tables.folder, before=make_timestamp(31)), store
    )
    corrupt_tables = Marketplace(
        spark, write_tables(tmp_path / "broken", sellers=[seller(1)])
    )
    # Simulate a corrupt Parquet file.
    Path(corrupt_tables.folder, "seller_orders.parquet", "torn.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(Exception, match="torn.parquet"):
        scores.refresh_graph_scores(
            iter([corrupt_tables, corrupt_tables, tables]).__next__, store
        )
    assert published.version() == 1
    assert collect_sorted_rows(
        published.read()[scores.ENTITIES]
    ) == collect_sorted_rows(old_scores[scores.ENTITIES])
    new_scores = scores.refresh_graph_scores(
        iter([corrupt_tables, tables]).__next__, store
    )
    assert (
        published.version() == 2
        and new_scores[scores.PAGERANK].count() > old_scores[scores.PAGERANK].count()
    )


def test_undirected_orientation_gives_sellers_different_pageranks(tables, store, risk):
    undirected_df = scores.build_risk_master(
        tables, store, RiskPolicy(orientation=UNDIRECTED)
    )
    assert set(collect_sorted_rows(risk, "pagerank_score")) == {(0.15,)}
    assert len(set(collect_sorted_rows(undirected_df, "pagerank_score"))) > 10
    assert collect_sorted_rows(
        undirected_df, "node_id", "louvain_community"
    ) == collect_sorted_rows(risk, "node_id", "louvain_community")


def test_alerts_are_deduplicated_by_seller_and_null_ids_do_not_suppress_alerts(
    spark, risk, store
):
    (alerted_id,), *unalerted_rows = collect_sorted_rows(
        risk.filter("risk_level = 'HIGH'"), "node_id"
    )
    existing_alerts = [
        {"alert_time": make_timestamp(), "seller_node_id": node}
        for node in (alerted_id, alerted_id, None)
    ]
    store.append_table(
        "fraud_alert_log", make_input_df(spark, "fraud_alert_log", existing_alerts)
    )
    new_alert_counts = [
        alerting.log_new_alerts(df, store, make_timestamp(run))
        for run, df in enumerate([risk, risk.limit(0), risk], 1)
    ]
    assert new_alert_counts == [len(unalerted_rows), 0, 0]
    assert collect_sorted_rows(
        store.read("fraud_alert_log"), "alert_time", "seller_node_id"
    ) == [
        *[(make_timestamp(), node) for node in (alerted_id, alerted_id, None)],
        *[(make_timestamp(1), node) for (node,) in unalerted_rows],
    ]
    assert collect_sorted_rows(
        has_new_high_risk(risk, store.read("fraud_alert_log"))
    ) == [(False,)]


def test_digest_includes_window_start_is_idempotent_and_reports_zero_alerts(
    spark, store
):
    store.append_table(
        "fraud_alert_log",
        make_input_df(spark, "fraud_alert_log", [{"alert_time": make_timestamp()}] * 2),
    )
    for seconds in (600, 600, 601, 601):
        alerting.enqueue_alert_digest(store, make_timestamp(seconds=seconds))
    assert collect_sorted_rows(
        store.read(alerting.DIGEST_OUTBOX), "digest_time", "message"
    ) == [
        (
            make_timestamp(seconds=600),
            "High-risk sellers in system: 2. Check FRAUD_ALERT_LOG for details.",
        ),
        (
            make_timestamp(seconds=601),
            "High-risk sellers in system: 0. Check FRAUD_ALERT_LOG for details.",
        ),
    ]
    assert alert_digest(store.read("fraud_alert_log")).first().alert_count == 0


def test_snapshot_dashboard_tabs_match_headline_kpis(tables, risk, store):
    tabs = dashboards.publish_snapshot_dashboard(risk, tables, store)
    kpis = tabs[dashboards.HEADLINE_KPIS].first()
    counts_by_level = dict(
        collect_sorted_rows(tabs["risk_distribution"], "risk_level", "seller_count")
    )
    assert counts_by_level == {
        "HIGH": kpis.high_risk,
        "MEDIUM": kpis.medium_risk,
        "LOW": kpis.low_risk,
    }
    assert tabs["risk_table"].count() == kpis.total_sellers
    assert (
        tabs["fraud_ring_subgraph"].filter("kind = 'node'").count() == kpis.fraud_count
    )
    assert all("bank_account" not in df.columns for df in tabs.values())


def test_unmatched_requests_report_zero_and_groups_are_ranked_by_fraud_count(
    risk, store
):
    responses = serving.serve_risk_requests(risk, [("All", "All"), ("zentrova", "All")])
    assert responses.counts == {("All", "All"): risk.count(), ("zentrova", "All"): 0}
    assert collect_sorted_rows(responses.rows, "display_rank") == [
        (rank + 1,) for rank in range(risk.count())
    ]
    serving.publish_duplicate_groups(risk, store)
    groups = collect_sorted_rows(
        store.read(serving.DUPLICATE_GROUPS),
        "display_rank",
        "groups_shown",
        "fraud_count",
    )
    sorted_fraud_counts = sorted(
        (fraud_count for *_, fraud_count in groups), reverse=True
    )
    assert (
        groups
        == [
            (rank, len(groups), fraud_count)
            for rank, fraud_count in enumerate(sorted_fraud_counts, 1)
        ]
        and len(set(sorted_fraud_counts)) > 1
    )


def test_investigation_queue_is_overwritten_on_rerun(tables, risk, store):
    full_queue_df = serving.publish_investigation_queue(risk, tables, store)
    serving.publish_investigation_queue(
        risk.filter("risk_level <> 'HIGH'"), tables, store
    )
    assert len(set(collect_sorted_rows(full_queue_df, "action"))) == 2
    assert set(
        collect_sorted_rows(store.read(serving.INVESTIGATION_QUEUE), "action")
    ) == {("Enhanced monitoring",)}


def test_node_degrees_sum_to_exported_edge_count(tables, risk, store):
    network = dashboards.publish_network_view(risk, tables, store)
    edge_count = store.table_set(dashboards.NETWORK_VIEW).row_counts()["edges"]
    degree_totals = collect_sorted_rows(
        network["nodes"].groupBy("node_type").sum("connections")
    )
    assert degree_totals == [("seller", edge_count), ("warehouse", edge_count)]
    assert network["edges"].columns == [
        "source_node_id",
        "target_node_id",
        "total_order_value",
        "order_count",
    ]
