"""Tests for streaming jobs with late, duplicate and replayed data. Jobs restart after each input batch."""

from functools import partial
from pathlib import Path

import pytest

from ringwatch.functions.risk import RiskPolicy
from ringwatch.graph import marketplace
from ringwatch.graph.projection import NATURAL, UNDIRECTED, project_graph
from ringwatch.plans import alerting, scores
from ringwatch.plans.dashboards import LIVE_DASHBOARD
from ringwatch.queries import dashboards, streams, streams_sql
from ringwatch.runtime.literals import create_local_df
from ringwatch.sources.store import Store
from ringwatch.streaming import alerts, identity, orders, risk
from ringwatch.streaming.monitor import run_monitor_cycle
from ringwatch.streaming.sinks import TRIGGER_AVAILABLE_NOW, await_all, capture
from ringwatch.streaming.sources import alerts_stream, orders_stream, sellers_stream
from tests.builders import (
    generate_edge_case_tables,
    make_timestamp,
    append_input_file,
    make_input_df,
    make_order,
    collect_sorted_rows,
    seller,
    warehouse,
    write_tables,
)
from tests.comparison import assert_tables_equal, connect_duckdb

JOBS = [
    (partial(capture, name="seller_orders"), [orders_stream]),
    (orders.start_order_flows, [orders_stream]),
    (orders.start_order_upsert, [orders_stream]),
    (orders.start_order_quarantine, [orders_stream]),
    (orders.start_return_bursts, [orders_stream]),
    (orders.start_high_risk_exposure, [sellers_stream, orders_stream]),
    (identity.start_seller_register, [sellers_stream]),
    (identity.start_shared_bank_edges, [sellers_stream]),
    (identity.start_seller_entities, [sellers_stream]),
    (risk.start_risk_counts, [sellers_stream]),
    (alerts.start_alert_digests, [alerts_stream]),
]

EXPECTED_SQL = {
    orders.ORDER_FLOWS: streams_sql.STREAM_ORDER_FLOWS,
    orders.CURRENT_ORDERS: streams_sql.STREAM_ORDER_UPSERT,
    orders.ORDERS_WITHOUT_ID: "FROM seller_orders WHERE order_id IS NULL",
    orders.HOURLY_RETURNS: streams_sql.STREAM_RETURN_BURSTS,
    orders.HIGH_RISK_EXPOSURE: streams_sql.STREAM_HIGH_RISK_EXPOSURE,
    identity.SELLER_REGISTRY: streams_sql.SELLERS_STREAM,
    identity.BANK_LINKS: streams_sql.STREAM_SHARED_BANK_EDGES,
    identity.SELLER_ENTITIES: streams_sql.STREAM_SELLER_ENTITIES,
    risk.RISK_COUNTS: streams_sql.STREAM_RISK_COUNTS,
    alerts.DIGEST_SERIES: streams_sql.STREAM_ALERT_DIGESTS,
    "seller_orders": "FROM seller_orders",
}
READERS = {
    orders.CURRENT_ORDERS: orders.current_orders,
    orders.HOURLY_RETURNS: orders.return_bursts,
    identity.SELLER_ENTITIES: identity.current_entities,
}


def delete_last_commits(store):
    """Delete each checkpoint's last commit to simulate a crash after the table write, forcing a batch replay."""
    for commits_dir in Path(store.root, "checkpoints").glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def shuffled_run(spark, tmp_path_factory):
    """Run all jobs on three out-of-order batches, replaying the second. Return the store and a DuckDB connection."""
    tables = generate_edge_case_tables(seed=1)
    root = tmp_path_factory.mktemp("streams")
    input_dir = str(root / "inbox")
    for batch_index in range(3):
        write_tables(
            root / "inbox",
            **{name: rows[batch_index::3] for name, rows in tables.items()},
        )
        store = Store(spark, str(root / "store"))
        await_all(
            *[
                job(
                    *[source(spark, input_dir) for source in sources],
                    store,
                    every=TRIGGER_AVAILABLE_NOW,
                )
                for job, sources in JOBS
            ]
        )
        if batch_index == 1:
            delete_last_commits(store)
    return store, connect_duckdb(input_dir)


@pytest.mark.parametrize("table", EXPECTED_SQL)
def test_final_table_is_unaffected_by_arrival_order_and_replays(shuffled_run, table):
    store, connection = shuffled_run
    actual_df = READERS[table](store) if table in READERS else store.read(table)
    assert_tables_equal(actual_df, connection.sql(EXPECTED_SQL[table]).to_arrow_table())


def test_state_store_uses_rocksdb_and_session_config_is_unchanged(spark, shuffled_run):
    store, _ = shuffled_run
    assert (
        "RocksDB"
        in Path(
            store.checkpoint_path(orders.HOURLY_RETURNS), "offsets", "0"
        ).read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that appends rows to an input table and runs a job on all available data."""

    def append_and_run(job, table_name, rows):
        if rows:
            append_input_file(tmp_path, table_name, rows)
        source = sellers_stream if table_name == "sellers" else orders_stream
        await_all(
            job(
                source(spark, str(tmp_path)),
                Store(spark, store.root),
                every=TRIGGER_AVAILABLE_NOW,
            )
        )

    return append_and_run


def publish_scores(store, *rows, orientation=NATURAL):
    scores_df = create_local_df(
        store.spark,
        rows,
        "node_id long, pagerank double, community long, component long",
    )
    store.table_set(scores.GRAPH_SCORES).publish(
        dict.fromkeys(scores.SCORE_SCHEMAS, scores_df), orientation=orientation
    )


def test_late_orders_retract_return_burst_and_corrections_restore_it(feed, store):
    def make_orders(order_numbers, return_claimed):
        return [
            make_order(1, 9, order_id=f"O{number}", return_claimed=return_claimed)
            for number in order_numbers
        ]

    for rows, expected in [
        (make_orders([0, 1, 2, 2], 1), [(3, 3)]),
        (make_orders(range(7), 0), []),
        (make_orders([6], 1), [(7, 4)]),
    ]:
        feed(orders.start_return_bursts, "seller_orders", rows)
        assert (
            collect_sorted_rows(
                orders.return_bursts(store), "order_count", "returned_orders"
            )
            == expected
        )


def test_duplicate_orders_are_preaggregated_in_jvm_before_single_stateful_shuffle(
    spark, store, tmp_path, capsys
):
    append_input_file(tmp_path, "seller_orders", [make_order(1, 9, order_id="O1")] * 50)
    query = orders.start_return_bursts(
        orders_stream(spark, str(tmp_path)), store, TRIGGER_AVAILABLE_NOW
    )
    await_all(query)
    query.explain()
    plan_text = capsys.readouterr().out
    assert (
        "partial_min" in plan_text
        and plan_text.count("Exchange") == 1
        and "Arrow" not in plan_text
        and "Python" not in plan_text
    )


def test_entity_merge_rewrites_only_relabeled_sellers(feed, store):
    initial_sellers = [
        seller(5, "A"),
        seller(6, "A"),
        seller(3, "B"),
        seller(4, "B"),
        seller(8, "C"),
        seller(9, "C"),
    ]
    feed(identity.start_seller_entities, "sellers", initial_sellers)
    feed(
        identity.start_seller_entities,
        "sellers",
        [seller(6, "B", loaded_at=make_timestamp(1)), seller(9, "C")],
    )
    expected = [*[(node_id, 3, 4) for node_id in (3, 4, 5, 6)], (8, 8, 2), (9, 8, 2)]
    assert collect_sorted_rows(identity.current_entities(store)) == expected
    assert list(store.table(identity.SELLER_ENTITIES).manifest().changes.values()) == [
        2
    ]


def test_instant_alert_fires_once_even_if_high_risk_record_is_superseded(feed, store):
    feed(
        alerts.start_high_risk_alerts,
        "sellers",
        [seller(1, rate=0.5, flag=1), seller(1, loaded_at=make_timestamp(1))],
    )
    feed(
        alerts.start_high_risk_alerts,
        "sellers",
        [seller(1, rate=0.9, flag=1, loaded_at=make_timestamp(900))],
    )
    alerts_df = store.read(alerts.INSTANT_ALERTS)
    assert collect_sorted_rows(
        alerts_df, "seller_node_id", "triggered_at", "risk_score"
    ) == [(1, make_timestamp(), 68.0)]


def test_risk_table_updates_on_seller_and_score_changes(feed, store):
    def ingest_and_collect_risk(rows, as_of):
        feed(partial(risk.start_realtime_risk, as_of=as_of), "sellers", rows)
        return collect_sorted_rows(
            risk.read_realtime_risk(store),
            "node_id",
            "wcc_entity",
            "risk_score",
            "risk_level",
            "last_refreshed",
        )

    assert ingest_and_collect_risk(
        [seller(1, rate=0.5, flag=1, loaded_at=make_timestamp(5)), seller(2)],
        make_timestamp(10),
    ) == [
        (1, None, None, "LOW", make_timestamp(10)),
        (2, None, None, "LOW", make_timestamp(10)),
    ]
    publish_scores(store, (1, 0.15, 0, 1), (2, 0.15, 0, 1))
    assert ingest_and_collect_risk([], make_timestamp(11)) == [
        (1, 1, 68.0, "HIGH", make_timestamp(11)),
        (2, 1, 6.0, "LOW", make_timestamp(11)),
    ]
    stale_record = seller(1, loaded_at=make_timestamp(4))
    newer_record = seller(2, flag=1, loaded_at=make_timestamp(6))
    assert ingest_and_collect_risk(
        [stale_record, newer_record, seller(3, flag=1)], make_timestamp(12)
    ) == [
        (1, 1, 68.0, "HIGH", make_timestamp(11)),
        (2, 1, 56.0, "MEDIUM", make_timestamp(12)),
        (3, None, None, "LOW", make_timestamp(12)),
    ]


def test_policy_change_rescores_all_sellers_and_requires_matching_score_orientation(
    feed, store
):
    def ingest_and_collect_scores(rows, **policy_kwargs):
        feed(
            partial(risk.start_realtime_risk, policy=RiskPolicy(**policy_kwargs)),
            "sellers",
            rows,
        )
        return [
            score
            for _, score in collect_sorted_rows(
                risk.read_realtime_risk(store), "node_id", "risk_score"
            )
        ]

    publish_scores(store, (1, 0.15, 0, 1), (2, 0.15, 0, 2))
    assert ingest_and_collect_scores([seller(1), seller(2)]) == [6.0, 6.0]
    assert ingest_and_collect_scores([], return_rate_weight=100) == [13.0, 13.0]
    with pytest.raises(ValueError, match="Refresh the graph scores"):
        ingest_and_collect_scores([], orientation=UNDIRECTED)
    publish_scores(store, (1, 1.0, 0, 1), (2, 2.0, 0, 2), orientation=UNDIRECTED)
    assert ingest_and_collect_scores(
        [seller(2, flag=1, loaded_at=make_timestamp(1))], return_rate_weight=100
    ) == [13.0, 63.0]
    assert ingest_and_collect_scores([], orientation=UNDIRECTED) == [23.0, 93.0]


def test_running_query_rescores_when_only_graph_scores_change(spark, store, tmp_path):
    append_input_file(tmp_path, "sellers", [seller(1)])
    query = risk.start_realtime_risk(
        sellers_stream(spark, str(tmp_path)), store, every="100 milliseconds"
    )
    try:
        for pagerank, expected in [(0.15, 6.0), (2.0, 43.0)]:
            publish_scores(Store(spark, store.root), (1, pagerank, 0, 1))
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(
                risk.read_realtime_risk(store), "risk_score"
            ) == [(expected,)]
    finally:
        query.stop()


def test_table_rejects_mixed_batch_and_streaming_writes(spark, feed, store):
    feed(partial(capture, name="sellers"), "sellers", [seller(1)])
    with pytest.raises(ValueError, match="A stream writes"):
        store.append_table("sellers", make_input_df(spark, "sellers", [seller(2)]))
    store.append_table(
        "seller_orders", make_input_df(spark, "seller_orders", [make_order(1, 9)])
    )
    with pytest.raises(ValueError, match="loaded in batch"):
        feed(
            partial(capture, name="seller_orders"), "seller_orders", [make_order(2, 9)]
        )


@pytest.fixture
def quarter(tmp_path):
    """Write a seller history and return its directory.

    Seller 1 drops out of HIGH and re-enters it, 2 is HIGH only between monitor cycles,
    3 is already in the alert log, and 4 and 5 are loaded later.
    """
    high_risk_fields = {"rate": 0.5, "flag": 1}
    sellers = [
        *[
            seller(1, "A", **high_risk_fields),
            seller(1, "A", loaded_at=make_timestamp(35)),
            seller(1, "A", loaded_at=make_timestamp(70), **high_risk_fields),
        ],
        *[
            seller(2, loaded_at=make_timestamp(3), **high_risk_fields),
            seller(2, loaded_at=make_timestamp(4)),
            seller(3, **high_risk_fields),
        ],
        *[
            seller(4, loaded_at=make_timestamp(31), **high_risk_fields),
            seller(5, "A", loaded_at=make_timestamp(59), **high_risk_fields),
        ],
    ]
    return write_tables(
        tmp_path / "history",
        sellers=sellers,
        warehouses=[warehouse(9, loaded_at=make_timestamp(80))],
        seller_orders=[make_order(1, 9), make_order(5, 9)],
        fraud_alert_log=[
            {"alert_time": make_timestamp(31), "seller_node_id": node_id}
            for node_id in (3, None)
        ],
    )


def test_monitor_alerts_on_each_seller_in_first_high_risk_cycle(spark, quarter, store):
    assert collect_sorted_rows(
        streams.continuous_fraud_monitor(spark, quarter, store.root)
    ) == [
        (1, 0, 1, 68.0, "HIGH", 1),
        (2, 1, 2, 6.0, "LOW", None),
        (3, 2, 3, 68.0, "HIGH", None),
        (4, 3, 4, 68.0, "HIGH", 2),
        (5, 0, 1, 68.0, "HIGH", 3),
    ]
    digests = collect_sorted_rows(
        store.read(alerting.DIGEST_OUTBOX), "digest_time", "alert_count"
    )
    assert digests == [
        (make_timestamp(31), 3),
        (make_timestamp(59), 1),
        (make_timestamp(90), 1),
    ]
    assert (
        store.read("sellers").count(),
        store.table_set(scores.GRAPH_SCORES).version(),
    ) == (8, 3)


def test_policy_rollout_builds_order_graph_once(spark, quarter, store, monkeypatch):
    projection_calls = []
    monkeypatch.setattr(
        marketplace,
        "project_graph",
        lambda *args: projection_calls.append(args) or project_graph(*args),
    )
    rollout_df = streams.risk_policy_rollout(spark, quarter, store.root)
    assert len(projection_calls) == 1
    assert (
        collect_sorted_rows(rollout_df, "node_id", "batch_level")
        == collect_sorted_rows(rollout_df, "node_id", "live_level")
        != []
    )


def test_rerunning_monitor_cycle_does_not_duplicate_digest(spark, quarter, store):
    assert [
        run_monitor_cycle(quarter, Store(spark, store.root), make_timestamp(90))
        for _ in range(2)
    ] == [4, 0]
    assert collect_sorted_rows(
        store.read(alerting.DIGEST_OUTBOX), "digest_time", "alert_count"
    ) == [(make_timestamp(90), 4)]


def test_live_dashboard_tabs_match_header_and_show_unscored_sellers_as_low_risk(
    spark, quarter, store
):
    (header,) = collect_sorted_rows(
        dashboards.live_dashboard(spark, quarter, store.root)
    )
    assert header[:5] == (5, 3, 0, 2, 2) and header[5] is not None
    tabs = store.table_set(LIVE_DASHBOARD).read()
    level_counts = [("HIGH", 3), ("LOW", 2)]
    assert collect_sorted_rows(tabs["network_nodes"].groupBy("risk_level").count()) == [
        *level_counts,
        (None, 1),
    ]
    assert (
        collect_sorted_rows(tabs["centrality_vs_risk"].groupBy("risk_level").count())
        == level_counts
    )
    assert (
        collect_sorted_rows(tabs["risk_by_city"], "risk_level", "seller_count")
        == level_counts
    )
    assert (
        collect_sorted_rows(tabs["risk_distribution"], "risk_level", "seller_count")
        == level_counts
    )
    assert collect_sorted_rows(
        tabs["community_risk"].groupBy().sum("seller_count", "high_risk")
    ) == [(4, 3)]
    assert collect_sorted_rows(tabs["watch_list"], "risk_rank", "node_id") == [
        (1, 1),
        (2, 3),
        (3, 4),
    ]
    assert collect_sorted_rows(tabs["order_flows"]) == [
        (1, 9, 10.0, 1),
        (5, 9, 10.0, 1),
    ]
    assert collect_sorted_rows(tabs["recent_alerts"], "seller_node_id") == [
        (3,),
        (None,),
    ]
