"""Replay the full history through each streaming job in several batches, restarting the job after each batch.

Each query returns the final state of its job's output table. ``store_dir``, if given, must be a new directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringwatch.functions.clock import instant, utc_date
from ringwatch.functions.risk import RiskPolicy
from ringwatch.graph.marketplace import order_graph
from ringwatch.graph.projection import UNDIRECTED
from ringwatch.plans.alerting import get_alerts_since
from ringwatch.plans.scores import (
    RISK_MASTER,
    build_risk_master,
    rescore_with_policy,
    refresh_graph_scores,
)
from ringwatch.queries.quarter import LAST_MONTH_START, QUARTER_END, SECOND_MONTH_START
from ringwatch.sources.schemas import ALERT_LOG, ORDERS, SELLERS, WAREHOUSES
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace
from ringwatch.streaming import alerts, identity, orders, risk
from ringwatch.streaming.monitor import run_monitor_cycle
from ringwatch.streaming.replay import StreamReplayer
from ringwatch.streaming.sinks import capture

CENTRALITY_POLICY = RiskPolicy(
    45, 5, 50, high_above=70, medium_above=25, orientation=UNDIRECTED
)


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    table: str,
    *jobs: Callable[..., StreamingQuery],
) -> Store:
    return StreamReplayer(Marketplace(spark, data_dir), table).run(
        Store(spark, store_dir), *jobs
    )


def orders_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the order stream exactly once and return the row count and total order value per load date."""
    orders_df = _replay_table(
        spark, data_dir, store_dir, ORDERS, partial(capture, name=ORDERS)
    ).read(ORDERS)
    return orders_df.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("row_count"), F.sum("order_value").alias("total_order_value")
    )


def sellers_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the seller stream exactly once and return a registry of when each seller was first and last seen."""
    jobs = (partial(capture, name=SELLERS), identity.start_seller_register)
    return _replay_table(spark, data_dir, store_dir, SELLERS, *jobs).read(
        identity.SELLER_REGISTRY
    )


def stream_order_flows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the weighted edges of the order graph, updated incrementally as orders arrive."""
    return _replay_table(
        spark, data_dir, store_dir, ORDERS, orders.start_order_flows
    ).read(orders.ORDER_FLOWS)


def stream_order_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert duplicates and corrections into one current row per order; quarantine rows without an id."""
    jobs = (orders.start_order_upsert, orders.start_order_quarantine)
    return orders.current_orders(
        _replay_table(spark, data_dir, store_dir, ORDERS, *jobs)
    )


def stream_return_bursts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the hourly windows in which a seller had a burst of return claims, updated as late data arrives."""
    return orders.return_bursts(
        _replay_table(spark, data_dir, store_dir, ORDERS, orders.start_return_bursts)
    )


def stream_high_risk_exposure(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the order volume of sellers currently rated HIGH, combining the seller and order streams."""
    replayer = StreamReplayer(Marketplace(spark, data_dir), SELLERS, ORDERS)
    return replayer.run(Store(spark, store_dir), orders.start_high_risk_exposure).read(
        orders.HIGH_RISK_EXPOSURE
    )


def stream_shared_bank_edges(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the edges between sellers that share a bank account, each appended once when its second seller arrives."""
    return _replay_table(
        spark, data_dir, store_dir, SELLERS, identity.start_shared_bank_edges
    ).read(identity.BANK_LINKS)


def stream_seller_entities(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each seller's entity, merging existing entities whenever a new row connects them."""
    return identity.current_entities(
        _replay_table(
            spark, data_dir, store_dir, SELLERS, identity.start_seller_entities
        )
    )


def stream_risk_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return real-time seller counts per city and risk level."""
    return _replay_table(
        spark, data_dir, store_dir, SELLERS, risk.start_risk_counts
    ).read(risk.RISK_COUNTS)


def stream_high_risk_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return an alert for the first HIGH row of each seller that is not already in the alert log."""
    tables = Marketplace(spark, data_dir)
    store = Store(spark, store_dir)
    store.seed_table(ALERT_LOG, tables.alert_log)
    return (
        StreamReplayer(tables, SELLERS, whole=True)
        .run(store, alerts.start_high_risk_alerts)
        .read(alerts.INSTANT_ALERTS)
    )


def stream_alert_digests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the ten-minute alert digests, including windows with no alerts."""
    return _replay_table(
        spark, data_dir, store_dir, ALERT_LOG, alerts.start_alert_digests
    ).read(alerts.DIGEST_SERIES)


def seller_risk_realtime(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    scored_at: datetime = LAST_MONTH_START,
) -> DataFrame:
    """Return the real-time risk table, with graph scores last refreshed at ``scored_at``."""
    store = Store(spark, store_dir)
    replayer = StreamReplayer(Marketplace(spark, data_dir), SELLERS, cuts=[scored_at])
    for batch_number in replayer.deliveries():
        replayer.catch_up(store, risk.start_realtime_risk)
        if batch_number == 1:
            refresh_graph_scores(
                partial(Marketplace, spark, data_dir, before=scored_at), store
            )
            replayer.catch_up(store, risk.start_realtime_risk)
    return risk.read_realtime_risk(store)


def risk_policy_rollout(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: RiskPolicy = CENTRALITY_POLICY,
) -> DataFrame:
    """Switch the batch and real-time risk tables to a new ``policy`` mid-stream, and compare the two.

    ``standard_level`` is the seller's risk level under the previous policy.
    """
    tables = Marketplace(spark, data_dir)
    store = Store(spark, store_dir)
    graph = order_graph(tables)
    baseline_df = build_risk_master(tables, store, project=lambda _: graph)
    realtime_job = risk.start_realtime_risk
    replayer = StreamReplayer(
        tables, SELLERS, cuts=[SECOND_MONTH_START, LAST_MONTH_START]
    )
    for batch_number in replayer.deliveries():
        replayer.catch_up(store, realtime_job)
        if batch_number == 2:
            rescore_with_policy(tables, store, policy, project=lambda _: graph)
            realtime_job = partial(risk.start_realtime_risk, policy=policy)
    batch_df = store.read(RISK_MASTER).selectExpr(
        "node_id",
        "pagerank_score",
        "risk_score AS batch_score",
        "risk_level AS batch_level",
    )
    live_df = risk.read_realtime_risk(store).selectExpr(
        "node_id", "risk_score AS live_score", "risk_level AS live_level"
    )
    return batch_df.join(live_df, "node_id").join(
        baseline_df.selectExpr("node_id", "risk_level AS standard_level"), "node_id"
    )


def continuous_fraud_monitor(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cycle_times: Sequence[datetime] = (
        SECOND_MONTH_START,
        LAST_MONTH_START,
        QUARTER_END,
    ),
) -> DataFrame:
    """Run the monitor once at each of the ``cycle_times``; return each seller's risk and the cycle that alerted on it.

    Each cycle processes the rows loaded before its timestamp; the last cycle processes all remaining rows.
    """
    tables = Marketplace(spark, data_dir)
    store = Store(spark, store_dir)
    store.seed_table(WAREHOUSES, tables.warehouses)
    store.seed_table(ALERT_LOG, tables.alert_log)
    replayer = StreamReplayer(tables, SELLERS, ORDERS, cuts=cycle_times[:-1])
    for cycle in replayer.deliveries():
        run_monitor_cycle(
            replayer.inbox, Store(spark, store.root), cycle_times[cycle - 1]
        )
    new_alerts_df = get_alerts_since(tables.alert_log, store).select(
        F.col("seller_node_id").alias("node_id"),
        F.array_position(
            F.array(*map(instant, cycle_times)), F.col("alert_time")
        ).alias("alert_cycle"),
    )
    risk_df = store.read(RISK_MASTER).select(
        "node_id", "louvain_community", "wcc_entity", "risk_score", "risk_level"
    )
    return risk_df.join(new_alerts_df, "node_id", "left")
