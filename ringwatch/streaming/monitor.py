"""Run the monitoring pipeline as a single incremental cycle, intended to be scheduled every 15 minutes."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from ringwatch.functions.clock import as_utc
from ringwatch.functions.risk import DEFAULT_POLICY, RiskPolicy
from ringwatch.graph.marketplace import flow_graph
from ringwatch.operators.history import get_latest_records
from ringwatch.plans.alerting import enqueue_alert_digest, log_new_alerts
from ringwatch.plans.scores import RISK_MASTER, refresh_graph_scores, score_sellers
from ringwatch.sources.schemas import ORDERS, SELLERS
from ringwatch.sources.store import Store
from ringwatch.streaming.orders import ORDER_FLOWS, start_order_flows
from ringwatch.streaming.sinks import TRIGGER_AVAILABLE_NOW, await_all, capture
from ringwatch.streaming.sources import orders_stream, read_stream


def run_monitor_cycle(
    input_dir: str,
    store: Store,
    as_of: datetime | None = None,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> int:
    """Ingest new sellers and orders from ``input_dir``, refresh graph and risk scores, log alerts and enqueue a digest.

    Warehouses and the alert log are read from the store. Returns the number of new alerts. All state is persisted,
    so after an interruption at any point the next cycle resumes without losing or duplicating rows.
    New orders are added to running totals per seller and warehouse, so earlier orders are never reprocessed.
    """
    as_of = as_utc(as_of)
    await_all(
        *[
            capture(
                read_stream(store.spark, input_dir, name),
                store,
                name,
                TRIGGER_AVAILABLE_NOW,
            )
            for name in (SELLERS, ORDERS)
        ]
    )
    await_all(
        start_order_flows(
            orders_stream(store.spark, store.root), store, TRIGGER_AVAILABLE_NOW
        )
    )
    build_graph = partial(flow_graph, flows=store.read(ORDER_FLOWS))
    graph_scores = refresh_graph_scores(
        store.marketplace, store, build_graph, policy.orientation
    )
    risk_df = store.replace_table(
        RISK_MASTER,
        score_sellers(get_latest_records(store.read(SELLERS)), graph_scores, policy),
    )
    new_alert_count = log_new_alerts(risk_df, store, as_of)
    enqueue_alert_digest(store, as_of)
    return new_alert_count
