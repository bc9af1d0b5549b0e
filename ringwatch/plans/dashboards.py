"""Publish dashboard tables. All tables for a dashboard are built against the same stored risk table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.operators import communities, reports, rings, views
from ringwatch.operators.alerts import recent_alerts
from ringwatch.operators.orders import order_flows
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.runtime.scratch import scratch_scope
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace

log = logging.getLogger(__name__)

SNAPSHOT_DASHBOARD = "snapshot_dashboard"
LIVE_DASHBOARD = "live_dashboard"
NETWORK_VIEW = "network_view"
HEADLINE_KPIS = "headline"


def publish_snapshot_dashboard(
    risk_df: DataFrame, tables: Marketplace, store: Store
) -> dict[str, DataFrame]:
    """Publish the KPIs and the network, ring, analytics, centrality and table tabs for a batch snapshot."""
    with scratch_scope():
        top_risk_view, fraud_ring_view, identity_groups, ranked_sellers = (
            run_in_parallel(
                store.spark,
                lambda: views.top_risk_subgraph(
                    risk_df, tables.warehouses, tables.orders
                ),
                lambda: views.fraud_ring_subgraph(risk_df, tables.sellers),
                lambda: rings.rank_identity_groups(risk_df),
                lambda: reports.rank_sellers(
                    risk_df.select("node_id", *reports.PUBLIC_COLUMNS)
                ),
            )
        )
        return store.table_set(SNAPSHOT_DASHBOARD).publish(
            {
                HEADLINE_KPIS: reports.risk_kpis(risk_df, tables.sellers),
                "top_risk_subgraph": top_risk_view.as_table(),
                "fraud_ring_subgraph": fraud_ring_view.as_table(),
                "duplicate_identity_groups": identity_groups,
                "risk_by_platform": reports.risk_by_platform(risk_df),
                "risk_by_city": reports.risk_by_city(risk_df),
                "risk_distribution": reports.risk_distribution(risk_df),
                "top_communities": communities.top_communities(risk_df),
                "centrality_vs_risk": reports.centrality_vs_risk(risk_df),
                "top_pagerank_sellers": reports.top_pagerank_sellers(risk_df),
                "risk_table": ranked_sellers.drop("node_id"),
            }
        )


def publish_live_dashboard(
    risk_df: DataFrame, alert_log: DataFrame, tables: Marketplace, store: Store
) -> dict[str, DataFrame]:
    """Publish the KPIs and the network, watch list, analytics and alert tabs for the real-time risk table."""
    alerts = recent_alerts(alert_log)
    kpis = reports.combine_single_row_tables(
        reports.compute_risk_level_totals(risk_df).drop("fraud_count"),
        alerts.agg(F.count("*").alias("alerts_shown")),
        reports.last_refreshed(risk_df),
    )
    with scratch_scope():
        return store.table_set(LIVE_DASHBOARD).publish(
            {
                HEADLINE_KPIS: kpis,
                "network_nodes": views.network_nodes(risk_df, tables.warehouses),
                "order_flows": order_flows(tables.orders),
                "watch_list": reports.rank_sellers(reports.filter_risk_levels(risk_df)),
                "centrality_vs_risk": reports.centrality_vs_risk(risk_df, required=()),
                "risk_by_city": reports.risk_by_city(risk_df),
                "risk_distribution": reports.risk_distribution(risk_df),
                "community_risk": communities.community_risk(risk_df),
                "recent_alerts": alerts,
            }
        )


def publish_network_view(
    risk_df: DataFrame, tables: Marketplace, store: Store
) -> dict[str, DataFrame]:
    """Publish the full network as ``nodes`` and ``edges``. Row counts are logged and stored with the version."""
    with scratch_scope():
        table_set = store.table_set(NETWORK_VIEW)
        published_tables = table_set.publish(
            views.network_view(risk_df, tables.warehouses, tables.orders)._asdict()
        )
    log.info(
        "The network has %(nodes)d nodes and %(edges)d edges.", table_set.row_counts()
    )
    return published_tables
