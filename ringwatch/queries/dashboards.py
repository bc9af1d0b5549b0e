"""Queries for the dashboards and network views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringwatch.operators import views
from ringwatch.operators.scoring import compute_current_risk
from ringwatch.plans import dashboards
from ringwatch.plans.scores import (
    build_risk_master,
    risk_table,
    build_risk_with_communities,
)
from ringwatch.queries.streams import seller_risk_realtime
from ringwatch.runtime.scratch import materialize
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace


def snapshot_dashboard(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score all sellers, publish the batch dashboard tables, and return the headline KPIs."""
    tables = Marketplace(spark, data_dir)
    store = Store(spark, store_dir)
    return dashboards.publish_snapshot_dashboard(
        build_risk_master(tables, store), tables, store
    )[dashboards.HEADLINE_KPIS]


def live_dashboard(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the sellers into the risk table, publish the live dashboard, and return the headline KPIs."""
    tables = Marketplace(spark, data_dir)
    store = Store(spark, store_dir)
    risk_df = seller_risk_realtime(spark, data_dir, store.root)
    return dashboards.publish_live_dashboard(risk_df, tables.alert_log, tables, store)[
        dashboards.HEADLINE_KPIS
    ]


def network_view(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the full network as node and edge tables, and return the nodes with their risk attributes and degree."""
    tables = Marketplace(spark, data_dir)
    risk_df = materialize(risk_table(tables, entities=False)).rows
    return dashboards.publish_network_view(risk_df, tables, Store(spark, store_dir))[
        "nodes"
    ]


def top_risk_subgraph(spark: SparkSession, data_dir: str, k: int = 80) -> DataFrame:
    """Return the top ``k`` sellers by risk, all warehouses, and the order edges between them."""
    tables = Marketplace(spark, data_dir)
    return views.top_risk_subgraph(
        compute_current_risk(tables.sellers), tables.warehouses, tables.orders, k
    ).as_table()


def fraud_ring_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged sellers and the shared-bank edges between them."""
    tables = Marketplace(spark, data_dir)
    return views.fraud_ring_subgraph(
        build_risk_with_communities(tables), tables.sellers
    ).as_table()
