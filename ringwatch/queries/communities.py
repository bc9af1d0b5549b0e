"""Community detection and community reports for the order graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringwatch.graph.louvain import louvain
from ringwatch.graph.marketplace import SELLER, select_by_node_type, order_graph
from ringwatch.graph.metrics import modularity_by_group
from ringwatch.operators import communities, rings
from ringwatch.operators.identity import account_holdings, find_ring_members
from ringwatch.plans.scores import (
    COMMUNITIES,
    build_risk_with_communities,
    write_node_results,
)
from ringwatch.queries.quarter import LAST_MONTH_START
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace


def _detect_seller_communities(tables: Marketplace) -> DataFrame:
    return select_by_node_type(louvain(order_graph(tables)), SELLER, "community")


def order_graph_communities(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the Louvain community of every seller and warehouse, and store the seller labels."""
    labels = louvain(order_graph(Marketplace(spark, data_dir)))
    write_node_results(
        labels, SELLER, "community", Store(spark, store_dir), COMMUNITIES
    )
    return labels.select("node_type", "node_id", "community")


def community_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's size, internal edge count and modularity contribution, comparable to ``city_modularity``."""
    graph = order_graph(Marketplace(spark, data_dir))
    return modularity_by_group(graph, louvain(graph), "community")


def community_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's size, mean risk score and HIGH-risk seller count, ranked by mean risk score."""
    return communities.community_risk(
        build_risk_with_communities(Marketplace(spark, data_dir))
    )


def top_communities(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` communities by mean risk score."""
    return communities.top_communities(
        build_risk_with_communities(Marketplace(spark, data_dir)), k
    )


def community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers in each community, with a row number within the community."""
    return communities.list_community_members(
        build_risk_with_communities(Marketplace(spark, data_dir))
    )


def community_tracking(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_MONTH_START
) -> DataFrame:
    """Match the current communities to those detected in the data loaded before ``cutoff``."""
    previous_labels, current_labels = run_in_parallel(
        spark,
        lambda: _detect_seller_communities(Marketplace(spark, data_dir, before=cutoff)),
        lambda: _detect_seller_communities(Marketplace(spark, data_dir)),
    )
    return communities.track_communities(previous_labels, current_labels)


def ring_community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each ring of sellers sharing bank accounts overlaps with a single order graph community."""
    tables = Marketplace(spark, data_dir)
    ring_members, labels = run_in_parallel(
        spark,
        lambda: find_ring_members(account_holdings(tables.sellers)),
        lambda: _detect_seller_communities(tables),
    )
    return rings.compute_ring_community_overlap(ring_members, labels)
