"""Order and logistics queries: exact and approximate aggregates, seller similarity and collusion detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringwatch.graph.marketplace import get_order_flows, order_graph
from ringwatch.operators import collusion, orders, similarity, sketches
from ringwatch.operators.history import get_latest_records
from ringwatch.operators.identity import account_holdings, find_ring_members
from ringwatch.operators.scoring import compute_current_risk
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.sources.tables import Marketplace


def order_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order value and order count for each seller-warehouse pair."""
    return orders.order_flows(Marketplace(spark, data_dir).orders)


def edge_sample(spark: SparkSession, data_dir: str, n: int = 300) -> DataFrame:
    """Return a small, deterministic sample of order edges for a network preview."""
    return orders.edge_sample(Marketplace(spark, data_dir).orders, n)


def seller_order_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's orders and compare its observed and declared return rates."""
    tables = Marketplace(spark, data_dir)
    return orders.summarize_seller_orders(
        get_latest_records(tables.sellers), tables.orders
    )


def warehouse_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, value and share of each warehouse's orders that come from HIGH-risk sellers."""
    tables = Marketplace(spark, data_dir)
    return orders.warehouse_risk_exposure(
        compute_current_risk(tables.sellers), tables.warehouses, tables.orders
    )


def daily_orders_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily order volume by the seller's risk level as of the order time."""
    tables = Marketplace(spark, data_dir)
    return orders.daily_orders_by_risk(tables.sellers, tables.orders)


def courier_lane_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leg count, transit time and lost parcels per courier and lane."""
    return orders.courier_lane_losses(Marketplace(spark, data_dir).logistics)


def approx_warehouse_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of sellers for each warehouse."""
    return sketches.approx_warehouse_degree(Marketplace(spark, data_dir).orders)


def approx_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of sellers, warehouses and edges in the order graph for each day."""
    return sketches.estimate_graph_growth(Marketplace(spark, data_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per platform and risk level."""
    tables = Marketplace(spark, data_dir)
    return sketches.estimate_order_value_quantiles(
        compute_current_risk(tables.sellers), tables.orders
    )


def similar_seller_routes(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.75
) -> DataFrame:
    """Find seller pairs whose warehouse sets have high Jaccard similarity, to detect rings with no shared account."""
    graph = order_graph(Marketplace(spark, data_dir))
    return similarity.find_similar_seller_pairs(
        get_order_flows(graph), min_similarity, route_count=graph.link_count
    )


def _find_collusion_groups(tables: Marketplace) -> DataFrame:
    graph, ring_members = run_in_parallel(
        tables.spark,
        lambda: order_graph(tables),
        lambda: find_ring_members(account_holdings(tables.sellers)),
    )
    return collusion.find_collusion_groups(get_order_flows(graph), ring_members)


def collusion_group_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping groups of sellers that share no bank account but concentrate orders in the same warehouses."""
    return _find_collusion_groups(Marketplace(spark, data_dir))


def channel_collusion_groups(
    spark: SparkSession, data_dir: str, channel: str = "channel_orders"
) -> DataFrame:
    """Find collusion groups in the orders of a second sales channel, which is not an input to the risk score."""
    return _find_collusion_groups(Marketplace(spark, data_dir).on_channel(channel))
