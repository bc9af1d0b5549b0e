"""Structural queries on the order and logistics graphs: size, centrality, connected components and k-core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringwatch.functions.aggregates import is_flag_set
from ringwatch.graph import marketplace, metrics
from ringwatch.graph.components import weakly_connected_components
from ringwatch.graph.cores import k_core
from ringwatch.graph.marketplace import SELLER, logistics_graph, order_graph
from ringwatch.graph.pagerank import page_rank
from ringwatch.graph.projection import UNDIRECTED
from ringwatch.plans.graph_tables import export_property_graph
from ringwatch.plans.scores import PAGERANK, write_node_results
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace


def project_graph(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the property graph of orders, transport legs and shared accounts, and return its weighted edges."""
    return export_property_graph(Marketplace(spark, data_dir), Store(spark, store_dir))[
        "edges"
    ]


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and distinct edges in the order graph."""
    return metrics.graph_size(order_graph(Marketplace(spark, data_dir)))


def warehouse_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct known sellers that ship through each warehouse."""
    return marketplace.compute_warehouse_degree(
        order_graph(Marketplace(spark, data_dir))
    )


def order_graph_pagerank(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute PageRank on the directed seller-to-warehouse order graph and write the seller scores to the store."""
    ranks = page_rank(order_graph(Marketplace(spark, data_dir)))
    write_node_results(ranks, SELLER, "pagerank", Store(spark, store_dir), PAGERANK)
    return ranks.select("node_type", "node_id", "pagerank")


def undirected_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the undirected order graph, so that a seller's score reflects its order flow."""
    return page_rank(order_graph(Marketplace(spark, data_dir), UNDIRECTED)).select(
        "node_type", "node_id", "pagerank"
    )


def value_weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute undirected PageRank weighted by order value, excluding orders without a positive value."""
    graph = order_graph(Marketplace(spark, data_dir), UNDIRECTED, weight="order_value")
    return page_rank(graph).select("node_type", "node_id", "pagerank")


def fraud_proximity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank seeded from flagged sellers to measure each node's proximity to known fraud."""
    graph = order_graph(
        Marketplace(spark, data_dir), UNDIRECTED, properties=["fraud_flag"]
    )
    ranks = page_rank(graph, seeds=is_flag_set("fraud_flag")).withColumnRenamed(
        "pagerank", "proximity"
    )
    return ranks.select(
        "node_type", "node_id", is_flag_set("fraud_flag").alias("flagged"), "proximity"
    )


def logistics_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the directed logistics graph to identify hub warehouses."""
    return page_rank(logistics_graph(Marketplace(spark, data_dir))).select(
        "node_id", "pagerank"
    )


def order_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the order graph, each labelled with its minimum seller id."""
    components = weakly_connected_components(order_graph(Marketplace(spark, data_dir)))
    return components.select(
        "node_type", "node_id", "component", "seller_count", "warehouse_count"
    )


def dense_order_core(
    spark: SparkSession, data_dir: str, min_partners: int = 4, min_orders: int = 3
) -> DataFrame:
    """Return the order graph's k-core for k = ``min_partners``, using edges with at least ``min_orders`` orders."""
    core = k_core(order_graph(Marketplace(spark, data_dir)), min_partners, min_orders)
    return core.selectExpr(
        "node_type", "node_id", "core_partners", "core_weight AS core_orders"
    )


def city_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of the order graph grouped by city, as a baseline for community detection."""
    graph = order_graph(Marketplace(spark, data_dir), properties=["city"])
    return metrics.modularity_by_group(graph, graph.vertices, "city")
