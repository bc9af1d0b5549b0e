"""Node and edge tables for visualizing the full network and its subgraphs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import fill_nulls_with_zero
from ringwatch.graph.marketplace import SELLER, WAREHOUSE, build_warehouse_vertices
from ringwatch.operators.identity import account_holdings, find_shared_holdings
from ringwatch.operators.orders import order_flows
from ringwatch.operators.reports import flagged_sellers, top_risk_sellers
from ringwatch.operators.skew import (
    LookupSpec,
    build_cooccurrence_pairs,
    join_aggregate,
    lookup_join,
)
from ringwatch.runtime.scratch import materialize

SHORT_NAME_LENGTH = 14


class GraphView(NamedTuple):
    """A graph's ``nodes`` (``node_type``, ``node_id``) and ``edges`` (``source_node_id``, ``target_node_id``)."""

    nodes: DataFrame
    edges: DataFrame

    def as_table(self) -> DataFrame:
        """Union the nodes and edges into a single DataFrame.

        ``kind`` is the node type or ``edge``. For edge rows, ``node_id`` holds the source node ID.
        """
        nodes = self.nodes.withColumnRenamed("node_type", "kind")
        edges = self.edges.withColumnRenamed("source_node_id", "node_id").withColumn(
            "kind", F.lit("edge")
        )
        combined_df = nodes.unionByName(edges, allowMissingColumns=True)
        key_columns = ["kind", "node_id", "target_node_id"]
        return combined_df.select(
            *key_columns,
            *[name for name in combined_df.columns if name not in key_columns],
        )


def get_induced_edges(
    edges: DataFrame, source_nodes: DataFrame, target_nodes: DataFrame | None = None
) -> DataFrame:
    """Return the distinct edges whose source and target both exist in the given node tables.

    Each node table must be unique on ``node_id``. ``target_nodes`` defaults to ``source_nodes``.
    """
    nodes_by_key = {
        "source_node_id": source_nodes,
        "target_node_id": source_nodes if target_nodes is None else target_nodes,
    }
    lookups = [
        LookupSpec(nodes.select(F.col("node_id").alias(key)), key)
        for key, nodes in nodes_by_key.items()
    ]
    return join_aggregate(edges.distinct(), *lookups).select(edges.columns)


def network_nodes(risk_df: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Build a labelled node table of warehouses and sellers, including the sellers' risk attributes."""
    seller_nodes = risk_df.select(
        F.lit(SELLER).alias("node_type"),
        "node_id",
        F.col("seller_name").alias("label"),
        "city",
        "platform",
        "risk_level",
        "risk_score",
        "pagerank_score",
        "louvain_community",
    )
    warehouse_nodes = build_warehouse_vertices(warehouses).select(
        F.lit(WAREHOUSE).alias("node_type"),
        "node_id",
        F.format_string("WH-%d", "node_id").alias("label"),
    )
    return seller_nodes.unionByName(warehouse_nodes, allowMissingColumns=True)


def _with_degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        f"stack(2, '{SELLER}', source_node_id, '{WAREHOUSE}', target_node_id) AS (node_type, node_id)"
    )
    degrees = endpoints.groupBy("node_type", "node_id").agg(
        F.count("*").alias("connections")
    )
    return nodes.join(degrees, ["node_type", "node_id"], "left").select(
        *nodes.columns, *fill_nulls_with_zero("connections")
    )


def network_view(
    risk_df: DataFrame, warehouses: DataFrame, orders: DataFrame
) -> GraphView:
    """Build the graph of all sellers, warehouses and order flows, with each node's degree in ``connections``."""
    flows = get_induced_edges(
        order_flows(orders), risk_df, build_warehouse_vertices(warehouses)
    )
    edges = materialize(flows).rows
    return GraphView(_with_degree(network_nodes(risk_df, warehouses), edges), edges)


def top_risk_subgraph(
    risk_df: DataFrame, warehouses: DataFrame, orders: DataFrame, k: int = 80
) -> GraphView:
    """Build the subgraph of the top ``k`` sellers by risk, all warehouses, and the distinct order edges between them.

    The top sellers are broadcast to filter the orders during the scan, so only their edges are shuffled.
    """
    display_columns = [
        "node_id",
        "seller_name",
        "city",
        "platform",
        "risk_level",
        *fill_nulls_with_zero("risk_score", "pagerank_score"),
    ]
    top_sellers = materialize(
        top_risk_sellers(risk_df, k).select(
            F.lit(SELLER).alias("node_type"), *display_columns
        )
    )
    warehouse_nodes = build_warehouse_vertices(warehouses).select(
        F.lit(WAREHOUSE).alias("node_type"), "node_id"
    )
    candidate_edges = lookup_join(
        orders.select("source_node_id", "target_node_id"),
        top_sellers.rows.selectExpr("node_id AS source_node_id"),
        "source_node_id",
        lookup_count=top_sellers.count,
    ).distinct()
    edges = materialize(
        candidate_edges.join(
            warehouse_nodes.selectExpr("node_id AS target_node_id"), "target_node_id"
        )
    ).rows
    return GraphView(
        top_sellers.rows.unionByName(
            _with_degree(warehouse_nodes, edges), allowMissingColumns=True
        ),
        edges,
    )


def fraud_ring_subgraph(risk_df: DataFrame, sellers: DataFrame) -> GraphView:
    """Build the subgraph of flagged sellers, with an edge for each pair that has shared a bank account.

    Isolated flagged sellers are included. Unflagged sellers are filtered out before pairs are generated.
    """
    flagged_df = flagged_sellers(risk_df)
    nodes = flagged_df.select(
        F.lit("node").alias("node_type"),
        "node_id",
        F.substring("seller_name", 1, SHORT_NAME_LENGTH).alias("short_name"),
        "platform",
        "city",
        "louvain_community",
    )
    nodes = materialize(nodes)
    accounts = sellers.select("node_id", "bank_account")
    flagged_accounts = lookup_join(
        accounts, nodes.rows.select("node_id"), "node_id", lookup_count=nodes.count
    )
    shared_holdings = find_shared_holdings(account_holdings(flagged_accounts)).drop(
        "anchor"
    )
    return GraphView(
        nodes.rows,
        build_cooccurrence_pairs(shared_holdings, "identifier", "node_id").drop(
            "weight"
        ),
    )
