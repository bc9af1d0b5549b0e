"""Build marketplace graphs from orders, transport legs and shared bank accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.graph.metrics import compute_degrees
from ringwatch.graph.projection import (
    NATURAL,
    UNDIRECTED,
    Graph,
    Relationship,
    export_graph,
    project_graph,
)
from ringwatch.operators.history import get_latest_records
from ringwatch.operators.identity import account_holdings, find_shared_holdings
from ringwatch.sources.tables import Marketplace

SELLER, WAREHOUSE = "seller", "warehouse"


def build_seller_vertices(sellers: DataFrame) -> DataFrame:
    """Return one row per seller, with the numeric properties of its latest version."""
    return get_latest_records(sellers).select(
        "node_id", "return_rate", "reg_days_ago", "fraud_flag"
    )


def build_warehouse_vertices(warehouses: DataFrame) -> DataFrame:
    """Return one row per warehouse ID."""
    return warehouses.select("node_id").distinct()


def build_order_edges(orders: DataFrame) -> DataFrame:
    """Return one seller-to-warehouse edge per order row, with its numeric properties."""
    return orders.select(
        "source_node_id",
        "target_node_id",
        "order_value",
        "delivery_delay",
        "return_claimed",
        "route_deviation",
    )


def identity_edges(pairs: DataFrame) -> DataFrame:
    """Return shared-bank pairs without the account number. A pair that shares two accounts yields two edges."""
    return pairs.select("source_node_id", "target_node_id")


def _get_latest_nodes(
    history_df: DataFrame, properties: Sequence[str] = ()
) -> DataFrame:
    return get_latest_records(history_df).select(
        "node_id", *[name for name in properties if name in history_df.columns]
    )


def order_graph(
    tables: Marketplace,
    orientation: str = NATURAL,
    weight: str | None = None,
    properties: Sequence[str] = (),
) -> Graph:
    """Build the seller-warehouse order graph. Vertices include the ``properties`` of their latest versions."""
    node_tables = {
        SELLER: _get_latest_nodes(tables.sellers, properties),
        WAREHOUSE: _get_latest_nodes(tables.warehouses, properties),
    }
    orders = Relationship(
        build_order_edges(tables.orders), SELLER, WAREHOUSE, orientation, weight
    )
    return project_graph(node_tables, {"orders": orders})


def flow_graph(tables: Marketplace, flows: DataFrame) -> Graph:
    """Build the directed ``order_graph`` from each pair's pre-aggregated ``order_count``, without reading orders."""
    node_tables = {
        SELLER: _get_latest_nodes(tables.sellers),
        WAREHOUSE: _get_latest_nodes(tables.warehouses),
    }
    return project_graph(
        node_tables,
        {"orders": Relationship(flows, SELLER, WAREHOUSE, weight="order_count")},
    )


def logistics_graph(tables: Marketplace) -> Graph:
    """Build the graph of warehouses connected by transport legs."""
    transport_legs = Relationship(tables.logistics, WAREHOUSE, WAREHOUSE)
    return project_graph(
        {WAREHOUSE: _get_latest_nodes(tables.warehouses)}, {"logistics": transport_legs}
    )


def _build_shared_bank_relationship(tables: Marketplace) -> Relationship:
    shared_holdings = find_shared_holdings(account_holdings(tables.sellers))
    return Relationship(
        shared_holdings, SELLER, SELLER, UNDIRECTED, through="identifier"
    )


def build_identity_graph(tables: Marketplace) -> Graph:
    """Build the graph of seller pairs that share a bank account. Entity resolution does not need these pairs."""
    return project_graph(
        {SELLER: _get_latest_nodes(tables.sellers)},
        {"shared_bank": _build_shared_bank_relationship(tables)},
    )


def property_graph(tables: Marketplace) -> dict[str, DataFrame]:
    """Return the seller and warehouse ``nodes`` and the weighted ``edges`` of all three relationships."""
    return export_graph(
        {
            SELLER: _get_latest_nodes(tables.sellers),
            WAREHOUSE: _get_latest_nodes(tables.warehouses),
        },
        {
            "orders": Relationship(build_order_edges(tables.orders), SELLER, WAREHOUSE),
            "logistics": Relationship(tables.logistics, WAREHOUSE, WAREHOUSE),
            "shared_bank": _build_shared_bank_relationship(tables),
        },
    )


def select_by_node_type(
    vertices: DataFrame, node_type: str, *columns: str
) -> DataFrame:
    """Select ``node_id`` and the given algorithm result columns for one node type."""
    return vertices.filter(F.col("node_type") == node_type).select("node_id", *columns)


def get_order_flows(graph: Graph) -> DataFrame:
    """Return ``(source_node_id, target_node_id, order_count)`` for order graph pairs where both endpoints exist."""
    return graph.links.select(
        "source_node_id", "target_node_id", F.col("weight").alias("order_count")
    )


def compute_warehouse_degree(graph: Graph) -> DataFrame:
    """Count the distinct sellers that ship through each warehouse of an order graph, including zero counts."""
    return select_by_node_type(compute_degrees(graph), WAREHOUSE, "connections")
