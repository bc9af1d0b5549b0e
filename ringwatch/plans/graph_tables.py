"""Export graph node and edge tables for downstream tools that read them directly."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringwatch.graph import marketplace
from ringwatch.operators.identity import shared_bank_edges
from ringwatch.runtime.scratch import scratch_scope
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace

GRAPH_TABLES = "graph_tables"
PROPERTY_GRAPH = "property_graph"


def build_graph_tables(tables: Marketplace, store: Store) -> dict[str, DataFrame]:
    """Publish the numeric node tables, order edges, and shared-bank edges with and without the account column."""
    with scratch_scope():
        return store.table_set(GRAPH_TABLES).publish(
            {
                "sellers_graph": marketplace.build_seller_vertices(tables.sellers),
                "warehouses_graph": marketplace.build_warehouse_vertices(
                    tables.warehouses
                ),
                "orders_graph": marketplace.build_order_edges(tables.orders),
                "shared_bank_edges": shared_bank_edges(tables.sellers),
            },
            derived={
                "shared_bank_edges_graph": (
                    "shared_bank_edges",
                    marketplace.identity_edges,
                )
            },
        )


def export_property_graph(tables: Marketplace, store: Store) -> dict[str, DataFrame]:
    """Publish the property graph as labelled ``nodes`` and weighted order, logistics and shared-bank ``edges``."""
    with scratch_scope():
        return store.table_set(PROPERTY_GRAPH).publish(
            marketplace.property_graph(tables)
        )
