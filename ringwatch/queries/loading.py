"""Queries that load, audit and export the input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringwatch.graph import marketplace
from ringwatch.operators import identity, quality
from ringwatch.plans import graph_tables, loading
from ringwatch.queries.quarter import LAST_MONTH_START
from ringwatch.runtime.literals import create_local_df
from ringwatch.sources import synthetic, tables
from ringwatch.sources.schemas import SCHEMAS
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace


def load_base_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = LAST_MONTH_START,
) -> DataFrame:
    """Load the base tables in two batches split at ``cutoff``, and return the written and stored row counts."""
    store = Store(spark, store_dir)
    initial_counts = loading.load_delivery(
        Marketplace(spark, data_dir, before=cutoff), store
    )
    incremental_counts = loading.load_delivery(
        Marketplace(spark, data_dir, since=cutoff), store
    )
    written_counts = [
        (name, initial_counts[name], incremental_counts[name])
        for name in initial_counts
    ]
    load_summary = create_local_df(
        spark, written_counts, "table_name string, first_rows long, second_rows long"
    )
    return load_summary.join(loading.get_stored_row_counts(store), "table_name")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table."""
    return tables.count_table_rows(
        {name: tables.read_table(spark, data_dir, name) for name in SCHEMAS}
    )


def node_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller and warehouse ids that were loaded more than once or appear in both tables."""
    input_tables = Marketplace(spark, data_dir)
    return quality.audit_node_keys(input_tables.sellers, input_tables.warehouses)


def edge_validation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine orders and transport legs with a null or unknown endpoint, and return them with the reason."""
    stored_tables = loading.validate_edges(
        Marketplace(spark, data_dir), Store(spark, store_dir)
    )
    return stored_tables[loading.QUARANTINE].select(
        "table_name",
        "source_node_id",
        "target_node_id",
        "order_id",
        "loaded_at",
        "reason",
    )


def build_graph_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the graph node and edge tables, and return the row count of each stored table."""
    stored_tables = graph_tables.build_graph_tables(
        Marketplace(spark, data_dir), Store(spark, store_dir)
    )
    return tables.count_table_rows(stored_tables)


def seller_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller node table: one row per seller, with the numeric properties of its latest record."""
    return marketplace.build_seller_vertices(Marketplace(spark, data_dir).sellers)


def warehouse_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse node table: one row per distinct warehouse id."""
    return marketplace.build_warehouse_vertices(Marketplace(spark, data_dir).warehouses)


def order_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order edge table: every order row with its numeric properties."""
    return marketplace.build_order_edges(Marketplace(spark, data_dir).orders)


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shared-bank edge table, omitting account numbers so that it can be shared downstream."""
    return marketplace.identity_edges(
        identity.shared_bank_edges(Marketplace(spark, data_dir).sellers)
    )


def inject_rings(
    spark: SparkSession, data_dir: str, n_rings: int = 10, ring_size: int = 5
) -> DataFrame:
    """Return the full sellers table with synthetic fraud rings injected, for testing detection."""
    return synthetic.inject_rings(
        Marketplace(spark, data_dir).sellers, n_rings, ring_size
    )
