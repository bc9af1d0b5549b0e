"""Queries for shared bank accounts, entity resolution and fraud ring activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringwatch.graph.marketplace import get_order_flows, order_graph
from ringwatch.operators import identity, rings
from ringwatch.operators.history import get_latest_records
from ringwatch.operators.scoring import compute_current_risk
from ringwatch.plans.scores import ENTITIES, compute_seller_components
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.runtime.scratch import materialize
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace


def _get_ring_members(tables: Marketplace) -> DataFrame:
    return identity.find_ring_members(identity.account_holdings(tables.sellers))


def shared_bank_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of sellers that have used the same bank account, with the account as evidence."""
    return identity.shared_bank_edges(Marketplace(spark, data_dir).sellers)


def seller_entities(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve sellers into entities by shared bank account, and write the seller-to-entity mapping to the store."""
    return Store(spark, store_dir).replace_table(
        ENTITIES, compute_seller_components(Marketplace(spark, data_dir).sellers)
    )


def multi_key_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve sellers into entities using both normalized bank accounts and normalized tax numbers as match keys."""
    sellers = Marketplace(spark, data_dir).sellers
    entities = identity.resolve_entities(
        sellers, identity.get_identifier_holdings(sellers)
    )
    return entities.selectExpr(
        "node_id", "wcc_entity AS entity_id", "accounts AS entity_size"
    )


def multi_tax_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank accounts used by multiple sellers under different tax numbers."""
    return identity.find_multi_tax_accounts(Marketplace(spark, data_dir).sellers)


def account_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's payout account changes, with the new account's first holder if it was another seller."""
    return identity.find_account_switches(Marketplace(spark, data_dir).sellers)


def hops_to_flagged_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of shared-account hops from each seller to the nearest flagged seller."""
    return identity.compute_hops_to_flagged_seller(Marketplace(spark, data_dir).sellers)


def duplicate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each multi-account entity: fraud count, mean return rate and its three highest-risk seller names."""
    tables = Marketplace(spark, data_dir)
    members = compute_current_risk(tables.sellers).join(
        _get_ring_members(tables), "node_id"
    )
    member_details = members.select(
        "node_id",
        "wcc_entity",
        "seller_name",
        "fraud_flag",
        "return_rate",
        "risk_score",
    )
    return rings.duplicate_identity_groups(materialize(member_details).rows)


def shared_bank_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore unflagged sellers, treating a shared bank account as a fraud flag, and return the old and new risk."""
    tables = Marketplace(spark, data_dir)
    return rings.rescore_shared_bank_sellers(
        compute_current_risk(tables.sellers), _get_ring_members(tables)
    )


def cross_platform_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with seller accounts on more than one platform."""
    tables = Marketplace(spark, data_dir)
    return rings.find_cross_platform_entities(
        get_latest_records(tables.sellers), _get_ring_members(tables)
    )


def alert_evasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers with no alerts that were first loaded after an alert on another account of the same entity."""
    tables = Marketplace(spark, data_dir)
    return rings.detect_alert_evasion(
        tables.sellers, _get_ring_members(tables), tables.alert_log
    )


def ring_order_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, returns and order value for each multi-account entity."""
    tables = Marketplace(spark, data_dir)
    return rings.compute_ring_order_exposure(_get_ring_members(tables), tables.orders)


def ring_shared_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouses used by multiple seller accounts of the same entity."""
    tables = Marketplace(spark, data_dir)
    members, graph = run_in_parallel(
        spark, lambda: _get_ring_members(tables), lambda: order_graph(tables)
    )
    return rings.find_ring_shared_warehouses(members, get_order_flows(graph))
