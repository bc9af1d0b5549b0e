"""Entity resolution: link sellers through shared bank accounts and tax numbers.

All historical versions of a seller are included, because an account that is no longer used is still evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import is_flag_set, sum_or_zero
from ringwatch.functions.text import normalize_identifier
from ringwatch.graph.components import compute_component_labels
from ringwatch.graph.paths import find_nearest_sources
from ringwatch.operators.history import get_latest_records
from ringwatch.operators.ordering import with_previous_value
from ringwatch.operators.skew import lookup_join, tiled_join, with_group_totals
from ringwatch.runtime.scratch import materialize


def account_holdings(sellers: DataFrame) -> DataFrame:
    """Return ``(node_id, identifier)`` for each row with a bank account, without normalizing or deduplicating."""
    return sellers.select("node_id", F.col("bank_account").alias("identifier")).dropna(
        subset=["identifier"]
    )


def get_identifier_holdings(sellers: DataFrame) -> DataFrame:
    """Like ``account_holdings``, but for normalized accounts and tax numbers, prefixed by type to avoid collisions."""
    prefixed_ids = [
        F.concat(F.lit(f"{name}:"), normalize_identifier(name))
        for name in ("bank_account", "gst_number")
    ]
    return sellers.select(
        "node_id", F.explode(F.array(*prefixed_ids)).alias("identifier")
    ).dropna(subset=["identifier"])


def find_shared_holdings(holdings: DataFrame) -> DataFrame:
    """Return the distinct holdings of identifiers with multiple holders, with the smallest holder ID as ``anchor``.

    Most identifiers have a single holder, so the result is a small fraction of the input.
    """
    shared_identifiers = (
        holdings.groupBy("identifier")
        .agg(F.min("node_id").alias("anchor"), F.max("node_id").alias("_last"))
        .filter("anchor < _last")
        .drop("_last")
    )
    return lookup_join(holdings, shared_identifiers, "identifier").distinct()


def shared_bank_edges(sellers: DataFrame) -> DataFrame:
    """Return every pair of sellers that have held the same bank account, smaller ID first, along with that account.

    This evidence list is inherently quadratic in the number of holders per account, so large accounts are split into
    tiles to spread the work across tasks. Entities, distances and pair counts are computed without it.
    """
    holders = materialize(find_shared_holdings(account_holdings(sellers))).rows
    sources, targets = [
        holders.selectExpr("identifier", f"node_id AS {endpoint}_node_id")
        for endpoint in ("source", "target")
    ]
    pairs = tiled_join(
        sources, targets, "identifier", F.expr("source_node_id < target_node_id")
    )
    return pairs.selectExpr(
        "source_node_id", "target_node_id", "identifier AS shared_bank"
    )


def find_new_bank_edges(holdings: DataFrame) -> DataFrame:
    """Return the ``shared_bank_edges`` with at least one ``is_new`` holding. Expects materialized, distinct holdings."""
    new_holdings = holdings.filter("is_new").selectExpr(
        "identifier", "node_id AS newcomer"
    )
    pairs = tiled_join(
        new_holdings, holdings, "identifier", F.expr("NOT is_new OR newcomer < node_id")
    )
    return pairs.selectExpr(
        "least(newcomer, node_id) AS source_node_id",
        "greatest(newcomer, node_id) AS target_node_id",
        "identifier AS shared_bank",
    )


def count_shared_account_pairs(sellers: DataFrame) -> DataFrame:
    """Return one row with ``suspicious_pairs``, the row count of ``shared_bank_edges``, using only holder counts."""
    holder_counts = (
        account_holdings(sellers)
        .groupBy("identifier")
        .agg(F.countDistinct("node_id").alias("holders"))
    )
    return holder_counts.agg(
        sum_or_zero(F.expr("holders * (holders - 1) DIV 2")).alias("suspicious_pairs")
    )


def find_ring_members(holdings: DataFrame) -> DataFrame:
    """Return ``(node_id, wcc_entity, accounts)`` for each seller in an entity with multiple seller accounts.

    An entity is a connected component of sellers linked by shared identifiers. Its ID is its smallest seller ID,
    and ``accounts`` is its number of sellers.
    """
    shared_holdings = materialize(find_shared_holdings(holdings))
    # Linking each holder to its anchor yields the same components as linking all pairs, with far fewer edges.
    star_edges = shared_holdings.rows.filter("node_id <> anchor").selectExpr(
        "node_id AS src", "anchor AS dst"
    )
    labels = compute_component_labels(star_edges, shared_holdings.count)
    entity_aggs = [F.min("id").alias("wcc_entity"), F.count("*").alias("accounts")]
    members = with_group_totals(
        labels.rows, "label", *entity_aggs, row_count=labels.count
    )
    return members.select(F.col("id").alias("node_id"), "wcc_entity", "accounts")


def resolve_entities(
    sellers: DataFrame, holdings: DataFrame | None = None
) -> DataFrame:
    """Like ``find_ring_members``, but each unlinked seller is included as its own entity.

    ``holdings`` defaults to the sellers' bank accounts.
    """
    rings = find_ring_members(
        account_holdings(sellers) if holdings is None else holdings
    )
    return (
        sellers.select("node_id")
        .distinct()
        .join(rings, "node_id", "left")
        .selectExpr(
            "node_id",
            "coalesce(wcc_entity, node_id) AS wcc_entity",
            "coalesce(accounts, 1) AS accounts",
        )
    )


def find_multi_tax_accounts(sellers: DataFrame) -> DataFrame:
    """Return normalized bank accounts used by multiple sellers under different tax numbers, a sign of shell companies."""
    normalized_df = sellers.select(
        normalize_identifier("bank_account").alias("account"),
        normalize_identifier("gst_number").alias("tax_number"),
        "node_id",
        "loaded_at",
    )
    return (
        normalized_df.dropna(subset=["account"])
        .groupBy("account")
        .agg(
            F.countDistinct("node_id").alias("seller_count"),
            F.countDistinct("tax_number").alias("tax_number_count"),
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
        )
        .filter("seller_count > 1 AND tax_number_count > 1")
    )


def find_account_switches(sellers: DataFrame) -> DataFrame:
    """Return every change of a seller's payout account, with ``first_holder`` set if another seller held it first.

    A switch to an account previously used by another seller suggests an account takeover or a sale of the shop.
    Accounts are normalized, so formatting changes do not count as switches. Records without an account are skipped.
    """
    holdings = sellers.select(
        "node_id",
        "loaded_at",
        normalize_identifier("bank_account").alias("new_account"),
    )
    holdings = materialize(holdings.filter("new_account IS NOT NULL"))
    history = with_previous_value(
        holdings.rows, ["node_id"], ["loaded_at"], "new_account", "old_account"
    )
    first_holders = holdings.rows.groupBy("new_account").agg(
        F.expr("min(struct(loaded_at, node_id)) AS opener")
    )
    switches = history.filter("old_account <> new_account")
    return lookup_join(
        switches,
        first_holders,
        "new_account",
        row_count=holdings.count,
        sample=holdings.rows,
    ).selectExpr(
        "node_id",
        "loaded_at AS switched_at",
        "old_account",
        "new_account",
        "nullif(opener.node_id, node_id) AS first_holder",
    )


def compute_hops_to_flagged_seller(sellers: DataFrame) -> DataFrame:
    """Return each seller's nearest flagged seller and the shortest distance to it in shared-account ``hops``.

    A flagged seller is 0 hops from itself. Both columns are null if no flagged seller is reachable.
    """
    seller_flags = materialize(
        get_latest_records(sellers).select(F.col("node_id").alias("id"), "fraud_flag")
    ).rows
    shared_holdings = materialize(
        find_shared_holdings(account_holdings(sellers)).selectExpr(
            "node_id AS id", "identifier AS group"
        )
    )
    paths = find_nearest_sources(
        shared_holdings.rows,
        shared_holdings.count,
        seller_flags.filter(is_flag_set("fraud_flag")),
    )
    return seller_flags.join(paths, "id", "left").selectExpr(
        "id AS node_id", "hops", "source AS nearest_flagged_id"
    )
