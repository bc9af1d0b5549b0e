"""Streaming jobs that maintain the seller registry, shared-bank edges and seller entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringwatch.graph.components import compute_component_labels
from ringwatch.graph.links import MaterializedEdges
from ringwatch.operators.identity import account_holdings, find_new_bank_edges
from ringwatch.operators.skew import lookup_join, with_group_totals
from ringwatch.runtime.scratch import MaterializedTable, materialize
from ringwatch.sources.store import Store
from ringwatch.streaming.sinks import (
    TRIGGER_EVERY_MINUTE,
    start_foreach_batch,
    start_aggregate_upsert,
)

SELLER_REGISTRY = "seller_register"
BANK_LINKS = "shared_bank_links"
SELLER_ENTITIES = "seller_entities"

_HOLDINGS = "account_holdings"
_ANCHORS = "account_anchors"


def start_seller_register(
    sellers: DataFrame, store: Store, every: str | None = TRIGGER_EVERY_MINUTE
) -> StreamingQuery:
    """Start a query that maintains each seller's first load time, last load time and row count."""
    registry_df = sellers.groupBy("node_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").alias("row_count"),
    )
    return start_aggregate_upsert(
        registry_df, store, SELLER_REGISTRY, ["node_id"], every
    )


def start_shared_bank_edges(
    sellers: DataFrame, store: Store, every: str | None = TRIGGER_EVERY_MINUTE
) -> StreamingQuery:
    """Start a query that appends an edge when a seller uses a bank account that another seller has ever held.

    Only pairs with a new holding on at least one side are generated, so no edge is computed or written twice.
    """

    def append_edges(batch_df: DataFrame, batch_id: int) -> None:
        batch_holdings = materialize(account_holdings(batch_df).distinct()).rows
        stored_holdings = store.table(_HOLDINGS).read_or_empty(batch_holdings.schema)
        matched_holdings = lookup_join(
            stored_holdings,
            batch_holdings.select("identifier").distinct(),
            "identifier",
        )
        holdings = materialize(
            batch_holdings.withColumn("is_new", F.lit(True))
            .unionByName(matched_holdings.withColumn("is_new", F.lit(False)))
            .groupBy("node_id", "identifier")
            .agg(F.bool_and("is_new").alias("is_new"))
        ).rows
        store.table(BANK_LINKS).add(find_new_bank_edges(holdings), batch_id)
        store.table(_HOLDINGS).add(holdings.filter("is_new").drop("is_new"), batch_id)

    return start_foreach_batch(
        sellers.select("node_id", "bank_account"), append_edges, store, _HOLDINGS, every
    )


def start_seller_entities(
    sellers: DataFrame, store: Store, every: str | None = TRIGGER_EVERY_MINUTE
) -> StreamingQuery:
    """Start a query that maintains each seller's ``wcc_entity``, merging entities when a new row connects them.

    One representative holder of each account is stored as its anchor. Each micro-batch links its sellers' entities
    to their anchors' entities, so connected components are computed only over the affected entities. Only new
    sellers and those whose entity ID changes are upserted, so a large entity is not rewritten when it gains a member.
    """

    def merge_entities(batch_df: DataFrame, batch_id: int) -> None:
        stored_entities = store.table(SELLER_ENTITIES).read_or_empty(
            "node_id long, wcc_entity long"
        )
        holdings = materialize(
            _with_anchors(
                batch_df,
                store.table(_ANCHORS).read_or_empty("identifier string, anchor long"),
            )
        )
        node_ids = holdings.rows.selectExpr(
            "explode(array(node_id, coalesce(anchor, node_id))) AS node_id"
        ).distinct()
        affected_nodes = materialize(
            node_ids.join(
                stored_entities.join(node_ids, "node_id", "left_semi"),
                "node_id",
                "left",
            ).selectExpr(
                "node_id",
                "coalesce(wcc_entity, node_id) AS wcc_entity",
                "wcc_entity IS NULL AS is_new",
            )
        )
        remapping = materialize(_compute_entity_remapping(holdings, affected_nodes))
        remapped_sellers = lookup_join(
            stored_entities, remapping.rows, "wcc_entity", lookup_count=remapping.count
        )
        new_sellers = (
            affected_nodes.rows.filter("is_new")
            .drop("is_new")
            .join(remapping.rows, "wcc_entity", "left")
        )
        changes = remapped_sellers.unionByName(new_sellers).selectExpr(
            "node_id", "coalesce(new_name, wcc_entity) AS wcc_entity"
        )
        store.table(SELLER_ENTITIES).upsert(changes, ["node_id"], batch_id)
        new_anchors = holdings.rows.filter("is_new AND node_id = anchor").select(
            "identifier", "anchor"
        )
        store.table(_ANCHORS).add(new_anchors, batch_id)

    return start_foreach_batch(
        sellers.selectExpr("node_id", "bank_account AS identifier"),
        merge_entities,
        store,
        _ANCHORS,
        every,
    )


def current_entities(store: Store) -> DataFrame:
    """Read the table maintained by ``start_seller_entities``, adding each entity's seller count as ``accounts``."""
    members = with_group_totals(
        store.read(SELLER_ENTITIES), "wcc_entity", F.count("*").alias("accounts")
    )
    return members.select("node_id", "wcc_entity", "accounts")


def _with_anchors(batch_df: DataFrame, anchors: DataFrame) -> DataFrame:
    """Deduplicate the batch and add ``anchor`` and ``is_new``. A new account's anchor is its lowest ``node_id``."""
    min_holders = (
        batch_df.filter("identifier IS NOT NULL")
        .groupBy("identifier")
        .agg(F.min("node_id").alias("first_holder"))
    )
    accounts = min_holders.join(
        anchors.join(min_holders, "identifier", "left_semi"), "identifier", "left"
    ).selectExpr(
        "identifier",
        "coalesce(anchor, first_holder) AS anchor",
        "anchor IS NULL AS is_new",
    )
    return lookup_join(
        batch_df.distinct(), accounts, "identifier", "left", sample=batch_df
    )


def _compute_entity_remapping(
    holdings: MaterializedTable, affected_nodes: MaterializedTable
) -> DataFrame:
    """Return ``(wcc_entity, new_name)`` for each entity that the batch merges into one with a lower ID."""
    anchor_edges = holdings.rows.filter("node_id <> anchor").selectExpr(
        "node_id AS src", "anchor AS dst"
    )
    entities = affected_nodes.rows.selectExpr("node_id AS id", "wcc_entity AS label")
    entity_edges = materialize(
        MaterializedEdges(anchor_edges, holdings.count).between_groups(
            entities, affected_nodes.count
        )
    )
    labels = compute_component_labels(entity_edges.rows, entity_edges.count)
    merged = with_group_totals(
        labels.rows, "label", F.min("id").alias("new_name"), row_count=labels.count
    )
    return merged.filter("new_name < id").selectExpr("id AS wcc_entity", "new_name")
