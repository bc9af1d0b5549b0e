"""Build the risk table from the base tables using PageRank, community detection and entity resolution."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ringwatch.functions.risk import DEFAULT_POLICY, RiskPolicy
from ringwatch.graph.louvain import louvain
from ringwatch.graph.marketplace import SELLER, select_by_node_type, order_graph
from ringwatch.graph.pagerank import page_rank
from ringwatch.graph.projection import NATURAL, Graph
from ringwatch.operators.history import get_latest_records
from ringwatch.operators.identity import resolve_entities
from ringwatch.operators.scoring import compute_current_risk, seller_risk_master
from ringwatch.runtime.literals import create_empty_df
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.runtime.scratch import scratch_scope
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace

log = logging.getLogger(__name__)

GRAPH_SCORES = "graph_scores"
PAGERANK = "seller_pagerank"
COMMUNITIES = "seller_communities"
ENTITIES = "seller_wcc"
RISK_MASTER = "seller_risk_master"

SCORE_SCHEMAS = {
    PAGERANK: "node_id long, pagerank double",
    COMMUNITIES: "node_id long, community long",
    ENTITIES: "node_id long, component long",
}

GraphProjection = Callable[[Marketplace], Graph]


def write_node_results(
    result_df: DataFrame, node_type: str, column: str, store: Store, name: str
) -> DataFrame:
    """Overwrite table ``name`` with an algorithm's output ``column`` for one node type."""
    return store.replace_table(name, select_by_node_type(result_df, node_type, column))


def compute_seller_components(sellers: DataFrame) -> DataFrame:
    """Return ``(node_id, component)``, mapping each seller to its connected component of shared bank accounts."""
    return resolve_entities(sellers).selectExpr("node_id", "wcc_entity AS component")


def compute_order_graph_scores(graph: Graph) -> dict[str, DataFrame]:
    """Compute seller PageRank scores and Louvain communities from a single projection of the order graph."""
    ranks, communities = run_in_parallel(
        graph.links.sparkSession, lambda: page_rank(graph), lambda: louvain(graph)
    )
    return {
        PAGERANK: select_by_node_type(ranks, SELLER, "pagerank"),
        COMMUNITIES: select_by_node_type(communities, SELLER, "community"),
    }


def _with_orientation(graph: Graph, orientation: str) -> Graph:
    relationships = {
        name: replace(spec, orientation=orientation)
        for name, spec in graph.relationships.items()
    }
    return (
        graph if orientation == NATURAL else replace(graph, relationships=relationships)
    )


def graph_scores(
    tables: Marketplace,
    project: GraphProjection = order_graph,
    orientation: str = NATURAL,
) -> dict[str, DataFrame]:
    """Compute the PageRank, community and entity tables, processing the order and shared-bank graphs in parallel."""
    order_graph_scores, components = run_in_parallel(
        tables.spark,
        lambda: compute_order_graph_scores(
            _with_orientation(project(tables), orientation)
        ),
        lambda: compute_seller_components(tables.sellers),
    )
    return {**order_graph_scores, ENTITIES: components}


def create_empty_scores(spark: SparkSession) -> dict[str, DataFrame]:
    """Create empty score tables for use before the first refresh."""
    return {
        name: create_empty_df(spark, schema) for name, schema in SCORE_SCHEMAS.items()
    }


def score_sellers(
    current_sellers: DataFrame,
    scores: Mapping[str, DataFrame],
    policy: RiskPolicy = DEFAULT_POLICY,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build the risk table for ``current_sellers``, with a column for each score table provided."""
    return seller_risk_master(
        current_sellers,
        scores[PAGERANK],
        scores.get(COMMUNITIES),
        scores.get(ENTITIES),
        policy,
        extra,
    )


def risk_table(tables: Marketplace, entities: bool = True) -> DataFrame:
    """Compute the risk table without storing it. Pass ``entities=False`` to skip entity resolution."""
    scores = (
        graph_scores(tables)
        if entities
        else compute_order_graph_scores(order_graph(tables))
    )
    return score_sellers(get_latest_records(tables.sellers), scores)


def build_risk_with_communities(tables: Marketplace) -> DataFrame:
    """Build the standard risk table with ``louvain_community``. Louvain is the only graph algorithm required."""
    labels = select_by_node_type(louvain(order_graph(tables)), SELLER, "community")
    return compute_current_risk(tables.sellers).join(
        labels.withColumnRenamed("community", "louvain_community"), "node_id"
    )


def refresh_graph_scores(
    tables_factory: Callable[[], Marketplace],
    store: Store,
    project: GraphProjection = order_graph,
    orientation: str = NATURAL,
    retries: int = 1,
) -> dict[str, DataFrame]:
    """Rebuild the graphs and atomically publish the three score tables as a new version.

    Intended to run every 15 minutes. Readers see the previous version until all three tables are written. Failures
    are retried up to ``retries`` times, reopening the tables each time because a deleted file is the usual cause.
    """
    while True:
        try:
            with scratch_scope():
                scores = graph_scores(tables_factory(), project, orientation)
                return store.table_set(GRAPH_SCORES).publish(
                    scores, orientation=orientation
                )
        except Exception as error:
            if retries <= 0:
                raise
            retries -= 1
            log.warning(
                "Refreshing the graph scores failed and is tried again: %s",
                str(error).partition("\n")[0],
            )


def build_risk_master(
    tables: Marketplace,
    store: Store,
    policy: RiskPolicy = DEFAULT_POLICY,
    project: GraphProjection = order_graph,
) -> DataFrame:
    """Run the full batch job: publish the score tables, then overwrite and return the stored risk table."""
    scores = refresh_graph_scores(
        lambda: tables, store, project, policy.orientation, retries=0
    )
    return store.replace_table(
        RISK_MASTER, score_sellers(get_latest_records(tables.sellers), scores, policy)
    )


def rescore_with_policy(
    tables: Marketplace,
    store: Store,
    policy: RiskPolicy,
    project: GraphProjection = order_graph,
) -> DataFrame:
    """Overwrite the risk table using a new policy. ``tables`` must be the inputs of the published scores.

    Communities and entities do not depend on the policy, and PageRank is recomputed only if the orientation changes.
    Callers that already have the directed order graph can supply it through ``project`` to avoid rereading the orders.
    """
    score_table_set = store.table_set(GRAPH_SCORES)
    scores = score_table_set.read()
    if score_table_set.manifest().tags.get("orientation") != policy.orientation:
        with scratch_scope():
            ranks = select_by_node_type(
                page_rank(_with_orientation(project(tables), policy.orientation)),
                SELLER,
                "pagerank",
            )
            scores = score_table_set.publish(
                {**scores, PAGERANK: ranks}, orientation=policy.orientation
            )
    return store.replace_table(
        RISK_MASTER, score_sellers(get_latest_records(tables.sellers), scores, policy)
    )
