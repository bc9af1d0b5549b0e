"""Queries for the risk table and its reports. Each report runs only the graph algorithms its output requires."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.functions.risk import HIGH, RISK_LEVELS
from ringwatch.graph.marketplace import SELLER, select_by_node_type, order_graph
from ringwatch.graph.pagerank import page_rank
from ringwatch.graph.projection import NATURAL, UNDIRECTED, Graph
from ringwatch.operators import reports, scoring
from ringwatch.operators.history import get_latest_records
from ringwatch.operators.identity import resolve_entities
from ringwatch.plans import serving
from ringwatch.plans.scores import build_risk_master, risk_table
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace

_NAMED = ("node_id", "seller_name", "platform", "city")


def _load_current_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.compute_current_risk(Marketplace(spark, data_dir).sellers)


def _compute_risk_from_graph(graph: Graph, tables: Marketplace) -> DataFrame:
    return scoring.seller_risk_master(
        get_latest_records(tables.sellers),
        select_by_node_type(page_rank(graph), SELLER, "pagerank"),
    )


def seller_risk_master(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the full batch job: compute PageRank, communities and entities, then write each seller's score and level."""
    return build_risk_master(Marketplace(spark, data_dir), Store(spark, store_dir))


def filter_risk_table(
    spark: SparkSession, data_dir: str, platform: str = "Zentrova", level: str = HIGH
) -> DataFrame:
    """Filter the risk table by platform and risk level, omitting seller ids and bank accounts."""
    return reports.filter_risk_table(
        risk_table(Marketplace(spark, data_dir)), platform, level
    )


def serve_risk_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    platforms: Sequence[str] = ("Zentrova", "Kirabazo", "Olmishop"),
) -> DataFrame:
    """Write the risk table once, then query it for every platform and level combination, highest risk first."""
    store = Store(spark, store_dir)
    risk = build_risk_master(Marketplace(spark, data_dir), store)
    serving.publish_duplicate_groups(risk, store)
    return serving.serve_risk_requests(
        risk, list(product([reports.ALL, *platforms], [reports.ALL, *RISK_LEVELS]))
    ).rows


def investigation_queue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the ranked list of entities that still need investigation or monitoring, with supporting evidence."""
    tables = Marketplace(spark, data_dir)
    risk = scoring.compute_current_risk(tables.sellers).join(
        resolve_entities(tables.sellers), "node_id"
    )
    return serving.publish_investigation_queue(risk, tables, Store(spark, store_dir))


def filter_risk_levels(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = reports.WATCHED_LEVELS
) -> DataFrame:
    """Return the watchlist of sellers at the given risk levels."""
    return reports.filter_risk_levels(_load_current_risk(spark, data_dir), levels).drop(
        "pagerank_score"
    )


def flagged_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers that are currently flagged for fraud."""
    flagged = reports.flagged_sellers(_load_current_risk(spark, data_dir))
    return flagged.select(*_NAMED, "bank_account", "risk_score", "risk_level")


def centrality_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank, risk and community of each scored seller."""
    return reports.centrality_vs_risk(
        risk_table(Marketplace(spark, data_dir), entities=False)
    )


def seller_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct version of a seller's attributes, joined with its current graph scores and risk."""
    tables = Marketplace(spark, data_dir)
    return reports.build_seller_profile(tables.sellers, risk_table(tables))


def ranked_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by descending risk score."""
    return reports.rank_sellers(
        _load_current_risk(spark, data_dir).select(*_NAMED, "risk_score", "risk_level")
    )


def top_risk_sellers(spark: SparkSession, data_dir: str, k: int = 80) -> DataFrame:
    """Return the top ``k`` sellers by risk score."""
    risk = _load_current_risk(spark, data_dir).select(
        *_NAMED, "pagerank_score", "risk_score", "risk_level"
    )
    return reports.top_risk_sellers(risk, k)


def top_pagerank_sellers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers by PageRank for each of the directed and undirected order graphs."""
    tables = Marketplace(spark, data_dir)
    directed_graph = order_graph(tables)

    def get_top_sellers(orientation: str, graph: Graph) -> DataFrame:
        top_sellers = reports.top_pagerank_sellers(
            _compute_risk_from_graph(graph, tables), k
        )
        return top_sellers.select(F.lit(orientation).alias("orientation"), "*")

    return get_top_sellers(NATURAL, directed_graph).union(
        get_top_sellers(UNDIRECTED, directed_graph.undirected())
    )


def seller_risk_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score risk with undirected PageRank, which reflects use of many warehouses, alongside the directed risk level."""
    tables = Marketplace(spark, data_dir)
    directed_risk = scoring.compute_current_risk(tables.sellers).withColumnRenamed(
        "risk_level", "directed_level"
    )
    ranks = select_by_node_type(
        page_rank(order_graph(tables, UNDIRECTED)), SELLER, "pagerank"
    )
    risk = scoring.seller_risk_master(directed_risk, ranks, extra=["directed_level"])
    return risk.select(
        "node_id", "pagerank_score", "risk_score", "risk_level", "directed_level"
    )


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk KPIs directly from the sellers table, without refreshing a graph or a dashboard."""
    sellers = Marketplace(spark, data_dir).sellers
    return reports.risk_kpis(scoring.compute_current_risk(sellers), sellers)


def risk_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers per platform and risk level."""
    return reports.risk_by_platform(_load_current_risk(spark, data_dir))


def risk_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers per city and risk level."""
    return reports.risk_by_city(_load_current_risk(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of sellers at each risk level."""
    return reports.risk_distribution(_load_current_risk(spark, data_dir))


def risk_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller risk level changes between loads, including transitions back to HIGH that raise no new alert."""
    return scoring.detect_risk_level_changes(Marketplace(spark, data_dir).sellers)


def risk_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate alert threshold against closed investigations."""
    tables = Marketplace(spark, data_dir)
    return scoring.backtest_thresholds(tables.sellers, tables.cases)
