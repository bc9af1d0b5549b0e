"""Machine learning queries: risk weights, classification, clustering and anomaly detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringwatch.graph.marketplace import SELLER, select_by_node_type, order_graph
from ringwatch.graph.pagerank import page_rank
from ringwatch.graph.projection import UNDIRECTED
from ringwatch.models import anomalies, segments, weights
from ringwatch.models.features import build_seller_features
from ringwatch.operators.history import get_latest_records
from ringwatch.plans.training import train_fraud_model, train_return_model
from ringwatch.queries.quarter import LAST_MONTH_START
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace


def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of return rate, undirected PageRank and fraud flag to investigation outcomes."""
    tables = Marketplace(spark, data_dir)
    ranks = select_by_node_type(
        page_rank(order_graph(tables, UNDIRECTED)), SELLER, "pagerank"
    )
    return weights.fit_risk_weights(
        get_latest_records(tables.sellers), ranks, tables.cases
    )


def seller_fraud_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = LAST_MONTH_START,
) -> DataFrame:
    """Train and save a model on cases closed before ``cutoff``, and predict each seller's fraud probability."""
    return train_fraud_model(
        Marketplace(spark, data_dir), Store(spark, store_dir), cutoff
    )


def return_claim_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = LAST_MONTH_START,
) -> DataFrame:
    """Train a model on labelled orders before ``cutoff``, and predict the return probability of all other orders."""
    return train_return_model(
        Marketplace(spark, data_dir), Store(spark, store_dir), cutoff
    )


def seller_segments(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster sellers by order behaviour, so that each seller can be compared with its peers."""
    tables = Marketplace(spark, data_dir)
    return segments.segment_sellers(tables.sellers, tables.orders, k)


def seller_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's unsupervised anomaly score from order and graph features, with the main reason."""
    return anomalies.score_seller_anomalies(
        build_seller_features(Marketplace(spark, data_dir))
    )
