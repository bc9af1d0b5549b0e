"""Queries that generate alerts and read the alert log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ringwatch.operators import alerts
from ringwatch.operators.scoring import compute_current_risk
from ringwatch.plans.alerting import log_new_alerts, get_alerts_since
from ringwatch.plans.scores import build_risk_master
from ringwatch.queries.quarter import QUARTER_END
from ringwatch.sources.schemas import ALERT_LOG
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace

ALERT_INTERVAL = timedelta(minutes=5)


def new_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HIGH-risk sellers not yet in the alert log, as a dry run of the alert job."""
    tables = Marketplace(spark, data_dir)
    sellers_to_alert = alerts.find_new_high_risk_sellers(
        compute_current_risk(tables.sellers), tables.alert_log
    )
    return sellers_to_alert.select(
        "node_id", "seller_name", "platform", "city", "risk_score"
    )


def has_new_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row indicating whether there are new alerts to log, for use as a scheduler condition."""
    tables = Marketplace(spark, data_dir)
    return alerts.has_new_high_risk(
        compute_current_risk(tables.sellers), tables.alert_log
    )


def high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = QUARTER_END,
    runs: int = 2,
) -> DataFrame:
    """Score all sellers, run the alert job for five-minute intervals from ``as_of``, and return the new alerts."""
    tables = Marketplace(spark, data_dir)
    store = Store(spark, store_dir)
    store.seed_table(ALERT_LOG, tables.alert_log)
    risk_df = build_risk_master(tables, store)
    for run_index in range(runs):
        log_new_alerts(risk_df, store, as_of + run_index * ALERT_INTERVAL)
    return get_alerts_since(tables.alert_log, store)


def alert_digest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = QUARTER_END - alerts.DIGEST_PERIOD,
) -> DataFrame:
    """Return the digest message with the number of alerts logged since ten minutes before ``as_of``."""
    return alerts.alert_digest(Marketplace(spark, data_dir).alert_log, as_of)


def recent_alerts(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the ``k`` most recent entries in the alert log."""
    return alerts.recent_alerts(Marketplace(spark, data_dir).alert_log, k)


def alert_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alerted seller's current risk and its sales since its first alert."""
    tables = Marketplace(spark, data_dir)
    return alerts.build_alert_follow_up(
        tables.alert_log, compute_current_risk(tables.sellers), tables.orders
    )
