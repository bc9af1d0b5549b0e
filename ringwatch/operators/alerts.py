"""Select the sellers to alert on and build reports from the alert log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import fill_nulls_with_zero
from ringwatch.functions.clock import as_utc, instant
from ringwatch.functions.risk import HIGH
from ringwatch.operators.ordering import get_top_k_rows
from ringwatch.operators.skew import lookup_join
from ringwatch.runtime.scratch import materialize
from ringwatch.sources.schemas import ALERT_LOG, SCHEMAS

# Downstream consumers of the alert log and the digest match on these strings.
NEW_HIGH_RISK = "NEW_HIGH_RISK"
DIGEST_SUBJECT = "FRAUD ALERT: High-Risk Sellers Summary"
DIGEST_MESSAGE_TEMPLATE = (
    "High-risk sellers in system: %d. Check FRAUD_ALERT_LOG for details."
)

DIGEST_PERIOD = timedelta(minutes=10)


def find_new_high_risk_sellers(risk: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Return the HIGH-risk sellers that are not in the alert log. Log rows with a null seller ID are ignored."""
    alerted_ids = alert_log.select(F.col("seller_node_id").alias("node_id")).distinct()
    return risk.filter(F.col("risk_level") == HIGH).join(
        alerted_ids, "node_id", "left_anti"
    )


def has_new_high_risk(risk: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Return a single row indicating whether an alert run would log any new alerts."""
    return find_new_high_risk_sellers(risk, alert_log).agg(
        (F.count("*") > 0).alias("has_new_high_risk")
    )


def to_alert_records(risk: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Convert risk table rows to alert log records timestamped ``as_of`` (default: now)."""
    alert_columns = {
        "alert_time": instant(as_of),
        "seller_node_id": F.col("node_id"),
        "alert_type": F.lit(NEW_HIGH_RISK),
    }
    return risk.withColumns(alert_columns).select(SCHEMAS[ALERT_LOG].names)


def format_digest_message(alert_count: Column | str) -> Column:
    """Format the digest message body for the given alert count."""
    return F.format_string(DIGEST_MESSAGE_TEMPLATE, alert_count)


def alert_digest(
    alert_log: DataFrame,
    as_of: datetime | None = None,
    period: timedelta = DIGEST_PERIOD,
) -> DataFrame:
    """Return one row with the count, subject and message for alerts since ``as_of - period``, even if there are none."""
    return (
        alert_log.filter(F.col("alert_time") >= instant(as_utc(as_of) - period))
        .agg(F.count("*").alias("alert_count"))
        .withColumns(
            {
                "subject": F.lit(DIGEST_SUBJECT),
                "message": format_digest_message("alert_count"),
            }
        )
    )


def recent_alerts(alert_log: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` latest alerts with their ``alert_rank``. The remaining columns break ties, in schema order."""
    newest_first = [
        F.desc("alert_time"),
        *[F.asc_nulls_last(name) for name in alert_log.columns if name != "alert_time"],
    ]
    return get_top_k_rows(alert_log, newest_first, k, "alert_rank").select(
        "alert_rank", *alert_log.columns
    )


def build_alert_follow_up(
    alert_log: DataFrame, risk: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each alerted seller's current risk and the count and value of its orders since its first alert."""
    alerted_sellers = materialize(
        alert_log.filter("seller_node_id IS NOT NULL")
        .groupBy("seller_node_id")
        .agg(
            F.count("*").alias("alert_count"),
            F.min("alert_time").alias("first_alert_time"),
        )
    )
    seller_orders = orders.selectExpr(
        "source_node_id AS seller_node_id", "ordered_at", "order_value"
    )
    post_alert_totals = (
        lookup_join(
            seller_orders,
            alerted_sellers.rows.drop("alert_count"),
            "seller_node_id",
            lookup_count=alerted_sellers.count,
        )
        .filter("ordered_at > first_alert_time")
        .groupBy("seller_node_id")
        .agg(
            F.count("*").alias("orders_since"),
            F.sum("order_value").alias("value_since"),
        )
    )
    current_risk = risk.selectExpr(
        "node_id AS seller_node_id", "risk_score", "risk_level"
    )
    return (
        alerted_sellers.rows.join(current_risk, "seller_node_id", "left")
        .join(post_alert_totals, "seller_node_id", "left")
        .select(
            *alerted_sellers.rows.columns,
            "risk_score",
            "risk_level",
            *fill_nulls_with_zero("orders_since", "value_since"),
        )
    )
