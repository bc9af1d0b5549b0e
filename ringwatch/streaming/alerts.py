"""Streaming jobs that maintain alerts and alert digests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringwatch.functions.aggregates import fill_nulls_with_zero
from ringwatch.functions.clock import period_number, period_start
from ringwatch.functions.risk import DEFAULT_POLICY, HIGH, RiskPolicy
from ringwatch.operators.alerts import (
    DIGEST_PERIOD,
    NEW_HIGH_RISK,
    format_digest_message,
    find_new_high_risk_sellers,
)
from ringwatch.operators.scoring import with_directed_risk
from ringwatch.runtime.scratch import materialize
from ringwatch.sources.schemas import ALERT_LOG
from ringwatch.sources.store import Store
from ringwatch.streaming.sinks import TRIGGER_EVERY_MINUTE, start_foreach_batch

INSTANT_ALERTS = "instant_alerts"
DIGEST_SERIES = "alert_digests"


def start_high_risk_alerts(
    sellers: DataFrame,
    store: Store,
    every: str | None = TRIGGER_EVERY_MINUTE,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start a query that alerts on each seller's first HIGH-risk record.

    This also catches sellers that are HIGH only between two periodic checks. Sellers in the store's alert log, or
    previously alerted on by this job, never trigger another alert.
    """
    high_risk_df = with_directed_risk(sellers, policy).filter(
        F.col("risk_level") == HIGH
    )
    high_risk_df = high_risk_df.select(
        "node_id", "loaded_at", "seller_name", "risk_score", "risk_level"
    )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerted_ids = (
            store.table(INSTANT_ALERTS)
            .read_or_empty("seller_node_id long")
            .select("seller_node_id")
        )
        earliest_df = batch_df.groupBy("node_id").agg(
            *[F.min_by(name, "loaded_at").alias(name) for name in batch_df.columns[1:]]
        )
        alerts = find_new_high_risk_sellers(
            earliest_df,
            alerted_ids.union(store.read(ALERT_LOG).select("seller_node_id")),
        ).select(
            F.col("node_id").alias("seller_node_id"),
            F.col("loaded_at").alias("triggered_at"),
            "seller_name",
            "risk_score",
            F.lit(NEW_HIGH_RISK).alias("alert_type"),
        )
        store.table(INSTANT_ALERTS).add(alerts, batch_id)

    return start_foreach_batch(
        high_risk_df, append_alerts, store, INSTANT_ALERTS, every
    )


def start_alert_digests(
    alerts: DataFrame,
    store: Store,
    every: str | None = TRIGGER_EVERY_MINUTE,
    period: timedelta = DIGEST_PERIOD,
) -> StreamingQuery:
    """Start a query that maintains one digest per ``period`` from the first alert to the last, including empty periods.

    Both period bounds are inclusive, so an alert exactly on a boundary is counted in two digests. The state and the
    table hold one row per period regardless of alert volume, and each micro-batch overwrites the table.
    """
    period_index = period_number("alert_time", period)
    period_counts = alerts.groupBy(period_index.alias("number")).agg(
        F.count("*").alias("alerts"),
        F.count_if(F.col("alert_time") == period_start(period_index, period)).alias(
            "at_start"
        ),
    )

    def write_digests(batch_df: DataFrame, batch_id: int) -> None:
        materialized = materialize(
            batch_df,
            first=F.expr("coalesce(min(number + int(at_start = 0)), 0)"),
            last=F.expr("coalesce(max(number + int(at_start < alerts)), -1)"),
        )
        digest_counts = (
            materialized.rows.selectExpr(
                "stack(2, number, at_start, number + 1, alerts) AS (id, alert_count)"
            )
            .groupBy("id")
            .agg(F.sum("alert_count").alias("alert_count"))
        )
        digests = (
            store.spark.range(
                materialized.metrics["first"], materialized.metrics["last"] + 1
            )
            .join(digest_counts, "id", "left")
            .select(
                period_start(F.col("id"), period).alias("digest_time"),
                *fill_nulls_with_zero("alert_count"),
            )
        )
        store.table(DIGEST_SERIES).replace(
            digests.withColumn("message", format_digest_message("alert_count")),
            batch_id,
        )

    return start_foreach_batch(
        period_counts, write_digests, store, DIGEST_SERIES, every, "complete"
    )
