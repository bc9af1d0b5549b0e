"""Scheduled alert jobs. The alert log is both their output and their only persistent state."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from ringwatch.functions.clock import as_utc, instant
from ringwatch.operators.alerts import (
    alert_digest,
    to_alert_records,
    find_new_high_risk_sellers,
)
from ringwatch.operators.skew import lookup_join
from ringwatch.runtime.scratch import materialize, scratch_scope
from ringwatch.sources.schemas import ALERT_LOG
from ringwatch.sources.store import Store

log = logging.getLogger(__name__)

DIGEST_OUTBOX = "alert_digest_outbox"


def log_new_alerts(
    risk_df: DataFrame, store: Store, as_of: datetime | None = None
) -> int:
    """Append an alert for each HIGH-risk seller not yet in the alert log, and return the number appended.

    Intended to run every 5 minutes. Skips the write if there are no new alerts. Reruns are idempotent, even after
    a crash, because sellers already in the log are excluded.
    """
    with scratch_scope():
        new_alerts = materialize(
            to_alert_records(
                find_new_high_risk_sellers(risk_df, store.read(ALERT_LOG)), as_of
            )
        )
        log.info("%d sellers are newly HIGH.", new_alerts.count)
        return (
            store.append_table(ALERT_LOG, new_alerts.rows.hint("rebalance"))
            if new_alerts.count
            else 0
        )


def get_alerts_since(previous_log: DataFrame, store: Store) -> DataFrame:
    """Return the stored alerts for sellers that do not appear in the ``previous_log`` snapshot."""
    alerted_seller_ids = previous_log.select("seller_node_id").distinct()
    stored_alerts = store.read(ALERT_LOG).filter("seller_node_id IS NOT NULL")
    return lookup_join(
        stored_alerts, alerted_seller_ids, "seller_node_id", "left_anti"
    ).select(stored_alerts.columns)


def enqueue_alert_digest(store: Store, as_of: datetime | None = None) -> None:
    """Upsert a digest of the last ten minutes of alerts into the outbox table for a mailer to send.

    The digest is keyed by ``as_of``, so rerunning with the same value does not create a duplicate.
    """
    as_of = as_utc(as_of)
    digest = alert_digest(store.read(ALERT_LOG), as_of)
    store.table(DIGEST_OUTBOX).upsert(
        digest.select(instant(as_of).alias("digest_time"), "*"), ["digest_time"]
    )
