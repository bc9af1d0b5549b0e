"""Serve analyst queries from the stored risk table without modifying it or running graph algorithms."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ringwatch.operators import investigations, reports, rings
from ringwatch.runtime.scratch import scratch_scope
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace

log = logging.getLogger(__name__)

DUPLICATE_GROUPS = "duplicate_identity_groups"
INVESTIGATION_QUEUE = "investigation_queue"


class RiskQueryResults(NamedTuple):
    """Matching sellers for all requests, and the row count per ``(platform, level)``, including zero counts."""

    rows: DataFrame
    counts: dict[tuple[str, str], int]


def serve_risk_requests(
    risk_df: DataFrame, requests: Sequence[tuple[str, str]]
) -> RiskQueryResults:
    """Return the sellers matching each ``(platform, level)`` request, with ``display_rank`` and ``sellers_shown``.

    All requests are batched into two scans: one to count and one to rank.
    """
    matched_df = reports.filter_by_requests(risk_df, requests)
    match_counts = {
        (platform, level): n
        for platform, level, n in matched_df.groupBy(*reports.FILTER_CHOICE_COLUMNS)
        .count()
        .collect()
    }
    request_counts = {request: match_counts.get(request, 0) for request in requests}
    for (platform, level), count in request_counts.items():
        log.info(
            "Showing %d sellers for platform %r and level %r.", count, platform, level
        )
    return RiskQueryResults(
        reports.with_display_rank(matched_df, request_counts), request_counts
    )


def publish_duplicate_groups(risk_df: DataFrame, store: Store) -> DataFrame:
    """Publish the entities with multiple accounts, ranked by fraud count, along with the number of such entities."""
    with scratch_scope():
        return store.replace_table(
            DUPLICATE_GROUPS, rings.rank_identity_groups(risk_df)
        )


def publish_investigation_queue(
    risk_df: DataFrame, tables: Marketplace, store: Store
) -> DataFrame:
    """Rebuild the investigation queue and overwrite the stored table."""
    with scratch_scope():
        queue = investigations.investigation_queue(
            risk_df, tables.sellers, tables.orders, tables.alert_log, tables.cases
        )
        return store.replace_table(INVESTIGATION_QUEUE, queue)
