"""Streaming jobs that maintain the risk table and risk counts from the seller stream."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringwatch.functions.clock import instant
from ringwatch.functions.risk import DEFAULT_POLICY, RiskPolicy
from ringwatch.operators.history import get_latest_records, get_records_to_upsert
from ringwatch.operators.scoring import SELLER_DETAIL_COLUMNS, with_directed_risk
from ringwatch.plans.scores import GRAPH_SCORES, create_empty_scores, score_sellers
from ringwatch.runtime import files
from ringwatch.runtime.literals import create_empty_df
from ringwatch.runtime.scratch import materialize
from ringwatch.sources.store import Store
from ringwatch.streaming.sinks import TRIGGER_EVERY_MINUTE, start_foreach_batch

REALTIME_RISK = "seller_risk_realtime"
RISK_COUNTS = "risk_counts"

_SELLER_LEVELS = "seller_levels"


def start_realtime_risk(
    sellers: DataFrame,
    store: Store,
    every: str | None = TRIGGER_EVERY_MINUTE,
    policy: RiskPolicy = DEFAULT_POLICY,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Update the risk table as seller records arrive and as new graph scores are published to the store.

    Each micro-batch scores only the changed sellers. The query also streams the manifests of the score tables, so
    a new version triggers its own batch, which rescores every stored seller. A seller without a PageRank has a
    null score and level LOW. ``last_refreshed`` is set to ``as_of``, which defaults to the batch time.

    The policy is recorded in the table's manifest. If started with a different policy, the job first overwrites
    the table so that readers never see mixed policies. Scores with the new orientation must already be published.
    """
    spark = store.spark
    risk_table = store.table(REALTIME_RISK)
    score_tables = store.table_set(GRAPH_SCORES)
    seller_versions_df = sellers.select(*SELLER_DETAIL_COLUMNS, "loaded_at")

    def compute_risk(
        latest_df: DataFrame, scores: Mapping[str, DataFrame]
    ) -> DataFrame:
        return score_sellers(latest_df, scores, policy, extra=["loaded_at"]).withColumn(
            "last_refreshed", instant(as_of)
        )

    def resolve_scores_version() -> int:
        """Return the latest scores version if it matches the policy's orientation, else the version in use."""
        latest_manifest = score_tables.manifest()
        current_tags = risk_table.manifest().tags
        if (
            latest_manifest.tags.get("orientation", policy.orientation)
            == policy.orientation
        ):
            return latest_manifest.version
        if current_tags.get("orientation") == policy.orientation:
            return current_tags["scores_version"]
        raise ValueError(
            f"Refresh the graph scores with the {policy.orientation} orientation first."
        )

    def refresh_risk(batch_df: DataFrame, batch_id: int | None) -> None:
        version = resolve_scores_version()
        scores = score_tables.read(version) if version else create_empty_scores(spark)
        existing_df = risk_table.read_or_empty(seller_versions_df.schema).select(
            seller_versions_df.columns
        )
        incoming_df = batch_df.filter("node_id IS NOT NULL")
        if risk_table.manifest().tags != (
            expected_tags := {**asdict(policy), "scores_version": version}
        ):
            risk_table.replace(
                compute_risk(
                    get_latest_records(incoming_df.unionByName(existing_df)), scores
                ),
                batch_id,
                **expected_tags,
            )
        else:
            changed_df = materialize(
                get_records_to_upsert(incoming_df, existing_df).drop("replaced")
            ).rows
            filtered_scores = {
                name: df.join(changed_df, "node_id", "left_semi")
                for name, df in scores.items()
            }
            risk_table.upsert(
                compute_risk(changed_df, filtered_scores), ["node_id"], batch_id
            )

    if (
        risk_table.version()
        and not asdict(policy).items() <= risk_table.manifest().tags.items()
    ):
        refresh_risk(create_empty_df(spark, seller_versions_df.schema), batch_id=None)
    files.ensure_directory(spark, score_tables.manifest_folder)
    manifest_events_df = spark.readStream.text(score_tables.manifest_folder).select()
    events_df = seller_versions_df.unionByName(
        manifest_events_df, allowMissingColumns=True
    )
    return start_foreach_batch(events_df, refresh_risk, store, REALTIME_RISK, every)


def read_realtime_risk(store: Store) -> DataFrame:
    """Read the latest committed snapshot of the table maintained by ``start_realtime_risk``."""
    return store.read(REALTIME_RISK).drop("loaded_at")


def start_risk_counts(
    sellers: DataFrame,
    store: Store,
    every: str | None = TRIGGER_EVERY_MINUTE,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain seller counts per city and risk level. A newer record moves its seller to the matching group."""
    levels_df = with_directed_risk(sellers, policy).select(
        "node_id", "loaded_at", "city", "risk_level"
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(
            get_records_to_upsert(
                batch_df, store.table(_SELLER_LEVELS).read_or_empty(levels_df.schema)
            )
        ).rows
        deltas_df = changed_df.selectExpr(
            "stack(2, city, risk_level, 1L, replaced.city, replaced.risk_level, -1L)"
        )
        deltas_df = deltas_df.toDF("city", "risk_level", "seller_count")
        counts_df = (
            deltas_df.filter("city IS NOT NULL")
            .union(store.table(RISK_COUNTS).read_or_empty(deltas_df.schema))
            .groupBy("city", "risk_level")
            .agg(F.sum("seller_count").alias("seller_count"))
        )
        store.table(RISK_COUNTS).replace(counts_df.filter("seller_count > 0"), batch_id)
        store.table(_SELLER_LEVELS).upsert(
            changed_df.drop("replaced"), ["node_id"], batch_id
        )

    return start_foreach_batch(levels_df, update_counts, store, _SELLER_LEVELS, every)
