"""Compute current and historical risk scores and levels for sellers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.risk import (
    DEFAULT_POLICY,
    RiskPolicy,
    raw_risk_score,
    risk_level,
    risk_score,
)
from ringwatch.graph.pagerank import base_rank
from ringwatch.graph.projection import NATURAL
from ringwatch.operators.history import as_of_join, get_latest_records
from ringwatch.operators.ordering import with_previous_value

SELLER_DETAIL_COLUMNS = (
    "node_id",
    "seller_name",
    "platform",
    "city",
    "return_rate",
    "fraud_flag",
    "bank_account",
)
BACKTEST_THRESHOLDS = (10, 20, 30, 40, 50, 60, 70, 80)

# Sellers have no incoming edges in the directed order graph, so every seller has exactly the base rank.
DIRECTED_SELLER_PAGERANK = base_rank()


def with_risk(rows: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``risk_score`` and ``risk_level`` to rows with ``return_rate``, ``pagerank_score`` and ``fraud_flag``."""
    raw_score = raw_risk_score(
        F.col("return_rate"), F.col("pagerank_score"), F.col("fraud_flag"), policy
    )
    risk_columns = {
        "risk_score": risk_score(F.col("_raw")),
        "risk_level": risk_level(F.col("_raw"), policy),
    }
    return rows.withColumn("_raw", raw_score).withColumns(risk_columns).drop("_raw")


def with_directed_risk(
    rows: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Score each row from its own columns and the constant directed PageRank, which avoids reading orders."""
    if policy.orientation != NATURAL:
        raise ValueError(
            f"A job that reads no graph scores can only follow the {NATURAL} orientation."
        )
    return with_risk(
        rows.withColumn("pagerank_score", F.lit(DIRECTED_SELLER_PAGERANK)), policy
    )


def compute_current_risk(
    sellers: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the risk table from each seller's latest record alone, without community or entity columns."""
    return with_directed_risk(
        get_latest_records(sellers).select(*SELLER_DETAIL_COLUMNS), policy
    )


def seller_risk_master(
    current_sellers: DataFrame,
    pagerank: DataFrame,
    communities: DataFrame | None = None,
    components: DataFrame | None = None,
    policy: RiskPolicy = DEFAULT_POLICY,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build the risk table: each seller's current record with its graph scores, risk score and risk level.

    Every seller is kept. A seller with no PageRank yet gets a null score and level LOW, even if it is flagged.
    Omitting a score table omits its column, and ``extra`` lists additional ``current_sellers`` columns to keep.
    All joins are one-to-one on the same join key.
    """
    risk = current_sellers.select(*SELLER_DETAIL_COLUMNS, *extra)
    for scores, source_column, output_column in (
        (pagerank, "pagerank", "pagerank_score"),
        (communities, "community", "louvain_community"),
        (components, "component", "wcc_entity"),
    ):
        if scores is not None:
            risk = risk.join(
                scores.select("node_id", F.col(source_column).alias(output_column)),
                "node_id",
                "left",
            )
    return with_risk(risk, policy)


def detect_risk_level_changes(
    sellers: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row for each seller version whose risk level differs from the previous version's."""
    versions = sellers.select("node_id", "loaded_at", "return_rate", "fraud_flag")
    scored_versions = with_directed_risk(versions, policy).select(
        "node_id", "loaded_at", F.struct("risk_score", "risk_level").alias("new")
    )
    # Duplicate rows sort next to each other, so they never register as a change.
    return (
        with_previous_value(scored_versions, ["node_id"], ["loaded_at"], "new", "old")
        .filter("old.risk_level <> new.risk_level")
        .selectExpr(
            "node_id",
            "loaded_at AS changed_at",
            "old.risk_score AS old_score",
            "old.risk_level AS old_level",
            "new.risk_score AS new_score",
            "new.risk_level AS new_level",
        )
    )


def backtest_thresholds(
    sellers: DataFrame,
    cases: DataFrame,
    thresholds: Sequence[int] = BACKTEST_THRESHOLDS,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of alerting on scores above each threshold.

    Each labeled case is scored using the seller's record as of the time the case was closed. All thresholds are
    evaluated in a single pass.
    """
    raw_score = raw_risk_score(
        F.col("return_rate"),
        F.lit(DIRECTED_SELLER_PAGERANK),
        F.col("fraud_flag"),
        policy,
    )
    versions = sellers.select(
        "node_id", "loaded_at", raw_score.alias("raw"), F.lit(True).alias("known")
    )
    labeled_cases = cases.filter("confirmed_fraud IN (0, 1)").selectExpr(
        "seller_node_id AS node_id", "closed_at", "confirmed_fraud = 1 AS fraud"
    )
    is_fraud = F.col("fraud")
    confusion_matrices = []
    for threshold in thresholds:
        is_alerted = F.coalesce(F.col("raw") > threshold, F.lit(False))
        confusion_matrices.append(
            F.struct(
                F.lit(threshold).cast("long").alias("threshold"),
                F.count_if(is_alerted & is_fraud).alias("true_positives"),
                F.count_if(is_alerted & ~is_fraud).alias("false_positives"),
                F.count_if(~is_alerted & is_fraud).alias("false_negatives"),
                F.count_if(~is_alerted & ~is_fraud).alias("true_negatives"),
            )
        )
    return (
        as_of_join(labeled_cases, versions, "node_id", "closed_at")
        .filter("known")
        .agg(F.array(*confusion_matrices).alias("matrices"))
        .select(F.inline("matrices"))
        .withColumn(
            "alert_precision",
            F.expr("try_divide(true_positives, true_positives + false_positives)"),
        )
        .withColumn(
            "alert_recall",
            F.expr("try_divide(true_positives, true_positives + false_negatives)"),
        )
    )
