"""Reports on communities of sellers that ship through the same warehouses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.risk import HIGH
from ringwatch.operators.ordering import get_top_k_rows, with_row_number
from ringwatch.operators.skew import lookup_join
from ringwatch.runtime.scratch import materialize


def _summarize_communities(risk: DataFrame) -> DataFrame:
    return (
        risk.dropna(subset=["louvain_community"])
        .groupBy("louvain_community")
        .agg(
            F.count("*").alias("seller_count"),
            F.avg("risk_score").alias("avg_risk"),
            F.count_if(F.col("risk_level") == HIGH).alias("high_risk"),
        )
    )


def _community_risk_order() -> list[Column]:
    """Return the ranking sort order. Means are rounded to six decimals so that summation order cannot affect ties."""
    return [F.round("avg_risk", 6).desc_nulls_last(), F.asc("louvain_community")]


def community_risk(risk: DataFrame) -> DataFrame:
    """Return each community's size, mean score, HIGH-risk seller count and ``risk_rank`` by mean score."""
    return with_row_number(
        _summarize_communities(risk), _community_risk_order(), "risk_rank"
    )


def top_communities(risk: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` communities with the highest mean score, treating a null mean as 0."""
    summary = _summarize_communities(risk).fillna(0, ["avg_risk"])
    return get_top_k_rows(summary, _community_risk_order(), k, "risk_rank").select(
        "risk_rank", *summary.columns
    )


def list_community_members(risk: DataFrame) -> DataFrame:
    """Return each community's sellers, numbered in ID order. One row per seller scales to communities of any size."""
    members_df = risk.dropna(subset=["louvain_community"]).select(
        "louvain_community", "node_id", "seller_name"
    )
    members = materialize(members_df)
    numbered_df = with_row_number(
        members.rows, ["node_id"], "member_no", ["louvain_community"], members.count
    )
    community_sizes = members.rows.groupBy("louvain_community").agg(
        F.count("*").alias("seller_count")
    )
    return lookup_join(
        numbered_df,
        community_sizes,
        "louvain_community",
        lookup_count=members.count,
        row_count=members.count,
        sample=members.rows,
    ).select("louvain_community", "member_no", "node_id", "seller_name", "seller_count")


def compute_mode_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the most frequent value per key as ``mode``, breaking ties by the smallest value.

    ``mode_rows`` is the mode's frequency, ``values`` the number of distinct values and ``rows`` the total row count.
    """
    counts = df.groupBy(key, value_col).agg(F.count("*").alias("_rows"))
    return counts.groupBy(key).agg(
        F.min_by(value_col, F.struct(-F.col("_rows"), value_col)).alias("mode"),
        F.max("_rows").alias("mode_rows"),
        F.count("*").alias("values"),
        F.sum("_rows").alias("rows"),
    )


def track_communities(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Track sellers between two ``(node_id, community)`` snapshots whose community IDs are unrelated.

    The ``predecessor`` of a new community is the old community that contributes the most sellers to it.
    ``moved`` is true if a seller came from any other old community.
    """
    assignments = materialize(
        new_df.selectExpr("node_id", "community AS new_community").join(
            old_df.selectExpr("node_id", "community AS old_community"),
            "node_id",
            "left",
        )
    )
    modes = compute_mode_by_key(
        assignments.rows.dropna(subset=["old_community"]),
        "new_community",
        "old_community",
    )
    predecessors = modes.select("new_community", F.col("mode").alias("predecessor"))
    return lookup_join(
        assignments.rows,
        predecessors,
        "new_community",
        "left",
        lookup_count=assignments.count,
        row_count=assignments.count,
    ).selectExpr(
        "node_id",
        "old_community IS NULL AS is_new",
        "old_community",
        "new_community",
        "predecessor",
        "coalesce(old_community <> predecessor, false) AS moved",
    )
