"""Dashboard listings and summaries built from the risk table.

``risk`` is any table with the columns of ``seller_risk_master`` that the report needs. Every sort is a total order
with nulls last, and aggregations exclude sellers whose grouping key is null.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import sum_or_zero
from ringwatch.functions.risk import HIGH, RISK_LEVELS, MEDIUM
from ringwatch.operators.identity import count_shared_account_pairs
from ringwatch.operators.ordering import get_top_k_rows, with_row_number
from ringwatch.operators.skew import lookup_join
from ringwatch.runtime.literals import create_local_df

ALL = "All"
WATCHED_LEVELS = (HIGH, MEDIUM)
FILTER_CHOICE_COLUMNS = ("platform_choice", "level_choice")

_FILTERED_COLUMNS = ("platform", "risk_level")

# Risk table columns that are safe to share widely: seller id and bank account are excluded.
PUBLIC_COLUMNS = (
    "seller_name",
    "platform",
    "city",
    "risk_level",
    "risk_score",
    "pagerank_score",
    "louvain_community",
    "wcc_entity",
    "return_rate",
    "fraud_flag",
)


def seller_risk_order() -> list[Column]:
    """Return the sort order for all seller rankings: displayed score descending, with id as the tiebreaker."""
    return [F.desc_nulls_last("risk_score"), F.asc("node_id")]


def _matches_filters(platform: str, level: str) -> Column:
    predicates = [
        F.col(column) == choice
        for column, choice in zip(_FILTERED_COLUMNS, (platform, level))
        if choice != ALL
    ]
    return reduce(operator.and_, predicates, F.lit(True))


def filter_risk_table(
    risk: DataFrame, platform: str = ALL, level: str = ALL
) -> DataFrame:
    """Filter sellers by platform and risk level, and select the public columns. ``ALL`` disables a filter."""
    return risk.filter(_matches_filters(platform, level)).select(*PUBLIC_COLUMNS)


def filter_by_requests(
    risk: DataFrame, requests: Sequence[tuple[str, str]]
) -> DataFrame:
    """Apply the ``filter_risk_table`` filters for several ``(platform, level)`` requests in a single scan.

    Each output row also includes ``node_id`` and the request it matched, in ``FILTER_CHOICE_COLUMNS``.
    """
    predicates = {request: _matches_filters(*request) for request in requests}
    request_tags = [
        F.when(
            predicate,
            F.struct(
                *[
                    F.lit(choice).alias(name)
                    for name, choice in zip(FILTER_CHOICE_COLUMNS, request)
                ]
            ),
        )
        for request, predicate in predicates.items()
    ]
    filtered = risk.filter(reduce(operator.or_, predicates.values()))
    return filtered.select(
        F.inline(F.array_compact(F.array(*request_tags))), "node_id", *PUBLIC_COLUMNS
    )


def with_display_rank(
    matches: DataFrame, counts: Mapping[tuple[str, str], int]
) -> DataFrame:
    """Rank ``filter_by_requests`` output from 1 within each request, highest risk first, and add ``sellers_shown``."""
    schema = f"{FILTER_CHOICE_COLUMNS[0]} string, {FILTER_CHOICE_COLUMNS[1]} string, sellers_shown long"
    seller_counts = create_local_df(
        matches.sparkSession,
        [(*request, count) for request, count in counts.items()],
        schema,
    )
    ranked = with_row_number(
        matches,
        seller_risk_order(),
        "display_rank",
        FILTER_CHOICE_COLUMNS,
        row_count=max(counts.values()),
    )
    return ranked.join(F.broadcast(seller_counts), list(FILTER_CHOICE_COLUMNS)).select(
        *FILTER_CHOICE_COLUMNS,
        "display_rank",
        "sellers_shown",
        "node_id",
        *PUBLIC_COLUMNS,
    )


def filter_risk_levels(
    risk: DataFrame, levels: Sequence[str] = WATCHED_LEVELS
) -> DataFrame:
    """Return the sellers at any of the given risk levels, or all sellers if ``levels`` is empty."""
    return risk.filter(F.col("risk_level").isin(*levels)) if levels else risk


def flagged_sellers(risk: DataFrame) -> DataFrame:
    """Return the sellers currently flagged for fraud, regardless of risk level."""
    return risk.filter(F.col("fraud_flag") == 1)


def centrality_vs_risk(
    risk: DataFrame, required: Sequence[str] = ("pagerank_score", "risk_score")
) -> DataFrame:
    """Return the data for a PageRank vs. risk plot, dropping sellers with a null in any ``required`` column."""
    complete_rows = risk.dropna(subset=list(required)) if required else risk
    return complete_rows.select(
        "node_id",
        "seller_name",
        "city",
        "platform",
        "louvain_community",
        "pagerank_score",
        "risk_score",
        "risk_level",
    )


def build_seller_profile(sellers: DataFrame, risk: DataFrame) -> DataFrame:
    """Join each distinct version of a seller's details to its current scores."""
    details = sellers.select(
        "node_id", "seller_name", "platform", "city", "return_rate", "fraud_flag"
    ).distinct()
    scores = risk.select(
        "node_id",
        "pagerank_score",
        "louvain_community",
        "wcc_entity",
        "risk_score",
        "risk_level",
    )
    return lookup_join(details, scores, "node_id", "left", sample=sellers)


def rank_sellers(risk: DataFrame) -> DataFrame:
    """Add a 1-based ``risk_rank`` to all sellers, using a range-partitioned sort to avoid a single-task window."""
    return with_row_number(risk, seller_risk_order(), "risk_rank").select(
        "risk_rank", *risk.columns
    )


def top_risk_sellers(risk: DataFrame, k: int = 80) -> DataFrame:
    """Return the ``k`` highest-risk sellers with their ``risk_rank``."""
    return get_top_k_rows(risk, seller_risk_order(), k, "risk_rank").select(
        "risk_rank", *risk.columns
    )


def top_pagerank_sellers(risk: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers by PageRank rounded to six decimals, breaking ties by highest risk."""
    pagerank_order = [F.round("pagerank_score", 6).desc(), *seller_risk_order()]
    return get_top_k_rows(
        risk.dropna(subset=["pagerank_score"]), pagerank_order, k, "pagerank_rank"
    ).select(
        "pagerank_rank",
        "node_id",
        "seller_name",
        "platform",
        "city",
        "pagerank_score",
        "risk_level",
        "risk_score",
    )


def _count_risk_levels_by(risk: DataFrame, column: str) -> DataFrame:
    return (
        risk.dropna(subset=[column])
        .groupBy(column, "risk_level")
        .agg(F.count("*").alias("seller_count"))
    )


def risk_by_platform(risk: DataFrame) -> DataFrame:
    """Count sellers per platform and risk level."""
    return _count_risk_levels_by(risk, "platform")


def risk_by_city(risk: DataFrame) -> DataFrame:
    """Count sellers per city and risk level."""
    return _count_risk_levels_by(risk, "city")


def risk_distribution(risk: DataFrame) -> DataFrame:
    """Compute the count and share of sellers at each risk level, omitting empty levels."""
    totals = compute_risk_level_totals(risk).withColumnsRenamed(
        {f"{level.lower()}_risk": level for level in RISK_LEVELS}
    )
    counts = totals.unpivot(
        "total_sellers", list(RISK_LEVELS), "risk_level", "seller_count"
    ).filter("seller_count > 0")
    return counts.selectExpr(
        "risk_level", "seller_count", "seller_count / total_sellers AS share"
    )


def compute_risk_level_totals(risk: DataFrame) -> DataFrame:
    """Return a single row with the total, per-level and fraud-flagged seller counts."""
    return risk.agg(
        F.count("*").alias("total_sellers"),
        *[
            F.count_if(F.col("risk_level") == level).alias(f"{level.lower()}_risk")
            for level in RISK_LEVELS
        ],
        sum_or_zero("fraud_flag").alias("fraud_count"),
    )


def combine_single_row_tables(*tables: DataFrame) -> DataFrame:
    """Combine the columns of several single-row tables into one row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def risk_kpis(risk: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the KPIs: ``compute_risk_level_totals`` plus the number of seller pairs that share a bank account."""
    return combine_single_row_tables(
        compute_risk_level_totals(risk), count_shared_account_pairs(sellers)
    )


def last_refreshed(risk: DataFrame) -> DataFrame:
    """Return a single row with the latest refresh timestamp, null if the table is empty or does not record one."""
    refreshed_at = (
        F.col("last_refreshed")
        if "last_refreshed" in risk.columns
        else F.lit(None).cast("timestamp")
    )
    return risk.agg(F.max(refreshed_at).alias("last_refreshed"))
