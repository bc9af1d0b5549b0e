"""Risk scoring: a weighted sum of return rate, PageRank and fraud flag, bucketed into three risk levels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringwatch.graph.projection import NATURAL

HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"
RISK_LEVELS = (HIGH, MEDIUM, LOW)


@dataclass(frozen=True)
class RiskPolicy:
    """Feature weights, exclusive lower thresholds for the risk levels, and the order-edge orientation for PageRank."""

    return_rate_weight: float = 30
    pagerank_weight: float = 20
    fraud_flag_weight: float = 50
    high_above: float = 60
    medium_above: float = 30
    orientation: str = NATURAL


DEFAULT_POLICY = RiskPolicy()


def raw_risk_score(
    return_rate: Column,
    pagerank: Column,
    fraud_flag: Column,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> Column:
    """Return the uncapped weighted sum, or null if any input is null.

    Rounding to eight decimals removes floating-point error, so 3.345 rounds as an exact tie and 60.0 is not above 60.
    """
    weighted_sum = (
        return_rate * float(policy.return_rate_weight)
        + pagerank * float(policy.pagerank_weight)
        + fraud_flag * float(policy.fraud_flag_weight)
    )
    return F.round(weighted_sum, 8)


def risk_score(raw_score: Column) -> Column:
    """Round a raw score to two decimals for display, with ties rounded away from zero."""
    return F.round(raw_score, 2)


def risk_level(raw_score: Column, policy: RiskPolicy = DEFAULT_POLICY) -> Column:
    """Map a raw score to its risk level. 60.002 displays as 60.00 but is HIGH; a null score is LOW."""
    return (
        F.when(raw_score > policy.high_above, HIGH)
        .when(raw_score > policy.medium_above, MEDIUM)
        .otherwise(LOW)
    )
