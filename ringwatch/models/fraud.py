"""Seller fraud probability model, trained on closed investigations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import fill_nulls_with_zero
from ringwatch.models.features import PRIOR_ORDERS
from ringwatch.models.logistic import LogisticModel, fit_logistic
from ringwatch.operators.skew import lookup_join


def get_labeled_cases(cases: DataFrame) -> DataFrame:
    """Return ``(node_id, closed_at, confirmed_fraud)`` for investigations that confirmed fraud or cleared a seller."""
    labeled_df = cases.filter("confirmed_fraud IN (0, 1)")
    return labeled_df.selectExpr(
        "seller_node_id AS node_id", "closed_at", "confirmed_fraud"
    )


def build_fraud_features(features: DataFrame) -> DataFrame:
    """Derive model features from ``build_seller_features`` output. Order means are weighted by their sample size."""
    return features.withColumn(
        "evidence", F.col("order_count") / (F.col("order_count") + PRIOR_ORDERS)
    ).selectExpr(
        "node_id",
        "flagged",
        "declared_rate",
        "if(reg_days_ago >= 0, log1p(reg_days_ago), NULL) AS log_age",
        "evidence",
        "coalesce(evidence * return_share, 0) AS returns",
        "coalesce(evidence * deviation_share, 0) AS deviations",
        "if(order_count = 0, 0, evidence * log_value) AS order_size",
        "if(order_count = 0, 0, evidence * delay) AS lateness",
        "log1p(warehouse_count) AS log_warehouses",
        "accounts > 1 AS linked",
        "accounts > 2 AS in_ring",
        "flagged_partners / accounts AS flagged_partner_share",
        "flagged_traffic",
    )


def fit_fraud_model(features: DataFrame, training_cases: DataFrame) -> LogisticModel:
    """Fit on the output of ``get_labeled_cases``; each case of a known seller is one training example."""
    return fit_logistic(
        lookup_join(training_cases, features, "node_id"),
        features.columns[1:],
        "confirmed_fraud",
    )


def predict_fraud_probabilities(
    features: DataFrame, model: LogisticModel, training_cases: DataFrame
) -> DataFrame:
    """Return each seller's ``fraud_probability`` and its number of ``training_cases``."""
    case_counts_df = training_cases.groupBy("node_id").agg(
        F.count("*").alias("training_cases")
    )
    return features.join(case_counts_df, "node_id", "left").select(
        "node_id",
        *fill_nulls_with_zero("training_cases"),
        model.probability().alias("fraud_probability"),
    )
