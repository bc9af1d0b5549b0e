"""Order-level return probability model, used as the baseline for detecting inflated returns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import is_flag_set
from ringwatch.functions.clock import instant
from ringwatch.models.features import PRIOR_ORDERS, declared_rate, delay, log_value
from ringwatch.models.logistic import LogisticModel, fit_logistic
from ringwatch.operators.history import get_latest_records
from ringwatch.operators.skew import lookup_join
from ringwatch.runtime.scratch import materialize

_ORDER_FEATURES = ("log_value", "delay", "deviated")
_SELLER_FEATURES = (
    "flagged",
    "declared_rate",
    "log_age",
    "evidence",
    "past_returns",
    "backed_rate",
)
FEATURE_COLUMNS = _ORDER_FEATURES + _SELLER_FEATURES


class ReturnHistory:
    """A time-based split of the orders, with per-seller history from the labelled orders before the cutoff.

    To prevent target leakage, labels at or after ``cutoff`` are never used, and each training order is excluded
    from its own seller's history (leave-one-out).
    """

    def __init__(self, sellers: DataFrame, orders: DataFrame, cutoff: datetime) -> None:
        is_training = (F.col("ordered_at") < instant(cutoff)) & F.col(
            "return_claimed"
        ).isin(0, 1)
        self._training = orders.filter(is_training).drop(
            "order_id", "target_node_id", "loaded_at"
        )
        self._others = orders.filter(~F.coalesce(is_training, F.lit(False))).drop(
            "loaded_at"
        )
        history_df = self._training.groupBy("source_node_id").agg(
            F.count("*").alias("past_orders"),
            F.sum("return_claimed").alias("past_claims"),
        )
        attributes_df = get_latest_records(sellers).select(
            F.col("node_id").alias("source_node_id"),
            is_flag_set("fraud_flag").alias("flagged"),
            declared_rate().alias("declared_rate"),
            F.expr("if(reg_days_ago >= 0, log1p(reg_days_ago), NULL) AS log_age"),
        )
        self._sellers = materialize(
            attributes_df.join(history_df, "source_node_id", "full")
        )

    def fit(self) -> LogisticModel:
        """Fit on the labelled orders placed before the cutoff."""
        return fit_logistic(
            self._inputs(self._training, 1, F.col("return_claimed")),
            FEATURE_COLUMNS,
            "return_claimed",
        )

    def score(self, model: LogisticModel) -> DataFrame:
        """Return every order outside the training set with its ``return_probability``."""
        return self._inputs(self._others, 0, F.lit(0)).select(
            "order_id",
            "source_node_id",
            "target_node_id",
            "ordered_at",
            "return_claimed",
            model.probability().alias("return_probability"),
        )

    def _inputs(
        self, orders: DataFrame, excluded_orders: int, excluded_claims: Column
    ) -> DataFrame:
        enriched_df = lookup_join(
            orders,
            self._sellers.rows,
            "source_node_id",
            "left",
            lookup_count=self._sellers.count,
        )
        order_count = F.coalesce(F.col("past_orders") - excluded_orders, F.lit(0))
        claim_count = F.coalesce(F.col("past_claims") - excluded_claims, F.lit(0))
        shrinkage_weight = order_count / (order_count + PRIOR_ORDERS)
        return enriched_df.withColumns(
            {
                "log_value": log_value(),
                "delay": delay(),
                "deviated": F.col("route_deviation") == 1,
                "evidence": shrinkage_weight,
                "past_returns": claim_count / (order_count + PRIOR_ORDERS),
                # Interaction term that lets the model rely less on the declared rate as the order history grows.
                "backed_rate": shrinkage_weight * F.col("declared_rate"),
            }
        )
