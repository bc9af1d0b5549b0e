"""Unsupervised anomaly scores for sellers, with the main contributing signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.models.features import ORDER_MEAN_COLUMNS, PRIOR_ORDERS
from ringwatch.models.scaling import moment_aggregates, standardize_column
from ringwatch.operators.ordering import with_row_number
from ringwatch.runtime.scratch import materialize

# Z-scores above this value are dampened so that a single outlier cannot dominate the other signals.
_Z_SCORE_SOFT_CAP = 3.0


def _build_anomaly_signals(global_means: dict[str, float]) -> dict[str, Column]:
    """Build the signals, where higher is more suspicious. Order means are shrunk towards the global mean."""
    shrinkage_weight = F.col("order_count") / (F.col("order_count") + PRIOR_ORDERS)
    excess = {
        name: shrinkage_weight * (F.col(name) - (global_means[name] or 0.0))
        for name in ORDER_MEAN_COLUMNS
    }
    return {
        "returns": excess["return_share"],
        "undeclared_returns": shrinkage_weight
        * (F.col("return_share") - F.col("declared_rate")),
        "route_deviations": excess["deviation_share"],
        "order_size": F.abs(excess["log_value"]),
        "delays": excess["delay"],
        "order_volume": F.log1p("order_count"),
        "warehouse_spread": shrinkage_weight
        * F.log1p(F.col("warehouse_count") / F.sqrt(F.col("order_count") + 1)),
        "warehouse_dominance": F.sqrt("warehouse_dominance"),
        "linked_accounts": F.log("accounts"),
    }


def score_seller_anomalies(features: DataFrame) -> DataFrame:
    """Return ``anomaly_score``, ``anomaly_rank`` and ``main_signal`` for each seller from ``build_seller_features``.

    Each signal is converted to a z-score across all sellers, with negative or missing values set to 0. The score
    is the L2 norm of the dampened z-scores, and ``main_deviation`` is the largest z-score.
    """
    sellers = materialize(
        features,
        **{
            name: F.try_divide(
                F.sum(F.col(name) * F.col("order_count")),
                _count_orders_with_metric(name),
            )
            for name in ORDER_MEAN_COLUMNS
        },
    )
    signals = _build_anomaly_signals(sellers.metrics)
    signal_table = materialize(
        sellers.rows.select(
            "node_id",
            "order_count",
            *[value.alias(name) for name, value in signals.items()],
        ),
        **moment_aggregates(signals),
    )
    sellers.release()
    clipped_z_scores = {
        name: F.greatest(standardize_column(signal_table, name), F.lit(0.0))
        for name in signals
    }
    z_scores_df = signal_table.rows.withColumns(clipped_z_scores)
    l2_norm = F.sqrt(
        sum(
            (_Z_SCORE_SOFT_CAP * F.asinh(F.col(name) / _Z_SCORE_SOFT_CAP)) ** 2
            for name in signals
        )
    )
    main_signal = F.greatest(
        *[
            F.struct(F.round(name, 6).alias("deviation"), F.lit(name).alias("signal"))
            for name in signals
        ]
    )
    scored_df = z_scores_df.withColumn("main", main_signal).select(
        "node_id",
        "order_count",
        F.round(l2_norm, 6).alias("anomaly_score"),
        F.expr("if(main.deviation > 0, main.signal, NULL)").alias("main_signal"),
        F.col("main.deviation").alias("main_deviation"),
    )
    return with_row_number(
        scored_df, [F.desc("anomaly_score"), "node_id"], "anomaly_rank"
    )


def _count_orders_with_metric(metric_col: str) -> Column:
    return F.sum(F.when(F.col(metric_col).isNotNull(), F.col("order_count")))
