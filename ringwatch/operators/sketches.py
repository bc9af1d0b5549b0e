"""Approximate aggregates using mergeable sketches: tasks shuffle a bounded-size summary per group, not raw rows.

Distinct counts use theta sketches. They are exact for small sets, and depend only on the set of values, so
duplicates, row order and partitioning never change an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.functions.clock import utc_date
from ringwatch.operators.skew import lookup_join

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _drop_null_endpoints(orders: DataFrame) -> DataFrame:
    return orders.filter("source_node_id IS NOT NULL AND target_node_id IS NOT NULL")


def approx_warehouse_degree(orders: DataFrame, lg_nom_entries: int = 13) -> DataFrame:
    """Compute the exact order count and approximate distinct seller count per warehouse.

    The relative error of the estimate is about ``2^(-lg_nom_entries/2)``.
    """
    seller_sketch = F.theta_sketch_agg("source_node_id", lg_nom_entries)
    return (
        _drop_null_endpoints(orders)
        .groupBy("target_node_id")
        .agg(
            F.count("*").alias("order_count"),
            F.theta_sketch_estimate(seller_sketch).alias("approx_connections"),
        )
    )


def estimate_graph_growth(orders: DataFrame, lg_nom_entries: int = 13) -> DataFrame:
    """Compute the cumulative order count and approximate distinct sellers, warehouses and edges per load date.

    The orders are scanned once. The cumulative sketch union runs over just one row per day.
    """
    sketch_inputs: dict[str, Column] = {
        "approx_sellers": F.col("source_node_id"),
        "approx_warehouses": F.col("target_node_id"),
        "approx_edges": F.xxhash64("source_node_id", "target_node_id"),
    }
    daily_sketches = (
        _drop_null_endpoints(orders)
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("order_count"),
            *[
                F.theta_sketch_agg(value, lg_nom_entries).alias(name)
                for name, value in sketch_inputs.items()
            ],
        )
    )
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "load_date",
        F.sum("order_count").over(cumulative_window).alias("order_count"),
        *[
            F.theta_sketch_estimate(
                F.theta_union_agg(name, lg_nom_entries).over(cumulative_window)
            ).alias(name)
            for name in sketch_inputs
        ],
    )


def estimate_order_value_quantiles(
    risk: DataFrame, orders: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate order value quantiles per platform and risk level, with a relative rank error up to ``1/accuracy``."""
    seller_groups = risk.filter("platform IS NOT NULL").selectExpr(
        "node_id AS source_node_id", "platform", "risk_level"
    )
    order_values = orders.filter("order_value IS NOT NULL").select(
        "source_node_id", "order_value"
    )
    quantiles = F.percentile_approx("order_value", list(QUANTILES.values()), accuracy)
    return (
        lookup_join(order_values, seller_groups, "source_node_id")
        .groupBy("platform", "risk_level")
        .agg(
            F.count("*").alias("order_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
