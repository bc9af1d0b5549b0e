"""Order and logistics metrics. Orders are the largest table, so they are aggregated before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import (
    order_aggregates,
    sum_or_zero,
    fill_nulls_with_zero,
)
from ringwatch.functions.clock import utc_date
from ringwatch.functions.risk import DEFAULT_POLICY, HIGH, RiskPolicy
from ringwatch.functions.text import normalize_label
from ringwatch.operators.history import as_of_join
from ringwatch.operators.scoring import with_directed_risk
from ringwatch.operators.skew import LookupSpec, join_aggregate

UNKNOWN = "UNKNOWN"


def order_flows(orders: DataFrame) -> DataFrame:
    """Aggregate order value and count per seller and warehouse. Null and unknown ids are kept."""
    return orders.groupBy("source_node_id", "target_node_id").agg(
        F.sum("order_value").alias("total_order_value"),
        F.count("*").alias("order_count"),
    )


def edge_sample(orders: DataFrame, n: int = 300, seed: int = 0) -> DataFrame:
    """Sample ``n`` order edges for a preview. Taking the lowest hashes makes the sample deterministic."""
    edges = orders.select("source_node_id", "target_node_id", "order_value")
    return edges.orderBy(F.xxhash64(F.lit(seed), *edges.columns), *edges.columns).limit(
        n
    )


def summarize_seller_orders(current_sellers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute order statistics per seller, including the gap between observed and declared return rates."""
    order_stats = orders.groupBy(F.col("source_node_id").alias("node_id")).agg(
        F.count("*").alias("order_count"),
        F.countDistinct("target_node_id").alias("warehouse_count"),
        F.sum("order_value").alias("total_order_value"),
        F.avg("delivery_delay").alias("avg_delay"),
        F.avg("return_claimed").alias("observed_return_rate"),
        F.avg("route_deviation").alias("deviation_rate"),
    )
    return current_sellers.join(order_stats, "node_id", "left").select(
        "node_id",
        *fill_nulls_with_zero("order_count", "warehouse_count", "total_order_value"),
        "avg_delay",
        "observed_return_rate",
        "deviation_rate",
        F.col("return_rate").alias("declared_return_rate"),
        (F.col("observed_return_rate") - F.col("return_rate")).alias("return_gap"),
    )


def warehouse_risk_exposure(
    risk: DataFrame, warehouses: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each warehouse's order volume and share from HIGH-risk sellers, counting only known sellers."""
    high_risk_flags = risk.select(
        F.col("node_id").alias("source_node_id"),
        (F.col("risk_level") == HIGH).alias("high"),
    )
    totals = (
        join_aggregate(
            order_flows(orders), LookupSpec(high_risk_flags, "source_node_id")
        )
        .groupBy(F.col("target_node_id").alias("node_id"))
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum(F.when(F.col("high"), F.col("order_count"))).alias("high_orders"),
            F.count_if("high").alias("high_sellers"),
            F.sum(F.when(F.col("high"), F.col("total_order_value"))).alias(
                "high_order_value"
            ),
        )
    )
    all_warehouses = (
        warehouses.select("node_id").distinct().join(totals, "node_id", "left")
    )
    zero_filled = all_warehouses.select(
        "node_id", *fill_nulls_with_zero(*totals.columns[1:])
    )
    return zero_filled.withColumn(
        "high_share", F.try_divide("high_orders", "order_count")
    )


def daily_orders_by_risk(
    sellers: DataFrame, orders: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate orders by UTC day and the seller's risk level as of the order time (``UNKNOWN`` if it had none)."""
    risk_history = with_directed_risk(sellers, policy).select(
        F.col("node_id").alias("source_node_id"), "loaded_at", "risk_level"
    )
    order_events = orders.select(
        "source_node_id", "ordered_at", "order_value", "return_claimed"
    )
    return (
        as_of_join(order_events, risk_history, "source_node_id", "ordered_at")
        .fillna(UNKNOWN, ["risk_level"])
        .groupBy(utc_date("ordered_at").alias("order_date"), "risk_level")
        .agg(*order_aggregates())
    )


def courier_lane_losses(logistics: DataFrame) -> DataFrame:
    """Aggregate leg count, transit time and lost parcels per courier and directed warehouse lane."""
    return (
        logistics.dropna(subset=["source_node_id", "target_node_id"])
        .groupBy(
            normalize_label("courier").alias("courier"),
            "source_node_id",
            "target_node_id",
        )
        .agg(
            F.count("*").alias("leg_count"),
            F.avg("transit_days").alias("avg_transit_days"),
            sum_or_zero("loss_count").alias("total_losses"),
            F.avg("loss_count").alias("losses_per_leg"),
        )
    )
