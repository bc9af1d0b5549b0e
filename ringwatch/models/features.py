"""Seller-level feature engineering for the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import is_flag_set
from ringwatch.graph.marketplace import build_warehouse_vertices
from ringwatch.operators.history import get_latest_records
from ringwatch.operators.identity import get_identifier_holdings, find_ring_members
from ringwatch.operators.skew import LookupSpec, join_aggregate, with_group_totals
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.runtime.scratch import MaterializedTable, materialize
from ringwatch.sources.tables import Marketplace

# Pseudo-count of average orders used to smooth a seller's rates, so that one return in one order is not a 100% rate.
PRIOR_ORDERS = 10
MAX_DELAY_DAYS = 10

ORDER_MEAN_COLUMNS = ("return_share", "deviation_share", "log_value", "delay")


def declared_rate() -> Column:
    """Normalise ``return_rate`` to a fraction: values in (1, 100] are percentages, and out-of-range values are null."""
    rate = F.col("return_rate")
    return F.when(rate.between(0, 1), rate).when(rate.between(1, 100), rate / 100)


def log_value() -> Column:
    """Return ``log1p(order_value)``, or null if the value is not positive."""
    return F.when(F.col("order_value") > 0, F.log1p("order_value"))


def delay() -> Column:
    """Return ``delivery_delay`` capped at ``MAX_DELAY_DAYS``, or null if it is negative."""
    return F.when(
        F.col("delivery_delay") >= 0, F.least("delivery_delay", F.lit(MAX_DELAY_DAYS))
    )


def build_seller_features(tables: Marketplace) -> DataFrame:
    """Return one row per seller with its latest attributes and its order, entity and warehouse features.

    The ``ORDER_MEAN_COLUMNS`` are null for a seller without orders. ``accounts`` counts the sellers linked to it by
    cleaned bank accounts and tax numbers, and ``flagged_partners`` counts the flagged ones, excluding itself.
    ``flagged_traffic`` is the share of other sellers' orders at its warehouses that come from flagged sellers, and
    ``warehouse_dominance`` is its own share of the orders at those warehouses.
    """
    latest_sellers = materialize(
        get_latest_records(tables.sellers).select(
            "node_id",
            is_flag_set("fraud_flag").alias("flagged"),
            declared_rate().alias("declared_rate"),
            "reg_days_ago",
        )
    )
    entity_features_df, order_features_df = run_in_parallel(
        tables.spark,
        lambda: _build_entity_features(tables.sellers, latest_sellers.rows),
        lambda: _build_order_features(_aggregate_routes(tables, latest_sellers)),
    )
    return (
        latest_sellers.rows.join(order_features_df, "node_id", "left")
        .join(entity_features_df, "node_id", "left")
        .fillna(
            {
                "order_count": 0,
                "accounts": 1,
                "flagged_partners": 0,
                "warehouse_count": 0,
            }
        )
    )


def _build_entity_features(sellers: DataFrame, latest_sellers: DataFrame) -> DataFrame:
    rings_df = find_ring_members(get_identifier_holdings(sellers))
    members = materialize(
        rings_df.join(latest_sellers.select("node_id", "flagged"), "node_id")
    )
    flagged_count = F.count_if("flagged").alias("flags")
    totals_df = with_group_totals(
        members.rows, "wcc_entity", flagged_count, row_count=members.count
    )
    return totals_df.selectExpr(
        "node_id", "accounts", "flags - int(flagged) AS flagged_partners"
    )


def _aggregate_routes(
    tables: Marketplace, latest_sellers: MaterializedTable
) -> MaterializedTable:
    """Compute sums and counts per known seller and warehouse (null if unknown). This is the only scan of the orders."""
    measures = [
        is_flag_set("return_claimed").cast("int"),
        is_flag_set("route_deviation").cast("int"),
        log_value(),
        delay(),
    ]
    orders_df = tables.orders.withColumnRenamed("source_node_id", "node_id")
    routes_df = orders_df.groupBy("node_id", "target_node_id").agg(
        F.count("*").alias("orders"),
        *[
            F.sum(value).alias(f"sum_{name}")
            for name, value in zip(ORDER_MEAN_COLUMNS, measures)
        ],
        *[
            F.count(value).alias(f"count_{name}")
            for name, value in zip(ORDER_MEAN_COLUMNS, measures)
        ],
    )
    flags_df = latest_sellers.rows.select("node_id", "flagged")
    warehouses_df = build_warehouse_vertices(tables.warehouses).selectExpr(
        "node_id AS target_node_id", "node_id AS warehouse"
    )
    lookups = (
        LookupSpec(flags_df, "node_id", count=latest_sellers.count),
        LookupSpec(warehouses_df, "target_node_id", "left"),
    )
    routes_df = join_aggregate(routes_df, *lookups)
    return materialize(
        routes_df.withColumn("flagged_orders", F.expr("if(flagged, orders, 0)"))
    )


def _build_order_features(routes: MaterializedTable) -> DataFrame:
    order_stats_df = routes.rows.groupBy("node_id").agg(
        F.sum("orders").alias("order_count"),
        *[
            F.expr(f"try_divide(sum(sum_{name}), sum(count_{name}))").alias(name)
            for name in ORDER_MEAN_COLUMNS
        ],
    )
    matched_routes_df = routes.rows.filter("warehouse IS NOT NULL").select(
        "node_id", "warehouse", "orders", "flagged_orders"
    )
    warehouse_totals = [
        F.sum("orders").alias("all_orders"),
        F.sum("flagged_orders").alias("all_flagged"),
    ]
    route_shares = {
        "flagged_traffic": "(all_flagged - flagged_orders) / (all_orders - orders + 1)",
        "warehouse_dominance": "orders / all_orders",
    }
    weighted_means = [
        F.expr(f"sum(orders * ({share})) / sum(orders)").alias(name)
        for name, share in route_shares.items()
    ]
    warehouse_features_df = (
        with_group_totals(
            matched_routes_df, "warehouse", *warehouse_totals, row_count=routes.count
        )
        .groupBy("node_id")
        .agg(F.count("*").alias("warehouse_count"), *weighted_means)
    )
    return order_stats_df.join(warehouse_features_df, "node_id", "left")
