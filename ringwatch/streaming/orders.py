"""Streaming jobs that incrementally maintain tables derived from the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringwatch.functions.aggregates import is_flag_set, sum_or_zero
from ringwatch.functions.clock import utc_hour
from ringwatch.functions.risk import DEFAULT_POLICY, HIGH, RiskPolicy
from ringwatch.operators.scoring import with_directed_risk
from ringwatch.sources.store import Store
from ringwatch.streaming.sinks import (
    TRIGGER_EVERY_MINUTE,
    start_foreach_batch,
    start_aggregate_upsert,
)

ORDER_FLOWS = "order_flows"
CURRENT_ORDERS = "orders_current"
ORDERS_WITHOUT_ID = "orders_without_id"
HOURLY_RETURNS = "hourly_returns"
HIGH_RISK_EXPOSURE = "high_risk_exposure"

# Tie-breakers for duplicates of an order with the same loaded_at: the greatest row by these columns is kept.
_ORDER_DETAIL_COLUMNS = (
    "source_node_id",
    "target_node_id",
    "order_value",
    "delivery_delay",
    "return_claimed",
    "route_deviation",
    "ordered_at",
)


def start_order_flows(
    orders: DataFrame, store: Store, every: str | None = TRIGGER_EVERY_MINUTE
) -> StreamingQuery:
    """Maintain the order graph's weighted edges: count, total value and last order time per seller and warehouse."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        flows_df = batch_df.groupBy("source_node_id", "target_node_id").agg(
            F.count("*").alias("order_count"),
            F.sum("order_value").alias("total_order_value"),
            F.max("ordered_at").alias("last_ordered_at"),
        )
        merge_functions = {
            "order_count": "sum",
            "total_order_value": "sum",
            "last_ordered_at": "max",
        }
        store.table(ORDER_FLOWS).accumulate(flows_df, merge_functions, batch_id)

    orders_df = orders.select(
        "source_node_id", "target_node_id", "order_value", "ordered_at"
    )
    return start_foreach_batch(orders_df, merge_batch, store, ORDER_FLOWS, every)


def start_order_upsert(
    orders: DataFrame, store: Store, every: str | None = TRIGGER_EVERY_MINUTE
) -> StreamingQuery:
    """Upsert the latest loaded record for each ``order_id``, counting the records received in ``copies``.

    Batches are merged directly into the table, because streaming state would duplicate the largest table.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = batch_df.groupBy("order_id").agg(
            F.max(F.struct("loaded_at", *_ORDER_DETAIL_COLUMNS)).alias("latest"),
            F.count("*").alias("copies"),
        )
        store.table(CURRENT_ORDERS).accumulate(
            latest_df, {"latest": "max", "copies": "sum"}, batch_id
        )

    return start_foreach_batch(
        orders.filter("order_id IS NOT NULL"), merge_batch, store, CURRENT_ORDERS, every
    )


def current_orders(store: Store) -> DataFrame:
    """Read the table maintained by ``start_order_upsert``, flattening the order details into columns."""
    detail_columns = [
        f"latest.{name}" for name in (*_ORDER_DETAIL_COLUMNS, "loaded_at")
    ]
    return store.read(CURRENT_ORDERS).select("order_id", *detail_columns, "copies")


def start_order_quarantine(
    orders: DataFrame, store: Store, every: str | None = TRIGGER_EVERY_MINUTE
) -> StreamingQuery:
    """Quarantine the rows with a null ``order_id``, which ``start_order_upsert`` cannot upsert."""
    table = store.table(ORDERS_WITHOUT_ID)
    return start_foreach_batch(
        orders.filter("order_id IS NULL"), table.add, store, ORDERS_WITHOUT_ID, every
    )


def start_return_bursts(
    orders: DataFrame, store: Store, every: str | None = TRIGGER_EVERY_MINUTE
) -> StreamingQuery:
    """Maintain order and return counts per seller and UTC hour; see ``return_bursts``.

    Orders are deduplicated by ``order_id`` and count as returned if any duplicate claims a return. Each row emits
    an order event and, if returned, a return event. The state holds the timestamps of the first and last batch that
    contained an event, so an event is new if and only if they are equal. Duplicates are pre-aggregated before the
    shuffle, and only new events are merged into the stored hourly counts.
    """
    group_keys = ["source_node_id", "hour_start"]
    events_df = orders.filter(
        "source_node_id IS NOT NULL AND order_id IS NOT NULL AND ordered_at IS NOT NULL"
    ).select(
        "source_node_id",
        utc_hour("ordered_at").alias("hour_start"),
        "order_id",
        F.expr(
            "explode(if(return_claimed = 1, array(false, true), array(false)))"
        ).alias("is_return"),
    )
    grouped_events = events_df.withColumn("batch_time", F.current_timestamp()).groupBy(
        events_df.columns
    )
    new_events_df = grouped_events.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    ).filter("is_new")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = {
            "order_count": F.count_if(~F.col("is_return")),
            "returned_orders": F.count_if("is_return"),
        }
        deltas_df = batch_df.groupBy(*group_keys).agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        store.table(HOURLY_RETURNS).accumulate(
            deltas_df, dict.fromkeys(count_exprs, "sum"), batch_id
        )

    return start_foreach_batch(
        new_events_df, merge_batch, store, HOURLY_RETURNS, every, "update"
    )


def return_bursts(
    store: Store, min_returns: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Read the seller hours with at least ``min_returns`` returns and a return rate of at least ``min_share``."""
    threshold = F.greatest(F.lit(min_returns), min_share * F.col("order_count"))
    return store.read(HOURLY_RETURNS).filter(F.col("returned_orders") >= threshold)


def start_high_risk_exposure(
    sellers: DataFrame,
    orders: DataFrame,
    store: Store,
    every: str | None = TRIGGER_EVERY_MINUTE,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain order totals for sellers currently rated HIGH, including orders placed before that rating.

    Both streams are unioned and aggregated per seller. Unlike a stream-stream join, this buffers no orders in state.
    """
    seller_versions_df = with_directed_risk(sellers, policy).select(
        "node_id", "loaded_at", (F.col("risk_level") == HIGH).alias("high")
    )
    orders_df = orders.filter("source_node_id IS NOT NULL").select(
        F.col("source_node_id").alias("node_id"),
        is_flag_set("return_claimed").alias("returned"),
        "order_value",
    )
    exposure_df = (
        seller_versions_df.unionByName(orders_df, allowMissingColumns=True)
        .groupBy("node_id")
        .agg(
            F.count("returned").alias("order_count"),
            F.count_if("returned").alias("returned_orders"),
            sum_or_zero("order_value").alias("total_order_value"),
            F.max_by("high", "loaded_at").alias("is_high"),
            F.bool_or("high").alias("was_ever_high"),
        )
        .filter("was_ever_high")
        .drop("was_ever_high")
    )
    return start_aggregate_upsert(
        exposure_df, store, HIGH_RISK_EXPOSURE, ["node_id"], every, keep="is_high"
    )
