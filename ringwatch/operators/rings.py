"""Reports on rings: entities that operate multiple seller accounts.

``rings`` has the schema returned by ``find_ring_members``: ``node_id``, ``wcc_entity`` and ``accounts`` per member.
Entity sizes can be heavily skewed, so nothing here collects all of an entity's rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import (
    is_flag_set,
    order_aggregates,
    sum_or_zero,
    fill_nulls_with_zero,
)
from ringwatch.functions.risk import DEFAULT_POLICY, RiskPolicy
from ringwatch.functions.text import normalize_label
from ringwatch.operators.communities import compute_mode_by_key
from ringwatch.operators.ordering import with_row_number
from ringwatch.operators.reports import seller_risk_order
from ringwatch.operators.scoring import with_risk
from ringwatch.operators.skew import (
    LookupSpec,
    join_aggregate,
    lookup_join,
    with_group_totals,
)
from ringwatch.runtime.scratch import materialize


def duplicate_identity_groups(risk: DataFrame, max_names: int = 3) -> DataFrame:
    """Summarize each multi-seller ``wcc_entity``: size, fraud count, mean return rate and highest-risk seller names.

    Spark applies the ``max_names`` limit within each input partition, before the shuffle.
    """
    members = risk.dropna(subset=["wcc_entity"])
    totals = members.groupBy("wcc_entity").agg(
        F.count("*").alias("accounts"),
        sum_or_zero("fraud_flag").alias("fraud_count"),
        F.avg("return_rate").alias("avg_return"),
    )
    rank_in_entity = F.row_number().over(
        Window.partitionBy("wcc_entity").orderBy(*seller_risk_order())
    )
    sorted_sellers = F.sort_array(F.collect_list(F.struct("place", "seller_name")))
    top_names = (
        members.withColumn("place", rank_in_entity)
        .filter(F.col("place") <= max_names)
        .groupBy("wcc_entity")
        .agg(F.array_join(sorted_sellers["seller_name"], " | ").alias("names"))
    )
    return totals.filter("accounts > 1").join(top_names, "wcc_entity")


def rank_identity_groups(risk: DataFrame) -> DataFrame:
    """Rank ``duplicate_identity_groups`` by descending fraud count, adding ``display_rank`` and ``groups_shown``."""
    groups = materialize(duplicate_identity_groups(risk))
    ranked = with_row_number(
        groups.rows, [F.desc("fraud_count"), "wcc_entity"], "display_rank"
    )
    return ranked.select(
        "display_rank",
        F.lit(groups.count).cast("long").alias("groups_shown"),
        *groups.rows.columns,
    )


def rescore_shared_bank_sellers(
    risk: DataFrame, rings: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rescore each unflagged ring member as if sharing a bank account set the fraud flag."""
    unflagged = risk.filter(~is_flag_set("fraud_flag")).selectExpr(
        "node_id",
        "return_rate",
        "pagerank_score",
        "risk_score AS old_score",
        "risk_level AS old_level",
    )
    return (
        with_risk(
            rings.join(unflagged, "node_id").withColumn("fraud_flag", F.lit(1)), policy
        )
        .withColumnsRenamed({"risk_score": "new_score", "risk_level": "new_level"})
        .select(
            "node_id",
            "wcc_entity",
            "accounts",
            "old_score",
            "old_level",
            "new_score",
            "new_level",
        )
    )


def find_cross_platform_entities(
    current_sellers: DataFrame, rings: DataFrame
) -> DataFrame:
    """Find entities whose sellers are currently on more than one platform, comparing normalized platform names.

    Sellers are pre-aggregated by platform, so only an entity's distinct platform names are collected.
    """
    per_platform = (
        rings.join(
            current_sellers.select("node_id", "platform", "fraud_flag"), "node_id"
        )
        .groupBy(
            "wcc_entity", "accounts", normalize_label("platform").alias("platform")
        )
        .agg(F.count_if(is_flag_set("fraud_flag")).alias("flagged"))
    )
    return (
        per_platform.groupBy("wcc_entity", "accounts")
        .agg(
            F.sum("flagged").alias("flagged_accounts"),
            F.count("platform").alias("platform_count"),
            F.array_join(F.sort_array(F.collect_list("platform")), ",").alias(
                "platforms"
            ),
        )
        .filter("platform_count > 1")
    )


def _build_source_entity_lookup(rings: DataFrame) -> DataFrame:
    return rings.select(F.col("node_id").alias("source_node_id"), "wcc_entity")


def compute_ring_order_exposure(rings: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders, returns, order value and distinct warehouses per ring. Rings without orders get zeros."""
    members = materialize(rings)
    route_totals = orders.groupBy("source_node_id", "target_node_id").agg(
        *order_aggregates(),
        F.sum(F.when(is_flag_set("return_claimed"), F.col("order_value"))).alias(
            "returned_value"
        ),
    )
    sum_exprs = [F.sum(name).alias(name) for name in route_totals.columns[2:]]
    entity_lookup = _build_source_entity_lookup(members.rows)
    totals = (
        join_aggregate(
            route_totals,
            LookupSpec(entity_lookup, "source_node_id", count=members.count),
        )
        .groupBy("wcc_entity")
        .agg(*sum_exprs, F.countDistinct("target_node_id").alias("warehouse_count"))
    )
    entities = members.rows.filter("node_id = wcc_entity").join(
        totals, "wcc_entity", "left"
    )
    return entities.select(
        "wcc_entity", "accounts", *fill_nulls_with_zero(*totals.columns[1:])
    )


def find_ring_shared_warehouses(rings: DataFrame, flows: DataFrame) -> DataFrame:
    """Find warehouses used by multiple sellers of one ring, with the share of ring and warehouse orders involved.

    ``flows`` has one row per seller and warehouse, with its ``order_count``.
    """
    members = materialize(rings)
    ring_flows = materialize(
        lookup_join(
            flows,
            _build_source_entity_lookup(members.rows),
            "source_node_id",
            lookup_count=members.count,
        )
        .groupBy("wcc_entity", "target_node_id")
        .agg(
            F.count("*").alias("seller_count"),
            F.sum("order_count").alias("order_count"),
        )
    )
    ring_totals = ring_flows.rows.groupBy("wcc_entity").agg(
        F.sum("order_count").alias("ring_orders")
    )
    warehouse_totals = flows.groupBy("target_node_id").agg(
        F.sum("order_count").alias("warehouse_orders")
    )
    shared = ring_flows.rows.filter("seller_count > 1")
    with_totals = lookup_join(
        shared,
        ring_totals,
        "wcc_entity",
        lookup_count=members.count,
        row_count=ring_flows.count,
    )
    with_totals = lookup_join(
        with_totals,
        warehouse_totals,
        "target_node_id",
        row_count=ring_flows.count,
        sample=shared,
    )
    return with_totals.selectExpr(
        "wcc_entity",
        "target_node_id AS warehouse_node_id",
        "seller_count",
        "order_count",
        "order_count / ring_orders AS ring_share",
        "order_count / warehouse_orders AS warehouse_share",
    )


def detect_alert_evasion(
    sellers: DataFrame, rings: DataFrame, alert_log: DataFrame
) -> DataFrame:
    """Find sellers with no alerts that were first loaded after an alert on another account of the same entity.

    Opening a new account is the cheapest way to evade an alert, and the new account starts with a clean score.
    Each row includes the entity's first alert time and the alerted seller, with ties broken by smallest id.
    """
    first_seen = sellers.groupBy("node_id").agg(
        F.min("loaded_at").alias("first_loaded_at")
    )
    first_alerts = alert_log.groupBy(F.col("seller_node_id").alias("node_id")).agg(
        F.min("alert_time").alias("alert_time")
    )
    members = materialize(
        rings.join(first_seen, "node_id").join(first_alerts, "node_id", "left")
    )
    earliest_alert = F.expr(
        "min(if(alert_time IS NULL, NULL, struct(alert_time, node_id))) AS earliest"
    )
    return (
        with_group_totals(
            members.rows, "wcc_entity", earliest_alert, row_count=members.count
        )
        .filter("alert_time IS NULL AND first_loaded_at > earliest.alert_time")
        .selectExpr(
            "node_id",
            "wcc_entity",
            "accounts",
            "first_loaded_at",
            "earliest.node_id AS alerted_node_id",
            "earliest.alert_time AS first_alert_time",
        )
    )


def compute_ring_community_overlap(
    rings: DataFrame, communities: DataFrame
) -> DataFrame:
    """Compute each ring's most common community and its share of members. ``communities`` is keyed by ``node_id``."""
    return compute_mode_by_key(
        rings.join(communities, "node_id"), "wcc_entity", "community"
    ).select(
        "wcc_entity",
        F.col("rows").alias("accounts"),
        F.col("values").alias("community_count"),
        F.col("mode").alias("main_community"),
        (F.col("mode_rows") / F.col("rows")).alias("main_share"),
    )
