"""Build the prioritized queue of entities awaiting analyst review, with supporting evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import is_flag_set, sum_or_zero
from ringwatch.functions.risk import HIGH
from ringwatch.operators.ordering import with_row_number
from ringwatch.operators.reports import WATCHED_LEVELS

INVESTIGATE = "Immediate investigation"
MONITOR = "Enhanced monitoring"


def investigation_queue(
    risk: DataFrame,
    sellers: DataFrame,
    orders: DataFrame,
    alert_log: DataFrame,
    cases: DataFrame,
) -> DataFrame:
    """Return one row per ``wcc_entity`` with a pending seller, ranked investigations first, then by lead seller score.

    A HIGH- or MEDIUM-risk seller is pending unless one of its cases was decided at or after its latest load. The lead
    is the pending seller with the highest score. Evidence is aggregated over all of the entity's sellers: confirmed
    cases, first alert time and returned order value. Each input is first aggregated to one row per seller, so all
    joins are one-to-one.
    """
    seller_stats_dfs = [
        sellers.groupBy("node_id").agg(F.max("loaded_at").alias("last_loaded_at")),
        cases.filter("confirmed_fraud IN (0, 1)")
        .groupBy(F.col("seller_node_id").alias("node_id"))
        .agg(
            F.max("closed_at").alias("last_decided_at"),
            F.sum("confirmed_fraud").alias("confirmed_cases"),
        ),
        alert_log.groupBy(F.col("seller_node_id").alias("node_id")).agg(
            F.min("alert_time").alias("alert_time")
        ),
        orders.filter(is_flag_set("return_claimed"))
        .groupBy(F.col("source_node_id").alias("node_id"))
        .agg(F.sum("order_value").alias("returned_value")),
    ]
    evidence = risk.select("node_id", "wcc_entity", "risk_score", "risk_level")
    for stats_df in seller_stats_dfs:
        evidence = evidence.join(stats_df, "node_id", "left")

    is_pending = F.col("risk_level").isin(*WATCHED_LEVELS) & F.expr(
        "(last_decided_at >= last_loaded_at) IS NOT TRUE"
    )
    lead_sort_key = F.when(is_pending, F.struct(-F.col("risk_score"), "node_id"))
    is_urgent = F.bool_or(is_pending & (F.col("risk_level") == HIGH))
    entity_summary = evidence.groupBy("wcc_entity").agg(
        F.when(is_urgent, INVESTIGATE).otherwise(MONITOR).alias("action"),
        F.count_if(is_pending).alias("pending_sellers"),
        F.min_by("node_id", lead_sort_key).alias("lead_node_id"),
        F.min_by("risk_score", lead_sort_key).alias("lead_score"),
        F.count("*").alias("accounts"),
        sum_or_zero("confirmed_cases").alias("confirmed_cases"),
        F.min("alert_time").alias("first_alert_time"),
        sum_or_zero("returned_value").alias("returned_value"),
    )
    priority_order = [
        F.col("action") != INVESTIGATE,
        F.desc("lead_score"),
        "wcc_entity",
    ]
    queue = with_row_number(
        entity_summary.filter("pending_sellers > 0"), priority_order, "queue_rank"
    )
    return queue.select("queue_rank", *entity_summary.columns)
