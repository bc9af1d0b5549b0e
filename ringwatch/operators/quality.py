"""Data quality checks for key uniqueness and referential integrity, which are not enforced at load time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.graph.marketplace import SELLER, WAREHOUSE
from ringwatch.operators.skew import lookup_join
from ringwatch.runtime.scratch import MaterializedTable


def _summarize_key_usage(versions: DataFrame, node_type: str) -> DataFrame:
    attributes = F.struct(
        *[name for name in versions.columns if name not in ("node_id", "loaded_at")]
    )
    return versions.groupBy(F.lit(node_type).alias("node_type"), "node_id").agg(
        F.count("*").alias("row_count"),
        F.countDistinct("loaded_at").alias("versions"),
        (F.min(attributes) != F.max(attributes)).alias("conflicting"),
    )


def audit_node_keys(sellers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Find node ids that are duplicated or occur in both tables, and flag those with conflicting rows."""
    key_usage = _summarize_key_usage(sellers, SELLER).unionByName(
        _summarize_key_usage(warehouses, WAREHOUSE)
    )
    in_both_tables = F.count("*").over(Window.partitionBy("node_id")) > 1
    return key_usage.withColumn("in_both_tables", in_both_tables).filter(
        "row_count > 1 OR in_both_tables"
    )


def with_edge_rejection_reason(
    edges: DataFrame, source_ids: MaterializedTable, target_ids: MaterializedTable
) -> DataFrame:
    """Add a ``reason`` column with the first check that would exclude each edge from a graph, or null if it is valid.

    ``source_ids`` and ``target_ids`` must contain distinct ``node_id`` rows.
    """
    joined = edges
    for endpoint, ids in (("source", source_ids), ("target", target_ids)):
        known_ids = ids.rows.select(
            F.col("node_id").alias(f"{endpoint}_node_id"),
            F.lit(True).alias(f"_{endpoint}_known"),
        )
        joined = lookup_join(
            joined,
            known_ids,
            f"{endpoint}_node_id",
            "left",
            lookup_count=ids.count,
            sample=edges,
        )
    reason = (
        F.when(F.isnull("source_node_id"), "null_source")
        .when(F.isnull("target_node_id"), "null_target")
        .when(F.isnull("_source_known"), "unknown_source")
        .when(F.isnull("_target_known"), "unknown_target")
    )
    return joined.select(*edges.columns, reason.alias("reason"))
