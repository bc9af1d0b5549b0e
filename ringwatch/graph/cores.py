"""The k-core: the maximal subgraph in which every node has at least ``k`` neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.graph.links import PartitionedEdges, symmetrize_edges
from ringwatch.graph.projection import Graph
from ringwatch.runtime.scratch import IterationCheckpointer


def k_core(graph: Graph, k: int, min_weight: float = 1) -> DataFrame:
    """Return the k-core vertices with their degree (``core_partners``) and weighted degree (``core_weight``) in it.

    Only edges with a weight of at least ``min_weight`` count; the graph must contain each node pair at most once. Each
    iteration prunes all nodes with degree below ``k`` and updates only their neighbours. The edges are never rewritten.
    """
    filtered_edges = graph.links.filter(
        (F.col("weight") >= min_weight) & (F.col("src") != F.col("dst"))
    )
    edges = symmetrize_edges(filtered_edges.select("src", "dst", "weight"))
    checkpointer = IterationCheckpointer()
    is_below_k = F.col("core_partners") < k
    nodes = checkpointer.save(
        _aggregate_neighbor_totals(edges, "core"), weak=F.count_if(is_below_k)
    )
    with PartitionedEdges(
        edges, 2 * graph.link_count, graph.vertex_count
    ) as partitioned_edges:
        while prune_count := nodes.metrics["weak"]:
            decrements = _aggregate_neighbor_totals(
                partitioned_edges.join(
                    nodes.rows.filter(is_below_k).selectExpr("id AS src"), prune_count
                ),
                "lost",
            )
            remaining_nodes = nodes.rows.filter(~is_below_k).join(
                decrements, "id", "left"
            )
            remaining_nodes = remaining_nodes.selectExpr(
                "id",
                "core_partners - coalesce(lost_partners, 0) AS core_partners",
                "core_weight - coalesce(lost_weight, 0) AS core_weight",
            )
            nodes = checkpointer.save(remaining_nodes, weak=F.count_if(is_below_k))
    return graph.vertices.join(nodes.rows, "id")


def _aggregate_neighbor_totals(edges: DataFrame, prefix: str) -> DataFrame:
    grouped_by_dst = edges.groupBy(F.col("dst").alias("id"))
    return grouped_by_dst.agg(
        F.count("*").alias(f"{prefix}_partners"),
        F.sum("weight").alias(f"{prefix}_weight"),
    )
