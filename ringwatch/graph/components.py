"""Weakly connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.graph.links import MaterializedEdges, symmetrize_edges
from ringwatch.graph.projection import Graph
from ringwatch.operators.skew import lookup_join, with_group_totals
from ringwatch.runtime.scratch import (
    IterationCheckpointer,
    MaterializedTable,
    materialize,
)


def compute_component_labels(edges: DataFrame, edge_count: int) -> MaterializedTable:
    """Return ``(id, label)`` for every endpoint of the materialized ``edges``, labelled by a member of its component.

    In each iteration, every node selects its minimum-hash neighbour. Its label is that neighbour or the neighbour's
    own selection, whichever has the lower hash. Nodes with the same label are contracted. On average this shrinks any
    graph by a constant factor, including long chains, and it collapses a star of any size to one node. Selection is an
    aggregation, so high-degree nodes do not cause skew. Iteration continues until no edges remain.
    """
    remaining_edges = MaterializedEdges(edges.select("src", "dst"), edge_count)
    checkpointer = IterationCheckpointer()
    iterations: list[tuple[MaterializedTable, DataFrame]] = []
    while remaining_edges.count or not iterations:
        min_neighbors = materialize(
            _select_min_hash_neighbors(remaining_edges.rows, seed=len(iterations))
        )
        iterations.append(
            (min_neighbors, _compute_merge_labels(min_neighbors, seed=len(iterations)))
        )
        contracted = checkpointer.save(
            remaining_edges.between_groups(iterations[-1][1], min_neighbors.count)
        )
        remaining_edges = MaterializedEdges(contracted.rows, contracted.count)

    parent_level, labels = iterations[-1]
    for min_neighbors, merge_labels in reversed(iterations[:-1]):
        parent_level, labels = min_neighbors, _propagate_labels(
            merge_labels, min_neighbors.count, labels, parent_level.count
        )
    materialized_labels = materialize(labels)
    for table in (contracted, *[min_neighbors for min_neighbors, _ in iterations]):
        table.release()
    return materialized_labels


def _propagate_labels(
    labels: DataFrame, label_count: int, parent_labels: DataFrame, parent_count: int
) -> DataFrame:
    """Remap each label through ``parent_labels``, leaving unmatched labels unchanged."""
    size_hints = {"lookup_count": parent_count, "row_count": label_count}
    joined = lookup_join(
        labels, parent_labels.toDF("label", "next"), "label", "left", **size_hints
    )
    return joined.selectExpr("id", "coalesce(next, label) AS label")


def _select_min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("id"))
        .agg(F.expr(f"min_by(dst, xxhash64({seed}, dst)) AS pick"))
    )


def _compute_merge_labels(min_neighbors: MaterializedTable, seed: int) -> DataFrame:
    size_hints = {"lookup_count": min_neighbors.count, "row_count": min_neighbors.count}
    joined = lookup_join(
        min_neighbors.rows,
        min_neighbors.rows.toDF("pick", "next"),
        "pick",
        **size_hints,
    )
    return joined.selectExpr(
        "id",
        f"if(xxhash64({seed}, next) < xxhash64({seed}, pick), next, pick) AS label",
    )


def weakly_connected_components(graph: Graph) -> DataFrame:
    """Return the vertices with their ``component`` and its node count per type, as ``<type>_count``.

    Edge direction is ignored. The component id is its smallest ``node_id`` of the graph's first node type,
    or null if it contains no node of that type.
    """
    labels = compute_component_labels(graph.links, graph.link_count)
    members = graph.with_values(labels.rows).withColumn(
        "label", F.coalesce("label", "id")
    )
    component_id = F.min(
        F.when(F.col("node_type") == graph.node_types[0], F.col("node_id"))
    ).alias("component")
    type_counts = [
        F.count_if(F.col("node_type") == node_type).alias(f"{node_type}_count")
        for node_type in graph.node_types
    ]
    return with_group_totals(
        members, "label", component_id, *type_counts, row_count=graph.vertex_count
    ).drop("label")
