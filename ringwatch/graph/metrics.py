"""Graph metrics: size, degree and the modularity of a given grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import sum_or_zero, fill_nulls_with_zero
from ringwatch.graph.links import MaterializedEdges
from ringwatch.graph.projection import Graph
from ringwatch.runtime.scratch import materialize


def _has_unique_node_pairs(graph: Graph) -> bool:
    return graph.is_bipartite and len(graph.relationships) == 1


def graph_size(graph: Graph) -> DataFrame:
    """Return one row with ``node_count`` and ``edge_count``, the number of linked node pairs ignoring direction."""
    pairs = graph.links
    if not _has_unique_node_pairs(graph):
        pairs = pairs.select(F.least("src", "dst"), F.greatest("src", "dst")).distinct()
    return pairs.agg(
        F.lit(graph.vertex_count).cast("long").alias("node_count"),
        F.count("*").alias("edge_count"),
    )


def compute_degrees(graph: Graph) -> DataFrame:
    """Return the vertices with ``connections``, their number of distinct neighbours, excluding self-loops.

    The node type is part of the join key, so a filter on it is pushed down and other types are not counted.
    """
    adjacency = (
        graph.undirected()
        .edges.filter("src <> dst")
        .selectExpr("source_type AS node_type", "src AS id", "dst")
    )
    if not _has_unique_node_pairs(graph):
        adjacency = adjacency.distinct()
    degrees = adjacency.groupBy("node_type", "id").agg(
        F.count("*").alias("connections")
    )
    vertices_with_degree = graph.vertices.join(degrees, ["node_type", "id"], "left")
    return vertices_with_degree.select(
        *graph.vertices.columns, *fill_nulls_with_zero("connections")
    )


def modularity_by_group(graph: Graph, groups: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's modularity contribution. ``groups`` must have ``group_col`` for every vertex ``id``.

    Returns ``node_count``, ``inner_edges``, ``degree_sum`` and ``modularity``. Null is treated as a regular group.
    """
    groups = groups.select("id", F.col(group_col).alias("group"))
    links = MaterializedEdges(
        graph.links.select("src", "dst", "weight"), graph.link_count
    ).with_ends(groups, graph.vertex_count)
    endpoints = links.selectExpr(
        "posexplode(array(src_group, dst_group)) AS (end, group)",
        "weight",
        "src_group <=> dst_group AS is_inner",
    )
    group_totals = materialize(
        endpoints.unionByName(groups, allowMissingColumns=True)
        .groupBy(F.col("group").alias(group_col))
        .agg(
            F.count("id").alias("node_count"),
            sum_or_zero(
                F.when(F.col("is_inner") & (F.col("end") == 0), F.col("weight"))
            ).alias("inner_edges"),
            sum_or_zero("weight").alias("degree_sum"),
        ),
        volume=F.sum("degree_sum"),
    )
    volume = group_totals.metrics["volume"] or 1
    return group_totals.rows.withColumn(
        "modularity",
        2 * F.col("inner_edges") / volume - (F.col("degree_sum") / volume) ** 2,
    )
