"""Shortest paths through shared group membership, such as sellers that share a bank account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.graph.links import PartitionedEdges
from ringwatch.runtime.scratch import materialize


def find_nearest_sources(
    memberships: DataFrame, membership_count: int, sources: DataFrame
) -> DataFrame:
    """Return ``(id, hops, source)`` for the ``sources`` and every member reachable from one, with no hop limit.

    ``memberships`` is a materialized table of ``(id, group)``. Members of a group are one hop apart, and ties go to
    the smallest source ID. The multi-source breadth-first search traverses groups, so it never builds member pairs.

    Each iteration expands only the frontier and writes only the next layer. A layer's neighbours can only be in the
    previous, current or next layer, so older layers are not read again.
    """
    layers = [materialize(sources.selectExpr("id", "0L AS hops", "id AS source"))]
    row_counts = (membership_count, membership_count)
    with (
        PartitionedEdges(
            memberships, *row_counts, key="id", by="group"
        ) as member_to_group,
        PartitionedEdges(
            memberships, *row_counts, key="group", by="id"
        ) as group_to_member,
    ):
        while (frontier := layers[-1]).count:
            hops = len(layers)
            reached_groups = (
                member_to_group.join(frontier.rows, frontier.count)
                .groupBy("group")
                .agg(F.min("source").alias("source"))
            )
            paths = group_to_member.join(reached_groups).selectExpr(
                "id", f"{hops}L AS hops", "source"
            )
            for visited_layer in layers[-2:]:
                paths = paths.union(visited_layer.rows)
            shortest_paths = paths.groupBy("id").agg(
                F.min("hops").alias("hops"), F.min("source").alias("source")
            )
            layers.append(materialize(shortest_paths.filter(F.col("hops") == hops)))
    return sources.sparkSession.read.schema(frontier.rows.schema).parquet(
        *[layer.folder.path for layer in layers]
    )
