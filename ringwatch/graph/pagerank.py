"""PageRank in the unnormalised form of Brin and Page (1998)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.graph.links import MaterializedEdges, PartitionedEdges
from ringwatch.graph.projection import UNDIRECTED, Graph
from ringwatch.operators.skew import lookup_join, with_group_totals
from ringwatch.runtime.scratch import IterationCheckpointer, materialize

DAMPING = 0.85
ITERATIONS = 20

# Keep this even so that every checkpoint interval has the same query plan and reuses its generated code.
_CHECKPOINT_INTERVAL = 4


def base_rank(damping: float = DAMPING) -> float:
    """Return the rank of a node with no incoming edges."""
    return round(1 - damping, 12)


def page_rank(
    graph: Graph,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
    seeds: Column | None = None,
) -> DataFrame:
    """Return the vertices with their ``pagerank`` after a fixed number of synchronous iterations.

    Each node starts at its base rank and is updated to that base plus ``damping`` times its incoming contributions.
    A node distributes its rank over its outgoing edges by weight. The rank of dangling nodes is not redistributed.
    The base rank is ``1 - damping``. Passing ``seeds``, a predicate on the vertices, computes personalised PageRank:
    all other nodes have a base rank of 0, so the result measures proximity to the seeds.
    """
    if not 0 <= damping < 1 or iterations < 1:
        raise ValueError("PageRank needs 0 <= damping < 1 and at least one iteration.")
    base = F.lit(float(base_rank(damping)))
    if seeds is not None:
        base = F.when(seeds, base).otherwise(0.0)
    base_ranks = graph.vertices.select("id", base.alias("base"))
    if graph.is_bipartite and all(
        rel.orientation == UNDIRECTED for rel in graph.relationships.values()
    ):
        links = graph.links.select("src", "dst", "weight")
        if seeds is None:
            links = links.withColumns({"src_base": base, "dst_base": base})
        else:
            links = materialize(
                MaterializedEdges(links, graph.link_count).with_ends(
                    base_ranks, graph.vertex_count
                )
            ).rows
        ranks = _run_bipartite_pagerank(graph, links, damping, iterations)
    else:
        ranks = _run_general_pagerank(
            graph, base_ranks.toDF("src", "pagerank"), damping, iterations
        )
    ranked_vertices = graph.with_values(ranks.toDF("id", "pagerank")).withColumn(
        "pagerank", F.coalesce("pagerank", base)
    )
    if not graph.is_single_hop:
        return ranked_vertices
    # Non-target node types keep their base rank. A separate union branch lets them be read without scanning edges.
    is_target_type = F.col("node_type").isin(
        [rel.target_type for rel in graph.relationships.values()]
    )
    return ranked_vertices.filter(is_target_type).unionByName(
        graph.vertices.filter(~is_target_type).withColumn("pagerank", base)
    )


def _run_general_pagerank(
    graph: Graph, ranks: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Run PageRank on any graph. Zero-share self-loops add the base rank, so an iteration is one join and one sum."""
    edges = graph.edges.select("src", "dst", "weight")
    edge_count = 2 * graph.link_count
    strength = F.sum("weight").alias("strength")
    transitions = (
        with_group_totals(
            edges, "src", strength, row_count=edge_count, group_count=graph.vertex_count
        )
        .selectExpr(
            "src", "dst", f"{damping!r}D * (weight / strength) AS share", "0D AS base"
        )
        .union(ranks.selectExpr("src", "src", "0D", "pagerank"))
    )

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return messages.groupBy(F.expr("dst AS src")).agg(
            F.expr("sum(base + share * pagerank) AS pagerank")
        )

    if graph.is_single_hop:
        # No node has both incoming and outgoing edges, so the ranks converge after one iteration.
        return aggregate_messages(
            lookup_join(
                transitions, ranks, "src", lookup_count=graph.vertex_count, sample=edges
            )
        )
    materialized = materialize(transitions)
    checkpointer = IterationCheckpointer()
    with PartitionedEdges(
        materialized.rows, materialized.count, graph.vertex_count
    ) as partitioned_edges:
        for iteration in range(1, iterations + 1):
            ranks = aggregate_messages(partitioned_edges.join(ranks))
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                ranks = checkpointer.save(ranks).rows
    materialized.release()
    return ranks


def _run_bipartite_pagerank(
    graph: Graph, links: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Run PageRank on an undirected bipartite graph, matching the general algorithm's result at half the cost.

    Each side's ranks depend only on the other side's ranks from the previous iteration. Propagating two consecutive
    iterations of one side together therefore yields the other side's next two, so every link is traversed once
    per iteration instead of twice. A final pass updates the side that is one iteration behind.

    ``links`` holds the base rank of both endpoints. A node's incoming and outgoing links are the same, so each pass
    also computes the ``strength`` (weighted degree) that the next pass divides by.
    """
    forward_edges = links.selectExpr("src", "dst", "weight", "dst_base AS base")
    reverse_edges = links.selectExpr(
        "dst AS src", "src AS dst", "weight", "src_base AS base"
    )
    rank_exprs = [
        f"max(base) + {damping!r}D * sum(weight / strength * {rank_col}) AS {rank_col}"
        for rank_col in ("newest", "previous")
    ]

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return messages.groupBy(F.expr("dst AS src")).agg(
            *map(F.expr, rank_exprs), F.expr("sum(weight) AS strength")
        )

    ranks = links.groupBy("src").agg(
        F.expr("max(src_base) AS newest"),
        F.expr("0D AS previous"),
        F.expr("sum(weight) AS strength"),
    )
    checkpointer = IterationCheckpointer()
    row_counts = (graph.link_count, graph.vertex_count)
    with PartitionedEdges(
        forward_edges, *row_counts
    ) as partitioned_forward, PartitionedEdges(
        reverse_edges, *row_counts
    ) as partitioned_reverse:
        alternating_joins = cycle([partitioned_forward.join, partitioned_reverse.join])
        for iteration in range(1, iterations + 1):
            ranks = aggregate_messages(next(alternating_joins)(ranks))
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                ranks = checkpointer.save(ranks).rows
        other_side_ranks = aggregate_messages(next(alternating_joins)(ranks)).select(
            "src", "previous"
        )
        return checkpointer.save(
            ranks.select("src", "newest").union(other_side_ranks)
        ).rows
