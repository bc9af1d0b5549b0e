"""Louvain community detection (Blondel et al., 2008), with synchronous moves and multilevel refinement.

During coarsening, every node joins the neighbour with the highest modularity gain, and each community is contracted
to one node of a smaller graph. During refinement, every level starts from the communities of the coarser level and
moves nodes again until the remaining gain is small. This corrects early assignments, so each level needs only a few
passes over its edges. Every level runs as Spark jobs regardless of its size, and its edges are partitioned once for
all its sweeps.

Synchronous moves can oscillate. To avoid this, the two sides of a bipartite graph alternate; in other graphs, half of
the nodes, selected by hash, move in each sweep. With integer weights, every value that drives the optimization is
exact, so the result is independent of row order, partitioning and size limits.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.graph.links import MaterializedEdges, PartitionedEdges, symmetrize_edges
from ringwatch.graph.projection import Graph
from ringwatch.operators.ordering import SortOrder, with_row_number
from ringwatch.operators.skew import SHARD_COLUMN, lookup_join, with_group_sum
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.runtime.scratch import MaterializedTable, materialize

# Safety limits, far above what any graph has needed. Reaching one raises rather than returning an unconverged result.
MAX_LEVELS, MAX_SWEEPS = 100, 500

# A node is heavy if the expected (null model) edge weight between two nodes of its degree exceeds this fraction of
# its edge weight to its best candidate community.
_HEAVY_NODE_FRACTION = 0.2
_FLOAT_TOLERANCE = 1e-12
# Modularity contributions are summed in fixed point, as multiples of 1 / _FIXED_POINT_SCALE, because integer sums are
# order-independent.
_FIXED_POINT_SCALE = 2**60


def louvain(graph: Graph, tolerance: float = 0.01) -> DataFrame:
    """Return the vertices with their ``community``, numbered from 0 in order of each community's first member.

    Edge direction is ignored, and isolated nodes form singleton communities. A level has converged once the moves
    found by a sweep would add less than ``tolerance`` times its modularity.
    """
    optimizer = _LouvainOptimizer(tolerance)
    members = materialize(
        graph.with_values(optimizer.labels(graph)).withColumn(
            "label", F.coalesce("label", "id")
        )
    )
    optimizer.release()
    labelled_df = members.rows.withColumnRenamed("label", "community")
    return assign_consecutive_ids(
        labelled_df, "community", graph.node_order, row_count=members.count
    )


def assign_consecutive_ids(
    df: DataFrame,
    column: str,
    order_by: SortOrder = ("node_id",),
    row_count: int | None = None,
) -> DataFrame:
    """Renumber the labels in ``column`` consecutively from 0, by each label's first row in ``order_by`` order."""
    first_rows = (
        df.dropna(subset=[column])
        .groupBy(column)
        .agg(F.min(F.struct(*order_by)).alias("_first_row"))
    )
    id_mapping = with_row_number(first_rows, ["_first_row"], "_number").select(
        column, "_number"
    )
    renumbered = lookup_join(
        df, id_mapping, column, "left", lookup_count=row_count, row_count=row_count
    )
    return renumbered.withColumn(column, F.col("_number") - 1).select(df.columns)


@dataclass(frozen=True)
class _LouvainLevel:
    """One level of the hierarchy: ``nodes(id, degree)`` and edges with both endpoint degrees, excluding self-loops.

    The nodes of a bipartite level also have a ``side``: 0 for sources and 1 for targets.
    """

    depth: int
    nodes: DataFrame
    node_count: int
    links: MaterializedEdges
    link_weight: float
    bipartite: bool

    @staticmethod
    def of(
        depth: int,
        nodes: MaterializedTable,
        edges: MaterializedTable,
        bipartite: bool = False,
    ) -> _LouvainLevel:
        if depth == MAX_LEVELS:
            raise RuntimeError(f"Louvain has not settled after {MAX_LEVELS} levels.")
        total_weight = edges.metrics["weight"] or 0
        return _LouvainLevel(
            depth,
            nodes.rows,
            nodes.count,
            MaterializedEdges(edges.rows, edges.count),
            total_weight,
            bipartite,
        )

    def edges_by_side(self) -> list[DataFrame]:
        """Return, for each alternating side, the edges that propagate the ``src`` label to a ``dst`` on that side."""
        if not self.bipartite:
            return [symmetrize_edges(self.links.rows).drop("src_degree")]
        reversed_edges = self.links.rows.selectExpr(
            "dst AS src", "src AS dst", "weight", "src_degree AS dst_degree"
        )
        return [reversed_edges, self.links.rows.drop("src_degree")]


@dataclass(frozen=True)
class _SweepResult:
    """Materialized labels ``before`` and ``after`` one sweep, with the modularity and potential gain of ``before``."""

    rows: DataFrame
    modularity: float
    open_gain: float

    @property
    def members_before(self) -> DataFrame:
        return self.rows.selectExpr("id", "degree", "before AS label", "total")

    @property
    def state_after(self) -> DataFrame:
        return self.rows.selectExpr("id", "degree", "after AS label")


class _LouvainOptimizer:
    """Runs Louvain modularity optimization once on a graph.

    A ``state`` DataFrame holds ``(id, degree, label)`` for the nodes of a level. ``members`` also includes the ``total``
    degree of each node's community, which is the same at every level and so is propagated rather than recomputed.
    """

    def __init__(self, tolerance: float) -> None:
        self._tolerance = tolerance
        self._volume = 0.0
        self._tables: list[MaterializedTable] = []

    def labels(self, graph: Graph) -> DataFrame:
        """Return ``(id, label)`` for every node with at least one edge."""
        edges = graph.links.select("src", "dst", "weight")
        endpoints = edges.selectExpr(
            "posexplode(array(src, dst)) AS (side, id)", "weight"
        )
        nodes = endpoints.groupBy("id").agg(
            F.expr("sum(weight) AS degree"), F.expr("min(side) AS side")
        )
        nodes = self._keep(nodes, volume=F.sum("degree"))
        if not nodes.count:
            return nodes.rows.selectExpr("id", "id AS label")
        self._volume = float(nodes.metrics["volume"])
        edges = MaterializedEdges(
            edges.filter("src <> dst"), graph.link_count
        ).with_ends(nodes.rows.drop("side"), nodes.count)
        return self._partition(
            _LouvainLevel.of(0, nodes, self._keep_links(edges), graph.is_bipartite)
        ).select("id", "label")

    def release(self) -> None:
        for table in self._tables:
            table.release()

    def _keep(self, df: DataFrame, **metrics: Column) -> MaterializedTable:
        self._tables.append(materialize(df, **metrics))
        return self._tables[-1]

    def _keep_links(self, edges: DataFrame) -> MaterializedTable:
        return self._keep(edges, weight=F.sum("weight"))

    def _is_settled(self, sweep: _SweepResult) -> bool:
        return sweep.open_gain <= max(
            self._tolerance * abs(sweep.modularity), _FLOAT_TOLERANCE
        )

    def _partition(self, level: _LouvainLevel) -> DataFrame:
        """Return the converged community assignments for a level."""
        if level.bipartite:
            return self._refine(
                level, self._merge_communities(level, self._join_best_target(level))
            )
        initial_sweep = self._opening_sweep(level)
        if self._is_settled(initial_sweep):
            return initial_sweep.members_before
        return self._refine(
            level,
            self._merge_communities(level, self._follow_picks(level, initial_sweep)),
        )

    def _opening_sweep(self, level: _LouvainLevel) -> _SweepResult:
        """Run the first sweep without a join: communities are singletons, so edges already hold their label and degree."""
        messages = symmetrize_edges(level.links.rows).withColumnsRenamed(
            {"src": "label", "src_degree": "total"}
        )
        return self._move(
            level,
            level.nodes.selectExpr("id", "degree", "id AS label", "degree AS total"),
            messages,
        )

    def _follow_picks(
        self, level: _LouvainLevel, initial_sweep: _SweepResult
    ) -> DataFrame:
        """Assign each node to its selected neighbour's target community. Mutual selections resolve to the smaller id.

        Accidentally merging heavy nodes would cost a lot of modularity, so they move only on a mutual selection.
        """
        join_options = {
            "lookup_count": level.node_count,
            "row_count": level.node_count,
            "sample": initial_sweep.rows,
        }
        targets = lookup_join(
            initial_sweep.rows,
            initial_sweep.rows.selectExpr("id AS after", "after AS next"),
            "after",
            **join_options,
        )
        target_expr = "CASE WHEN next = id THEN least(id, after) WHEN is_heavy THEN id ELSE after END AS after"
        targets = targets.selectExpr("id", "degree", target_expr)
        state = lookup_join(
            targets,
            targets.selectExpr("id AS after", "after AS label"),
            "after",
            **join_options,
        )
        return self._keep(state.select("id", "degree", "label")).rows

    def _join_best_target(self, level: _LouvainLevel) -> DataFrame:
        """Run the first sweep of a bipartite graph. Communities are singletons, so each edge is a separate candidate."""
        loss_expr = f"src_degree / {self._volume!r}D * dst_degree - weight"
        source_labels = level.links.rows.groupBy("src", "src_degree").agg(
            F.expr(f"min(struct({loss_expr} AS loss, dst)).dst")
        )
        return self._keep(
            level.nodes.filter("side = 1")
            .selectExpr("id", "degree", "id AS label")
            .union(source_labels)
        ).rows

    def _merge_communities(self, level: _LouvainLevel, state: DataFrame) -> DataFrame:
        """Contract each community to one node, partition the coarser graph, and map its labels back to this level."""
        members = _with_community_degree(level, state)
        labelled_edges = level.links.with_ends(members.drop("degree"), level.node_count)
        coarse_edges = (
            labelled_edges.filter("src_label <> dst_label")
            .selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
                "if(src_label < dst_label, src_total, dst_total) AS src_degree",
                "if(src_label < dst_label, dst_total, src_total) AS dst_degree",
                "weight",
            )
            .groupBy("src", "dst", "src_degree", "dst_degree")
            .agg(F.expr("sum(weight) AS weight"))
        )
        coarse_nodes = state.groupBy(F.expr("label AS id")).agg(
            F.expr("sum(degree) AS degree")
        )
        coarse_nodes, coarse_edges = run_in_parallel(
            state.sparkSession,
            partial(self._keep, coarse_nodes),
            partial(self._keep_links, coarse_edges),
        )
        if not coarse_edges.count:
            return members
        coarse_members = self._partition(
            _LouvainLevel.of(level.depth + 1, coarse_nodes, coarse_edges)
        )
        size_hints = {"lookup_count": coarse_nodes.count, "row_count": level.node_count}
        relabelled = lookup_join(
            state,
            coarse_members.selectExpr("id AS label", "label AS merged", "total"),
            "label",
            **size_hints,
        )
        return relabelled.selectExpr("id", "degree", "merged AS label", "total")

    def _refine(self, level: _LouvainLevel, members: DataFrame) -> DataFrame:
        """Sweep until convergence. If modularity drops, roll back the sweep and halve the fraction of nodes that move."""
        best_members = members
        best_modularity = float("-inf")
        move_modulus = 1 if level.bipartite else 2
        with ExitStack() as stack:
            size_hints = (2 * level.links.count, level.node_count)
            side_edges = cycle(
                [
                    stack.enter_context(PartitionedEdges(edges, *size_hints))
                    for edges in level.edges_by_side()
                ]
            )
            for iteration in range(MAX_SWEEPS):
                messages = next(side_edges).join(
                    members.selectExpr("id AS src", "label", "total"), level.node_count
                )
                sweep = self._move(
                    level,
                    members,
                    messages,
                    f"pmod(xxhash64(id, {level.depth}, {iteration}), {move_modulus}) = 0",
                )
                if sweep.modularity < best_modularity - _FLOAT_TOLERANCE:
                    members, move_modulus = best_members, 2 * move_modulus
                elif self._is_settled(sweep):
                    return sweep.members_before
                else:
                    best_members, best_modularity = (
                        sweep.members_before,
                        sweep.modularity,
                    )
                    members = _with_community_degree(level, sweep.state_after)
        raise RuntimeError(
            f"Level {level.depth} of Louvain has not settled after {MAX_SWEEPS} sweeps."
        )

    def _move(
        self,
        level: _LouvainLevel,
        members: DataFrame,
        messages: DataFrame,
        move_condition: str = "true",
    ) -> _SweepResult:
        """Move each node that satisfies ``move_condition`` to its best candidate community.

        A candidate (``option``) is scored from the node's edge weight to it (``pull``) and its ``total`` degree.
        """
        volume_literal = f"{self._volume!r}D"
        score_expr = f"pull - double(degree) * (total - if(is_own, degree, 0)) / {volume_literal}"
        contribution_expr = f"({2 if level.bipartite else 1} * pull - degree / {volume_literal} * total) / {volume_literal}"
        # A zero-weight row ensures that each node's current community is always a candidate.
        own_candidates = members.selectExpr(
            "id", "degree", "label AS option", "total", "0 AS weight", "true AS is_own"
        )
        neighbor_candidates = messages.selectExpr(
            "dst", "dst_degree", "label", "total", "weight", "false"
        )
        candidates = own_candidates.union(neighbor_candidates)
        partition_keys = ["id"]
        if hot_keys := level.links.hubs:
            candidates = hot_keys.named("id").spread_on(candidates, "option")
            partition_keys = ["id", SHARD_COLUMN]
        # One shuffle co-locates a node's candidates, so they are aggregated and compared without another shuffle.
        best_candidates = (
            candidates.repartition(*partition_keys)
            .groupBy(*partition_keys, "degree", "option", "total")
            .agg(F.expr("sum(weight) AS pull"), F.expr("max(is_own) AS is_own"))
            .groupBy("id", "degree")
            .agg(
                F.expr(
                    f"min(struct(-({score_expr}) AS loss, NOT is_own, xxhash64(option), option, pull)) AS best"
                ),
                F.expr(
                    f"max(if(is_own, struct(option, total, {score_expr} AS score, {contribution_expr} AS share), NULL)) AS own"
                ),
            )
        )
        sweep_table = self._keep(
            best_candidates.selectExpr(
                "id",
                "degree",
                "own.option AS before",
                "own.total AS total",
                f"if({move_condition}, best.option, own.option) AS after",
                f"double(degree) * degree / {volume_literal} > {_HEAVY_NODE_FRACTION} * best.pull AS is_heavy",
                f"bigint(own.share * {_FIXED_POINT_SCALE}) AS modularity",
                f"bigint(2 * (-best.loss - own.score) / {volume_literal} * {_FIXED_POINT_SCALE}) AS open_gain",
            ),
            modularity=F.sum("modularity"),
            open_gain=F.sum("open_gain"),
        )
        modularity = (
            1
            - 2 * level.link_weight / self._volume
            + sweep_table.metrics["modularity"] / _FIXED_POINT_SCALE
        )
        return _SweepResult(
            sweep_table.rows,
            modularity,
            sweep_table.metrics["open_gain"] / _FIXED_POINT_SCALE,
        )


def _with_community_degree(level: _LouvainLevel, state: DataFrame) -> DataFrame:
    """Add the ``total`` degree of each node's community."""
    return with_group_sum(
        state, "label", "degree", "total", F.col("id"), level.node_count
    )
