"""Operations on materialized ``(src, dst)`` edge tables, shared by the iterative graph algorithms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.operators.skew import SHARD_COLUMN, HotKeys, find_hot_keys, can_broadcast
from ringwatch.runtime.limits import get_shuffle_partitions


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in one scan. ``src_*`` and ``dst_*`` columns are swapped with their endpoints."""
    opposite_endpoint = {"src": "dst", "dst": "src"}
    swapped_columns = {
        name: opposite_endpoint[name[:3]] + name[3:]
        for name in edges.columns
        if name[:3] in opposite_endpoint
    }
    forward_fields = ", ".join(swapped_columns)
    reverse_fields = ", ".join(
        f"{swapped} AS {name}" for name, swapped in swapped_columns.items()
    )
    passthrough_columns = [
        name for name in edges.columns if name not in swapped_columns
    ]
    return edges.selectExpr(
        f"inline(array(struct({forward_fields}), struct({reverse_fields})))",
        *passthrough_columns,
    )


class MaterializedEdges:
    """Materialized edges with an upper bound on their row count. Hot keys are detected lazily, at most once."""

    def __init__(self, rows: DataFrame, count: int) -> None:
        self.rows = rows
        self.count = count

    @cached_property
    def hubs(self) -> HotKeys | None:
        """The hot keys: nodes with too many edges for one task, counting both ``src`` and ``dst``."""
        return find_hot_keys(
            self.rows.selectExpr("explode(array(src, dst)) AS src"), ["src"], self.count
        )

    def with_ends(self, nodes: DataFrame, node_count: int) -> DataFrame:
        """Inner-join ``nodes`` to both endpoints of each edge, adding its other columns as ``src_*`` and ``dst_*``."""
        joined = self.rows
        for endpoint in ("src", "dst"):
            endpoint_df = nodes.toDF(
                *[
                    endpoint if name == "id" else f"{endpoint}_{name}"
                    for name in nodes.columns
                ]
            )
            if can_broadcast(endpoint_df, node_count):
                joined = joined.join(F.broadcast(endpoint_df), endpoint)
            else:
                joined = (
                    self.hubs.named(endpoint).join(joined, endpoint_df)
                    if self.hubs
                    else joined.join(endpoint_df, endpoint)
                )
        return joined

    def between_groups(self, labels: DataFrame, label_count: int) -> DataFrame:
        """Contract the edges by ``label``, returning distinct label pairs with ``src < dst``."""
        cross_group_edges = self.with_ends(
            labels.select("id", "label"), label_count
        ).filter("src_label <> dst_label")
        return cross_group_edges.selectExpr(
            "least(src_label, dst_label) src", "greatest(src_label, dst_label) dst"
        ).distinct()


class PartitionedEdges:
    """Context manager for repeatedly joining materialized edges to updated node values on ``key``.

    Values known to be small are broadcast. Otherwise the edges are partitioned and cached once, so each join shuffles
    only the values. Hot keys are salted to spread their edges over several partitions.
    """

    def __init__(
        self,
        edges: DataFrame,
        edge_count: int,
        node_count: int,
        key: str = "src",
        by: str = "dst",
    ) -> None:
        self._edges = edges
        self._edge_count = edge_count
        self._key = key
        self._by = by
        self._values_fit = can_broadcast(
            edges, node_count // get_shuffle_partitions(edges.sparkSession) + 1
        )
        self._cached: DataFrame | None = None
        self._hubs: HotKeys | None = None

    def __enter__(self) -> PartitionedEdges:
        return self

    def __exit__(self, *_: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def join(self, values: DataFrame, value_count: int | None = None) -> DataFrame:
        """Inner-join the edges to ``values`` on the join key."""
        if can_broadcast(values, value_count):
            return self._edges.join(F.broadcast(values), self._key)
        if self._cached is None:
            self._place()
        replicated_values = self._hubs.replicate(values) if self._hubs else values
        return self._cached.join(
            replicated_values.hint("shuffle_hash" if self._values_fit else "merge"),
            self._keys,
        ).drop(SHARD_COLUMN)

    @property
    def _keys(self) -> list[str]:
        return [self._key, SHARD_COLUMN] if self._hubs else [self._key]

    def _place(self) -> None:
        self._hubs = find_hot_keys(self._edges, [self._key], self._edge_count)
        edges = self._hubs.spread(self._edges) if self._hubs else self._edges
        # If one partition's values fit in memory, the edges can be sorted by the aggregation key, which is much faster.
        sort_columns = [self._by] if self._values_fit else self._keys
        self._cached = (
            edges.repartition(*self._keys).sortWithinPartitions(*sort_columns).persist()
        )
        # Materialize the cache: the planner only uses its partitioning once it is populated.
        self._cached.count()
