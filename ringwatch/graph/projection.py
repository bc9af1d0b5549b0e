"""Build a labelled graph from node tables and relationship tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.operators.ordering import with_row_number
from ringwatch.operators.skew import (
    LookupSpec,
    build_cooccurrence_pairs,
    join_aggregate,
)
from ringwatch.runtime.scratch import MaterializedTable, materialize

NATURAL, UNDIRECTED = "NATURAL", "UNDIRECTED"

_ENDPOINT_COLUMN_PAIRS = (
    ("src", "dst"),
    ("source_type", "target_type"),
    ("source_node_id", "target_node_id"),
)
_REVERSED_COLUMNS = {
    name: reversed_name
    for pair in _ENDPOINT_COLUMN_PAIRS
    for name, reversed_name in (pair, pair[::-1])
}


@dataclass(frozen=True)
class Relationship:
    """An edge table between two node types, with one ``source_node_id`` and ``target_node_id`` row per edge.

    The edge weight is 1, or the value of the ``weight`` column. Edges without a positive weight are dropped.
    If ``through`` is set, the rows instead hold distinct pairs of that column and ``node_id``, and two nodes of
    the source type get one edge for every value that they share.
    """

    rows: DataFrame
    source_type: str
    target_type: str
    orientation: str = NATURAL
    weight: str | None = None
    through: str | None = None

    def __post_init__(self) -> None:
        if self.orientation not in (NATURAL, UNDIRECTED):
            raise ValueError(
                f"The orientation must be {NATURAL} or {UNDIRECTED}, not {self.orientation!r}."
            )


@dataclass(frozen=True)
class Graph:
    """A materialized graph whose parallel edges are merged into weighted links.

    ``vertices`` has ``id``, ``node_type``, ``node_id`` and the node tables' other columns. ``id`` is unique across
    the graph, while ``node_id`` is unique only within a node type. ``links`` has ``relationship``, ``src``,
    ``dst`` and ``weight``, plus the type and ``node_id`` of both endpoints. Undirected links are stored only once.
    """

    vertices: DataFrame
    links: DataFrame
    vertex_count: int
    link_count: int
    node_types: tuple[str, ...]
    relationships: Mapping[str, Relationship]

    @property
    def edges(self) -> DataFrame:
        """The links as directed edges, with undirected links included in both directions."""
        undirected_names = _get_undirected_relationships(self.relationships)
        if not undirected_names:
            return self.links
        reversed_links = self.links.toDF(
            *[_REVERSED_COLUMNS.get(name, name) for name in self.links.columns]
        )
        return self.links.unionByName(
            reversed_links.filter(F.col("relationship").isin(undirected_names))
        )

    @property
    def is_bipartite(self) -> bool:
        """Whether the source and target node types are disjoint across all relationships."""
        relationships = self.relationships.values()
        return {rel.source_type for rel in relationships}.isdisjoint(
            rel.target_type for rel in relationships
        )

    @property
    def is_single_hop(self) -> bool:
        """Whether the node types and orientations alone rule out any two-hop path."""
        return self.is_bipartite and all(
            rel.orientation == NATURAL for rel in self.relationships.values()
        )

    @property
    def node_order(self) -> list[Column]:
        """Sort keys for ``vertices``: node type in declaration order, then ``node_id``."""
        return [_node_type_index(self.node_types), F.col("node_id")]

    def undirected(self) -> Graph:
        """Return an undirected view of the same materialized graph."""
        undirected_relationships = {
            name: replace(rel, orientation=UNDIRECTED)
            for name, rel in self.relationships.items()
        }
        return replace(self, relationships=undirected_relationships)

    def with_values(self, values: DataFrame) -> DataFrame:
        """Left join ``values`` to the vertices on ``id``. Unmatched vertices get nulls."""
        return self.vertices.join(values, "id", "left")


def project_graph(
    node_tables: Mapping[str, DataFrame], relationships: Mapping[str, Relationship]
) -> Graph:
    """Build and materialize a graph. Edges with a null or unknown endpoint are dropped; isolated nodes are kept.

    ``node_id`` must be unique and non-null in each node table. Edges are aggregated to one row per pair before the
    join to the node tables, so the largest input is scanned once and shuffled once, after partial aggregation.
    """
    vertices, links = _project_graph(node_tables, relationships)
    materialized_links = materialize(links)
    return Graph(
        vertices.rows,
        materialized_links.rows,
        vertices.count,
        materialized_links.count,
        tuple(node_tables),
        dict(relationships),
    )


def export_graph(
    node_tables: Mapping[str, DataFrame], relationships: Mapping[str, Relationship]
) -> dict[str, DataFrame]:
    """Return the projected graph's ``nodes`` and ``edges`` for export. Edges are computed once, at write time."""
    vertices, links = _project_graph(node_tables, relationships)
    endpoint_cols = ["source_type", "source_node_id", "target_type", "target_node_id"]
    forward = F.struct(*endpoint_cols)
    reverse = F.struct(
        *[F.col(_REVERSED_COLUMNS[name]).alias(name) for name in endpoint_cols]
    )
    is_undirected = F.col("relationship").isin(
        _get_undirected_relationships(relationships)
    )
    directed_endpoints = F.inline(
        F.when(is_undirected, F.array(forward, reverse)).otherwise(F.array(forward))
    )
    return {
        "nodes": vertices.rows.drop("id"),
        "edges": links.select("relationship", directed_endpoints, "weight"),
    }


def _get_undirected_relationships(
    relationships: Mapping[str, Relationship],
) -> list[str]:
    return [
        name for name, rel in relationships.items() if rel.orientation == UNDIRECTED
    ]


def _project_graph(
    node_tables: Mapping[str, DataFrame], relationships: Mapping[str, Relationship]
) -> tuple[MaterializedTable, DataFrame]:
    for name, rel in relationships.items():
        if missing_types := {rel.source_type, rel.target_type} - set(node_tables):
            raise ValueError(
                f"Relationship {name} needs the missing node tables {sorted(missing_types)}."
            )
    vertices = _build_vertices(node_tables)
    link_dfs = [_links(name, rel, vertices) for name, rel in relationships.items()]
    return vertices, reduce(DataFrame.unionByName, link_dfs)


def _node_type_index(node_types: tuple[str, ...]) -> Column:
    return F.array_position(F.lit(list(node_types)), F.col("node_type")) - 1


def _build_vertices(node_tables: Mapping[str, DataFrame]) -> MaterializedTable:
    labelled_dfs = [
        df.groupBy("node_id")
        .agg(
            F.count("*").alias("_copies"),
            *[F.first(name).alias(name) for name in df.columns if name != "node_id"],
        )
        .select(F.lit(node_type).alias("node_type"), "*")
        for node_type, df in node_tables.items()
    ]
    nodes = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
    vertex_id = F.try_add(
        F.try_multiply("node_id", F.lit(len(node_tables))),
        _node_type_index(tuple(node_tables)),
    )
    vertices = materialize(
        nodes.select(vertex_id.alias("id"), "*"),
        broken=F.count_if(F.expr("_copies > 1 OR node_id IS NULL")),
        numbered=F.count("id"),
    )
    if vertices.metrics["broken"]:
        raise ValueError(
            f"{vertices.metrics['broken']} node ids are null or occur twice in their node table."
        )
    if vertices.metrics["numbered"] < vertices.count:
        # Encoding the node type overflows for IDs near the 64-bit limits, so fall back to row numbers.
        vertices = materialize(
            with_row_number(vertices.rows.drop("id"), ["node_type", "node_id"], "id")
        )
    return replace(vertices, rows=vertices.rows.drop("_copies"))


def _known(
    vertices: MaterializedTable, node_type: str, join_key: str, id_col: str
) -> LookupSpec:
    matching_vertices = vertices.rows.filter(F.col("node_type") == node_type)
    return LookupSpec(
        matching_vertices.select("node_id", "id").toDF(join_key, id_col),
        join_key,
        count=vertices.count,
    )


def _merge_parallel_edges(
    relationship: Relationship, vertices: MaterializedTable
) -> DataFrame:
    edges = relationship.rows.dropna(subset=["source_node_id", "target_node_id"])
    if relationship.weight:
        edges = edges.filter(F.col(relationship.weight) > 0)
    weight = F.sum(relationship.weight) if relationship.weight else F.count("*")
    return join_aggregate(
        edges.groupBy("source_node_id", "target_node_id").agg(weight.alias("weight")),
        _known(vertices, relationship.source_type, "source_node_id", "src"),
        _known(vertices, relationship.target_type, "target_node_id", "dst"),
    )


def _build_shared_key_edges(
    relationship: Relationship, vertices: MaterializedTable
) -> DataFrame:
    """Pair nodes that share a key. Vertex IDs are looked up first, so the much larger pair table needs no join."""
    vertex_lookup = _known(vertices, relationship.source_type, "node_id", "id")
    memberships = join_aggregate(
        relationship.rows.select(relationship.through, "node_id"), vertex_lookup
    )
    return build_cooccurrence_pairs(
        memberships, relationship.through, "node_id"
    ).withColumnsRenamed({"source_id": "src", "target_id": "dst"})


def _links(
    name: str, relationship: Relationship, vertices: MaterializedTable
) -> DataFrame:
    links = (
        _build_shared_key_edges(relationship, vertices)
        if relationship.through
        else _merge_parallel_edges(relationship, vertices)
    )
    return links.select(
        F.lit(name).alias("relationship"),
        "src",
        "dst",
        "weight",
        F.lit(relationship.source_type).alias("source_type"),
        "source_node_id",
        F.lit(relationship.target_type).alias("target_type"),
        "target_node_id",
    )
