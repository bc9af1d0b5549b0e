"""Brute-force reference implementations of the graph algorithms, operating on edge lists."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence

Edges = Sequence[tuple[Hashable, Hashable]]


def page_rank(
    base_ranks: Mapping[Hashable, float],
    edges: Edges,
    damping: float = 0.85,
    iterations: int = 20,
) -> dict:
    out_degree = Counter(source for source, _ in edges)
    ranks = dict(base_ranks)
    for _ in range(iterations):
        next_ranks = dict(base_ranks)
        for source, target in edges:
            next_ranks[target] += damping * ranks[source] / out_degree[source]
        ranks = next_ranks
    return ranks


def shortest_path_lengths(edges: Edges, source: Hashable) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, frontier, depth = {}, {source}, 0
    while frontier:
        distances.update(dict.fromkeys(frontier, depth))
        frontier, depth = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - set(distances), depth + 1
    return distances


def connected_components(edges: Edges, isolated: Iterable[Hashable] = ()) -> dict:
    component_ids: dict = {}
    for node in sorted({*isolated, *[endpoint for edge in edges for endpoint in edge]}):
        if node not in component_ids:
            component_ids.update(
                dict.fromkeys(shortest_path_lengths(edges, node), node)
            )
    return component_ids


def core(edges: Edges, k: int) -> set:
    core_edges = set(edges)
    while True:
        degree = Counter(endpoint for edge in core_edges for endpoint in edge)
        remaining_edges = {
            edge
            for edge in core_edges
            if min(degree[endpoint] for endpoint in edge) >= k
        }
        if remaining_edges == core_edges:
            return core_edges
        core_edges = remaining_edges


def modularity(edges: Edges, labels: Mapping) -> float:
    community_degree = Counter(labels[endpoint] for edge in edges for endpoint in edge)
    internal_edge_count = sum(labels[a] == labels[b] for a, b in edges)
    return internal_edge_count / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2 for degree in community_degree.values()
    )


def sequential_louvain(edges: Edges) -> dict:
    """Run standard Louvain: move nodes one at a time until modularity converges, aggregate communities, and recurse."""
    adjacency: dict = defaultdict(Counter)
    for a, b in edges:
        adjacency[a][b] += 1
        adjacency[b][a] += 1
    degree = {node: sum(weights.values()) for node, weights in adjacency.items()}
    labels = {node: node for node in adjacency}
    community_degree = dict(degree)
    moved = True
    while moved:
        moved = False
        for node in sorted(adjacency):
            current_label = labels[node]
            weight_by_label = Counter({current_label: 0})
            for neighbour, weight in adjacency[node].items():
                if neighbour != node:
                    weight_by_label[labels[neighbour]] += weight
            community_degree[current_label] -= degree[node]
            labels[node] = max(
                weight_by_label,
                key=lambda label: 2 * len(edges) * weight_by_label[label]
                - degree[node] * community_degree[label],
            )
            community_degree[labels[node]] += degree[node]
            moved |= labels[node] != current_label
    if len(set(labels.values())) == len(labels):
        return labels
    merged_labels = sequential_louvain([(labels[a], labels[b]) for a, b in edges])
    return {node: merged_labels[community] for node, community in labels.items()}
