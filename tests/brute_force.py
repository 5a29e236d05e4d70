"""Brute-force reference implementations, using exact arithmetic where ties matter."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, count
from statistics import mean


def find_frequent_itemsets(baskets: list[set], min_support: float) -> dict[tuple, int]:
    """Count every subset of every basket and return those that meet ``min_support``."""
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    return {subset: n for subset, n in counts.items() if n >= min_support}


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second)


def prediction(
    ratings: dict[str, dict[str, float]], subject: str, target: str
) -> float | None:
    """Predict one rating with Pearson-weighted neighbourhood collaborative filtering."""
    if subject not in ratings:
        return None
    subject_ratings = ratings[subject]
    weighted_sum = total_weight = 0
    for neighbour_ratings in ratings.values():
        co_rated = subject_ratings.keys() & neighbour_ratings.keys()
        if target not in neighbour_ratings or not co_rated:
            continue
        xs, ys = (
            [Fraction(str(vector[key])) for key in co_rated]
            for vector in (subject_ratings, neighbour_ratings)
        )
        mean_x, mean_y = mean(xs), mean(ys)
        dx, dy = [x - mean_x for x in xs], [y - mean_y for y in ys]
        norm = math.sqrt(sum(x * x for x in dx) * sum(y * y for y in dy))
        weight = sum(x * y for x, y in zip(dx, dy)) / norm if norm else 0.1
        weighted_sum += weight * (neighbour_ratings[target] - mean_y)
        total_weight += abs(weight)
    return (
        min(max(mean(subject_ratings.values()) + weighted_sum / total_weight, 0.0), 5.0)
        if total_weight
        else mean(subject_ratings.values())
    )


def shortest_paths(edges: list[tuple]) -> dict[tuple, tuple[int, int]]:
    """Return the distance and shortest-path count for each connected ordered pair of vertices."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    paths = {}
    for source in neighbours:
        frontier = Counter({source: 1})
        for distance in count():
            paths.update(
                {(source, vertex): (distance, n) for vertex, n in frontier.items()}
            )
            next_frontier = Counter()
            for vertex, n in frontier.items():
                next_frontier.update(
                    {v: n for v in neighbours[vertex] if (source, v) not in paths}
                )
            if not (frontier := next_frontier):
                break
    return paths


def betweenness(edges: list[tuple]) -> dict[tuple, Fraction]:
    """Compute edge betweenness by summing each edge's share of every pair's shortest paths."""
    paths = shortest_paths(edges)
    scores = dict.fromkeys(edges, Fraction(0))
    for (s, t), (distance, n) in paths.items():
        for a, b in edges:
            if (s, a) in paths and paths[s, a][0] + 1 + paths[b, t][0] == distance:
                scores[a, b] += Fraction(paths[s, a][1] * paths[b, t][1], n)
    return scores


def betweenness_by_levels(edges: list[tuple]) -> dict[tuple, Fraction]:
    """Compute edge betweenness for larger graphs with Brandes-style accumulation by BFS level."""
    paths = shortest_paths(edges)
    scores = dict.fromkeys(edges, Fraction(0))
    for source in {source for source, _ in paths}:
        arcs = [
            (*endpoints, edge) for edge in edges for endpoints in (edge, edge[::-1])
        ]
        arcs = [
            (paths[source, b], a, b, edge)
            for a, b, edge in arcs
            if (source, a) in paths
        ]
        dependency = Counter()
        for (distance, n), a, b, edge in sorted(arcs, reverse=True):
            if paths[source, a][0] < distance:
                flow = Fraction(paths[source, a][1], n) * (
                    dependency[b] + Fraction(1, 2)
                )
                dependency[a] += flow
                scores[edge] += flow
    return scores


def components(edges: list[tuple], vertices: set = frozenset()) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    groups = {
        v: {v} for v in {*vertices, *(endpoint for edge in edges for endpoint in edge)}
    }
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {vertex: min(group) for vertex, group in groups.items()}


def modularity(
    edges: list[tuple], community: dict, eligible_edges: list[tuple] | None = None
) -> Fraction:
    """Compute modularity. If given, only ``eligible_edges`` can count as intra-community edges."""
    volumes = Counter(community[endpoint] for edge in edges for endpoint in edge)
    n_intra_edges = sum(
        community[a] == community[b]
        for a, b in (edges if eligible_edges is None else eligible_edges)
    )
    m = len(edges)
    return Fraction(n_intra_edges, m) - sum(
        Fraction(volume, 2 * m) ** 2 for volume in volumes.values()
    )


def compute_edge_removals(
    edges: list[tuple], score_fn=betweenness
) -> list[tuple[tuple, Fraction]]:
    """Return edges and scores in Girvan-Newman removal order, rescoring all edges at each step."""
    remaining, removals = list(edges), []
    while remaining:
        scores = score_fn(remaining)
        edge = min(remaining, key=lambda edge: (-round(scores[edge], 9), edge))
        removals.append((edge, scores[edge]))
        remaining.remove(edge)
    return removals


def find_best_partition(
    order: list[tuple], intra_edge_mode: str
) -> tuple[dict, Fraction]:
    """Return the best partition along a removal order and its modularity; ties go to the last."""
    vertices = {endpoint for edge in order for endpoint in edge}
    best, previous = None, None
    for step in range(len(order) + 1):
        community = components(order[step:], vertices)
        if community != previous:
            score = modularity(
                order,
                community,
                order[step:] if intra_edge_mode == "surviving" else None,
            )
            if best is None or score >= best[1]:
                best = community, score
        previous = community
    return best


def greedy_modularity(edges: list[tuple]) -> Fraction:
    """Return the modularity reached by repeatedly merging the communities with the largest gain."""
    community = {endpoint: endpoint for edge in edges for endpoint in edge}
    while True:
        volumes = Counter(community[endpoint] for edge in edges for endpoint in edge)
        edge_counts = Counter(
            tuple(sorted((community[a], community[b]))) for a, b in edges
        )
        gains = {
            (a, b): 2 * len(edges) * n - volumes[a] * volumes[b]
            for (a, b), n in edge_counts.items()
            if a != b
        }
        if max(gains.values(), default=0) <= 0:
            return modularity(edges, community)
        target, source = max(gains, key=gains.get)
        community = {v: target if c == source else c for v, c in community.items()}
