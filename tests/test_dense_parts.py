import random
from collections import Counter, defaultdict
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import pytest

from footfall.kernels import spokes
from footfall.operators.graph import shells, triangles
from footfall.operators.graph.shells import core_numbers
from footfall.operators.graph.triangles import triangle_communities
from footfall.plans import graph, recommend
from footfall.plans.graph_sql import USER_NEIGHBOURS
from tests.brute_force import components
from tests.helpers import (
    assert_same_rows,
    frame,
    measured_work,
    query_tables,
    collect_rows,
    spark_settings,
)

pytestmark = pytest.mark.usefixtures("scalable_steps")


def build_adjacency(edges: list[tuple]) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def brute_force_core_numbers(edges: list[tuple]) -> list[tuple]:
    adjacency = build_adjacency(edges)
    remaining, rows = set(adjacency), []
    for k in count(1):
        while low_degree := {
            vertex for vertex in remaining if len(adjacency[vertex] & remaining) <= k
        }:
            rows += [(vertex, len(adjacency[vertex]), k) for vertex in low_degree]
            remaining -= low_degree
        if not remaining:
            return rows


def brute_force_overlapping_communities(edges: list[tuple]) -> list[tuple]:
    adjacency = build_adjacency(edges)
    triangles = [
        (a, b, c) for a, b in edges for c in adjacency[a] & adjacency[b] if c > b
    ]
    labels = components(
        [((a, b), edge) for a, b, c in triangles for edge in [(a, c), (b, c)]]
    )
    triangle_counts = Counter(
        (labels[triangle[:2]], vertex) for triangle in triangles for vertex in triangle
    )
    sizes, community_counts = (
        Counter(key[i] for key in triangle_counts) for i in (0, 1)
    )
    return [
        (*edge, vertex, sizes[edge], n, community_counts[vertex])
        for (edge, vertex), n in triangle_counts.items()
    ]


@pytest.mark.parametrize("steps_per_avalanche", [1, 1000])
def test_core_numbers_match_brute_force(spark, monkeypatch, steps_per_avalanche):
    monkeypatch.setattr(shells, "STEPS_PER_AVALANCHE", steps_per_avalanche)
    rng = random.Random(1)
    edges = [
        (a, b) for a, b in combinations(range(120), 2) if rng.random() < 1.2 / (a + 2)
    ]
    result = core_numbers(frame(spark, edges, "src int, dst int"))
    assert_same_rows(result, brute_force_core_numbers(edges))


def test_peels_long_chain_in_few_jobs(spark):
    cycle = [(0, 1), (1, 2), (0, 2)]
    chain = list(pairwise(range(2, 5000)))
    with measured_work(spark) as metrics:
        result = core_numbers(frame(spark, cycle + chain, "src int, dst int"))
    assert_same_rows(
        result.drop("degree"), [(n, 2 if n < 3 else 1) for n in range(5000)]
    )
    assert metrics.jobs < 100


def test_rating_core_numbers_match_brute_force(spark, awkward_tables):
    ratings = collect_rows(
        query_tables(awkward_tables, "FROM train_ratings").drop_null()
    )
    edges = [(("user", user), ("business", business)) for user, business, _ in ratings]
    expected = [(*vertex, *stats) for vertex, *stats in brute_force_core_numbers(edges)]
    assert_same_rows(recommend.rating_core_numbers(spark, awkward_tables), expected)


def test_triangles_sharing_only_a_vertex_form_separate_communities(spark):
    edges = frame(
        spark,
        map(tuple, "ab ac bc bd cd de df ef fg".split()),
        "src string, dst string",
    )
    first = [
        ("a", "b", user, 4, n, 1 + (user == "d"))
        for user, n in zip("abcd", [1, 2, 2, 1])
    ]
    second = [("d", "e", vertex, 3, 1, 1 + (vertex == "d")) for vertex in "def"]
    assert_same_rows(
        triangle_communities(edges).select("name.*", "*").drop("name"), first + second
    )


def test_overlapping_communities_match_brute_force(spark, sample_tables):
    adjacency_rows = collect_rows(query_tables(sample_tables, USER_NEIGHBOURS))
    expected = brute_force_overlapping_communities(
        [(a, b) for a, _, neighbours in adjacency_rows for b in neighbours if a < b]
    )
    assert any(row[-1] > 1 for row in expected)
    assert_same_rows(graph.overlapping_communities(spark, sample_tables), expected)


def test_does_not_enumerate_pairs_of_hub_neighbours(spark):
    n = 100_000
    hub_edges = spark.range(n).selectExpr("-1L AS src", "id AS dst")
    closing_edges = spark.range(0, n, 2).selectExpr("id", "id + 1")
    result = (
        triangle_communities(hub_edges.union(closing_edges))
        .groupBy("size", "n_communities")
        .count()
    )
    assert_same_rows(result, [(3, 1, n), (3, n // 2, n // 2)])


@pytest.mark.parametrize(
    ("vertices", "edges"), [(4, 32), (128, 4096)], ids=["small", "wide"]
)
def test_triangle_communities_are_independent_of_batch_size(
    spark, monkeypatch, vertices, edges
):
    monkeypatch.setattr(triangles, "BATCH_VERTICES", vertices)
    monkeypatch.setattr(triangles, "BATCH_EDGES", edges)
    monkeypatch.setattr(spokes, "STRIP_RIMS", 16)
    rng = random.Random(2)
    # Ten clusters ranging from very sparse to nearly complete, with a few edges between them.
    edge_list = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if rng.random() < 0.012 + (a % 10 == b % 10) * (a % 10 / 10) ** 2
    ]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        result = triangle_communities(frame(spark, edge_list, "src int, dst int"))
    assert_same_rows(
        result.select("name.*", "*").drop("name"),
        brute_force_overlapping_communities(edge_list),
    )


def test_does_not_materialize_triangles_of_dense_graph(spark):
    n = 1000
    upper = np.triu(np.random.default_rng(0).random((n, n)) < 0.9, 1)
    src, dst = (np.ascontiguousarray(indices) for indices in upper.nonzero())
    adjacency = (upper | upper.T).astype(float)
    triangle_counts = (
        ((adjacency @ adjacency * adjacency).sum(axis=1) / 2).astype(int).tolist()
    )
    with measured_work(spark) as metrics:
        result = triangle_communities(
            spark.createDataFrame(pa.table({"src": src, "dst": dst}))
        )
    expected = [
        (src[0], dst[0], vertex, n, n_triangles, 1)
        for vertex, n_triangles in enumerate(triangle_counts)
    ]
    assert_same_rows(result.select("name.*", "*").drop("name"), expected)
    assert sum(
        triangle_counts
    ) / 3 > 100_000_000 and metrics.shuffled + metrics.stored < 20 * len(src)
