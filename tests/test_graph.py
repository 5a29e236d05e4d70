import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from footfall.operators.graph import paths
from footfall.operators.graph.components import ComponentGraph, connected_components
from footfall.operators.graph.louvain import louvain_communities
from footfall.operators.graph.modularity import community_scores
from footfall.plans import graph as plans
from footfall.plans.graph_sql import USER_NEIGHBOURS
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    frame,
    measured_work,
    get_physical_plan,
    query_tables,
    collect_rows,
    spark_settings,
)

EDGE_SCHEMA = "src bigint, dst bigint"


def make_random_graph(seed: int, vertices: range, n_edges: int) -> list[tuple]:
    return random.Random(seed).sample(list(combinations(vertices, 2)), n_edges)


def load_loose_graph_edges(data_dir: str) -> list[tuple]:
    adjacency = collect_rows(query_tables(data_dir, USER_NEIGHBOURS))
    return [
        (user, other)
        for user, _, neighbours in adjacency
        for other in neighbours
        if user < other
    ]


@pytest.fixture(scope="module")
def edges():
    return [
        *make_random_graph(6, range(14), 24),
        *make_random_graph(7, range(20, 25), 6),
        (30, 31),
    ]


@pytest.fixture(scope="module")
def graph(spark, edges):
    return ComponentGraph.of(frame(spark, edges, EDGE_SCHEMA))


@pytest.mark.parametrize("max_task_edges", [40, 10_000])
def test_connected_components_on_chain_star_and_sparse_graphs(spark, max_task_edges):
    chain = pairwise(random.Random(8).sample(range(600), 600))
    star = [(1000 + n, 1500) for n in range(200)]
    edges = [
        *chain,
        *star,
        *make_random_graph(9, range(2000, 2200), 90),
        (3000, 3000),
        (1500, 1000),
    ]
    labels = brute_force.components(edges)
    sizes = Counter(labels.values())
    result = connected_components(
        frame(spark, edges, EDGE_SCHEMA).repartition(5), max_task_edges
    )
    assert_same_rows(
        result, [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    )


@pytest.mark.parametrize("max_task_edges", [10, 1000])
def test_join_based_and_in_task_shortest_paths_match_brute_force(
    graph, edges, max_task_edges
):
    expected = [
        (*pair, d, float(n))
        for pair, (d, n) in brute_force.shortest_paths(edges).items()
    ]
    assert_same_rows(paths.all_shortest_paths(graph, max_task_edges), expected)


@pytest.mark.parametrize("slice_arcs", [2, 1000])
def test_traversal_step_shuffles_frontier_but_not_edges(
    spark, graph, edges, monkeypatch, slice_arcs
):
    monkeypatch.setattr(paths, "SLICE_ARCS", slice_arcs)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with spark_settings(spark, no_broadcast_conf), paths.stepping(graph.edges) as step:
        neighbours_df = step(graph.vertices.select("vertex"))
        assert get_physical_plan(neighbours_df).count("ENSURE_REQUIREMENTS") == 1
        assert_same_rows(neighbours_df, [*edges, *(edge[::-1] for edge in edges)])


def test_community_scores_with_unassigned_vertex(spark):
    edges_df = frame(spark, pairwise(range(5)), EDGE_SCHEMA)
    membership_df = frame(spark, enumerate("aabb"), "vertex bigint, community string")
    expected = [("a", 2, 1, 3, 7 / 64, 7 / 64), ("b", 2, 1, 4, 0.0, 7 / 64)]
    assert_same_rows(community_scores(edges_df, membership_df), expected)


def test_path_counts_do_not_overflow_beyond_64_bits(spark):
    diamond = [(0, 1), (0, 2), (1, 3), (2, 3)]
    diamonds = [
        (start + a, start + b) for start in range(0, 210, 3) for a, b in diamond
    ]
    result = paths.all_shortest_paths(
        ComponentGraph.of(frame(spark, diamonds, EDGE_SCHEMA))
    )
    assert_same_rows(
        result.filter("source = 0 AND vertex = 210"), [(0, 210, 140, 2.0**70)]
    )


def assert_good_communities(result, edges: list[tuple]) -> None:
    rows = collect_rows(result)
    community = {vertex: label for vertex, label, _ in rows}
    assert len(rows) == len({vertex for edge in edges for vertex in edge})
    internal_edges = [(a, b) for a, b in edges if community[a] == community[b]]
    assert community == brute_force.components(internal_edges, community.keys())
    (score,) = {row[2] for row in rows}
    assert score == pytest.approx(float(brute_force.modularity(edges, community)))
    assert score >= brute_force.greedy_modularity(edges) - 0.05


@pytest.mark.parametrize(
    ("inside", "across"), [(60, 80), (170, 900)], ids=["sparse", "dense"]
)
@pytest.mark.parametrize("max_task_edges", [0, 10_000], ids=["joins", "task"])
def test_louvain_finds_planted_communities(spark, inside, across, max_task_edges):
    planted_edges = [
        e
        for n in range(8)
        for e in make_random_graph(n, range(20 * n, 20 * n + 20), inside)
    ]
    edges = sorted(
        {
            *planted_edges,
            *make_random_graph(11, range(160), across),
            (500, 501),
            (502, 503),
        }
    )
    assert_good_communities(
        louvain_communities(frame(spark, edges, EDGE_SCHEMA), max_task_edges), edges
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_large_graph_communities_quality_and_job_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with measured_work(spark) as metrics:
        result = plans.large_graph_communities(spark, data_dir).toArrow()
    assert_good_communities(result, load_loose_graph_edges(data_dir))
    assert metrics.jobs < 120
