import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.operators.graph import girvan_newman, kernels, rescoring
from footfall.operators.graph.block_kernels import biconnected_blocks
from footfall.operators.graph.components import ComponentGraph
from footfall.operators.graph.girvan_newman import INNER_EDGES, RemovalLog
from footfall.plans import graph as plans
from footfall.plans.graph_sql import USER_GRAPH_EDGES
from footfall.plans.itemsets_sql import DISTINCT_VISITS
from tests import brute_force
from tests.helpers import assert_same_rows, frame, query_tables, collect_rows


def build_removal_log(spark, edges, **limits) -> RemovalLog:
    graph = ComponentGraph.of(frame(spark, map(tuple, edges), "src string, dst string"))
    return RemovalLog.of(graph, **limits)


def expected_entries(removals: list[tuple]) -> list[tuple]:
    order = [edge for edge, _ in removals]
    before = brute_force.components(order)
    rows = []
    for step, (edge, score) in enumerate(removals, 1):
        after = brute_force.components(order[step:], before.keys())
        modularity = float(brute_force.modularity(order, after, order[step:]))
        n_components = len(set(after.values()))
        rows.append(
            (
                *edge,
                step,
                float(score),
                n_components,
                modularity if after != before else None,
            )
        )
        before = after
    return rows


def expected_communities(removals: list[tuple], inner_edges: str) -> list[tuple]:
    community, score = brute_force.find_best_partition(
        [edge for edge, _ in removals], inner_edges
    )
    sizes = Counter(community.values())
    return [
        (vertex, label, sizes[label], float(score))
        for vertex, label in community.items()
    ]


@pytest.mark.parametrize(
    ("edges", "communities", "score"),
    [
        pytest.param("ab bc", ["abc"], 0.0, id="a path stays whole"),
        pytest.param(
            "ab ac bc cd de df ef", ["abc", "def"], 5 / 14, id="a bridge is cut"
        ),
        pytest.param(
            "ab bc cd ad", ["ad", "bc"], 0.0, id="on a tie the later cut wins"
        ),
    ],
)
def test_best_communities_match_hand_computed_results(spark, edges, communities, score):
    expected = [
        (vertex, group[0], len(group), score)
        for group in communities
        for vertex in group
    ]
    assert_same_rows(
        build_removal_log(spark, edges.split()).best_communities(), expected
    )


@pytest.mark.parametrize(
    ("seed", "small_part"), [(0, 1000), (1, 1000), (2, 1000), (0, 0), (3, 0)]
)
def test_per_component_removals_match_global_order(
    spark, monkeypatch, seed, small_part
):
    # SMALL_PART = 0 forces incremental score updates instead of full recomputation.
    monkeypatch.setattr(kernels, "SMALL_PART", small_part)
    rng = random.Random(seed)
    edges = [
        edge
        for vertices, count in [
            ("adgjmpsvy", 15),
            ("behknqtwz", 12),
            ("cfilo", 7),
            ("ru", 1),
        ]
        for edge in rng.sample(list(combinations(vertices, 2)), count)
    ]
    log = build_removal_log(spark, edges)
    removals = brute_force.compute_edge_removals(edges)
    assert_same_rows(log.entries(), expected_entries(removals))
    for inner_edges in INNER_EDGES:
        assert_same_rows(
            log.best_communities(inner_edges),
            expected_communities(removals, inner_edges),
        )


@pytest.mark.parametrize(
    ("scores", "key", "top"),
    [
        ([20000.000000001, 20000.000000004], 20000_000000004, 1),
        ([20000.0000000006, 20000.0000000014], 20000_000000001, 0),
    ],
)
def test_large_scores_tie_only_if_equal_to_nine_decimals(scores, key, top):
    bounded_scores = np.array([scores, [1e-11, 1e-11]], np.longdouble)
    assert kernels.find_most_central_edge(
        np.array([0, 1]), np.array([1, 2]), bounded_scores
    ) == (key, top)


def make_diamond_chain(n: int) -> list[tuple]:
    """Return a diamond chain with ``2**n`` end-to-end shortest paths, plus an equal-length bypass."""
    chain = [
        (3 * k + a, 3 * k + b)
        for k in range(n)
        for a, b in [(0, 1), (0, 2), (1, 3), (2, 3)]
    ]
    return [*chain, *pairwise(range(3 * n, 5 * n)), (0, 5 * n - 1)]


def test_error_bounds_and_exact_recomputation_hold_when_path_counts_exceed_64_bits():
    edges = make_diamond_chain(66)
    exact_scores = list(brute_force.betweenness_by_levels(edges).values())
    graph = kernels.Adjacency.of(*np.array(edges).T)
    for exact, (score, error_bound) in zip(exact_scores, graph.betweenness().T):
        assert abs(Fraction(*score.as_integer_ratio()) - exact) <= float(error_bound)
    recomputed = graph.recount(np.ones(graph.n, int)) // 2
    assert list(map(kernels.tie_key, recomputed)) == [
        round(exact * 10**9) for exact in exact_scores
    ]


@settings(max_examples=200)
@given(st.randoms(use_true_random=False), st.integers(2, 12), st.integers(0, 5))
def test_weighted_block_betweenness_matches_full_graph(rng, n, n_chords):
    ids = rng.sample(range(n), n)
    tree = [(ids[rng.randrange(k)], ids[k]) for k in range(1, n)]
    edges = list(
        {tuple(sorted(e)) for e in tree + [rng.sample(ids, 2) for _ in range(n_chords)]}
    )
    exact_scores = brute_force.betweenness(edges)
    assert exact_scores == brute_force.betweenness_by_levels(edges)
    endpoints = np.array(edges).T
    blocks, weights = biconnected_blocks(n, *endpoints)
    for block_mask in blocks == np.unique(blocks)[:, None]:
        graph = kernels.Adjacency.of(*endpoints[:, block_mask])
        vertex_weights = np.zeros(graph.n, int)
        vertex_weights[[graph.src, graph.dst]] = weights[:, block_mask]
        scores = np.array([*exact_scores.values()], float)[block_mask]
        assert graph.credit(vertex_weights / 2, vertex_weights) == pytest.approx(scores)
        for vertex in range(graph.n):
            remaining = [
                edge for edge in zip(graph.src, graph.dst) if vertex not in edge
            ]
            assert (
                len(
                    {
                        *brute_force.components(
                            remaining, {*range(graph.n)} - {vertex}
                        ).values()
                    }
                )
                == 1
            )


@pytest.fixture(scope="module")
def heavy_removals() -> list[tuple]:
    """Edge removals for two stars joined by a grid, with tied, non-integer scores above 10,000."""
    grid = ["abc", "def", "ghi"]
    edges = [edge for line in [*grid, *zip(*grid)] for edge in pairwise(line)]
    edges += [(hub, f"{hub}{n}") for hub in "ai" for n in range(142)]

    @cache
    def score_component(component: tuple) -> dict:
        if len(component) > 1 and set.intersection(*map(set, component)):
            return dict.fromkeys(component, Fraction(len(component)))
        return brute_force.betweenness_by_levels(list(component))

    def score_edges(remaining: list[tuple]) -> dict:
        labels = brute_force.components(remaining)
        components = defaultdict(list)
        for edge in remaining:
            components[labels[edge[0]]].append(edge)
        return {
            e: score
            for c in components.values()
            for e, score in score_component(tuple(c)).items()
        }

    removals = brute_force.compute_edge_removals(edges, score_edges)
    assert removals[0][1] > 10_000 and removals[0][1].denominator > 2
    return removals


@pytest.mark.parametrize(
    "rounding", [kernels.ROUNDING, 1e-7], ids=["bounded", "recounted"]
)
@pytest.mark.parametrize(
    "max_piece_edges", [1000, 200], ids=["in a task", "distributed"]
)
def test_large_scores_equal_exact_fractions(
    spark, monkeypatch, heavy_removals, max_piece_edges, rounding
):
    monkeypatch.setattr(kernels, "ROUNDING", rounding)
    monkeypatch.setattr(rescoring, "TASK_WORK", 40)
    log = build_removal_log(
        spark, [edge for edge, _ in heavy_removals], max_piece_edges=max_piece_edges
    )
    assert_same_rows(log.entries(), expected_entries(heavy_removals))


def test_update_betweenness_recomputes_only_the_affected_block(spark):
    edges, scores = [
        tuple(edge) for edge in "ab bc cd ad ac de ef fg eg gh".split()
    ], None
    for removed_edge, expected_source_counts in [
        (None, [3, 4]),
        (("a", "c"), [4]),
        (("g", "h"), [1, 1]),
    ]:
        edges = [edge for edge in edges if edge != removed_edge]
        rows = [("a", len(edges), *edge) for edge in edges]
        edges_df = frame(
            spark, rows, "component string, n_edges bigint, src string, dst string"
        )
        scores = rescoring.update_betweenness(edges_df, scores)
        expected = [
            (*edge, float(score))
            for edge, score in brute_force.betweenness(edges).items()
        ]
        assert_same_rows(scores.selectExpr("src", "dst", "double(score)"), expected)
        recomputed_blocks = set(
            collect_rows(scores.filter("n_sources > 0").select("n_sources", "block"))
        )
        assert (
            sorted(n_sources for n_sources, _ in recomputed_blocks)
            == expected_source_counts
        )


def test_oversized_component_is_recomputed_exactly_with_joins(spark, monkeypatch):
    monkeypatch.setattr(rescoring, "JOIN_ROUNDING", 0.01)
    edges = [(a, b) for a in "ab" for b in "xyz"]
    graph = ComponentGraph.of(frame(spark, edges, "src string, dst string"))
    top = rescoring.find_most_central_edges(
        rescoring.update_betweenness(graph.edges, max_task_edges=5)
    )
    assert_same_rows(top, [("a", "a", "x", 7 / 3, 2_333_333_333)])


def test_oversized_components_use_distributed_edge_removal(spark):
    ring = "ab bc cd de ef fg gh ah ac eg"
    chain = "pq qr rs st tu uv vw wx"
    edges = [tuple(edge) for edge in f"{ring} {chain} ij jk kl lm".split()]
    log = build_removal_log(spark, edges, max_piece_edges=7)
    removals = brute_force.compute_edge_removals(edges)
    assert_same_rows(log.entries(), expected_entries(removals))
    for inner_edges in INNER_EDGES:
        assert_same_rows(
            log.best_communities(inner_edges),
            expected_communities(removals, inner_edges),
        )


@pytest.mark.parametrize(("large_part", "n_tasks"), [(1, 5), (6, 2), (1000, 1)])
def test_redistributed_components_preserve_tie_order(
    spark, monkeypatch, large_part, n_tasks
):
    task_count = Mock(return_value=n_tasks)
    monkeypatch.setattr(girvan_newman, "task_count", task_count)
    monkeypatch.setattr(kernels, "LARGE_PART", large_part)
    grid = ["abcd", "efgh", "ijkl", "mnop"]
    edges = [
        edge
        for line in [*grid, *zip(*grid), "qrstuvwx", "qx"]
        for edge in pairwise(line)
    ]
    log = build_removal_log(spark, edges)
    removals = brute_force.compute_edge_removals(edges)
    assert (task_count.call_count > 1) == (large_part < len(edges))
    assert_same_rows(log.entries(), expected_entries(removals))
    assert_same_rows(
        log.best_communities("original"), expected_communities(removals, "original")
    )


@pytest.fixture(scope="module")
def removals(awkward_tables):
    edge_rows = collect_rows(query_tables(awkward_tables, USER_GRAPH_EDGES))
    assert len(edge_rows) > 30
    return brute_force.compute_edge_removals([row[:2] for row in edge_rows])


def test_edge_removal_log_matches_brute_force(spark, awkward_tables, removals):
    assert_same_rows(
        plans.edge_removal_log(spark, awkward_tables), expected_entries(removals)
    )


def test_communities_are_numbered_by_size(spark, awkward_tables, removals):
    rows = expected_communities(removals, "surviving")
    sort_keys = sorted({(size, label) for _, label, size, _ in rows})
    expected = [
        (v, label, size, sort_keys.index((size, label)) + 1)
        for v, label, size, _ in rows
    ]
    assert_same_rows(plans.girvan_newman_communities(spark, awkward_tables), expected)


def test_standard_modularity_communities_match_brute_force(
    spark, awkward_tables, removals
):
    result = plans.communities_by_standard_modularity(spark, awkward_tables)
    assert_same_rows(result, expected_communities(removals, "original"))


def test_community_favourites_match_brute_force(spark, awkward_tables, removals):
    community = {row[0]: row[1] for row in expected_communities(removals, "surviving")}
    visits = collect_rows(query_tables(awkward_tables, f"FROM {DISTINCT_VISITS}"))
    expected = []
    for label in set(community.values()):
        counts = Counter(
            business for user, business in visits if community.get(user) == label
        )
        top = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:3]
        expected += [(label, rank, *entry) for rank, entry in enumerate(top, 1)]
    assert_same_rows(plans.community_favourites(spark, awkward_tables), expected)
