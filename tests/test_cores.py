import random
from collections import Counter
from itertools import batched, combinations
from operator import eq

import numpy as np
import pyarrow as pa
import pytest

from footfall.functions.hashing import make_random_hash_family
from footfall.kernels import bitsets, sparse, subsets
from footfall.operators import banding_recall, cores, overlap, palettes, similarity
from footfall.operators.graph import modularity
from footfall.operators.graph.bundles import MultiThresholdGraph
from footfall.operators.graph.components import cluster_matching_sets
from footfall.operators.graph.paths import shortest_paths_from_hub
from footfall.operators.overlap import Threshold
from footfall.operators.similarity import nearest_sets, similar_pairs_by_lsh
from footfall.plans import graph as plans
from footfall.plans import graph_sql
from tests.brute_force import components, jaccard, shortest_paths
from tests.helpers import (
    assert_same_rows,
    frame,
    measured_work,
    make_memberships,
    query_tables,
    collect_rows,
)
from tests.tables import write_tables

N = 100_000

pytestmark = pytest.mark.usefixtures("scalable_steps")


@pytest.fixture(params=[3, 1], ids=["in towns", "all together"])
def sets(request, monkeypatch) -> dict[str, set]:
    """Generate sets of frequent and rare elements, lowering the limits so that cores form."""
    n_clusters = request.param
    monkeypatch.setattr(overlap, "POPULAR", 2)
    monkeypatch.setattr(cores, "FEW_SETS", 0)
    monkeypatch.setattr(cores, "BLOCK_ELEMENTS", 200)
    monkeypatch.setattr(cores, "LONGEST_CORE", 3 if n_clusters > 1 else 100)
    monkeypatch.setattr(bitsets, "SPARSEST", 4)
    monkeypatch.setattr(sparse, "STRIP_PAIRS", 6)
    rng = random.Random(5)
    return {
        f"s{n}": {
            *(
                f"hit{n % n_clusters}-{rng.randrange(6)}"
                for _ in range(rng.randint(1, 12 // n_clusters))
            ),
            *(f"rare{n // 9}-{rng.randrange(8)}" for _ in range(rng.randint(0, 5))),
        }
        for n in range(150)
    }


def make_sets_with_shared_core(spark, n_shared: int):
    """Build ``N`` sets, each with ``n_shared`` common elements and one unique element."""
    element_expr = f"explode(array_append(sequence(-1L, -{n_shared}L), id)) AS element"
    return spark.range(N).selectExpr("id", element_expr)


def brute_force_edges(sets: dict[str, set], threshold: int) -> list[tuple]:
    return [
        (a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= threshold
    ]


@pytest.mark.parametrize("threshold", [Threshold(common=3), Threshold(jaccard=0.6)])
def test_clusters_match_brute_force(spark, sets, threshold):
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= threshold.common
        and jaccard(sets[a], sets[b]) >= threshold.jaccard
    ]
    labels = components(edges, sets.keys())
    sizes = Counter(labels.values())
    expected = [(set_id, label, sizes[label]) for set_id, label in labels.items()]
    assert_same_rows(
        cluster_matching_sets(make_memberships(spark, sets), threshold), expected
    )


def test_nearest_sets_match_brute_force(spark, sets):
    expected = []
    for set_id, elements in sets.items():
        ranked = sorted(
            (-jaccard(elements, sets[other_id]), other_id)
            for other_id in sets.keys() - {set_id}
        )
        top_k = enumerate(ranked[:3], 1)
        expected += [
            (set_id, rank, other_id, -score)
            for rank, (score, other_id) in top_k
            if score
        ]
    assert_same_rows(nearest_sets(make_memberships(spark, sets), 3), expected)


def test_clusters_clique_without_materializing_edges(spark):
    clusters = cluster_matching_sets(
        make_sets_with_shared_core(spark, 3), Threshold(common=3)
    )
    assert_same_rows(clusters.groupBy("component", "size").count(), [(0, N, N)])


def test_finds_nearest_sets_in_clique_without_materializing_edges(spark):
    neighbour_counts = (
        nearest_sets(make_sets_with_shared_core(spark, 2), 1)
        .groupBy("neighbour", "similarity")
        .count()
    )
    assert_same_rows(neighbour_counts, [(0, 0.5, N - 1), (1, 0.5, 1)])


def test_threshold_summaries_match_brute_force(spark, sets):
    expected = [(15, 0, 0, 0, 0, 0, None)]
    for threshold in (2, 3, 4):
        edges = brute_force_edges(sets, threshold)
        labels = components(edges)
        endpoints = [vertex for edge in edges for vertex in edge]
        sizes, volumes = Counter(labels.values()), Counter(map(labels.get, endpoints))
        score = 1 - sum((volume / len(endpoints)) ** 2 for volume in volumes.values())
        counts = len(labels), len(edges), max(Counter(endpoints).values())
        expected.append((threshold, *counts, len(sizes), max(sizes.values()), score))
    result = modularity.summarize_thresholds(
        make_memberships(spark, sets), [2, 3, 4, 15]
    )
    assert_same_rows(result, expected)


def test_cooccurrence_scores_match_scores_from_edge_list(spark, sets):
    assignments = [(set_id, n % 4) for n, set_id in enumerate(sets) if n % 7]
    assignments = frame(spark, assignments, "vertex string, community int")
    edges = frame(spark, brute_force_edges(sets, 3), "src string, dst string")
    expected = collect_rows(modularity.community_scores(edges, assignments))
    assert_same_rows(
        modularity.cooccurrence_scores(make_memberships(spark, sets), 3, assignments),
        expected,
    )


def test_summarizes_clique_without_materializing_edges(spark):
    summaries = modularity.summarize_thresholds(
        make_sets_with_shared_core(spark, 3), [3, 4]
    )
    clique_summary = (3, N, N * (N - 1) // 2, N - 1, 1, N, 0.0)
    assert_same_rows(summaries, [clique_summary, (4, 0, 0, 0, 0, 0, None)])


def test_scores_bisected_clique_without_materializing_edges(spark):
    assignments = spark.range(N).selectExpr("id AS vertex", "id % 2 AS community")
    scores = modularity.cooccurrence_scores(
        make_sets_with_shared_core(spark, 3), 3, assignments
    )
    half = N // 2
    contribution = half * (half - 1) / (N * (N - 1)) - 0.25
    row = half, half * (half - 1) // 2, half * (N - 1), contribution, 2 * contribution
    assert_same_rows(scores, [(0, *row), (1, *row)])


def generate_core_bitsets(n_users: int) -> np.ndarray:
    """Generate a bitset per user that selects 12 of a cluster's 24 popular businesses.

    Every tenth user belongs to a second, disjoint cluster.
    """
    bit_positions = (
        np.random.default_rng(0).random((n_users, 24)).argsort(axis=1)[:, :12]
    )
    return (1 << bit_positions).sum(axis=1) << 24 * (np.arange(n_users) % 10 == 9)


def user(index: int) -> str:
    return f"u{index:06}"


def write_dense_tables(directory, bits: np.ndarray) -> str:
    """Write tables with one user per bitset, each of whom also visits one unique business.

    One extra user visits only a unique business and is therefore isolated.
    """
    visits = [
        (user(n), f"b{k}")
        for n, k in zip(*np.nonzero(bits[:, None] >> np.arange(48) & 1))
    ]
    rows_by_table = {
        "interactions": visits + [(user(n), f"own{n}") for n in range(len(bits) + 1)],
        "businesses": [(f"b{k}", None, None, f"S{k % 5}") for k in range(48)],
        "user_pairs": [(n, user(n), user(len(bits) - n // 3)) for n in range(1000)],
    }
    return write_tables(directory, rows_by_table)


@pytest.fixture(scope="module")
def crowded_towns(tmp_path_factory) -> str:
    return write_dense_tables(
        tmp_path_factory.mktemp("towns"), generate_core_bitsets(N // 2)
    )


def expected_component(index: int) -> tuple[str, int]:
    if index == N // 2:
        return user(index), 1
    return (user(9), N // 20) if index % 10 == 9 else (user(0), 9 * N // 20)


def test_connects_distinct_cores_with_spanning_forests(spark, crowded_towns):
    with measured_work(spark) as metrics:
        result = plans.connected_components(spark, crowded_towns).toArrow()
    assert_same_rows(
        result, [(user(n), *expected_component(n)) for n in range(N // 2 + 1)]
    )
    # The full graph has about a billion edges.
    assert 0 < metrics.stored < 4_000_000 and metrics.shuffled < 10_000_000


def test_reachability_uses_spanning_forests(spark, crowded_towns):
    expected = [
        (n, expected_component(n) == expected_component(N // 2 - n // 3))
        for n in range(1000)
    ]
    assert_same_rows(plans.pair_reachability(spark, crowded_towns), expected)


def make_memberships_from_bitsets(spark, bits: np.ndarray):
    ids, elements = np.nonzero(bits[:, None] >> np.arange(48) & 1)
    return frame(
        spark, zip(ids.tolist(), elements.tolist()), "id bigint, element bigint"
    )


def test_skips_comparing_already_connected_blocks(spark, monkeypatch):
    monkeypatch.setattr(cores, "BLOCK_ELEMENTS", 6000)
    n = 10_000
    original_in_tiles = cores.in_tiles
    row_counts = []

    def record_row_count(rows, *args):
        row_counts.append(rows.count())
        return original_in_tiles(rows, *args)

    monkeypatch.setattr(cores, "in_tiles", record_row_count)
    clusters = cluster_matching_sets(
        make_memberships_from_bitsets(spark, generate_core_bitsets(n)),
        Threshold(common=3),
    )
    assert_same_rows(
        clusters.groupBy("component").count(), [(0, 9 * n // 10), (9, n // 10)]
    )
    # With 100 blocks, building every tile would replicate each core 100 times.
    assert 0 < sum(row_counts) <= 3 * n


def test_finds_single_bridge_between_dense_subgraphs(spark, monkeypatch):
    monkeypatch.setattr(cores, "BLOCK_ELEMENTS", 6000)
    # Each user visits 3 of their cluster's first 4 businesses and 2 of the other 20.
    rng, n = random.Random(3), 6000
    base_baskets = [
        [*rng.sample(range(4), 3), *rng.sample(range(4, 24), 2)] for _ in range(n)
    ]
    baskets = [
        [k + 24 * (i % 2) for k in basket] for i, basket in enumerate(base_baskets)
    ]
    # The last user shares three businesses with exactly one user in each cluster.
    baskets += [[0, 1, 2, 4, 5, 6], [24, 25, 26, 28, 29, 30], [4, 5, 6, 28, 29, 30]]
    bits = np.array([sum(1 << k for k in basket) for basket in baskets])
    clusters = cluster_matching_sets(
        make_memberships_from_bitsets(spark, bits), Threshold(common=3)
    )
    assert_same_rows(clusters.groupBy("component").count(), [(0, n + 3)])


def test_shortest_paths_from_hub_match_brute_force(spark, sets):
    edges = brute_force_edges(sets, 3)
    degrees = Counter(vertex for edge in edges for vertex in edge)
    hub = min(degrees, key=lambda vertex: (-degrees[vertex], vertex))
    all_paths = shortest_paths(edges).items()
    expected = [
        (*pair, distance, float(n))
        for pair, (distance, n) in all_paths
        if pair[0] == hub
    ]
    assert max(row[2] for row in expected) > 1
    assert_same_rows(
        shortest_paths_from_hub(make_memberships(spark, sets), 3), expected
    )


def test_shortest_paths_traverse_distinct_cores_without_materializing_edges(spark):
    bits = generate_core_bitsets(10_000)
    adjacency = np.array([np.bitwise_count(bits & bitset) >= 8 for bitset in bits])
    hub, expected = adjacency.sum(axis=1).argmax(), []
    path_counts, unvisited = 1.0 * (np.arange(len(bits)) == hub), np.ones(
        len(bits), bool
    )
    while len(frontier := np.flatnonzero(path_counts)):
        distance = expected[-1][2] + 1 if expected else 0
        expected += [
            (int(hub), int(vertex), distance, path_counts[vertex])
            for vertex in frontier
        ]
        unvisited[frontier] = False
        path_counts = unvisited * sum(
            path_counts[vertex] * adjacency[vertex] for vertex in frontier
        )
    with measured_work(spark) as metrics:
        result = shortest_paths_from_hub(
            make_memberships_from_bitsets(spark, bits), 8
        ).toArrow()
    assert_same_rows(result, expected)
    assert (
        expected[-1][2] > 2 and metrics.stored + metrics.shuffled < adjacency.sum() / 10
    )


def brute_force_summary(bits: np.ndarray, threshold: int) -> tuple:
    """Compute one graph summary row, excluding modularity, by breadth-first search."""
    unvisited = np.ones(len(bits), bool)
    degrees = []
    sizes = []
    while unvisited.any():
        component = [unvisited.argmax()]
        unvisited[component] = False
        for vertex in component:
            is_adjacent = np.bitwise_count(bits & bits[vertex]) >= threshold
            degrees.append(int(np.count_nonzero(is_adjacent)) - 1)
            component.extend(np.flatnonzero(is_adjacent & unvisited))
            unvisited &= ~is_adjacent
        sizes += [len(component)] * (len(component) > 1)
    return (
        threshold,
        sum(sizes),
        sum(degrees) // 2,
        max(degrees),
        len(sizes),
        max(sizes),
    )


@pytest.mark.parametrize("sizes", [(900, 3), (300, 500), (400, 0)])
def test_tile_counts_each_pair_for_both_cores(sizes):
    block = np.repeat([0, 1], sizes)
    thresholds = [1, 6, 9, 70_000]
    bits = generate_core_bitsets(len(block))
    ids = np.arange(len(block))
    copies = np.where(ids % 3, 1, 2**33 + ids)
    tile = {"id": ids, "copies": copies, "block": block, "place": np.full(len(ids), -1)}
    tile |= {"block_1": 0 * block, "block_2": np.full(len(ids), block.max())}
    tile["core"] = [np.flatnonzero(bitset >> np.arange(48) & 1) for bitset in bits]
    overlaps = np.bitwise_count(bits[:, None] & bits).astype(int)
    is_compared = (block[:, None] != block) | (not block.any())
    counts = {
        threshold: ((overlaps >= threshold) & is_compared) @ copies
        for threshold in thresholds
    }
    expected = [
        (threshold, *row)
        for threshold in thresholds
        for row in enumerate(counts[threshold].tolist())
    ]
    result = pa.Table.from_batches(
        bitsets.partner_counts(iter([pa.record_batch(tile)]), thresholds)
    )
    assert_same_rows(result, [row for row in expected if row[-1]])


@pytest.mark.parametrize("width", [1, 5, 14])
def test_subset_partner_counts_match_brute_force(width):
    rng = np.random.default_rng(width)
    n = 300
    thresholds = [1, 2, 7, 14, 15]
    bits = rng.integers(1, 1 << width, n)
    copies = rng.integers(1, 2**54, n)
    columns = {
        "palette": np.full(n, 7),
        "width": np.full(n, width),
        "bits": bits,
        "copies": copies,
    }
    overlaps = np.bitwise_count(bits[:, None] & bits)
    counts = {
        threshold: ((overlaps >= threshold) @ copies).tolist()
        for threshold in thresholds
    }
    expected = {
        (threshold, 7, *row)
        for threshold in thresholds
        for row in zip(bits.tolist(), counts[threshold])
    }
    result = subsets.partner_counts(iter(pa.table(columns).to_batches(70)), thresholds)
    assert_same_rows(pa.Table.from_batches(result), expected)


def test_compares_only_cores_with_elements_outside_their_palette(spark, monkeypatch):
    monkeypatch.setattr(cores, "BLOCK_ELEMENTS", 6000)
    # Two clusters have 16 popular businesses each, 2 of them shared. A few users also visit a
    # business outside their cluster, and some users have identical sets.
    n = 12_000
    thresholds = [2, 5, 8]
    original_in_tiles = cores.in_tiles
    row_counts = []
    bit_positions = np.random.default_rng(0).random((n, 16)).argsort(axis=1)[:, :8]
    bits = (1 << bit_positions).sum(axis=1) << 14 * (np.arange(n) % 3 == 0)
    bits[::400] |= 1 | 1 << 29

    def record_row_count(rows, *args):
        row_counts.append(rows.count())
        return original_in_tiles(rows, *args)

    monkeypatch.setattr(cores, "in_tiles", record_row_count)
    expected = [
        (
            threshold,
            vertex,
            int(np.count_nonzero(np.bitwise_count(bits & bitset) >= threshold)) - 1,
        )
        for vertex, bitset in enumerate(bits)
        for threshold in thresholds
    ]
    degrees = MultiThresholdGraph.of(
        make_memberships_from_bitsets(spark, bits), thresholds
    ).degrees()
    assert_same_rows(degrees, [row for row in expected if row[-1]])
    # With about 90 blocks, building every tile would replicate each core about 90 times.
    assert 0 < sum(row_counts) < 30 * n


def test_counts_edges_between_distinct_cores_in_tiles(spark, tmp_path):
    bits = generate_core_bitsets(20_000)
    expected = [brute_force_summary(bits, threshold) for threshold in (3, 5, 7, 10)]
    with measured_work(spark) as metrics:
        result = plans.graph_summary_by_threshold(
            spark, write_dense_tables(tmp_path, bits)
        ).toArrow()
    assert_same_rows(result.drop_columns("modularity"), expected)
    assert metrics.stored + metrics.shuffled < max(result["n_edges"].to_pylist()) / 50


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.graph_summary_by_threshold, graph_sql.GRAPH_SUMMARY_BY_THRESHOLD),
        (plans.home_state_modularity, graph_sql.HOME_STATE_MODULARITY),
    ],
    ids=["summary", "home states"],
)
def test_plans_match_reference_sql_on_distinct_cores(
    spark, tmp_path, monkeypatch, plan, sql
):
    monkeypatch.setattr(overlap, "POPULAR", 2)
    monkeypatch.setattr(cores, "FEW_SETS", 0)
    monkeypatch.setattr(cores, "BLOCK_ELEMENTS", 1000)
    data_dir = write_dense_tables(tmp_path, generate_core_bitsets(150))
    assert_same_rows(plan(spark, data_dir), collect_rows(query_tables(data_dir, sql)))


def test_large_bucket_handling_does_not_change_lsh_pairs(spark, sets, monkeypatch):
    memberships = make_memberships(spark, sets)
    small_family = make_random_hash_family()[:8]
    expected = collect_rows(similar_pairs_by_lsh(memberships, family=small_family))
    n_similar = sum(jaccard(a, b) >= 0.5 for a, b in combinations(sets.values(), 2))
    assert 0 < len(expected) < n_similar
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", 3)
    assert_same_rows(similar_pairs_by_lsh(memberships, family=small_family), expected)


def test_tiled_recall_matches_brute_force(spark, sets, monkeypatch):
    monkeypatch.setattr(banding_recall, "LISTED_BUCKET", 4)
    sets |= {f"copy{n}": sets[f"s{n % 7}"] for n in range(20)}
    family = make_random_hash_family()[:8]
    vocabulary = sorted(set().union(*sets.values()))
    signatures = {
        set_id: [
            min((a * vocabulary.index(element) + b) % p for element in elements)
            for a, b, p in family
        ]
        for set_id, elements in sets.items()
    }
    pair_counts = Counter()
    candidate_counts = Counter()
    for a, b in brute_force_edges(sets, 1):
        bin_id = 10 * len(sets[a] & sets[b]) // len(sets[a] | sets[b])
        pair_counts[bin_id] += 1
        candidate_counts[bin_id] += any(
            map(eq, batched(signatures[a], 2), batched(signatures[b], 2))
        )
    expected = [
        (bin_id, n, candidate_counts[bin_id], candidate_counts[bin_id] / n)
        for bin_id, n in pair_counts.items()
    ]
    assert_same_rows(
        banding_recall.recall_by_similarity_bin(make_memberships(spark, sets), family),
        expected,
    )


def test_recall_with_one_hot_key_does_not_materialize_pairs(spark):
    family = make_random_hash_family()[:6]
    # The shared element has code 0. A set lands in a band's shared bucket if that element has
    # the minimum hash in both rows of the band.
    shared_is_min = (
        tuple(b < (a * code + b) % p for a, b, p in family) for code in range(1, N + 1)
    )
    pattern_counts = Counter(
        tuple(map(all, batched(flags, 2))) for flags in shared_is_min
    )
    colliding_patterns = [
        (a, b) for a in pattern_counts for b in pattern_counts if any(map(min, a, b))
    ]
    n_collisions = sum(
        pattern_counts[a] * (pattern_counts[b] - (a == b))
        for a, b in colliding_patterns
    )
    with measured_work(spark) as metrics:
        result = banding_recall.recall_by_similarity_bin(
            make_sets_with_shared_core(spark, 1), family
        ).toArrow()
    assert_same_rows(
        result, [(3, N * (N - 1) // 2, n_collisions // 2, n_collisions / N / (N - 1))]
    )
    assert metrics.shuffled + metrics.stored < n_collisions / 10


def test_searches_bucket_of_dissimilar_sets_without_materializing_pairs(spark):
    similar_set = frame(spark, [(N, -1), (N, 7), (N, N)], "id bigint, element bigint")
    assert_same_rows(
        similar_pairs_by_lsh(make_sets_with_shared_core(spark, 1).union(similar_set)),
        [(7, N, 2 / 3)],
    )
