import random
from itertools import batched, combinations
from operator import eq

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.functions.hashing import LinearHash, make_stepped_hash_family
from footfall.operators import minhash, similarity
from footfall.operators.graph.components import cluster_matching_sets
from footfall.operators.overlap import Threshold
from footfall.plans import similarity as plans
from footfall.plans.similarity_sql import REQUESTED_PAIR_JACCARD
from tests.brute_force import jaccard
from tests.helpers import (
    assert_same_rows,
    frame,
    make_memberships,
    query_tables,
    collect_rows,
)

letter_sets = st.sets(st.sampled_from("abcdefg"), min_size=1)
named_sets = st.lists(letter_sets, min_size=12, max_size=30).map(
    lambda sets: {f"s{i}": elements for i, elements in enumerate(sets)}
)


@pytest.mark.parametrize(
    "find", [similarity.similar_pairs, similarity.similar_pairs_by_lsh]
)
def test_threshold_is_inclusive(spark, find):
    members = make_memberships(spark, {"a": "123", "b": "1234", "c": "12", "d": "4"})
    assert_same_rows(
        find(members, 0.5), [("a", "b", 0.75), ("a", "c", 2 / 3), ("b", "c", 0.5)]
    )


@given(named_sets, st.sampled_from([0.2, 0.5, 1.0]))
def test_similar_pairs_match_brute_force(spark, sets, threshold):
    scored = [
        (a, b, jaccard(sets[a], sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    result = similarity.similar_pairs(make_memberships(spark, sets), threshold)
    assert_same_rows(result, [row for row in scored if row[2] >= threshold])


@given(named_sets)
def test_nearest_sets_match_brute_force(spark, sets):
    expected = []
    for name, elements in sets.items():
        ranked = sorted(
            (-jaccard(elements, s), other) for other, s in sets.items() if other != name
        )
        nearest = [(other, -score) for score, other in ranked[:2] if score]
        expected += [(name, rank, *entry) for rank, entry in enumerate(nearest, 1)]
    assert_same_rows(
        similarity.nearest_sets(make_memberships(spark, sets), 2), expected
    )


def test_duplicate_sets_avoid_pair_explosion(spark):
    members = spark.range(100_000).selectExpr("id", "explode(array(1, 2)) AS element")
    clusters = cluster_matching_sets(members, Threshold(jaccard=0.5))
    assert_same_rows(
        clusters.groupBy("component", "size").count(), [(0, 100_000, 100_000)]
    )
    nearest = similarity.nearest_sets(members, 1)
    assert_same_rows(nearest.groupBy("neighbour").count(), [(0, 99_999), (1, 1)])


def test_stepped_hash_family_starts_with_largest_primes():
    assert make_stepped_hash_family(3) == [
        (11, 23, 999_983),
        (22, 46, 999_979),
        (33, 69, 999_961),
    ]


def test_signatures_take_minimum_after_modulo(spark):
    encoded = minhash.with_ordinal_code(make_memberships(spark, {"a": "xyz", "b": "z"}))
    signatures = minhash.compute_signatures(
        encoded, [LinearHash(1, 1, 5), LinearHash(3, 4, 7)]
    )
    assert_same_rows(signatures, [("a", 3, [1, 0]), ("b", 1, [3, 3])])


@pytest.mark.parametrize("rows", [1, 3])
def test_candidate_pairs_count_matching_bands_with_hash_collisions(spark, rows):
    rng = random.Random(14)
    family = [
        LinearHash(rng.randrange(1, 7), n, rng.choice([7, 11, 101])) for n in range(150)
    ]
    codes = {set_id: rng.sample(range(200), rng.randint(1, 4)) for set_id in range(25)}
    bands = {
        set_id: list(
            batched(
                (min((a * x + b) % m for x in elements) for a, b, m in family), rows
            )
        )
        for set_id, elements in codes.items()
    }
    counts = [
        (a, b, sum(map(eq, bands[a], bands[b]))) for a, b in combinations(codes, 2)
    ]
    encoded = frame(
        spark, [(n, code) for n in codes for code in codes[n]], "id bigint, code bigint"
    )
    result = minhash.candidate_pairs(
        minhash.compute_signatures(encoded, family), family, rows
    )
    assert_same_rows(result, [row for row in counts if row[2]])


def test_large_set_sketches_are_bounded_and_approximate_jaccard(spark):
    spans = {
        "a": (0, 6000),
        "copy": (0, 6000),
        "b": (2000, 8000),
        "c": (0, 600),
        "d": (9000, 9900),
    }
    sets = {name: set(map(str, range(*span))) for name, span in spans.items()}
    sketches = minhash.bottom_k_sketches(make_memberships(spark, sets))
    assert {len(sketch) for _, sketch in collect_rows(sketches)} == {200}

    names = [*sets, "unknown", None]
    pairs = frame(
        spark, [(a, b) for a in names for b in names], "id_1 string, id_2 string"
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(minhash.estimate_jaccard(pairs, sketches))
    }
    assert estimates["a", "copy"] == 1 and estimates["a", "d"] == 0
    for (a, b), estimate in estimates.items():
        assert estimate == estimates[b, a]
        if a in sets and b in sets:
            assert estimate == pytest.approx(jaccard(sets[a], sets[b]), abs=0.15)
        else:
            assert estimate is None


def test_estimates_are_exact_for_sets_within_sketch_size(spark, sample_tables):
    exact = {
        row[0]: row[3]
        for row in collect_rows(query_tables(sample_tables, REQUESTED_PAIR_JACCARD))
    }
    estimates = dict(collect_rows(plans.approx_pair_similarity(spark, sample_tables)))
    assert estimates.keys() == exact.keys()
    assert all(
        (estimates[pair] or 0) == pytest.approx(exact[pair] or 0) for pair in exact
    )


def test_bucketing_parallelism_scales_with_band_count(spark, monkeypatch):
    monkeypatch.setattr(minhash, "task_count", lambda df: 2)
    monkeypatch.setattr(minhash, "TASK_BANDS", 400)
    file_counts = []
    original_materialize = minhash.materialize

    def materialize_spy(df):
        materialized = original_materialize(df)
        file_counts.append(len(materialized.inputFiles()))
        return materialized

    monkeypatch.setattr(minhash, "materialize", materialize_spy)
    family = make_stepped_hash_family()[:20]
    encoded = spark.range(400).selectExpr("id", "id div 2 AS code")
    pairs = minhash.candidate_pairs(minhash.compute_signatures(encoded, family), family)
    assert_same_rows(pairs, [(n, n + 1, 10) for n in range(0, 400, 2)])
    assert file_counts[0] == 10


def test_join_parallelism_scales_with_band_match_count(spark, monkeypatch):
    monkeypatch.setattr(minhash.tiles, "task_count", lambda df: 2)
    monkeypatch.setattr(minhash, "TASK_AGREEMENTS", 20)
    family = make_stepped_hash_family()[:20]
    encoded = spark.range(400).selectExpr("id", "id div 2 AS code")
    buckets = minhash.LshBuckets.of(
        minhash.compute_signatures(encoded, family), family, 2
    )
    band_matches = buckets.agreements(encoded).select("id_1", "id_2", "n_bands")
    assert_same_rows(band_matches, [(n, n + 1, 10) for n in range(0, 400, 2)])
    assert band_matches.rdd.getNumPartitions() == 10
