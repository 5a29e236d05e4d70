import random
from dataclasses import replace
from itertools import combinations

import pytest

from footfall.operators import overlap, runs, tiles
from footfall.operators.overlap import SetIndex, Threshold, pairs_involving
from tests.brute_force import jaccard
from tests.helpers import assert_same_rows, frame, make_memberships


@pytest.fixture(scope="module")
def valued_sets() -> dict[str, dict[str, float]]:
    """Generate sets with highly skewed sizes and element frequencies."""
    rng = random.Random(2)
    sets = {
        f"s{n}": {
            f"e{k}": rng.randint(1, 5) / 2
            for k in range(1, 60)
            if rng.random() < 1.3 / k
        }
        for n in range(90)
    }
    large_set = {f"e{k}": 1.0 for k in range(1, 700)}
    return {**sets, "wide": large_set, "wider": {**large_set, "other": 2.0}}


@pytest.fixture
def members(spark, valued_sets, monkeypatch):
    """Return the sets as rows, with limits lowered to span several tiers, blocks and runs."""
    monkeypatch.setattr(overlap, "POPULAR", 3)
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 16)
    monkeypatch.setattr(runs, "RUN_LENGTH", 3)
    rows = [
        (name, *item) for name, values in valued_sets.items() for item in values.items()
    ]
    return frame(spark, rows, "id string, element string, value double")


def matches(sets: dict[str, dict[str, float]], threshold: Threshold) -> list[tuple]:
    return [
        (
            id_1,
            id_2,
            len(a),
            len(b),
            len(common),
            sum(a[key] - 3 * b[key] for key in common),
        )
        for (id_1, a), (id_2, b) in combinations(sorted(sets.items()), 2)
        if len(common := a.keys() & b.keys()) >= threshold.common
        and jaccard(a.keys(), b.keys()) >= threshold.jaccard
    ]


@pytest.mark.parametrize(
    "threshold",
    [
        Threshold(1),
        Threshold(2),
        Threshold(4),
        Threshold(jaccard=0.5),
        Threshold(3, 1 / 3),
    ],
    ids=str,
)
@pytest.mark.parametrize("dense", [False, True], ids=["by element", "by run"])
def test_overlap_join_matches_brute_force(members, valued_sets, threshold, dense):
    index = replace(SetIndex.of(members), dense=dense)
    result = index.pairs(threshold, sums={"lopsided": "value_1 - 3 * value_2"})
    assert_same_rows(result, matches(valued_sets, threshold))


@pytest.mark.parametrize("threshold", [Threshold(3), Threshold(jaccard=0.5)], ids=str)
def test_join_emits_one_row_per_dense_set_pair(spark, threshold):
    rng = random.Random(0)
    sets = {
        f"s{n}": dict.fromkeys(map(str, rng.sample(range(24), 12)), 1)
        for n in range(400)
    }
    index = SetIndex.of(make_memberships(spark, sets))
    expected = matches(sets, threshold)
    assert_same_rows(index.pairs(threshold), [row[:5] for row in expected])
    assert len(expected) <= index.meetings(threshold).count() < 1.1 * len(expected)


def test_join_prunes_pairs_by_position_of_first_common_element(spark, monkeypatch):
    monkeypatch.setattr(overlap, "POPULAR", 1)
    monkeypatch.setattr(runs, "RUN_LENGTH", 2000)
    shared = [f"shared{n}" for n in range(1200)]
    sets = {name: [*shared, *(f"{name}{n}" for n in range(800))] for name in "abcd"}
    sets["smaller"] = [*shared, *(f"own{n}" for n in range(500))]
    index = SetIndex.of(make_memberships(spark, sets))
    threshold = Threshold(jaccard=0.5)
    assert replace(index, dense=False).meetings(threshold).count() == 4 * 1200
    assert index.meetings(threshold).isEmpty()


@pytest.mark.parametrize("threshold", [Threshold(3), Threshold(jaccard=0.3)], ids=str)
@pytest.mark.parametrize("named", [{"s1", "s50", "s7"}, {"s2", "wide"}])
def test_pairs_involving_filters_by_set_id(
    spark, members, valued_sets, threshold, named
):
    result = pairs_involving(members, frame(spark, zip(named), "id string"), threshold)
    expected = [
        row[:5] for row in matches(valued_sets, threshold) if named & set(row[:2])
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("threshold", [Threshold(2), Threshold(jaccard=0.5)], ids=str)
def test_hot_element_avoids_pair_explosion(spark, threshold):
    # Joining on the hot element would take twenty billion comparisons.
    members = spark.range(200_000).selectExpr(
        "id", "explode(array(-1, id div 2)) AS element"
    )
    counts = SetIndex.of(members).pairs(threshold).groupBy("common").count()
    assert_same_rows(counts, [(2, 100_000)])


@pytest.mark.parametrize("bounds", [{"common": 0}, {"jaccard": 1.5}])
def test_invalid_thresholds_are_rejected(bounds):
    with pytest.raises(ValueError):
        Threshold(**bounds)


def test_deduplication_keeps_smallest_set_id(spark):
    members = make_memberships(spark, {"b": "xy", "a": "yx", "c": "xz"})
    classes, representatives = SetIndex.of(members).without_copies()
    assert_same_rows(classes, [("a", 2, "a", 2), ("b", 2, "a", 2), ("c", 2, "c", 1)])
    assert_same_rows(
        representatives.members_with(), [("a", "x"), ("a", "y"), ("c", "x"), ("c", "z")]
    )


def test_pairs_involving_large_set_indexes_only_similarly_sized_sets(
    spark, monkeypatch
):
    sets = {
        "huge": range(1000),
        "half": range(500),
        **{f"s{n}": [n, n + 1] for n in range(999)},
    }
    members = make_memberships(
        spark, {name: map(str, elements) for name, elements in sets.items()}
    )
    row_counts, build_index = [], SetIndex.of

    def build_index_spy(df, **kwargs):
        row_counts.append(df.count())
        return build_index(df, **kwargs)

    monkeypatch.setattr(SetIndex, "of", build_index_spy)
    pairs = pairs_involving(
        members, frame(spark, [("huge",)], "id string"), Threshold(jaccard=0.5)
    )
    assert_same_rows(pairs, [("half", "huge", 500, 1000, 500)])
    assert max(row_counts) == 1500
