import random
from statistics import correlation, fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from footfall.kernels import moments, sparse
from footfall.operators import tiles
from footfall.operators.recommend import crowds, long_vectors, neighbourhood
from footfall.operators.recommend.neighbourhood import NeighbourhoodModel
from footfall.operators.recommend.pearson import ROLES
from footfall.operators.recommend.ratings import fill_cold_starts
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    frame,
    measured_work,
    collect_rows,
    spark_settings,
)

RATINGS = {
    "A": {"x": 5, "y": 3, "z": 1},
    "B": {"x": 4, "y": 2, "t": 5},
    "C": {"x": 1, "y": 3, "t": 1},
    "D": {"z": 2, "t": 4},
}


@pytest.fixture(autouse=True)
def products_for_small_tables(monkeypatch):
    monkeypatch.setattr(neighbourhood, "FEW_ROWS", 0)


@pytest.fixture
def tile_sizes(monkeypatch) -> dict:
    """Map each module that calls ``in_tiles`` to a DataFrame of its row counts per tile."""
    sizes = {}
    for module in (crowds, long_vectors):

        def in_tiles_spy(df, tile, *args, module=module):
            sizes[module] = df.groupBy(tile).count().select("count")
            return tiles.in_tiles(df, tile, *args)

        monkeypatch.setattr(module, "in_tiles", in_tiles_spy)
    return sizes


def fit(spark, ratings: dict, kind: str = "user") -> NeighbourhoodModel:
    rows = [
        (user, *rating) for user, vector in ratings.items() for rating in vector.items()
    ]
    return NeighbourhoodModel.fit(frame(spark, rows, "train_ratings"), kind)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("user", [3 + 3.2 / 2.1, 3.0, (6 + 3.2 / 2.1) / 2]),
        ("business", [10 / 3 + 1.9 / 2.1, (20 / 3 + 1.9 / 2.1) / 2, 10 / 3]),
    ],
)
def test_predictions_and_cold_starts_match_hand_computed_values(spark, kind, expected):
    pairs = [("A", "t"), ("A", "unseen"), ("unseen", "t")]
    predictions = fit(spark, RATINGS, kind).predict(frame(spark, pairs, "interactions"))
    filled = fill_cold_starts(predictions).drop("cold")
    assert_same_rows(filled, [(*pair, value) for pair, value in zip(pairs, expected)])


def test_predictions_are_clamped_between_zero_and_five(spark):
    ratings = {
        "P": {"x": 5},
        "Q": {"x": 1, "t": 5},
        "R": {"y": 1},
        "S": {"y": 5, "u": 1},
    }
    requests = frame(spark, [("P", "t"), ("R", "u")], "interactions")
    assert_same_rows(
        fit(spark, ratings).predict(requests), [("P", "t", 5.0), ("R", "u", 0.0)]
    )


@pytest.mark.parametrize("crowd", [0, 1000])
def test_predicts_user_mean_when_neighbours_are_uncorrelated(spark, crowd):
    neighbours = {f"n{n}": {"x": 1.1, "y": 4.3, "z": 1.1, "t": 5} for n in range(7)}
    model = fit(spark, {"P": {"x": 1.1, "y": 2.2, "z": 3.3}, **neighbours})
    requests = frame(spark, [("P", "t")], "interactions")
    assert_same_rows(model.predict(requests, crowd), [("P", "t", 2.2)])


@pytest.mark.parametrize(
    ("crowd", "prolific", "sparsest"),
    [(0, 100, 3), (12, 3, 1000), (1000, 100, 3), (0, 4, 0.5)],
)
def test_all_prediction_strategies_match_brute_force(
    spark, monkeypatch, scalable_steps, crowd, prolific, sparsest
):
    monkeypatch.setattr(neighbourhood, "PROLIFIC", prolific)
    monkeypatch.setattr(neighbourhood, "LONG", prolific + 1)
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 8)
    monkeypatch.setattr(crowds, "BLOCK_RATINGS", 150)
    monkeypatch.setattr(crowds, "LEVEL_STEP", 5)
    monkeypatch.setattr(long_vectors, "BLOCK_VECTORS", 7)
    monkeypatch.setattr(long_vectors, "SLICE_RATINGS", 20)
    monkeypatch.setattr(moments, "SPARSEST", sparsest)
    monkeypatch.setattr(sparse, "STRIP_PAIRS", 40)
    rng = random.Random(4)
    stars = [1.0, 2.5, 3.3, 3.3, 4.0, 5.0]
    ratings = {
        f"u{n}": {
            f"b{k}": rng.choice(stars)
            for k in range(1, 16)
            if rng.random() < 1.6 / (k + 1)
        }
        for n in range(50)
    }
    ratings = {user: vector for user, vector in ratings.items() if vector}
    ratings |= {
        f"copy of {user}": vector for user, vector in list(ratings.items())[:10]
    }
    pairs = [(user, f"b{k}") for user in [*ratings, None] for k in range(0, 16)]
    predictions = fit(spark, ratings).predict(
        frame(spark, pairs, "interactions"), crowd
    )
    assert_same_rows(
        predictions, [(*p, brute_force.prediction(ratings, *p)) for p in pairs]
    )


@pytest.mark.parametrize("kind", ["user", "business"])
def test_single_hot_business_avoids_pair_explosion(spark, kind):
    users = spark.range(60_000).selectExpr("id AS user_id")
    ratings = users.selectExpr(
        "user_id", "stack(2, -1L, 4D, user_id, 2D) AS (business_id, stars)"
    )
    requests = users.selectExpr("user_id", "-1L AS business_id")
    predictions = NeighbourhoodModel.fit(ratings, kind).predict(requests)
    summary = predictions.selectExpr(
        "count(prediction)", "min(prediction)", "max(prediction)"
    )
    expected = 3.0 + 1 / (1 + 0.1 * 59_999) if kind == "user" else 4.0
    assert collect_rows(summary) == [
        (60_000, pytest.approx(expected), pytest.approx(expected))
    ]


@pytest.mark.parametrize("kind", ["user", "business"])
def test_multiple_hot_targets_avoid_pair_explosion(spark, kind):
    patterns = [(1, 2, 4), (5, 3, 2), (2, 2, 2), (1, 5, 3)]
    n = 60_000
    subject, target = ROLES[kind]
    stars_expr = (
        f"array({', '.join(f'array{pattern}' for pattern in patterns)})[int(id % 4)]"
    )
    stack_args = ", ".join(f"{-1 - i}L, double({stars_expr}[{i}])" for i in range(3))
    ratings = spark.range(n).selectExpr(
        f"id AS {subject}", f"stack(4, {stack_args}, id, 3D) AS ({target}, stars)"
    )
    requests = spark.range(n).selectExpr(f"id AS {subject}", f"-3L AS {target}")

    def predict_rating(pattern: tuple) -> float:
        mean = fmean([*pattern, 3])
        weighted_sum, total_weight = pattern[2] - mean, 1
        for other in patterns:
            weight = (
                correlation(pattern, other)
                if len({*pattern}) > 1 < len({*other})
                else 0.1
            )
            n_neighbours = n / 4 - (other == pattern)
            weighted_sum += n_neighbours * weight * (other[2] - fmean(other))
            total_weight += n_neighbours * abs(weight)
        return mean + weighted_sum / total_weight

    predictions = NeighbourhoodModel.fit(ratings, kind).predict(requests)
    agg_exprs = (expr(f"{func}(prediction)") for func in ("count", "min", "max"))
    assert_same_rows(
        predictions.groupBy(col(subject) % 4).agg(*agg_exprs),
        [
            (i, n // 4, predict_rating(p), predict_rating(p))
            for i, p in enumerate(patterns)
        ],
    )


def make_ratings(spark, stars: np.ndarray, kind: str):
    """Convert a subject-by-target matrix, with NaN for missing ratings, to a DataFrame."""
    subjects, targets = np.nonzero(~np.isnan(stars))
    columns = [subjects, targets, stars[subjects, targets]]
    return spark.createDataFrame(pa.table(columns, [*ROLES[kind], "stars"]))


def reference_prediction(stars: np.ndarray, subject: int, target: int) -> float:
    """Compute one prediction directly, vectorized over neighbours and without moment sums."""
    vector = stars[subject]
    raters = stars[~np.isnan(stars[:, target])]
    raters = raters[~np.isnan(raters + vector).all(axis=1)]
    xs, ys = vector + 0 * raters, raters + 0 * vector
    dx, dy = (values - np.nanmean(values, axis=1, keepdims=True) for values in (xs, ys))
    norms = np.sqrt(np.nansum(dx**2, axis=1) * np.nansum(dy**2, axis=1))
    weights = np.where(
        norms > 0, np.nansum(dx * dy, axis=1) / np.maximum(norms, 1e-9), 0.1
    )
    offset = (
        weights @ (raters[:, target] - np.nanmean(ys, axis=1)) / np.abs(weights).sum()
    )
    return float(np.clip(np.nanmean(vector) + offset, 0, 5))


@pytest.mark.parametrize("kind", ["user", "business"])
def test_distinct_profiles_are_aggregated_within_tiles(spark, tile_sizes, kind):
    n = 20_000
    profiles = np.random.default_rng(0).choice(5**8, 2 * n, replace=False)
    stars = 1.0 + profiles[:, None] // 5 ** np.arange(9) % 5
    stars[:, 8] = np.append(1 + profiles[:n] % 9 / 2, np.full(n, np.nan))
    subject, target = ROLES[kind]
    requests = spark.range(n, 2 * n).selectExpr(f"id AS {subject}", f"8L AS {target}")
    model = NeighbourhoodModel.fit(make_ratings(spark, stars, kind), kind)
    with measured_work(spark) as metrics:
        actual = dict(collect_rows(model.predict(requests).drop(target)))
    assert len(actual) == n
    for subject_id in range(n, 2 * n, 199):
        assert actual[subject_id] == pytest.approx(
            reference_prediction(stars, subject_id, 8), rel=1e-11
        )
    assert 0 < metrics.shuffled < n * n / 50
    assert max(collect_rows(tile_sizes[crowds])) <= (2 * crowds.BLOCK_RATINGS,)


def test_popular_business_vectors_are_multiplied_in_slices(
    spark, tile_sizes, monkeypatch
):
    monkeypatch.setattr(long_vectors, "SLICE_RATINGS", 20_000)
    rng = np.random.default_rng(1)
    n_businesses = 100
    n_users = 4000
    stars = rng.choice([1, 2.5, 4, 5, np.nan, np.nan], (n_businesses, n_users))
    requests = spark.range(n_businesses).selectExpr(
        "id AS business_id", "7 * id AS user_id"
    )
    model = NeighbourhoodModel.fit(make_ratings(spark, stars, "business"), "business")
    expected = [
        (n, 7 * n, reference_prediction(stars, n, 7 * n)) for n in range(n_businesses)
    ]
    with measured_work(spark) as metrics:
        assert_same_rows(model.predict(requests), expected)
    assert metrics.shuffled < 3 * stars.size
    assert max(collect_rows(tile_sizes[long_vectors])) < (
        1.5 * long_vectors.SLICE_RATINGS,
    )


def test_hot_business_is_split_across_tiles(spark, tile_sizes, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_RATINGS", 1000)
    rng, n = random.Random(2), 400
    raters = {
        f"b{k}": {f"u{k}-{j}": rng.randint(1, 5) for j in range(20)} for k in range(n)
    }
    ratings = {
        "hot": {user: rng.randint(1, 5) for users in raters.values() for user in users},
        **raters,
    }
    for business in ["hot", *list(raters)[::2]]:
        ratings[business]["critic"] = rng.randint(1, 5)
    rows = [
        (user, name, stars)
        for name, vector in ratings.items()
        for user, stars in vector.items()
    ]
    model = NeighbourhoodModel.fit(frame(spark, rows, "train_ratings"), "business")
    expected = [
        ("critic", name, brute_force.prediction(ratings, name, "critic"))
        for name in raters
    ]
    assert_same_rows(model.predict(frame(spark, expected, "interactions")), expected)
    assert (
        max(collect_rows(tile_sizes[crowds]))
        < (2 * crowds.BLOCK_RATINGS,)
        < (len(ratings["hot"]),)
    )


def test_popular_businesses_are_not_cross_joined_with_hot_user_ratings(
    spark, tile_sizes, monkeypatch
):
    monkeypatch.setattr(neighbourhood, "LONG", 10)
    monkeypatch.setattr(crowds, "BLOCK_RATINGS", 2500)
    rng = random.Random(6)
    n_popular = 1000
    n_small = 7000
    raters = {f"hit{k}": range(6 * k, 6 * k + 12) for k in range(n_popular)}
    raters["hit0"] = range(6 * n_popular)
    raters |= {f"b{k}": range(k, k + 3) for k in range(n_small)}
    ratings = {
        name: {f"u{k}": rng.randint(1, 5) for k in users}
        for name, users in raters.items()
    }
    for business in ["hit0", "hit1", "hit8", *list(raters)[n_popular:]]:
        ratings[business]["critic"] = rng.randint(1, 5)
    rows = [
        (user, name, stars)
        for name, vector in ratings.items()
        for user, stars in vector.items()
    ]
    model = NeighbourhoodModel.fit(frame(spark, rows, "train_ratings"), "business")
    requests = frame(
        spark, [("critic", name) for name in list(raters)[:n_popular]], "interactions"
    )
    with measured_work(spark) as metrics:
        actual = dict(collect_rows(model.predict(requests).drop("user_id")))
    assert len(actual) == n_popular
    for name in ("hit0", "hit2", "hit8", "hit999"):
        assert actual[name] == pytest.approx(
            brute_force.prediction(ratings, name, "critic")
        )
    assert 0 < metrics.shuffled < n_popular * n_small / 4
    assert (
        max(collect_rows(tile_sizes[crowds]))
        < (2 * crowds.BLOCK_RATINGS,)
        < (len(raters["hit0"]),)
    )


def test_users_with_identical_ratings_avoid_pair_explosion(spark):
    users = spark.range(60_000).selectExpr("id AS user_id")
    ratings_expr = "stack(3, 1L, 1D, 2L, 2D, 3L, 4.5D) AS (business_id, stars)"
    model = NeighbourhoodModel.fit(users.selectExpr("user_id", ratings_expr), "user")
    predictions = model.predict(users.selectExpr("user_id", "3L AS business_id"))
    assert_same_rows(predictions.groupBy("prediction").count(), [(4.5, 60_000)])


def test_cold_starts_stay_null_if_nothing_can_be_predicted(spark):
    requests = frame(spark, [("unseen", "t")], "interactions")
    filled = fill_cold_starts(fit(spark, RATINGS).predict(requests))
    assert_same_rows(filled, [("unseen", "t", None, True)])


def test_short_vectors_avoid_shuffling_one_row_per_pair(spark, scalable_steps):
    n, rng = 400, random.Random(9)
    ratings = {
        f"u{k}": {name: rng.randint(1, 5) for name in "abcdeft"} for k in range(n)
    }
    model = fit(spark, ratings)
    requests = frame(spark, [(user, "t") for user in ratings], "interactions")
    with measured_work(spark) as metrics:
        join_predictions = collect_rows(model.predict(requests, crowd=n))
    assert 0 < metrics.shuffled + metrics.stored < n * n / 10
    assert_same_rows(model.predict(requests, crowd=0), join_predictions)


def test_popular_business_does_not_trigger_full_ratings_shuffle(spark):
    rng, n_unrelated = random.Random(3), 200_000
    ratings = {"hit": {f"u{k}": rng.randint(1, 5) for k in range(300)}}
    ratings |= {
        f"b{n}": {f"u{n + k}": rng.randint(1, 5) for k in range(6)} for n in range(20)
    }
    rows = [
        (user, name, stars)
        for name, vector in ratings.items()
        for user, stars in vector.items()
    ]
    unrelated = spark.range(n_unrelated).selectExpr(
        "string(id % 997)", "string(id div 100)", "double(1 + id % 5)"
    )
    model = NeighbourhoodModel.fit(
        frame(spark, rows, "train_ratings").union(unrelated), "business"
    )
    pairs = [("u9", "hit"), ("u9", "b0"), ("u299", "b7")]
    expected = [
        (user, name, brute_force.prediction(ratings, name, user))
        for user, name in pairs
    ]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with spark_settings(spark, no_broadcast_conf), measured_work(spark) as metrics:
        assert_same_rows(model.predict(frame(spark, pairs, "interactions")), expected)
    assert 0 < metrics.shuffled < n_unrelated / 2
