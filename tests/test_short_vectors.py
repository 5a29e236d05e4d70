"""Short rating vectors are shuffled only to targets whose requests can use their ratings."""

import random

import pytest

from footfall.operators import joins
from footfall.operators.recommend.neighbourhood import NeighbourhoodModel
from tests import brute_force
from tests.helpers import assert_same_rows, frame, measured_work

RATERS, EACH, BUSINESSES = 2000, 20, 200


@pytest.fixture(scope="module")
def case() -> tuple[list, list]:
    """Return ratings and one expected prediction per business, for a user with only two ratings."""
    rng = random.Random(5)
    businesses = [f"b{k}" for k in range(BUSINESSES)]
    rating_counts = {f"u{n}": EACH for n in range(RATERS)} | {
        f"new {name}": 2 for name in businesses
    }
    ratings = {
        user: {name: rng.randint(1, 5) for name in rng.sample(businesses, count)}
        for user, count in rating_counts.items()
    }
    rows = [
        (user, *rating) for user, vector in ratings.items() for rating in vector.items()
    ]
    pairs = [(f"new {name}", name) for name in businesses]
    return rows, [(*pair, brute_force.prediction(ratings, *pair)) for pair in pairs]


def test_raters_without_overlap_are_not_shuffled(spark, case):
    rows, expected = case
    model = NeighbourhoodModel.fit(frame(spark, rows, "train_ratings"), "user")
    with measured_work(spark) as metrics:
        assert_same_rows(
            model.predict(frame(spark, expected, "interactions")), expected
        )
    assert 0 < metrics.shuffled + metrics.stored < RATERS * EACH / 2


def test_predictions_are_unchanged_when_targets_exceed_broadcast_limit(
    spark, case, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rows, expected = case
    model = NeighbourhoodModel.fit(frame(spark, rows, "train_ratings"), "user")
    assert_same_rows(model.predict(frame(spark, expected, "interactions")), expected)
