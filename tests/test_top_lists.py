import random

import pytest

from footfall.operators.recommend.top_lists import similar_lists
from tests.helpers import assert_same_rows, frame, measured_work, make_memberships
from tests.test_suggestions import rank_top_k, similarities

pytestmark = pytest.mark.usefixtures("scalable_steps")


def test_similar_lists_avoid_cross_joining_businesses_of_heavy_user(spark):
    n = 4000
    raters = {f"b{k:04}": {"everywhere", f"u{k // 5}"} for k in range(n)}
    users_df = frame(spark, zip(set().union(*raters.values())), "user_id string")
    expected = [(f"u{k}", "b0000" if k else "b0005", 1 / 3, 1) for k in range(n // 5)]
    with measured_work(spark) as metrics:
        assert_same_rows(
            similar_lists(make_memberships(spark, raters), users_df, 1), expected
        )
    assert 0 < metrics.shuffled + metrics.stored < n * n / 20


def test_similar_lists_match_brute_force_with_skewed_user_activity(spark):
    rng = random.Random(8)
    users = [f"u{n}" for n in range(70)]
    raters = {
        f"b{k}": {
            rng.choice(users),
            *(u for n, u in enumerate(users, 1) if rng.random() < 0.9 / n),
        }
        for k in range(200)
    }
    expected = [
        (user, name, score, rank)
        for user in set().union(*raters.values())
        for rank, name, score in rank_top_k(similarities(raters, user), 3)
    ]
    result_df = similar_lists(
        make_memberships(spark, raters), frame(spark, zip(users), "user_id string"), 3
    )
    assert_same_rows(result_df, expected)
