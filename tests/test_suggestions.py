import random
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from footfall.operators import cores, overlap
from footfall.operators.graph.suggestions import suggest_links
from footfall.operators.recommend.top_lists import similar_lists
from footfall.plans import graph, itemsets, recommend
from footfall.plans.graph_sql import USER_NEIGHBOURS
from footfall.plans.itemsets_sql import ASSOCIATION_RULES, DISTINCT_VISITS
from tests.brute_force import jaccard
from tests.helpers import (
    assert_same_rows,
    frame,
    make_memberships,
    query_tables,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("scalable_steps")


def group_by_key(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def rank_top_k(scores: dict, k: int) -> list[tuple]:
    """Return ``(rank, name, score)`` for the ``k`` highest nonzero scores."""
    ranked = sorted((-score, name) for name, score in scores.items() if score)
    return [(rank, name, -score) for rank, (score, name) in enumerate(ranked[:k], 1)]


def expected_link_suggestions(adjacency: dict, k: int) -> list[tuple]:
    return [
        (vertex, *row)
        for vertex, neighbours in adjacency.items()
        for row in rank_top_k(
            {
                v: len(neighbours & adjacency[v])
                for v in adjacency.keys() - neighbours - {vertex}
            },
            k,
        )
    ]


def similarities(raters: dict, user: str) -> dict:
    rated = [users for users in raters.values() if user in users]
    unrated = {name: users for name, users in raters.items() if user not in users}
    return {
        name: max(jaccard(users, other) for other in rated)
        for name, users in unrated.items()
    }


def test_user_link_suggestions_match_brute_force(spark, sample_tables):
    rows = collect_rows(query_tables(sample_tables, USER_NEIGHBOURS))
    expected = expected_link_suggestions(
        {user: set(neighbours) for user, _, neighbours in rows}, 10
    )
    assert_same_rows(graph.suggest_user_links(spark, sample_tables), expected)


def test_link_suggestions_with_multiple_hubs(spark, monkeypatch):
    monkeypatch.setattr(overlap, "POPULAR", 2)
    monkeypatch.setattr(cores, "FEW_SETS", 0)
    rng = random.Random(3)
    edges = rng.sample(list(combinations(range(80), 2)), 70)
    edges += [
        (n, hub)
        for n in range(80)
        for hub in rng.sample(range(80, 84), rng.randint(0, 3))
    ]
    expected = expected_link_suggestions(
        group_by_key([*edges, *(edge[::-1] for edge in edges)]), 3
    )
    assert_same_rows(
        suggest_links(frame(spark, edges, "src int, dst int"), 3), expected
    )


def test_link_suggestions_avoid_cross_joining_hub_neighbours(spark):
    n = 50_000
    edges_df = spark.range(n).selectExpr("explode(array(-1L, -2L)) AS src", "id AS dst")
    result_df = suggest_links(edges_df, 1).groupBy("suggested", "n_common").count()
    assert_same_rows(result_df, [(0, 2, n - 1), (1, 2, 1), (-1, n, 1), (-2, n, 1)])


def test_association_rules_are_applied_to_every_basket(spark, awkward_tables):
    rules = collect_rows(query_tables(awkward_tables, ASSOCIATION_RULES))
    rules.sort(key=lambda rule: (-rule[3], -rule[2], len(rule[0]), rule[0]))
    matching_rules = defaultdict(list)
    for user, basket in group_by_key(
        collect_rows(query_tables(awkward_tables, f"FROM {DISTINCT_VISITS}"))
    ).items():
        for antecedent, business, support, confidence, _ in rules:
            if basket.issuperset(antecedent) and business not in basket:
                matching_rules[user, business].append((antecedent, support, confidence))
    expected = [
        (*pair, len(matches), *matches[0]) for pair, matches in matching_rules.items()
    ]
    assert expected
    assert_same_rows(itemsets.recommend_by_rules(spark, awkward_tables), expected)


def test_similar_lists_expand_search_when_nearest_neighbours_are_already_rated(spark):
    rng = random.Random(4)
    users = [f"u{n}" for n in range(12)]
    raters = {f"b{n}": {*rng.sample(users, 2), *users[: n % 3]} for n in range(60)}
    expected = [
        (user, name, score, rank)
        for user in users
        for rank, name, score in rank_top_k(similarities(raters, user), 2)
    ]
    result_df = similar_lists(
        make_memberships(spark, raters), frame(spark, zip(users), "user_id string"), 2
    )
    assert_same_rows(result_df, expected)


def test_hit_rates_match_brute_force(spark, awkward_tables):
    def read_non_null_ratings(table: str) -> list[tuple]:
        rows = query_tables(
            awkward_tables, f"SELECT user_id, business_id, stars FROM {table}"
        )
        return collect_rows(rows.drop_null())

    raters = group_by_key(
        (business, user) for user, business, _ in read_non_null_ratings("train_ratings")
    )
    train_users = set().union(*raters.values())
    relevant_by_user = group_by_key(
        (user, business)
        for user, business, stars in read_non_null_ratings("test_ratings")
        if stars >= 4 and user in train_users and user not in raters.get(business, ())
    )

    def score_by_popularity(raters: dict, user: str) -> dict:
        return {name: len(users) for name, users in raters.items() if user not in users}

    expected = []
    for method, score_fn in [
        ("popular", score_by_popularity),
        ("similar", similarities),
    ]:
        user_metrics, recommended = [], set()
        for user, relevant in relevant_by_user.items():
            ranks = {
                name: rank for rank, name, _ in rank_top_k(score_fn(raters, user), 10)
            }
            reciprocal_ranks = [1 / ranks[name] for name in relevant & ranks.keys()]
            user_metrics.append(
                (
                    bool(reciprocal_ranks),
                    len(reciprocal_ranks) / len(relevant),
                    max(reciprocal_ranks, default=0),
                )
            )
            recommended.update(ranks)
        expected.append(
            (
                method,
                len(relevant_by_user),
                *map(fmean, zip(*user_metrics)),
                len(recommended),
            )
        )
    assert any(row[2] for row in expected)
    assert_same_rows(
        recommend.recommendation_hit_rates(spark, awkward_tables), expected
    )
