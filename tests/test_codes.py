"""Test that operations producing many rows per ID run on order-preserving integer codes."""

from itertools import combinations

import pytest

from footfall.operators.overlap import SetIndex
from footfall.operators.recommend import density
from footfall.plans import graph, recommend, similarity
from footfall.plans.similarity_sql import LSH_RECALL_BY_SIMILARITY
from tests.helpers import assert_same_rows, query_tables, collect_rows
from tests.tables import write_tables

# Sorted by code point. Each ID is both a user and a business, and every user rates every business.
IDS = ["", " a", "B", "a", "\uff5a", "\U0001f601"]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    ratings = [(user, business, 3.0) for user in IDS for business in IDS]
    visits = [rating[:2] for rating in ratings]
    rows_by_table = {"train_ratings": ratings, "interactions": visits}
    return write_tables(tmp_path_factory.mktemp("codes"), rows_by_table)


@pytest.fixture
def paired_types(monkeypatch) -> set[str]:
    """Record the data types of the ID and element columns passed to overlap joins."""
    dtypes, build_index = set(), SetIndex.of

    def record_dtypes(members):
        dtypes.update(dtype for _, dtype in members.select("id", "element").dtypes)
        return build_index(members)

    monkeypatch.setattr(SetIndex, "of", record_dtypes)
    return dtypes


def test_lsh_recall_joins_on_integer_codes(spark, tables, paired_types):
    expected = collect_rows(query_tables(tables, LSH_RECALL_BY_SIMILARITY))
    assert_same_rows(similarity.lsh_recall_by_similarity(spark, tables), expected)
    assert paired_types == {"bigint"}


def test_user_weights_join_on_integer_codes(spark, tables, paired_types):
    expected = [(*pair, len(IDS), 3.0, 3.0, 0.1) for pair in combinations(IDS, 2)]
    assert_same_rows(recommend.user_pearson_weights(spark, tables), expected)
    assert paired_types == {"bigint"}


def test_core_numbers_use_integer_codes(spark, tables, monkeypatch):
    dtypes = set()
    original_core_numbers = density.core_numbers

    def record_dtypes(edges):
        dtypes.update(dtype for _, dtype in edges.dtypes)
        return original_core_numbers(edges)

    monkeypatch.setattr(density, "core_numbers", record_dtypes)
    expected = [
        (kind, vertex, len(IDS), len(IDS))
        for kind in ("user", "business")
        for vertex in IDS
    ]
    assert_same_rows(recommend.rating_core_numbers(spark, tables), expected)
    assert dtypes == {"bigint"}


def test_nearest_businesses_join_on_integer_codes(spark, tables, paired_types):
    expected = [
        (business_id, rank, other_id, 1.0)
        for business_id in IDS
        for rank, other_id in enumerate(
            (other_id for other_id in IDS if other_id != business_id), 1
        )
    ]
    assert_same_rows(similarity.nearest_businesses(spark, tables), expected)
    assert paired_types == {"bigint"}


def test_link_suggestions_join_on_integer_codes(spark, tmp_path, paired_types):
    visits = [
        (visitor, f"{user_id}{n}")
        for user_id in IDS
        for n in range(3)
        for visitor in (user_id, "hub")
    ]
    expected = [
        (user_id, rank, other_id, 1)
        for user_id in IDS
        for rank, other_id in enumerate(
            (other_id for other_id in IDS if other_id != user_id), 1
        )
    ]
    star_graph_dir = write_tables(tmp_path, {"interactions": visits})
    assert_same_rows(graph.suggest_user_links(spark, star_graph_dir), expected)
    assert paired_types == {"bigint"}


def test_business_weights_join_on_integer_codes(spark, tables, paired_types):
    expected = [(*pair, len(IDS), 3.0, 3.0, 0.1) for pair in combinations(IDS, 2)]
    assert_same_rows(recommend.business_pearson_weights(spark, tables), expected)
    assert paired_types == {"bigint"}
