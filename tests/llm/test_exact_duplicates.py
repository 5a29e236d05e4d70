from collections import defaultdict

import pytest

from footfall.llm import exact_duplicates, plans, plans_sql
from footfall.llm.exact_duplicates import drop_exact_duplicates, find_duplicate_groups
from footfall.llm.sieve import KeyFilter
from footfall.operators import joins
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    query_tables,
    collect_rows,
)
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)

LONG = "Word " * 200_000
TEXTS = [
    "Abc",
    "aBC",
    "abd",
    "abc ",
    "École X",
    "école x",
    "École x",
    "İ",
    "i̇",
    "",
    None,
]
ROWS = [
    *enumerate(TEXTS + [LONG + "a", LONG.upper() + "A", LONG + "b"]),
    *[(50, "twice"), (50, "twice"), (50, "other"), (None, "abc"), (None, "no id")],
    *((n, "hot") for n in range(100, 400)),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append((doc_id, text))
    return [
        sorted(group, key=lambda row: -1 if row[0] is None else row[0])
        for group in groups.values()
    ]


@pytest.mark.parametrize("prefix_characters", [1, 256])
def test_groups_match_grouping_by_full_lowercased_text(spark, prefix_characters):
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, ROWS), "keep_id", "kept"
    )
    result = find_duplicate_groups(
        docs, carry=["row"], prefix_characters=prefix_characters
    )
    assert "Python" not in get_physical_plan(result)
    expected = [
        (doc_id, group[-1][0], len(group), doc_id == group[-1][0], "my row")
        for group in group_duplicates(ROWS)
        for doc_id, _ in group
    ]
    assert_same_rows(result, expected)


def test_keeps_exactly_one_row_per_group(spark, either_join):
    docs = with_conflicting_columns(make_documents_with_ids(spark, ROWS), "full_hash")
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and "Python" not in get_physical_plan(
        deduped_df
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [group[-1] for group in group_duplicates(ROWS)],
    )


def test_full_hash_is_computed_only_for_length_and_prefix_collisions(spark):
    docs = make_documents(spark, ["same 1", "SAME 2", "else 3", "same but longer"])
    hashed_df = exact_duplicates._with_full_hash(docs, 4).filter(
        "full_hash IS NOT NULL"
    )
    assert_same_rows(hashed_df.select("doc_id"), [(0,), (1,)])


@pytest.mark.parametrize("n_keys", [1000, 500_000])
def test_key_filter_size_scales_with_key_count(spark, monkeypatch, n_keys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    key_filter = KeyFilter.of(spark.range(n_keys))
    matched_df = key_filter.mark(spark.range(-100_000, n_keys), "id").filter("caught")
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert (
        true_positives == n_keys
        and false_positives < 1000
        and key_filter.n_words <= n_keys / 2
    )


@pytest.mark.parametrize("n_words, most_caught", [(1, 5000), (4096, 550)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most_caught
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    key_filter = KeyFilter.of(spark.range(500), n_words)
    matched_ids = {
        row.id
        for row in key_filter.mark(spark.range(5000), "id").filter("caught").collect()
    }
    assert matched_ids >= set(range(500)) and len(matched_ids) <= most_caught
    assert key_filter.table.count() <= n_words


def test_plan_matches_reference_sql(spark, sample_tables):
    expected = query_tables(sample_tables, plans_sql.EXACT_DUPLICATES, ["documents"])
    result = plans.exact_duplicates(spark, sample_tables).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, collect_rows(expected))
