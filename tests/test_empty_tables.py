"""Test that every plan runs on empty tables, returns its documented schema, and is scalable."""

import inspect
import re
from pathlib import Path

import pytest

from footfall.plans import (
    graph,
    ingest,
    itemsets,
    recommend,
    reviews,
    similarity,
    streams,
)
from tests.helpers import assert_scalable

PLANS = [
    plan
    for module in (reviews, ingest, itemsets, similarity, recommend, graph, streams)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
]

COLUMNS_DOC_PATH = Path(__file__).parents[1] / "docs" / "columns.md"
DOCUMENTED_COLUMNS = dict(
    re.findall(r"\| `(\w+)` \| `(.+)` \|", COLUMNS_DOC_PATH.read_text())
)

# Summary plans return a fixed number of rows, even for empty input.
FIXED_ROW_COUNTS = {
    reviews.review_profile: 1,
    reviews.approx_distinct_counts: 1,
    streams.stream_review_profile: 1,
    recommend.neighbourhood_prediction_errors: 2,
    recommend.recommendation_hit_rates: 2,
    graph.graph_summary_by_threshold: 4,
    recommend.als_parameter_search: 6,
}


@pytest.mark.parametrize("plan", PLANS)
def test_plan_on_empty_tables(spark, empty_tables, scalable_steps, plan):
    result = plan(spark, empty_tables)
    assert_scalable(result)
    assert ", ".join(map(" ".join, result.dtypes)) == DOCUMENTED_COLUMNS[plan.__name__]
    assert len(result.collect()) == FIXED_ROW_COUNTS.get(plan, 0)
