"""Compute each user's exact top-k unrated businesses without scoring every candidate.

A score is bounded by the product of the two vector norms. Businesses are therefore scanned
in descending norm order, in batches of increasing size, and a user is finished as soon as
no remaining business can enter their top k (Teflioudi, Gemulla and Mykytiuk, 2015).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from footfall.operators.joins import lookup, prefilter_by_keys, task_count, union_all
from footfall.operators.ranking import top_per_group, with_row_number
from footfall.operators.recommend.factors import FactorModel
from footfall.operators.recommend.ratings import RATING_KEY, drop_incomplete_ratings
from footfall.scratch import materialize, materialize_with_metric

# Businesses per page. Each batch of pages ends at GROWTH_FACTOR times the previous end offset.
PAGE_SIZE = 32
GROWTH_FACTOR = 16
# Pages per segment. A user's row is shuffled once per segment.
SEGMENT_SIZE = 256
# Broadcast batches of up to this many vector entries. Larger batches have enough pages to
# parallelize a shuffle join.
MAX_BROADCAST = 1_000_000
# Prevents rounding error in the upper bound from pruning a score that equals it.
_TOLERANCE_FACTOR = 1 + 1e-12


def top_k_unrated(
    model: FactorModel, ratings: DataFrame, k: int, page: int = PAGE_SIZE
) -> DataFrame:
    """Return each user's top ``k`` as ``user_id, rank, business_id, score``, breaking ties by id."""
    users, n_zero_norm = materialize_with_metric(
        _with_norm(model, "user"), "count_if(user_length = 0)"
    )
    businesses = _with_norm(model, "business")
    rated = drop_incomplete_ratings(ratings).select(*RATING_KEY)
    results = [
        _search(model, users.filter("user_length > 0"), businesses, rated, k, page)
    ]
    if n_zero_norm:
        # Users with a zero vector give every business the same score, so order by id only.
        businesses_by_id = businesses.withColumn("business_length", lit(0.0))
        results.append(
            _search(
                model, users.filter("user_length = 0"), businesses_by_id, rated, k, page
            )
        )
    return union_all(results).select("user_id", "rank", "business_id", "score")


def _with_norm(model: FactorModel, kind: str) -> DataFrame:
    norm_sql = f"sqrt(aggregate({kind}_factors, 0D, (total, x) -> total + x * x))"
    return model.side(kind).selectExpr("*", f"{norm_sql} AS {kind}_length")


def _search(
    model: FactorModel,
    users: DataFrame,
    businesses: DataFrame,
    rated: DataFrame,
    k: int,
    page: int,
) -> DataFrame:
    ordered = with_row_number(
        businesses, [desc("business_length"), "business_id"], "place"
    )
    pages, n_pages = materialize_with_metric(
        ordered.selectExpr("*", f"(place - 1) div {page} AS page"),
        "coalesce(max(page), 0) + 1",
    )
    users = users.selectExpr("*", "double(NULL) AS to_beat")
    finished, partial_results = [], []
    page_range = range(min(n_pages, 1 + 2 * k // page))
    while True:
        can_broadcast = len(page_range) * page * model.rank <= MAX_BROADCAST
        batch = pages.filter(f"page BETWEEN {page_range[0]} AND {page_range[-1]}")
        batch = batch.hint("broadcast" if can_broadcast else "merge")
        candidates = union_all(
            [
                _score_candidates(model, users, batch, page_range, rated),
                *partial_results,
            ]
        )
        top_k = top_per_group(
            candidates, ["user_id"], [desc("score"), "business_id"], k
        )
        if page_range.stop == n_pages:
            break
        top_k = materialize(top_k)
        next_page = pages.filter(f"page = {page_range.stop}")
        users, n_unfinished = materialize_with_metric(
            _get_unfinished_users(users, top_k, k, next_page)
        )
        if not n_unfinished:
            break
        rated = prefilter_by_keys(rated, users.select("user_id"))
        finished.append(lookup(top_k, users, "user_id", "left_anti"))
        partial_results = [lookup(top_k.drop("rank"), users, "user_id", "left_semi")]
        page_range = range(
            page_range.stop, min(n_pages, page_range.stop * GROWTH_FACTOR)
        )
    return union_all([*finished, top_k])


def _score_candidates(
    model: FactorModel,
    users: DataFrame,
    businesses: DataFrame,
    page_range: range,
    rated: DataFrame,
) -> DataFrame:
    """Score the unrated businesses in ``page_range``, dropping scores below the user's ``to_beat``."""
    first = f"{page_range[0]}L"
    last = f"{page_range[-1]}L"
    user_pages = (
        users.selectExpr(
            "*", f"explode(sequence({first}, {last}, {SEGMENT_SIZE}L)) AS leg"
        )
        .repartition(task_count(users), "user_id", "leg")
        .selectExpr(
            "*",
            f"explode(sequence(leg, least(leg + {SEGMENT_SIZE - 1}, {last}))) AS page",
        )
    )
    scored = (
        lookup(user_pages, businesses, "page")
        .selectExpr("*", f"{model.score()} AS score")
        .filter("to_beat IS NULL OR score >= to_beat")
    )
    rated_in_batch = materialize(lookup(rated, businesses, "business_id", "left_semi"))
    return lookup(
        scored.select(*RATING_KEY, "score"), rated_in_batch, RATING_KEY, "left_anti"
    )


def _get_unfinished_users(
    users: DataFrame, top_k: DataFrame, k: int, next_page: DataFrame
) -> DataFrame:
    """Return users whose top k is incomplete or could still change, with the cutoff ``to_beat``."""
    max_business_norm = next_page.agg(F.max("business_length")).scalar()
    kth_scores = top_k.filter(f"rank = {k}").selectExpr("user_id", "score AS to_beat")
    user_norm = col("user_length")
    cutoff = col("to_beat")
    can_improve = (user_norm > 0) & (
        cutoff <= user_norm * max_business_norm * _TOLERANCE_FACTOR
    )
    users_with_cutoff = lookup(users.drop("to_beat"), kth_scores, "user_id", "left")
    return users_with_cutoff.filter(cutoff.isNull() | can_improve)
