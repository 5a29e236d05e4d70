"""Top-k business recommendations by popularity or similarity, and their ranking metrics.

``raters`` is a materialized members table, with a business as ``id`` and a user as ``element``.
Recommendations have the columns ``user_id, business_id, score, rank`` and exclude businesses the
user has already rated. Ties go to the smaller id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr

from footfall.operators.codes import encode_members
from footfall.operators.joins import lookup
from footfall.operators.overlap import JACCARD, SetIndex, Threshold
from footfall.operators.ranking import top_per_group, with_row_number
from footfall.operators.recommend.ratings import RATING_KEY, drop_incomplete_ratings
from footfall.operators.sets import symmetrize_pairs
from footfall.operators.similarity import nearest_sets
from footfall.scratch import materialize, materialize_with_metric

_RATER_COLUMN_MAP = {"user_id": "element", "business_id": "id"}


def popular_lists(raters: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Recommend the ``k`` businesses with the most raters to the ``users`` who have a rating.

    A user with ``n`` ratings needs only the top ``k + n`` positions of the global ranking.
    """
    rater_counts = raters.groupBy("id").count().toDF("business_id", "score")
    ranking = with_row_number(rater_counts, [desc("score"), "business_id"], "place")
    rating_counts = _get_rated_businesses(raters, users).groupBy("user_id").count()
    positions = rating_counts.selectExpr(
        "user_id", f"explode(sequence(1, count + {k})) AS place"
    )
    return _top_k_unrated(lookup(positions, ranking, "place"), raters, k)


def similar_lists(raters: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Recommend the ``k`` businesses with the highest Jaccard similarity to any the user rated.

    Candidates are the ``2 k`` nearest neighbours of each rated business. The search is expanded
    only if even the last of those would make the user's top ``k``, so the results are exact.
    """
    raters, business_encoding, user_encoding = encode_members(raters)
    rated = materialize(
        _get_rated_businesses(
            raters, user_encoding.encode(users.select("user_id"), "user_id")
        )
    )
    nearest = materialize(nearest_sets(raters, 2 * k))
    last_neighbours = materialize(
        lookup(rated, nearest.filter(f"rank = {2 * k}").drop("rank"), "id")
    )
    top_k = _recommend_from_nearest(rated, nearest, last_neighbours, raters, k)

    to_expand = lookup(
        last_neighbours, top_k.filter(f"rank = {k}"), "user_id", "left"
    ).filter(
        "score IS NULL OR similarity > score OR similarity = score AND neighbour < business_id"
    )
    to_expand, n_to_expand = materialize_with_metric(
        to_expand.selectExpr("user_id", "id", "coalesce(score, 0D) AS to_beat")
    )
    if n_to_expand:
        index = SetIndex.of(raters)
        extra_candidates = _multi_overlap_candidates(to_expand, index).union(
            _single_overlap_candidates(to_expand, index, k)
        )
        top_k = _top_k_unrated(top_k.drop("rank").union(extra_candidates), raters, k)
    return materialize(
        user_encoding.decode(business_encoding.decode(top_k, "business_id"), "user_id")
    )


def build_relevant_targets(
    held_out: DataFrame, raters: DataFrame, min_stars: float
) -> DataFrame:
    """Materialize distinct pairs where a known user gives an unseen business ``min_stars`` or more."""
    relevant = (
        drop_incomplete_ratings(held_out)
        .filter(col("stars") >= min_stars)
        .select(RATING_KEY)
        .distinct()
    )
    known_user_pairs = lookup(
        relevant, raters.select("element").distinct(), {"user_id": "element"}, "semi"
    )
    return materialize(lookup(known_user_pairs, raters, _RATER_COLUMN_MAP, "anti"))


def compute_ranking_metrics(
    recommendations: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return one row of ``n_users, hit_rate, recall, mrr, n_businesses``.

    Hit rate, recall and mean reciprocal rank are averaged over users with a target, and are null
    if there are none. ``n_businesses`` is the number of distinct businesses recommended.
    """
    targets_by_user = lookup(targets, recommendations, RATING_KEY, "left").groupBy(
        "user_id"
    )
    user_metrics = targets_by_user.agg(
        expr("count(rank) / count(*) AS share"), F.min("rank").alias("best")
    )
    return user_metrics.selectExpr(
        "count(*) AS n_users",
        "avg(int(share > 0)) AS hit_rate",
        "avg(share) AS recall",
        "avg(coalesce(1 / best, 0)) AS mrr",
    ).withColumn(
        "n_businesses", recommendations.agg(count_distinct("business_id")).scalar()
    )


def _recommend_from_nearest(
    rated: DataFrame,
    nearest: DataFrame,
    last_neighbours: DataFrame,
    raters: DataFrame,
    k: int,
) -> DataFrame:
    """Return each user's top ``k`` among the ``nearest`` neighbours of the businesses they rated.

    The business with the most similar last neighbour usually supplies ``k`` results on its own.
    Candidates below that similarity are therefore considered only for users left with fewer.
    """

    def top_k_above_threshold(seeds: DataFrame) -> DataFrame:
        candidates = lookup(seeds, nearest, "id").filter(
            "similarity >= coalesce(floor, 0D)"
        )
        candidates = candidates.select("user_id", "neighbour", "similarity")
        return _top_k_unrated(candidates.toDF(*RATING_KEY, "score"), raters, k)

    thresholds = last_neighbours.groupBy("user_id").agg(
        F.max("similarity").alias("floor")
    )
    top_k = top_k_above_threshold(lookup(rated, thresholds, "user_id", "left"))
    incomplete_users = lookup(
        thresholds, top_k.filter(f"rank = {k}"), "user_id", "anti"
    )
    incomplete_users, n_incomplete = materialize_with_metric(
        incomplete_users.selectExpr("user_id", "0D AS floor")
    )
    if not n_incomplete:
        return top_k
    recomputed = top_k_above_threshold(lookup(rated, incomplete_users, "user_id"))
    return lookup(top_k, incomplete_users, "user_id", "anti").union(recomputed)


def _multi_overlap_candidates(seeds: DataFrame, index: SetIndex) -> DataFrame:
    """Find candidates that reach ``to_beat`` and share two or more raters with a seed business."""
    seed_ids = materialize(seeds.select("id").distinct())
    pairs = index.pairs(Threshold(common=2), involving=seed_ids)
    candidates = lookup(
        seeds, symmetrize_pairs(pairs, f"{JACCARD} AS score"), {"id": "id_1"}
    )
    return candidates.filter("score >= to_beat").select("user_id", "id_2", "score")


def _single_overlap_candidates(seeds: DataFrame, index: SetIndex, k: int) -> DataFrame:
    """Find candidates that reach ``to_beat`` through one rater shared with a seed business.

    This score decreases with the size of both businesses. Each co-rater is therefore expanded once
    per user, from the smallest seed they share, and only to the co-rater's smallest businesses.
    """
    members_with_size = materialize(index.members_with("size"))
    rating_counts = materialize(members_with_size.groupBy("element").count())
    viable_seeds = lookup(seeds, index.sets.select("id", "size"), "id").filter(
        "1 / size >= to_beat"
    )
    viable_seeds = lookup(
        viable_seeds, rating_counts.toDF("user_id", "n_rated"), "user_id"
    )
    # Exclude the user as their own co-rater, since that only yields already rated businesses.
    co_raters = materialize(
        lookup(materialize(viable_seeds), index.members, "id")
        .filter("element <> user_id")
        .groupBy("user_id", "n_rated", "to_beat", "element")
        .agg(F.min("size").alias("own_size"))
    )
    co_rater_businesses = lookup(
        members_with_size, co_raters.select("element").distinct(), "element", "semi"
    )
    ranking = with_row_number(
        materialize(co_rater_businesses), ["size", "id"], "place", by=["element"]
    )
    positions = expr(f"explode(sequence(1, least(n_rated + {k}, count)))")
    co_rater_positions = lookup(co_raters, rating_counts, "element").withColumn(
        "place", positions
    )
    return (
        lookup(co_rater_positions, ranking, ["element", "place"])
        .withColumn("score", expr("1 / (own_size + size - 1)"))
        .filter("score >= to_beat")
        .select("user_id", "id", "score")
    )


def _get_rated_businesses(raters: DataFrame, users: DataFrame) -> DataFrame:
    rated = raters.withColumnRenamed("element", "user_id")
    return lookup(rated, users.select("user_id").distinct(), "user_id", "semi")


def _top_k_unrated(candidates: DataFrame, raters: DataFrame, k: int) -> DataFrame:
    best_scores = candidates.groupBy(RATING_KEY).agg(F.max("score").alias("score"))
    unrated = lookup(best_scores, raters, _RATER_COLUMN_MAP, "anti")
    return materialize(
        top_per_group(unrated, ["user_id"], [desc("score"), "business_id"], k)
    )
