"""Exact review statistics: overall, per user and per business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, expr, struct

from footfall.operators.joins import union_all
from footfall.operators.kinds import stack_by_kind
from footfall.operators.ranking import with_row_number
from footfall.scratch import materialize

# Maps each measure to its aggregate over reviews and the function that merges partial results.
_MEASURES = {
    "n_reviews": ("count(*)", "sum"),
    "n_useful": ("count_if(useful > 0)", "sum"),
    "n_five_star": ("count_if(stars = 5)", "sum"),
    "n_characters": ("max(bigint(length(text)))", "max"),
    "n_stars": ("count(stars)", "sum"),
    "stars_sum": ("sum(stars)", "sum"),
}
PROFILE_MEASURES = ("n_reviews", "n_useful", "n_five_star", "n_characters")


def get_measure_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named measures from review rows."""
    return [expr(f"{_MEASURES[name][0]} AS {name}") for name in names]


def merged(*names: str) -> list[Column]:
    """Return aggregate expressions that roll up partial results of the named measures."""
    return [expr(f"{_MEASURES[name][1]}({name}) AS {name}") for name in names]


def aggregate_activity(reviews: DataFrame) -> DataFrame:
    """Aggregate profile measures by ``kind`` (user or business) and ``id``, including null ids."""
    stacked = stack_by_kind(reviews, "useful", "stars", "text")
    return stacked.groupBy("kind", "id").agg(*get_measure_aggregates(*PROFILE_MEASURES))


def review_profile(reviews: DataFrame, top_n: int = 20) -> DataFrame:
    """Return one row with useful and five-star counts, max text length and the most active ids."""
    return profile_from_activity(materialize(aggregate_activity(reviews)), top_n)


def profile_from_activity(activity: DataFrame, top_n: int = 20) -> DataFrame:
    """Compute :func:`review_profile` from the output of :func:`aggregate_activity`.

    ``activity`` is scanned three times, so it should be materialized.
    """
    totals = activity.groupBy("kind").agg(
        *merged(*PROFILE_MEASURES), expr("count(id) AS n_ids")
    )
    most_active = union_all(
        activity.filter(f"kind = '{kind}' AND id IS NOT NULL")
        .orderBy(desc("n_reviews"), "id")
        .limit(top_n)
        .selectExpr("kind", "struct(-n_reviews AS minus_n, id) AS leader")
        for kind in ("user", "business")
    )

    def build_summary_exprs(kind: str) -> list[str]:
        ranked = _sort_by_rank_sql(f"collect_list(if(kind = '{kind}', leader, NULL))")
        return [
            f"coalesce(sum(if(kind = '{kind}', n_ids, 0)), 0) AS n_{kind}",
            f"{ranked} AS top{top_n}_{kind}",
        ]

    # Every review is counted once under each kind, so either kind gives the totals.
    return totals.unionByName(most_active, allowMissingColumns=True).selectExpr(
        "coalesce(max(n_useful), 0) AS n_review_useful",
        "coalesce(max(n_five_star), 0) AS n_review_5_star",
        "max(n_characters) AS n_characters",
        *build_summary_exprs("user"),
        *build_summary_exprs("business"),
    )


def update_profile(
    profile: DataFrame,
    old_activity: DataFrame,
    new_activity: DataFrame,
    top_n: int = 20,
) -> DataFrame:
    """Incrementally update ``profile`` for ids that grew from ``old_activity`` to ``new_activity``."""

    def build_profile_struct(activity: DataFrame) -> Column:
        return profile_from_activity(activity, top_n).select(struct("*")).scalar()

    def build_update_sql(name: str) -> str:
        if name == "n_characters":
            return f"greatest({name}, later.{name})"
        if name.startswith("n_"):
            return f"{name} - earlier.{name} + later.{name}"
        candidates = f"concat(array_except({name}, earlier.{name}), later.{name})"
        sort_keys = f"transform({candidates}, entry -> struct(-entry.n AS minus_n, entry.id AS id))"
        return f"slice({_sort_by_rank_sql(sort_keys)}, 1, {top_n})"

    combined = profile.withColumns(
        {
            "earlier": build_profile_struct(old_activity),
            "later": build_profile_struct(new_activity),
        }
    )
    return combined.selectExpr(
        *(f"{build_update_sql(name)} AS {name}" for name in profile.columns)
    )


def rank_users(reviews: DataFrame) -> DataFrame:
    """Return each user's totals and ``rank`` by review count, breaking ties by id."""
    totals = _aggregate_totals(
        reviews, "user_id", "business_id", "n_businesses", "n_reviews", "n_useful"
    )
    ranked = with_row_number(totals, [desc("n_reviews"), "user_id"], "rank")
    return ranked.select("user_id", "n_reviews", "n_businesses", "n_useful", "rank")


def business_totals(reviews: DataFrame) -> DataFrame:
    """Return profile measures, distinct user count and star statistics per reviewed business."""
    return _aggregate_totals(
        reviews, "business_id", "user_id", "n_users", *_MEASURES
    ).selectExpr(
        "business_id",
        "n_reviews",
        "n_users",
        "n_useful",
        "n_five_star",
        "stars_sum",
        "try_divide(stars_sum, n_stars) AS stars_mean",
        "n_characters",
    )


def _sort_by_rank_sql(array_expr: str) -> str:
    """Build SQL that sorts an array of ``(minus_n, id)`` and converts it to ``(id, n)`` structs."""
    return f"transform(sort_array({array_expr}), entry -> struct(entry.id AS id, -entry.minus_n AS n))"


def _aggregate_totals(
    reviews: DataFrame, key: str, distinct_col: str, count_alias: str, *names: str
) -> DataFrame:
    """Aggregate measures by ``key``. Pre-aggregating with ``distinct_col`` spreads out hot keys."""
    return (
        reviews.filter(f"{key} IS NOT NULL")
        .groupBy(key, distinct_col)
        .agg(*get_measure_aggregates(*names))
        .groupBy(key)
        .agg(*merged(*names), count(distinct_col).alias(count_alias))
    )
