"""Aggregate reviews by the state of their business.

Reviews are pre-aggregated before being joined to the business listings, so even the
most-reviewed business contributes only a few rows to each join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, count_if, desc, expr, row_number

from footfall.operators.joins import lookup
from footfall.operators.profile import PROFILE_MEASURES, get_measure_aggregates, merged
from footfall.operators.ranking import top_per_group


def count_listings(businesses: DataFrame) -> DataFrame:
    """Count the listings of each business in each state, as ``business_id, state, n_listings``."""
    valid_listings = businesses.filter("business_id IS NOT NULL AND state IS NOT NULL")
    return valid_listings.groupBy("business_id", "state").agg(
        count("*").alias("n_listings")
    )


def with_state(df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join each row to every distinct ``state`` of its ``business_id``, dropping unmatched rows."""
    return lookup(df, count_listings(businesses).drop("n_listings"), "business_id")


def compute_state_totals(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``state, n_reviews, stars_sum`` over rated reviews. A business listed twice counts twice."""
    return (
        reviews.filter("stars IS NOT NULL")
        .groupBy("business_id")
        .agg(*get_measure_aggregates("n_reviews", "stars_sum"))
        .join(count_listings(businesses), "business_id")
        .groupBy("state")
        .agg(
            expr("sum(n_reviews * n_listings) AS n_reviews"),
            expr("sum(stars_sum * n_listings) AS stars_sum"),
        )
    )


def compute_state_averages(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``state, n_reviews, stars, rank``, highest mean first, averaging reviews, not businesses."""
    averages = compute_state_totals(reviews, businesses).selectExpr(
        "state", "n_reviews", "stars_sum / n_reviews AS stars"
    )
    # There is only one row per state, so an unpartitioned window is safe.
    rank_window = Window.orderBy(desc("stars"), "state")
    return averages.withColumn("rank", row_number().over(rank_window))


def audit_listings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Find businesses that have no reviews, or whose reviews the state join drops or duplicates."""
    counts = (
        reviews.selectExpr("business_id", "true AS review", "false AS listing")
        .union(businesses.selectExpr("business_id", "false", "state IS NOT NULL"))
        .filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            count_if("review").alias("n_reviews"),
            count_if("listing").alias("n_listings"),
        )
    )
    problem_sql = """
        CASE
            WHEN n_reviews = 0 THEN 'unreviewed'
            WHEN n_listings = 0 THEN 'dropped'
            WHEN n_listings > 1 THEN 'multiplied'
        END
    """
    return counts.withColumn("problem", expr(problem_sql)).filter("problem IS NOT NULL")


def compute_state_profiles(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute each state's profile measures, distinct user and business counts, and most active user."""
    pair_measures = reviews.groupBy("business_id", "user_id").agg(
        *get_measure_aggregates(*PROFILE_MEASURES)
    )
    id_measures = (
        with_state(pair_measures, businesses)
        .groupingSets(
            [["state", "user_id"], ["state", "business_id"]],
            "state",
            "user_id",
            "business_id",
        )
        .agg(*merged(*PROFILE_MEASURES))
    )
    # Take the totals from the business rows only; the user rows would double-count them.
    return (
        id_measures.selectExpr(
            "state",
            "user_id",
            "business_id",
            "if(user_id IS NULL, NULL, struct(-n_reviews, user_id)) AS standing",
            *(
                f"if(business_id IS NULL, NULL, {name}) AS {name}"
                for name in PROFILE_MEASURES
            ),
        )
        .groupBy("state")
        .agg(
            *merged(*PROFILE_MEASURES),
            expr("count(user_id) AS n_users"),
            expr("count(business_id) AS n_businesses"),
            expr("min(standing).user_id AS top_user"),
        )
    )


def most_reviewed_per_state(
    reviews: DataFrame, businesses: DataFrame, top: int
) -> DataFrame:
    """Return each state's ``top`` businesses by review count, with their mean star rating."""
    totals = reviews.groupBy("business_id").agg(
        *get_measure_aggregates("n_reviews"), avg("stars").alias("stars")
    )
    order = [desc("n_reviews"), "business_id"]
    ranked = top_per_group(with_state(totals, businesses), ["state"], order, top)
    return ranked.select("state", "rank", "business_id", "n_reviews", "stars")


def infer_home_states(interactions: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the ``state`` with the most distinct businesses per ``user_id``, breaking ties by state."""
    visits = interactions.select("user_id", "business_id").dropna().distinct()
    counts = with_state(visits, businesses).groupBy("user_id", "state").count()
    home_states = top_per_group(counts, ["user_id"], [desc("count"), "state"], 1)
    return home_states.select("user_id", "state")
