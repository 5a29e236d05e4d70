"""Jobs that process review and business dumps in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import profile, states
from footfall.operators.recommend.ratings import build_rating_matrix
from footfall.scratch import materialize
from footfall.sources import reports
from footfall.sources.readers import read_businesses, read_reviews
from footfall.sources.state_export import read_state_ratings, write_state_ratings


def profile_reviews(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Profile a review dump and write the result as a single JSON object."""
    profile_df = materialize(profile.review_profile(read_reviews(spark, reviews)))
    reports.write_profile(profile_df, output)
    return profile_df


def rank_states(
    spark: SparkSession, reviews: str, businesses: str, output: str
) -> DataFrame:
    """Rank states by average star rating and write the result as CSV."""
    reviews_df = read_reviews(spark, reviews, ["business_id", "stars"])
    ranking = materialize(
        states.compute_state_averages(reviews_df, read_businesses(spark, businesses))
    )
    reports.write_state_averages(ranking, output)
    return ranking


def export_state_ratings(
    spark: SparkSession, reviews: str, businesses: str, output: str
) -> DataFrame:
    """Export each user's highest rating of each business as CSV, partitioned by state."""
    ratings_df = build_rating_matrix(
        read_reviews(spark, reviews, ["user_id", "business_id", "stars"])
    )
    businesses_df = read_businesses(spark, businesses).filter("state <> ''")
    write_state_ratings(states.with_state(ratings_df, businesses_df), output)
    return read_state_ratings(spark, output)
