"""Plans for review profiling and rankings."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import reviews as jobs
from footfall.operators import profile, sketches, states
from footfall.plans.arguments import job_paths
from footfall.sources.data_folder import read_table


def review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute useful and five-star review counts, max text length, and top users and businesses."""
    return jobs.profile_reviews(spark, *job_paths(spark, data_dir, "reviews"))


def state_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by the mean star rating of their businesses' reviews."""
    ranking = jobs.rank_states(spark, *_get_job_paths(spark, data_dir))
    return ranking.select("state", "stars", "rank")


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five states with the highest mean star rating."""
    ranking = states.compute_state_averages(
        *_read_reviews_and_businesses(spark, data_dir)
    )
    return ranking.filter("rank <= 5").select("rank", "state", "stars")


def state_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses that have no reviews or whose reviews the state join drops or duplicates."""
    return states.audit_listings(*_read_reviews_and_businesses(spark, data_dir))


def export_state_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ratings as CSV partitioned by state and return the rows read back from those files."""
    return jobs.export_state_ratings(spark, *_get_job_paths(spark, data_dir))


def reviewer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by review count."""
    return profile.rank_users(read_table(spark, data_dir, "reviews"))


def business_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review profile metrics for each business."""
    return profile.business_totals(read_table(spark, data_dir, "reviews"))


def state_review_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review profile metrics and the most active user for each state."""
    return states.compute_state_profiles(*_read_reviews_and_businesses(spark, data_dir))


def top_businesses_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most reviewed businesses in each state."""
    return states.most_reviewed_per_state(
        *_read_reviews_and_businesses(spark, data_dir), top=20
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and business counts, per month and overall."""
    return sketches.distinct_counts_by_month(read_table(spark, data_dir, "reviews"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and businesses with at least 0.1% of all reviews and estimate their counts."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "reviews"), share=0.001)


def _get_job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return job_paths(spark, data_dir, "reviews", "businesses")


def _read_reviews_and_businesses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "reviews"), read_table(
        spark, data_dir, "businesses"
    )
