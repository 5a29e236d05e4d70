"""Streaming plans. Each runs its job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import streams as jobs
from footfall.plans.arguments import job_paths
from footfall.plans.graph import STRICT_EDGE_THRESHOLD
from footfall.plans.similarity import SIMILARITY_THRESHOLD


def stream_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the review profile as reviews arrive."""
    return jobs.follow_profile(spark, *job_paths(spark, data_dir, "reviews"))


def stream_state_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each state's average star rating as reviews arrive."""
    return jobs.follow_state_averages(
        spark, *job_paths(spark, data_dir, "reviews", "businesses")
    )


def stream_daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by posting date, updating the counts when late data arrives."""
    return jobs.follow_daily_counts(spark, *job_paths(spark, data_dir, "reviews"))


def stream_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, keeping the most recently loaded record for each."""
    return jobs.follow_latest_reviews(spark, *job_paths(spark, data_dir, "reviews"))


def stream_watched_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the support counts of the watched sets as visits arrive."""
    paths = job_paths(spark, data_dir, "interactions", "watched_sets")
    return jobs.follow_watched_sets(spark, *paths)


def stream_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the similar business pairs as visits arrive."""
    paths = job_paths(spark, data_dir, "interactions")
    return jobs.follow_similar_businesses(spark, *paths, threshold=SIMILARITY_THRESHOLD)


def stream_user_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add edges to the strict-threshold user graph as visits arrive."""
    return jobs.follow_user_links(
        spark, STRICT_EDGE_THRESHOLD, *job_paths(spark, data_dir, "interactions")
    )


def stream_item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append item-based predictions as requests arrive."""
    return jobs.follow_requests(
        spark, *job_paths(spark, data_dir, "train_ratings", "test_ratings")
    )
