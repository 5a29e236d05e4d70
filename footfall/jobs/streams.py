"""Streaming jobs that process new files in a directory and maintain their result in ``folder``.

Each job stops after processing all available input, unless ``every`` sets a trigger interval
such as ``1 minute``. When restarted with the same ``folder``, it resumes where it left off.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.recommend.neighbourhood import NeighbourhoodModel
from footfall.sources.readers import read_businesses, read_ratings, stream_table
from footfall.sources.tables import read_parquet
from footfall.streaming.predictions import PredictionStream
from footfall.streaming.reviews import (
    DailyCountsStream,
    LatestReviewsStream,
    ReviewProfileStream,
    StateAveragesStream,
)
from footfall.streaming.visits import (
    SimilarBusinessesStream,
    UserGraphStream,
    WatchedSetStream,
)


def follow_profile(
    spark: SparkSession, reviews: str, folder: str, *, every: str = ""
) -> DataFrame:
    """Incrementally update the review profile."""
    job = ReviewProfileStream(spark, folder)
    return job.run(stream_table(spark, reviews, "reviews"), every)


def follow_state_averages(
    spark: SparkSession, reviews: str, businesses: str, folder: str, *, every: str = ""
) -> DataFrame:
    """Incrementally update the average star rating per state."""
    job = StateAveragesStream(spark, folder, read_businesses(spark, businesses))
    return job.run(stream_table(spark, reviews, "reviews"), every)


def follow_daily_counts(
    spark: SparkSession, reviews: str, folder: str, *, every: str = ""
) -> DataFrame:
    """Incrementally update daily review counts, grouped by the date each review was written."""
    job = DailyCountsStream(spark, folder)
    return job.run(stream_table(spark, reviews, "reviews"), every)


def follow_latest_reviews(
    spark: SparkSession, reviews: str, folder: str, *, every: str = ""
) -> DataFrame:
    """Maintain the most recently delivered version of each review."""
    job = LatestReviewsStream(spark, folder)
    return job.run(stream_table(spark, reviews, "reviews"), every)


def follow_watched_sets(
    spark: SparkSession,
    interactions: str,
    watched_sets: str,
    folder: str,
    *,
    every: str = ""
) -> DataFrame:
    """Incrementally update the support counts of watched business itemsets."""
    job = WatchedSetStream(
        spark, folder, read_parquet(spark, watched_sets, "watched_sets")
    )
    return job.run(stream_table(spark, interactions, "interactions"), every)


def follow_similar_businesses(
    spark: SparkSession,
    interactions: str,
    folder: str,
    *,
    threshold: float = 0.5,
    every: str = ""
) -> DataFrame:
    """Incrementally update the pairs of similar businesses."""
    job = SimilarBusinessesStream(spark, folder, threshold)
    return job.run(stream_table(spark, interactions, "interactions"), every)


def follow_user_links(
    spark: SparkSession,
    threshold: int,
    interactions: str,
    folder: str,
    *,
    every: str = ""
) -> DataFrame:
    """Incrementally update the edges of the user graph."""
    job = UserGraphStream(spark, folder, threshold)
    return job.run(stream_table(spark, interactions, "interactions"), every)


def follow_requests(
    spark: SparkSession, train: str, requests: str, folder: str, *, every: str = ""
) -> DataFrame:
    """Score each incoming prediction request once with an item-based model."""
    model = NeighbourhoodModel.fit(read_ratings(spark, train), "business")
    job = PredictionStream(spark, folder, model)
    return job.run(stream_table(spark, requests, "test_ratings"), every)
