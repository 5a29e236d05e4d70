"""Plans for ingesting raw files and upserting new ratings."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import ingest as jobs
from footfall.plans.arguments import job_paths
from footfall.scratch import new_scratch_path
from footfall.sources.readers import REVIEW_FIELDS


def load_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw review line into an ``accepted`` flag and, if accepted, its typed fields."""
    lines = jobs.load_reviews(spark, *job_paths(spark, data_dir, "review_lines"))
    return lines.selectExpr("line_id", "status = 'ok' AS accepted", *REVIEW_FIELDS)


def load_rating_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the rating files as a header, a typed rating or a rejected line."""
    lines = jobs.load_ratings(spark, *job_paths(spark, data_dir, "csv_lines"))
    return lines.select("line_id", "status", "user_id", "business_id", "stars")


def load_interaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and business IDs from every valid line of the CSV files."""
    lines = jobs.load_interactions(spark, *job_paths(spark, data_dir, "csv_lines"))
    return lines.filter("status = 'ok'").select(
        "line_id", "file_name", "user_id", "business_id"
    )


def state_averages_from_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states from raw JSON dumps, quarantining malformed lines."""
    paths = job_paths(spark, data_dir, "review_lines", "business_lines")
    return jobs.rank_states_leniently(
        spark, *paths, new_scratch_path(spark, "quarantine")
    )


def merge_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the test ratings into the training matrix and return all rows with their outcome."""
    train_path, batch_path, matrix_path = job_paths(
        spark, data_dir, "train_ratings", "test_ratings"
    )
    jobs.upsert_ratings(spark, train_path, matrix_path)
    return jobs.upsert_ratings(spark, batch_path, matrix_path)
