"""Jobs that ingest raw files into typed tables and quarantine invalid records.

Each load job parses every line once and writes it once, as Parquet. The ``status=ok``
partition is the typed table. The ``status=rejected`` partition is the quarantine, which
holds the invalid lines verbatim with their file name and line number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from footfall.operators import states
from footfall.operators.recommend.ratings import (
    RATING_KEY,
    merge_ratings,
    build_rating_matrix,
)
from footfall.scratch import materialize
from footfall.sources import raw_lines, reports
from footfall.sources.committed import KeyedTable
from footfall.sources.readers import (
    BUSINESS_FIELDS,
    REVIEW_FIELDS,
    read_lines,
    read_ratings,
)
from footfall.sources.tables import SCHEMAS


def load_reviews(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Load reviews from JSON Lines into a typed table, quarantining invalid lines."""
    return _write_and_reload(
        raw_lines.parse_json_lines(read_lines(spark, lines), REVIEW_FIELDS), output
    )


def load_ratings(
    spark: SparkSession, lines: str, output: str, *, prefix: str = "ratings"
) -> DataFrame:
    """Load the rating CSV files whose names start with a prefix, quarantining invalid lines."""
    rating_lines = read_lines(spark, lines).filter(col("file_name").startswith(prefix))
    return _write_and_reload(raw_lines.parse_rating_lines(rating_lines), output)


def load_interactions(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Load user-business pairs from CSV files, quarantining invalid lines."""
    return _write_and_reload(
        raw_lines.parse_visit_lines(read_lines(spark, lines)), output
    )


def rank_states_leniently(
    spark: SparkSession, reviews: str, businesses: str, output: str, quarantine: str
) -> DataFrame:
    """Rank states by average rating, quarantining invalid input lines instead of failing."""

    def parse_and_quarantine(name: str, path: str, fields: dict[str, str]) -> DataFrame:
        parsed_df = materialize(
            _drop_valid_raw_text(
                raw_lines.parse_json_lines(read_lines(spark, path), fields)
            )
        )
        rejected_df = parsed_df.filter("status = 'rejected'").select(
            *raw_lines.LINE_COLUMNS
        )
        rejected_df.write.parquet(f"{quarantine}/{name}")
        return parsed_df.filter("status = 'ok'")

    reviews_df = parse_and_quarantine(
        "reviews", reviews, {"business_id": "string", "stars": "double"}
    )
    businesses_df = parse_and_quarantine("businesses", businesses, BUSINESS_FIELDS)
    ranking = materialize(states.compute_state_averages(reviews_df, businesses_df))
    reports.write_state_averages(ranking, output)
    return ranking


def upsert_ratings(spark: SparkSession, ratings: str, table: str) -> DataFrame:
    """Idempotently upsert a batch of ratings into the stored rating matrix.

    Only the batch is written. Returns every user-business pair with its merge outcome.
    """
    rating_table = get_rating_table(spark, table)
    batch_df = read_ratings(spark, ratings)
    version = rating_table.next_version()
    rating_table.commit(version, build_rating_matrix(batch_df))
    return merge_ratings(rating_table.read(before=version), batch_df)


def get_rating_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the stored rating matrix, keyed by user and business."""
    return KeyedTable(spark, path, SCHEMAS["train_ratings"], RATING_KEY)


def _write_and_reload(parsed_df: DataFrame, output: str) -> DataFrame:
    _drop_valid_raw_text(parsed_df).write.partitionBy("status").parquet(output)
    return parsed_df.sparkSession.read.schema(parsed_df.schema).parquet(output)


def _drop_valid_raw_text(parsed_df: DataFrame) -> DataFrame:
    """Null out the raw text of all but the rejected lines."""
    return parsed_df.withColumn("line", expr("if(status = 'rejected', line, NULL)"))
