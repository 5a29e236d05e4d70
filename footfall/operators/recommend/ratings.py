"""Prepare ratings and requests for the recommenders, and evaluate prediction error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr, isnull, lit

from footfall.operators.codes import IdEncoding
from footfall.operators.joins import lookup
from footfall.operators.kinds import stack_by_kind
from footfall.operators.ranking import with_dense_codes
from footfall.scratch import materialize, materialize_with_metric

RATING_KEY = ["user_id", "business_id"]


def drop_incomplete_ratings(ratings: DataFrame) -> DataFrame:
    """The ``user_id, business_id, stars`` rows without a null, repeats included."""
    return ratings.select(*RATING_KEY, "stars").filter(
        "user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL"
    )


def build_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings by user and business, keeping the highest."""
    return (
        drop_incomplete_ratings(ratings)
        .groupBy(*RATING_KEY)
        .agg(F.max("stars").alias("stars"))
    )


def rating_profiles(ratings: DataFrame) -> DataFrame:
    """Return the rating count, mean rating and conflict count for each user and business."""
    pairs = (
        drop_incomplete_ratings(ratings)
        .groupBy(*RATING_KEY)
        .agg(F.max("stars").alias("highest"), F.min("stars").alias("lowest"))
    )
    return (
        stack_by_kind(pairs, "highest", "lowest")
        .groupBy("kind", "id")
        .agg(
            expr("count(*) AS n_ratings"),
            expr("avg(highest) AS mean_stars"),
            expr("count_if(lowest < highest) AS n_conflicts"),
        )
    )


def build_id_codes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return ``kind, id, code, in_train, in_test`` for every user and business in either table."""
    ids = (
        stack_by_kind(train, "true AS training")
        .union(stack_by_kind(test, "false AS training"))
        .filter("id IS NOT NULL")
        .groupBy("kind", "id")
        .agg(
            expr("bool_or(training) AS in_train"),
            expr("bool_or(NOT training) AS in_test"),
        )
    )
    return with_dense_codes(ids, "id", by=["kind"]).select(
        "kind", "id", "code", "in_train", "in_test"
    )


def encode_ratings_and_requests(
    train: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the complete ratings and all requests with integer ids, for reuse across models.

    A requested id with no ratings is encoded as null, which models also treat as unknown.
    """
    valid_df = encoded_df = drop_incomplete_ratings(train)
    for column in RATING_KEY:
        encoding = IdEncoding.of(valid_df, column)
        encoded_df = encoding.encode(encoded_df, column)
        requests = encoding.encode(requests, column, how="left")
    return materialize(encoded_df), materialize(requests)


def cold_start_ids(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Return requested users and businesses that have no ratings, with their request counts."""
    known_ids = (
        stack_by_kind(drop_incomplete_ratings(train)).select("kind", "id").distinct()
    )
    cold_requests = lookup(
        stack_by_kind(requests).filter("id IS NOT NULL"),
        known_ids,
        ["kind", "id"],
        "left_anti",
    )
    known_partners = known_ids.selectExpr(
        "if(kind = 'user', 'business', 'user') AS kind",
        "id AS partner",
        "true AS known",
    )
    return (
        lookup(cold_requests, known_partners, ["kind", "partner"], "left")
        .groupBy("kind", "id")
        .agg(count("*").alias("n_requests"), count("known").alias("n_partner_known"))
    )


def merge_ratings(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``existing`` and return the ratings with each pair's ``outcome``."""
    outcome_expr = """
        CASE WHEN old IS NULL THEN 'inserted' WHEN new <> old THEN 'updated' ELSE 'unchanged' END
    """
    old_df = drop_incomplete_ratings(existing).withColumnRenamed("stars", "old")
    new_df = drop_incomplete_ratings(batch).withColumnRenamed("stars", "new")
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*RATING_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .selectExpr(
            *RATING_KEY, "coalesce(new, old) AS stars", f"{outcome_expr} AS outcome"
        )
    )


def predict_business_mean(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the business's mean rating as a baseline ``prediction``; null if it has no ratings."""
    means = (
        build_rating_matrix(train)
        .groupBy("business_id")
        .agg(avg("stars").alias("prediction"))
    )
    return lookup(requests, means, "business_id", "left")


def fill_cold_starts(predictions: DataFrame) -> DataFrame:
    """Impute each null ``prediction`` with the mean prediction and flag the row as ``cold``."""
    materialized, mean_prediction = materialize_with_metric(
        predictions, "avg(prediction)"
    )
    return materialized.withColumns(
        {
            "prediction": coalesce("prediction", lit(mean_prediction)),
            "cold": isnull("prediction"),
        }
    )


def prediction_errors(
    predictions: DataFrame, label_exprs: Sequence[str] = ()
) -> DataFrame:
    """Return one row of ``n_scored, rmse, mae`` over rows with ``stars`` and a ``prediction``.

    ``label_exprs`` are constant SQL expressions to prepend as columns.
    """
    return predictions.selectExpr(
        *label_exprs,
        "count(prediction - stars) AS n_scored",
        "sqrt(avg(pow(prediction - stars, 2))) AS rmse",
        "avg(abs(prediction - stars)) AS mae",
    )
