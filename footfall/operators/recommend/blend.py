"""Blend the latent-factor, user-based and item-based predictions with learned weights."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from footfall.operators.concurrency import run_concurrently
from footfall.operators.joins import lookup, union_all
from footfall.operators.recommend.methods import METHODS
from footfall.operators.recommend.neighbourhood import HIGHEST, LOWEST
from footfall.operators.recommend.ratings import (
    RATING_KEY,
    drop_incomplete_ratings,
    fill_cold_starts,
)
from footfall.scratch import materialize

# One in this many user-business pairs is held out from training to fit the blend weights.
_FOLDS = 10
# Strength of the regularization towards equal weights, roughly as a number of ratings.
_PRIOR_RATINGS = 5


def blended_predictions(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each method's prediction and the blended ``prediction`` to every request.

    The weights are learned from the training ratings only. The requests are scored by
    models fitted on the full training set.
    """
    weights, predictions = run_concurrently(
        train.sparkSession,
        [
            partial(learn_weights, train),
            partial(predict_by_each_method, train, requests),
        ],
    )
    blend = sum(
        (col(name) * weights[name] for name in METHODS), lit(weights["intercept"])
    )
    # If a method could not score any request, fall back to the other methods.
    blend = coalesce(blend, *METHODS)
    clamped = least(greatest(blend, lit(LOWEST)), lit(HIGHEST))
    return predictions.withColumn("prediction", when(blend.isNotNull(), clamped))


def learn_weights(train: DataFrame) -> dict[str, float]:
    """Fit the ``intercept`` and one weight per method by ridge regression on held-out pairs."""
    ratings = drop_incomplete_ratings(train)
    is_holdout = pmod(xxhash64(*RATING_KEY), _FOLDS) == 0
    examples = predict_by_each_method(
        ratings.filter(~is_holdout), ratings.filter(is_holdout)
    ).dropna()

    # The normal equations reduce to one row of sums, regardless of the number of examples.
    features = ["1D", *METHODS]
    sums = examples.selectExpr(
        *(
            f"coalesce(sum({left} * {right}), 0D)"
            for left in features
            for right in [*features, "stars"]
        )
    ).first()
    equations = np.array(sums).reshape(len(features), -1)
    prior_weights = np.array([0, *(1 / len(METHODS) for _ in METHODS)])
    solution = np.linalg.solve(
        equations[:, :-1] + _PRIOR_RATINGS * np.eye(len(features)),
        equations[:, -1] + _PRIOR_RATINGS * prior_weights,
    )
    return dict(zip(["intercept", *METHODS], solution.tolist()))


def predict_by_each_method(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Add one prediction column per method, with cold starts filled."""
    # A struct join key is never null, so requests with a null id still match their predictions.
    pair_key = struct(*RATING_KEY).alias("pair")
    distinct_requests = materialize(requests.select(*RATING_KEY).distinct())

    def fit_and_predict(name: str) -> DataFrame:
        predictions = fill_cold_starts(METHODS[name](train).predict(distinct_requests))
        return predictions.select(pair_key, lit(name).alias("method"), "prediction")

    jobs = [partial(fit_and_predict, name) for name in METHODS]
    all_predictions = union_all(run_concurrently(train.sparkSession, jobs))
    pivoted = (
        all_predictions.groupBy("pair").pivot("method", list(METHODS)).max("prediction")
    )
    return lookup(requests.select("*", pair_key), pivoted, "pair").drop("pair")
