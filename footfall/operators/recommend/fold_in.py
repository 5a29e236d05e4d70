"""Incrementally update a latent-factor model with new ratings, without retraining."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from footfall.operators.joins import lookup
from footfall.operators.recommend.factors import FactorModel
from footfall.operators.recommend.least_squares import ridge_solution
from footfall.operators.recommend.ratings import drop_incomplete_ratings
from footfall.scratch import materialize


def fold_in(
    model: FactorModel, train: DataFrame, batch: DataFrame, regularization: float = 0.5
) -> FactorModel:
    """Fold a ``batch`` of new ratings into a model that was fitted on ``train``.

    First, users who rate a known business in the batch are refitted on all their ratings of known
    businesses. Then new businesses are fitted on their ratings from users who now have a vector.
    Each vector's ``outcome`` is ``added``, ``updated`` or ``kept``. Rows containing a null are
    ignored, and ratings are not deduplicated.
    """
    model = replace(model, vectors=model.vectors.withColumn("outcome", lit("kept")))
    batch = materialize(drop_incomplete_ratings(batch))
    known_businesses = model.side("business")
    affected_users = (
        lookup(batch, known_businesses, "business_id", "semi")
        .select("user_id")
        .distinct()
    )
    prior_ratings = lookup(
        drop_incomplete_ratings(train), affected_users, "user_id", "semi"
    )
    model = _refit_factors(
        model, prior_ratings.union(batch), "user", "business", regularization
    )
    new_business_ratings = lookup(batch, known_businesses, "business_id", "anti")
    return _refit_factors(
        model, new_business_ratings, "business", "user", regularization
    )


def _refit_factors(
    model: FactorModel,
    ratings: DataFrame,
    kind: str,
    fixed_kind: str,
    regularization: float,
) -> FactorModel:
    """Solve a ridge regression per id of ``kind``, holding the ``fixed_kind`` factors constant.

    The normal equations are sums, so a hot key's ratings are never collected in a single task.
    """
    solution = ridge_solution(f"{fixed_kind}_factors", model.rank, regularization)
    new_factors = (
        lookup(ratings, model.side(fixed_kind), f"{fixed_kind}_id")
        .groupBy(lit(kind).alias("kind"), col(f"{kind}_id").alias("id"))
        .agg(count("*").alias("n_fitted"), solution.alias("fitted"))
    )
    vectors = model.vectors.join(new_factors, ["kind", "id"], "full").selectExpr(
        "kind",
        "id",
        "if(fitted IS NULL, outcome, if(factors IS NULL, 'added', 'updated')) AS outcome",
        "coalesce(n_fitted, n_rows) AS n_rows",
        "coalesce(fitted, factors) AS factors",
    )
    return replace(model, vectors=materialize(vectors))
