"""Jobs that train and apply recommendation models using a CSV of ratings."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.recommend.blend import blended_predictions
from footfall.operators.recommend.density import rating_core
from footfall.operators.recommend.factors import FactorModel, FactorTrainer
from footfall.operators.recommend.fold_in import fold_in
from footfall.operators.recommend.methods import METHODS
from footfall.operators.recommend.ratings import fill_cold_starts
from footfall.sources import reports
from footfall.sources.readers import read_ratings, read_requests
from footfall.sources.tables import write_table

CASES = {1: "latent_factor", 2: "user_based", 3: "item_based"}


def predict_ratings(
    spark: SparkSession, train: str, test: str, case: int, output: str
) -> DataFrame:
    """Predict ratings with a latent-factor (case 1), user-based (2) or item-based (3) model."""
    if case not in CASES:
        raise ValueError(f"The case must be one of {list(CASES)}, not {case}.")
    model = METHODS[CASES[case]](read_ratings(spark, train))
    return _write_predictions(model.predict(read_requests(spark, test)), output)


def predict_blended(
    spark: SparkSession, train: str, test: str, output: str
) -> DataFrame:
    """Predict ratings with a learned blend of all three methods."""
    predictions = blended_predictions(
        read_ratings(spark, train), read_requests(spark, test)
    )
    return _write_predictions(predictions, output)


def train_factors(
    spark: SparkSession,
    train: str,
    model: str,
    *,
    rank: int = 2,
    iterations: int = 20,
    regularization: float = 0.5,
) -> DataFrame:
    """Fit a latent-factor model and save it for later scoring."""
    fitted_model = FactorTrainer(read_ratings(spark, train)).fit(
        rank, iterations, regularization
    )
    return fitted_model.save(model).vectors


def update_factors(
    spark: SparkSession,
    model: str,
    train: str,
    batch: str,
    updated: str,
    *,
    regularization: float = 0.5,
) -> DataFrame:
    """Fold a batch of new ratings into a saved model and save the result as a new model."""
    rating_dfs = read_ratings(spark, train), read_ratings(spark, batch)
    return (
        fold_in(FactorModel.load(spark, model), *rating_dfs, regularization)
        .save(updated)
        .vectors
    )


def predict_from_factors(
    spark: SparkSession, model: str, test: str, output: str
) -> DataFrame:
    """Predict ratings with a saved latent-factor model."""
    return _write_predictions(
        FactorModel.load(spark, model).predict(read_requests(spark, test)), output
    )


def keep_dense_ratings(
    spark: SparkSession, min_ratings: int, train: str, table: str
) -> DataFrame:
    """Write the k-core of the ratings, where every user and business has at least k ratings."""
    return write_table(rating_core(read_ratings(spark, train), min_ratings), table)


def _write_predictions(predictions: DataFrame, output: str) -> DataFrame:
    filled_predictions = fill_cold_starts(predictions)
    reports.write_predictions(filled_predictions, output)
    return filled_predictions
