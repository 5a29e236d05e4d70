"""Plans for rating prediction and recommendation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.jobs import recommend as jobs
from footfall.operators.concurrency import run_concurrently
from footfall.operators.joins import union_all
from footfall.operators.recommend import blend, density, pearson, ratings, top_lists
from footfall.operators.recommend.factors import FactorTrainer, search_parameters
from footfall.operators.recommend.methods import METHODS
from footfall.operators.recommend.neighbourhood import NeighbourhoodModel
from footfall.operators.recommend.top_scores import top_k_unrated
from footfall.operators.sets import build_memberships
from footfall.plans.arguments import job_paths
from footfall.scratch import new_scratch_path
from footfall.sources.data_folder import read_table

_PREDICTION_COLUMNS = ["request_id", "user_id", "business_id", "prediction"]


def predict_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating with the ALS model."""
    return _run_prediction_job(spark, data_dir, case=1).select(
        *_PREDICTION_COLUMNS, "cold"
    )


def predict_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating with user-based collaborative filtering."""
    return _run_prediction_job(spark, data_dir, case=2).select(*_PREDICTION_COLUMNS)


def predict_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating with item-based collaborative filtering."""
    return _run_prediction_job(spark, data_dir, case=3).select(*_PREDICTION_COLUMNS)


def predict_business_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each business's mean rating, as a baseline for the other recommenders."""
    predictions = ratings.predict_business_mean(
        _read_train_ratings(spark, data_dir), _read_test_ratings(spark, data_dir)
    )
    return ratings.fill_cold_starts(predictions).select(*_PREDICTION_COLUMNS, "cold")


def predict_from_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from item neighbours whose rater sets have Jaccard similarity >= 0.5."""
    model = NeighbourhoodModel.fit(_read_train_ratings(spark, data_dir), "business")
    predictions = ratings.fill_cold_starts(
        model.predict_from_similar(_read_test_ratings(spark, data_dir), 0.5)
    )
    return predictions.select("request_id", "n_neighbours", "prediction")


def blended_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings with a learned blend of three methods, including each method's prediction."""
    predictions = blend.blended_predictions(
        _read_train_ratings(spark, data_dir), _read_test_ratings(spark, data_dir)
    )
    return predictions.select(*_PREDICTION_COLUMNS, *METHODS)


def neighbourhood_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE of the user-based and item-based methods on the held-out ratings."""
    train, test = ratings.encode_ratings_and_requests(
        _read_train_ratings(spark, data_dir), _read_test_ratings(spark, data_dir)
    )

    def evaluate_method(method: str) -> DataFrame:
        predictions = ratings.fill_cold_starts(
            METHODS[f"{method}_based"](train).predict(test)
        )
        return ratings.prediction_errors(predictions, [f"'{method}' AS method"])

    return union_all(
        run_concurrently(
            spark, [partial(evaluate_method, "user"), partial(evaluate_method, "item")]
        )
    )


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ALS model and return its saved factor vectors."""
    return jobs.train_factors(spark, *job_paths(spark, data_dir, "train_ratings"))


def als_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the test ratings into a saved ALS model without retraining and return the updated model."""
    train_path, batch_path, model_path = job_paths(
        spark, data_dir, "train_ratings", "test_ratings"
    )
    jobs.train_factors(spark, train_path, model_path)
    return jobs.update_factors(
        spark, model_path, train_path, batch_path, new_scratch_path(spark, "updated")
    )


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-10 hit rates by popularity and by similarity against test ratings of 4+ stars."""
    train = ratings.drop_incomplete_ratings(_read_train_ratings(spark, data_dir))
    raters = build_memberships(train, "business_id", "user_id")
    targets = top_lists.build_relevant_targets(
        _read_test_ratings(spark, data_dir), raters, min_stars=4
    )
    methods = {"popular": top_lists.popular_lists, "similar": top_lists.similar_lists}

    def evaluate_method(method: str) -> DataFrame:
        recommendations = methods[method](raters, targets, 10)
        return top_lists.compute_ranking_metrics(recommendations, targets).select(
            lit(method).alias("method"), "*"
        )

    return union_all(
        run_concurrently(
            spark, [partial(evaluate_method, method) for method in methods]
        )
    )


def als_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated businesses by ALS score."""
    trainer = FactorTrainer(_read_train_ratings(spark, data_dir))
    return trainer.decode(
        top_k_unrated(trainer.fit(coded=True), trainer.coded_ratings, 10)
    )


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over ALS rank and regularization and return each trial's held-out RMSE."""
    trials = search_parameters(
        _read_train_ratings(spark, data_dir),
        _read_test_ratings(spark, data_dir),
        [2, 8],
        [0.1, 0.25, 0.5],
    )
    return trials.selectExpr(
        "rank AS n_factors",
        "int(round(100 * regularization)) AS reg_percent",
        "n_scored",
        "rmse",
        "best",
    )


def dense_id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous integer codes to all users and businesses in the training and test ratings."""
    return ratings.build_id_codes(
        _read_train_ratings(spark, data_dir), _read_test_ratings(spark, data_dir)
    )


def cold_start_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested users and businesses that are missing from the training data."""
    return ratings.cold_start_ids(
        _read_train_ratings(spark, data_dir), _read_test_ratings(spark, data_dir)
    )


def rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean rating and conflict count for each user and business."""
    return ratings.rating_profiles(_read_train_ratings(spark, data_dir))


def rating_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core number of each user and business in the rating graph."""
    return density.rating_core_numbers(_read_train_ratings(spark, data_dir))


def user_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between users with at least two co-rated businesses."""
    return _compute_pearson_weights(spark, data_dir, "user")


def business_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between businesses with at least two common raters."""
    return _compute_pearson_weights(spark, data_dir, "business")


def _read_train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_ratings")


def _read_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_ratings")


def _run_prediction_job(spark: SparkSession, data_dir: str, case: int) -> DataFrame:
    train_path, test_path, output_path = job_paths(
        spark, data_dir, "train_ratings", "test_ratings"
    )
    return jobs.predict_ratings(spark, train_path, test_path, case, output_path)


def _compute_pearson_weights(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    weights = pearson.compute_all_weights(
        pearson.build_rating_vectors(_read_train_ratings(spark, data_dir), kind)
    )
    return weights.withColumnsRenamed({"id_1": f"{kind}_id_1", "id_2": f"{kind}_id_2"})
