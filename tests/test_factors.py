import gc
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from footfall.operators.graph import paths
from footfall.operators.recommend import factors
from footfall.operators.recommend.factors import FactorModel, FactorTrainer
from footfall.operators.recommend.fold_in import fold_in
from footfall.operators.recommend.least_squares import run_als, init_factors
from footfall.operators.recommend.methods import METHODS
from footfall.operators.recommend.top_scores import top_k_unrated
from footfall.plans import recommend as plans
from footfall.scratch import materialize
from footfall.sources.tables import table_path
from tests.helpers import assert_same_rows, frame, measured_work, collect_rows


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def is_fitted(requests: pd.DataFrame, train: pd.DataFrame) -> pd.Series:
    return requests.user_id.isin(train.user_id) & requests.business_id.isin(
        train.business_id
    )


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.nanmean((predicted - actual) ** 2)))


@pytest.fixture(scope="module")
def train(sample_tables):
    return load(sample_tables, "train_ratings").dropna()


@pytest.fixture(scope="module")
def held_out(sample_tables):
    return load(sample_tables, "test_ratings").set_index("request_id")


def test_als_factors_approximately_minimize_loss(spark, sample_tables, train):
    vectors = (
        plans.als_factors(spark, sample_tables).toPandas().set_index(["kind", "id"])
    )
    x, y = (
        np.stack(vectors.factors[kind][train[f"{kind}_id"]])
        for kind in ("user", "business")
    )
    stars = train.stars.to_numpy()

    def loss(left: np.ndarray, right: np.ndarray) -> float:
        return (((left * right).sum(1) - stars) ** 2).sum() + 0.5 * (
            left**2 + right**2
        ).sum()

    for kind, fixed in [("user", y), ("business", x)]:
        optimal = np.empty_like(fixed)
        for entity_id, indices in train.groupby(f"{kind}_id").indices.items():
            assert vectors.n_rows[kind, entity_id] == len(indices)
            gram = fixed[indices].T @ fixed[indices] + 0.5 * len(indices) * np.eye(2)
            optimal[indices] = np.linalg.solve(gram, fixed[indices].T @ stars[indices])
        assert loss(optimal, fixed) > 0.99 * loss(x, y)
    assert rmse((x * y).sum(1), stars) < stars.std()


def test_als_predictions_outperform_mean_baseline(
    spark, sample_tables, train, held_out
):
    result = (
        plans.predict_als(spark, sample_tables)
        .toPandas()
        .set_index("request_id")
        .sort_index()
    )
    is_known = is_fitted(held_out, train)
    assert result.cold.equals(~is_known.sort_index())
    warm_predictions = result.prediction[~result.cold]
    assert np.allclose(result.prediction[result.cold], warm_predictions.mean())
    assert rmse(warm_predictions, held_out.stars) < rmse(
        train.stars.mean(), held_out.stars[is_known]
    )


def test_parameter_search_flags_lowest_rmse_as_best(
    spark, sample_tables, train, held_out
):
    trials = (
        plans.als_parameter_search(spark, sample_tables).toPandas().sort_values("rmse")
    )
    assert set(zip(trials.n_factors, trials.reg_percent)) == {
        (rank, percent) for rank in (2, 8) for percent in (10, 25, 50)
    }
    scored = held_out[is_fitted(held_out, train)]
    assert set(trials.n_scored) == {scored.stars.count()}
    assert list(trials.best) == [True, *[False] * 5]
    assert trials.rmse.min() < rmse(train.stars.mean(), scored.stars)


def test_recommendations_are_unrated_and_above_average(spark, sample_tables, train):
    recommendations = plans.als_top_recommendations(spark, sample_tables).toPandas()
    assert recommendations.groupby("user_id").size().to_dict() == dict.fromkeys(
        train.user_id, 10
    )
    assert recommendations.merge(train, on=["user_id", "business_id"]).empty
    assert (
        train.groupby("business_id").stars.mean()[recommendations.business_id].mean()
        > train.stars.mean()
    )


def test_top_k_unrated_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    businesses = {f"b{n}": rng.integers(-1, 6, 3).astype(float) for n in range(150)}
    users = {f"u{n}": rng.integers(-3, 4, 3).astype(float) for n in range(20)}
    users |= {"blank": np.zeros(3), "contrary": -np.ones(3), "sated": np.ones(3)}
    rated = {(u, b) for u in users for b in businesses if rng.random() < 0.2}
    rated |= {("sated", b) for b in list(businesses)[2:]}
    vectors = [
        (kind, entity_id, vector.tolist())
        for kind, vectors_by_id in [("user", users), ("business", businesses)]
        for entity_id, vector in vectors_by_id.items()
    ]
    schema = "kind string, id string, factors array<double>"
    model = FactorModel(spark.createDataFrame(vectors, schema), rank=3)

    expected = []
    for user, x in users.items():
        ranked = sorted(
            (-float(x @ y), b) for b, y in businesses.items() if (user, b) not in rated
        )
        expected += [
            (user, rank, b, -score) for rank, (score, b) in enumerate(ranked[:3], 1)
        ]
    ratings = frame(spark, [(*pair, 3.0) for pair in rated], "train_ratings")
    assert_same_rows(top_k_unrated(model, ratings, 3, page=4), expected)


def test_blend_outperforms_each_base_method(spark, sample_tables, held_out):
    result = (
        plans.blended_predictions(spark, sample_tables)
        .toPandas()
        .set_index("request_id")
    )
    assert sorted(result.index) == sorted(held_out.index)
    assert result.prediction.between(0, 5).all()
    best_base_rmse = min(rmse(result[method], held_out.stars) for method in METHODS)
    assert rmse(result.prediction, held_out.stars) < best_base_rmse


@pytest.mark.parametrize("plan", [plans.predict_als, plans.blended_predictions])
def test_returns_one_finite_prediction_per_edge_case_request(
    spark, awkward_tables, plan
):
    requests = load(awkward_tables, "test_ratings").drop(columns="stars")
    result = (
        plan(spark, awkward_tables)
        .toPandas()
        .sort_values("request_id", ignore_index=True)
    )
    assert result[requests.columns].equals(requests)
    assert np.isfinite(result.prediction).all()
    assert result.groupby(["user_id", "business_id"]).prediction.nunique().max() == 1


def test_fold_in_matches_hand_computed_example(spark):
    vectors = [
        ("user", "old", 1, 1.0),
        ("user", "idle", 1, 3.0),
        ("business", "known", 2, 1.0),
    ]
    vectors = frame(
        spark, vectors, "kind string, id string, n_rows bigint, factor double"
    )
    model = FactorModel(
        vectors.selectExpr("kind", "id", "n_rows", "array(factor) AS factors"), 1
    )
    train_rows = [("old", "known", 1.0), ("idle", "known", 5.0)]
    batch = [
        *[("old", "known", 4.0)] * 2,
        ("new", "known", 1.5),
        ("new", "opened", 4.0),
    ]
    batch += [
        ("idle", "opened", 5.0),
        ("stranger", "remote", 5.0),
        ("idle", "known", None),
    ]
    updated_model = fold_in(
        model, *(frame(spark, rows, "train_ratings") for rows in (train_rows, batch))
    )
    expected = [
        ("user", "old", "updated", 3, 2.0),
        ("user", "new", "added", 1, 1.0),
        ("user", "idle", "kept", 1, 3.0),
        ("business", "known", "kept", 2, 1.0),
        ("business", "opened", "added", 2, 19 / 11),
    ]
    assert_same_rows(
        updated_model.vectors.selectExpr("* EXCEPT (factors)", "factors[0]"), expected
    )


def test_folded_in_vectors_minimize_loss_on_their_ratings(
    spark, sample_tables, train, held_out
):
    vectors = (
        plans.als_fold_in(spark, sample_tables).toPandas().set_index(["kind", "id"])
    )
    batch = held_out.dropna()
    is_known_business = batch.business_id.isin(train.business_id)
    user_ratings = pd.concat(
        [
            train[train.user_id.isin(batch[is_known_business].user_id)],
            batch[is_known_business],
        ]
    )
    business_ratings = batch[
        ~is_known_business & batch.user_id.isin(vectors.factors["user"].index)
    ]
    sides = [("user", "business", user_ratings), ("business", "user", business_ratings)]
    for kind, fixed_kind, ratings in sides:
        changed = vectors.loc[kind].query("outcome != 'kept'")
        assert set(changed.index) == set(ratings[f"{kind}_id"]) != set()
        for entity_id, rows in ratings.groupby(f"{kind}_id"):
            fixed_factors = np.stack(
                vectors.factors[fixed_kind][rows[f"{fixed_kind}_id"]]
            )
            entity = changed.loc[entity_id]
            residuals = fixed_factors @ entity.factors - rows.stars.to_numpy()
            gradient = residuals @ fixed_factors + 0.5 * entity.n_rows * np.array(
                entity.factors
            )
            assert gradient == pytest.approx(0, abs=1e-8)


def test_unreferenced_fit_checkpoints_are_cleaned_up(spark):
    ratings = frame(spark, [("u", "a", 4.0), ("v", "a", 2.0)], "train_ratings")
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    model = FactorTrainer(ratings).fit(iterations=10)
    deadline = time.monotonic() + 20
    while (
        set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
        and time.monotonic() < deadline
    ):
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints
    assert model.vectors.count() == 3


def test_run_als_matches_per_vertex_least_squares(spark, monkeypatch, scalable_steps):
    monkeypatch.setattr(paths, "SLICE_ARCS", 20)
    rng, n, rank = np.random.default_rng(3), 300, 3
    businesses = np.where(np.arange(n) % 3, rng.integers(100, 130, n), 99)
    ratings = pd.DataFrame({"src": rng.integers(0, 60, n), "dst": businesses})
    ratings["stars"] = rng.integers(2, 11, n) / 2
    edges = materialize(spark.createDataFrame(ratings))
    initial_factors = init_factors(
        edges.selectExpr("src AS vertex").distinct(), rank, seed=-1
    )
    expected = dict(collect_rows(initial_factors))
    for solved_col, fixed_col in [("dst", "src"), ("src", "dst")] * 2:
        for vertex, rows in ratings.groupby(solved_col):
            fixed_factors = np.array(
                [expected[neighbour] for neighbour in rows[fixed_col]]
            )
            gram = fixed_factors.T @ fixed_factors + 0.2 * len(rows) * np.eye(rank)
            expected[vertex] = np.linalg.solve(
                gram, rows.stars.to_numpy() @ fixed_factors
            )
    result = sorted(
        collect_rows(
            run_als(edges, initial_factors, rank, iterations=2, regularization=0.2)
        )
    )
    assert result == [
        (vertex, pytest.approx(vector)) for vertex, vector in sorted(expected.items())
    ]
    with pytest.raises(ValueError, match="not 0"):
        run_als(edges, initial_factors, rank, iterations=0, regularization=0.2)


@pytest.mark.parametrize("limit", ["MLLIB_RATINGS_PER_ID", "MLLIB_IDS"])
def test_falls_back_to_aggregation_based_als_above_mllib_limits(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(factors, limit, 100)
    monkeypatch.delattr(factors, "ALS")
    n = 300_000
    id_exprs = "id % 499 AS user_id", "if(id % 3 = 0, 0, id % 50) AS business_id"
    pairs = spark.range(n).selectExpr(*id_exprs)
    ratings = pairs.selectExpr(
        "*", "(1 + user_id % 3) * (1 + business_id / 100) AS stars"
    )
    trainer = FactorTrainer(ratings)
    with measured_work(spark) as metrics:
        model = trainer.fit(rank=1, iterations=2, regularization=1e-6)
    error_stats = model.predict(ratings).selectExpr(
        "count(prediction)", "max(abs(prediction - stars))"
    )
    assert collect_rows(error_stats) == [(n, pytest.approx(0, abs=0.01))]
    # Each rating is shuffled once by user and once by business; iterations do not reshuffle it.
    assert 0 < metrics.shuffled < 2.5 * n


def test_concurrent_trials_share_cpu_cores(spark, monkeypatch):
    monkeypatch.setattr(factors, "_BLOCK_RATINGS", (1, 1000))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    recorded_params, original_als = [], factors.ALS

    def record_params(**kwargs):
        recorded_params.append(
            (kwargs["numUserBlocks"], kwargs["numItemBlocks"], kwargs["maxIter"])
        )
        return original_als(**kwargs)

    monkeypatch.setattr(factors, "ALS", record_params)
    rows = [(f"u{n % 5}", f"b{n % 7}", 1.0 + n % 4) for n in range(30)]
    ratings = frame(spark, rows, "train_ratings")
    trials = factors.search_parameters(ratings, ratings, [2], [0.1, 0.5])
    assert_same_rows(trials.select("n_scored", "best"), [(30, True), (30, False)])
    assert recorded_params == [(2, 2, 20)] * 2
