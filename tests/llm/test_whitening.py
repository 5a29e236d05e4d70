import math

import numpy as np
import pytest

from footfall.cli import main
from footfall.llm import plans, whitening
from footfall.llm.jobs import JOBS
from footfall.llm.kernels.eigenvectors import (
    compute_eigenpairs,
    estimate_eigenvectors,
    refine_eigenvectors,
)
from footfall.llm.tables import SCHEMAS, read_corpus_table
from footfall.llm.whitening import WhiteningModel
from tests.helpers import assert_same_rows, frame, collect_rows
from tests.llm.corpus import with_conflicting_columns, write_corpus

SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "graded": np.geomspace(1e-9, 1, 40),
    "clusters": np.repeat([1.0, 2, 3, 4], 10) + 1e-9 * np.arange(40),
    "clusters in clusters": np.append(
        1 + np.repeat([0, 1e-7], 5) + 1e-12 * np.arange(10), 2
    ),
    "one cluster": 1 + 1e-10 * np.arange(40),
    "gaps of every width": 1 + np.geomspace(1e-14, 1, 200),
    "multiple": np.repeat([0.0, 1, 5], 7),
    "huge": 1e200 * np.arange(1, 9),
    "tiny": 1e-200 * np.arange(1, 9),
    "zero": np.zeros(3),
    "single": np.array([3.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = (basis * eigenvalues) @ basis.T
    return (matrix + matrix.T) / 2, basis


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_reach_double_precision(name):
    spectrum = SPECTRA[name]
    (matrix, basis), spectral_norm = make_matrix_with_spectrum(spectrum), spectrum.max()
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    assert np.abs(eigenvalues - spectrum[::-1]).max() <= 1e-14 * spectral_norm
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-14
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-14 * spectral_norm
    )
    # An eigenvector's component along another is bounded by rounding error divided by their eigengap.
    gaps = np.abs(spectrum[:, None] - spectrum[::-1])
    assert (np.abs(basis.T @ eigenvectors) * gaps).max() <= 1e-14 * spectral_norm


def test_refinement_converges_quadratically_from_single_precision_estimate():
    matrix, basis = make_matrix_with_spectrum(SPECTRA["spread"])
    estimate = estimate_eigenvectors(matrix)
    refined, clusters = refine_eigenvectors(matrix, estimate.astype(float))
    error_before, error_after = (
        np.abs(np.abs(basis.T @ x) - np.eye(40)).max() for x in (estimate, refined)
    )
    assert estimate.dtype == np.float32 and not clusters
    assert 1e-8 < error_before < 1e-4 and error_after < 10 * error_before**2


def test_clusters_eigenvalues_indistinguishable_in_single_precision():
    matrix, _ = make_matrix_with_spectrum(SPECTRA["clusters"])
    _, clusters = refine_eigenvectors(
        matrix, estimate_eigenvectors(matrix).astype(float)
    )
    assert [len(cluster) for cluster in clusters] == [10] * 4


def brute_force_whitening(rows: list[tuple]) -> list[tuple]:
    quantized = [
        (vec_id, tuple(math.floor(64 * entry) + 1_000_000 for entry in vector))
        for vec_id, vector in rows
        if vector
        and all(entry is not None and math.isfinite(entry) for entry in vector)
    ]
    points = np.array(sorted({x for _, x in quantized}))
    n, sums = len(points), points.sum(axis=0)
    centred = (n * points - sums) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    expected = []
    for component, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[::-1][:16], eigenvectors.T[::-1]), 1
    ):
        eigenvector = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        for vec_id, x in quantized if eigenvalue > 1e-9 else []:
            scaled = n * np.array(x) - sums
            whitened = float(scaled / n @ eigenvector / math.sqrt(eigenvalue))
            metrics = float(eigenvalue / eigenvalues.sum()), 0.0
            expected.append(
                (vec_id, component, n, int(scaled @ scaled), whitened, *metrics)
            )
    return expected


def test_plan_matches_brute_force_on_sample_table(spark, sample_tables):
    rows = collect_rows(read_corpus_table(spark, sample_tables, "embeddings"))
    assert_same_rows(
        plans.whitened_embeddings(spark, sample_tables), brute_force_whitening(rows)
    )


@pytest.mark.parametrize("n_points", [1, 5, 60])
def test_plan_deduplicates_before_fitting_and_drops_invalid_vectors(
    spark, tmp_path, n_points
):
    vectors = np.random.default_rng(1).normal(size=(n_points, 20)).tolist()
    invalid_vectors = [
        None,
        [],
        *([entry, *vectors[0][1:]] for entry in (None, math.nan, -math.inf)),
    ]
    rows = [
        *enumerate(vectors + invalid_vectors + [vectors[0]] * 30),
        (None, vectors[-1]),
    ]
    whitened_df = plans.whitened_embeddings(
        spark, write_corpus(tmp_path, {"embeddings": rows})
    )
    assert_same_rows(whitened_df, brute_force_whitening(rows))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, [0.0, 7.0]),
        (2, [4.0, 7.0]),
        (3, None),
        (4, [1.0]),
        (5, [math.inf, 1.0]),
    ]
    df = frame(spark, rows * 2, SCHEMAS["embeddings"]).repartition(3)
    df = with_conflicting_columns(df, "vector", "whitened", "pos", "col")
    model = WhiteningModel.fit(df)
    assert (model.n, model.sums, model.explained) == (4, [8, 28], [1.0])
    assert model.with_whitened(df).columns == df.columns
    expected = [(1, [-1.0]), (2, [1.0]), (3, None), (4, None), (5, None)]
    assert_same_rows(model.with_whitened(df).select("vec_id", "whitened"), expected * 2)
    assert model.identity_error(df) == 0
    assert model.identity_error(df.filter("vec_id = 1")) == 1
    assert math.isnan(model.identity_error(df.filter("vec_id > 2")))


def test_preserves_precision_for_vectors_with_large_offset(spark):
    offset = 2**52
    df = spark.range(3).selectExpr(
        f"array({offset} + id * id, -{offset}L) AS embedding"
    )
    model = WhiteningModel.fit(df)
    whitened_df = model.with_whitened(df).select(
        "whitened", model.scaled_deviation("embedding")
    )
    assert collect_rows(whitened_df) == [
        ([pytest.approx(scaled / math.sqrt(26), rel=1e-14)], scaled**2)
        for scaled in (-5, -2, 7)
    ]


def test_scaled_deviation_is_null_on_long_overflow(spark):
    df = spark.range(2).selectExpr(f"array(id * {2**40}) AS embedding")
    deviations_df = df.select(WhiteningModel.fit(df).scaled_deviation("embedding"))
    assert collect_rows(deviations_df) == [(None,), (None,)]


def test_fit_rejects_covariance_too_large_for_driver(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSION", 2)
    with pytest.raises(ValueError, match="not 3"):
        WhiteningModel.fit(frame(spark, [(1, [1.0, 2.0, 3.0])], SCHEMAS["embeddings"]))


@pytest.mark.parametrize("n_vectors", [0, 1, 30])
def test_saved_model_matches_fitted_model_on_new_vectors(spark, tmp_path, n_vectors):
    vectors = np.random.default_rng(2).normal(size=(n_vectors + 3, 5)).tolist()
    for name, rows in {
        "first": vectors[3:],
        "later": [*vectors[:3], None, [1.0]],
    }.items():
        frame(spark, enumerate(rows), SCHEMAS["embeddings"]).write.parquet(
            f"{tmp_path}/{name}"
        )
    train_path, test_path, model_path, output_path = (
        f"{tmp_path}/{name}" for name in ("first", "later", "model", "out")
    )
    main(["fit-whitening", "--components", "3", train_path, model_path], JOBS)
    main(["apply-whitening", model_path, test_path, output_path], JOBS)
    fitted_model = WhiteningModel.fit(spark.read.parquet(train_path), n_components=3)
    expected = collect_rows(
        fitted_model.with_whitened(spark.read.parquet(test_path)).orderBy("vec_id")
    )
    assert collect_rows(spark.read.parquet(output_path).orderBy("vec_id")) == [
        (*row, whitened and pytest.approx(whitened, abs=1e-12))
        for *row, whitened in expected
    ]


def test_save_load_round_trip_is_lossless(spark, tmp_path):
    model = WhiteningModel.fit(
        spark.range(9).selectExpr(f"array({2**52} + id * id, id) AS embedding")
    )
    model.save(spark, str(tmp_path))
    np.testing.assert_equal(
        vars(WhiteningModel.load(spark, str(tmp_path))), vars(model)
    )
