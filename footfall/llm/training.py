"""Shared training utilities for the classifiers: folds, bounded sampling and calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    exp,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from footfall.operators.joins import broadcast_if_small, lookup, materialize_join_side
from footfall.scratch import materialize, materialize_with_metric

_HASH_RANGE = 1 << 52
_L2_PENALTY = 1e-3


def in_fold(doc_id: Column | str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` is ``fold``; false if null."""
    column = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(column.cast("string")) % n_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, n_rows: int, sample_size: int, key: str) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``key`` hash, out of ``n_rows`` input rows.

    A map-side filter keeps only about twice that many rows, so the sort is bounded too.
    """
    key_hash = _sample_hash(key)
    return (
        df.filter(_is_sample_candidate(key_hash, sample_size, max(n_rows, 1)))
        .orderBy(key_hash, key)
        .limit(sample_size)
    )


def sample_texts(df: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Materialize a sample of distinct ``label, text`` rows, shuffling only the sampled texts.

    ``max_bytes`` is split equally between the labels. Each label's texts are selected in hash
    order, without truncation, until it has ``max_texts`` or the next would exceed its byte budget.
    A text that exceeds the budget on its own is skipped.
    """
    key_cols = ["label", "draw", "bytes"]
    hashed = df.withColumns(
        {"draw": _sample_hash("text"), "bytes": octet_length("text")}
    )
    keys = materialize(hashed.select(key_cols).distinct())
    label_counts, n_labels = materialize_with_metric(keys.groupBy("label").count())
    bytes_per_label = max_bytes // max(n_labels, 1)
    running_window = Window.partitionBy("label").orderBy("draw", "bytes")
    within_budget = (count("*").over(running_window) <= max_texts) & (
        F.sum("bytes").over(running_window) <= bytes_per_label
    )
    sampled_keys = (
        lookup(
            keys.filter(col("bytes") <= bytes_per_label),
            broadcast_if_small(label_counts, n_labels),
            "label",
        )
        .filter(_is_sample_candidate(col("draw"), max_texts, col("count")))
        .withColumn("fits", within_budget)
        .filter("fits")
    )
    sampled = lookup(
        hashed, materialize_join_side(sampled_keys.select(key_cols)), key_cols, "semi"
    )
    return materialize(sampled.select("label", "text").distinct())


def fit_logistic(features: np.ndarray, is_positive: np.ndarray) -> list[float]:
    """Fit a logistic regression's intercept and slopes. With no samples, it always predicts 0.5."""
    return fit_slopes(np.column_stack([np.ones(len(features)), features]), is_positive)


def fit_slopes(
    design_matrix: np.ndarray, is_positive: np.ndarray, intercept: float = 0.0
) -> list[float]:
    """Fit the slopes of a logistic regression with a fixed intercept, following Platt (1999).

    The targets are smoothed towards 0.5, so the weights stay finite on separable data.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(weights: np.ndarray) -> float:
        logits = intercept + design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -intercept - design_matrix @ weights))
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (targets - probs) - _L2_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights.tolist()


def predict_logistic(weights: list[float], *features: Column) -> Column:
    """Return the predicted probability as a column, given weights from :func:`fit_logistic`."""
    intercept, *slopes = weights
    logit = sum(
        (slope * x for slope, x in zip(slopes, features, strict=True)), lit(intercept)
    )
    return 1 / (1 + exp(-logit))


def _sample_hash(key: str) -> Column:
    return pmod(xxhash64(lit("sample"), key), lit(_HASH_RANGE))


def _is_sample_candidate(
    key_hash: Column, sample_size: int, n_rows: Column | int
) -> Column:
    return key_hash < (2 * sample_size + 100) / n_rows * _HASH_RANGE
