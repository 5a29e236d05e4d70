"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good texts and another on bad texts. A text that compresses
better with the first resembles good text. Logistic calibration converts the per-byte difference in
compressed size to a probability. Noise and purely repetitive text show no per-byte difference, so
they score no higher than the prior (the fraction of good labels). The shorter the text, the closer
its score stays to the prior.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    sign,
    struct,
    tanh,
    try_divide,
    xxhash64,
)

from footfall.llm.columns import map_texts, sanitize_text
from footfall.llm.kernels.compression import BLOCK_BYTES, SizeMeter, train_dictionary
from footfall.llm.training import bounded_sample, fit_slopes, predict_logistic
from footfall.operators.joins import union_all
from footfall.scratch import materialize, materialize_with_metric

MAX_EXAMPLES = 2000
MAX_LINES = 10_000
DICTIONARY_BYTES = 1 << 15

_FOLDS = 4
# Text size in bytes that gets a weight of 0.5; short texts are weak evidence.
_EVIDENCE_HALF_SATURATION = 128
# Noise floor: compressed sizes differ by up to about this many bytes by chance.
_CHANCE_BYTES = 6
# Per-byte size difference at which the evidence saturates.
_SATURATION = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for good and bad text, with logistic calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: list[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        max_lines: int = MAX_LINES,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> Self:
        """Fit the model on the documents that ``labels`` marks as good (1) or bad (0).

        At most ``max_examples`` documents per label are sampled by a hash of the id. Each
        dictionary is trained on at most ``max_lines`` of their lines, with long lines split every
        1,024 characters. For calibration, each example is compressed in full with out-of-fold
        dictionaries, and the intercept is then reset to the fraction of good documents among all
        labels.

        Labels that are null, conflict or match no document are ignored. If either class is
        missing, every text scores the smoothed fraction of good labels, which is 0.5 when there
        are no labels.
        """
        docs = docs.select(col(doc_id).alias("id"), sanitize_text(text).alias("text"))
        consistent_labels = (
            labels.filter(col(label).isin(0, 1))
            .groupBy(col(doc_id).alias("id"))
            .agg(avg(label).alias("mean"))
            .filter("mean IN (0, 1)")
            .selectExpr("id", "mean = 1 AS good")
        )
        sampled_labels, label_counts = _sample_per_label(
            consistent_labels.join(docs, "id", "semi"), "id", max_examples
        )
        prior = float(np.log((label_counts.good + 1) / (label_counts.bad + 1)))
        if not all(label_counts):
            return cls((b"", b""), [prior, 0.0, 0.0])

        labelled_docs = docs.join(broadcast(sampled_labels), "id")
        examples = materialize(
            labelled_docs.groupBy("id", "good").agg(F.min("text").alias("text"))
        )
        *fold_pairs, final_pair = _build_dictionaries(
            examples, max_lines, dictionary_bytes
        )
        sizes_df = examples.select(
            "good", _compressed_sizes("text", fold_pairs).alias("sizes")
        )
        points = np.array(
            sorted(sizes_df.select("good", *_evidence_features(col("sizes"))).collect())
        )
        return cls(
            final_pair, [prior, *_fit_evidence_slopes(points[:, 1:], points[:, 0] == 1)]
        )

    def with_score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add the probability that each text is good, without a shuffle.

        Null and empty texts get the smoothed fraction of good labels, and long texts are never
        truncated. All rows are preserved, duplicates get the same score, and empty input gives
        empty output. An existing column named ``output`` is replaced.
        """
        sizes_df = docs.withColumn(output, _compressed_sizes(text, [self.dictionaries]))
        return sizes_df.withColumn(
            output, predict_logistic(self.weights, *_evidence_features(col(output)))
        )

    def keep_good(
        self, docs: DataFrame, min_score: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        rows = docs.select(struct("*").alias("row"), col(text).alias("text"))
        return self.with_score(rows).filter(col("score") >= min_score).select("row.*")


def _sample_per_label(df: DataFrame, key: str, size: int) -> tuple[DataFrame, Row]:
    """Return up to ``size`` rows per label, and the input's ``good`` and ``bad`` row counts."""
    df, counts = materialize_with_metric(
        df, "named_struct('good', count_if(good), 'bad', count_if(NOT good))"
    )
    strata = (("good", counts.good), ("NOT good", counts.bad))
    return (
        union_all(
            bounded_sample(df.filter(condition), n, size, key)
            for condition, n in strata
        ),
        counts,
    )


def _build_dictionaries(
    examples: DataFrame, max_lines: int, size: int
) -> list[tuple[bytes, bytes]]:
    """Train a (good, bad) dictionary pair for each held-out fold, then a final pair on all folds.

    Lines are deduplicated, and those that occur under both labels are dropped. Otherwise
    boilerplate would end up verbatim in one dictionary and dominate the score of every short text
    that contains it.
    """
    chunks = regexp_extract_all("text", lit(f".{{1,{BLOCK_BYTES}}}"), 0)
    fold = crc32("text") % _FOLDS
    lines = (
        examples.select("good", fold.alias("fold"), chunks.alias("lines"))
        .select("good", "fold", explode("lines").alias("line"))
        .groupBy("line")
        .agg(
            F.min("good").alias("good"),
            F.max("good").alias("any"),
            F.min("fold").alias("fold"),
        )
    )
    sample, _ = _sample_per_label(
        lines.filter(lines.good == lines["any"]), "line", max_lines
    )
    # Sort the lines by hash, because dictionary training favours content spread across its input.
    rows = sorted(sample.select(xxhash64("line"), "line", "good", "fold").collect())

    def train(label: bool, held_out_fold: int | None) -> bytes:
        training_lines = (
            line
            for _, line, good, fold in rows
            if good == label and fold != held_out_fold
        )
        return train_dictionary("\n".join(training_lines).encode(), size)

    return [(train(True, fold), train(False, fold)) for fold in [*range(_FOLDS), None]]


def _compressed_sizes(
    text: str, dictionary_pairs: Sequence[tuple[bytes, bytes]]
) -> Column:
    return map_texts(
        partial(SizeMeter, dictionary_pairs),
        "struct<plain: long, good: long, bad: long>",
        text,
    )


def _evidence_features(sizes: Column) -> tuple[Column, Column]:
    """Return a text's length weight and the weighted per-byte advantage of the good dictionary.

    A text that compresses to under half its size is repetitive, so its effective length is scaled
    up proportionally.
    """
    weight = sizes.plain / (sizes.plain + _EVIDENCE_HALF_SATURATION)
    size_diff = sizes.bad - sizes.good
    thresholded_diff = sign(size_diff) * greatest(
        F.abs(size_diff) - _CHANCE_BYTES, lit(0)
    )
    effective_length = greatest(
        sizes.plain, try_divide(sizes.plain**2, sizes.good + sizes.bad), lit(1)
    )
    return weight, weight * tanh(thresholded_diff / effective_length / _SATURATION)


def _fit_evidence_slopes(features: np.ndarray, is_good: np.ndarray) -> list[float]:
    """Fit logistic slopes relative to the sample's log-odds. Length alone never raises a score."""
    log_odds = float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))
    slopes = fit_slopes(features, is_good, log_odds)
    return (
        slopes
        if slopes[0] <= 0
        else [0.0, *fit_slopes(features[:, 1:], is_good, log_odds)]
    )
