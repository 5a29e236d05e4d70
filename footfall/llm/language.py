"""Identify languages with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

The predicted language is the one whose model has the lowest cross-entropy on the text. The score
is the product of two calibrated probabilities: that this language is the correct one among the
known languages, and that the text is in a known language at all.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    expr,
    get,
    lit,
    when,
    xxhash64,
)

from footfall.llm.columns import map_texts, sanitize_text
from footfall.llm.kernels.kneser_ney import (
    EntropyScorer,
    count_ngrams,
    build_sorted_table,
)
from footfall.llm.training import (
    bounded_sample,
    fit_logistic,
    predict_logistic,
    sample_texts,
)
from footfall.operators.joins import lookup, materialize_join_side
from footfall.scratch import materialize, materialize_with_metric

NGRAM_ORDER = 4
MAX_TEXTS = 2000
MAX_TRAINING_BYTES = 16 << 20
MAX_CALIBRATION_TEXTS = 5000
MIN_SCORE = 0.5
UNDETERMINED_LANG = "und"

# One in this many training texts is held out for calibration. The final models use all texts.
_HOLDOUT_MODULUS = 10
# Text length at which excess entropy is shrunk by half when detecting unknown languages.
_SHRINKAGE_LENGTH = 16


@dataclass(frozen=True)
class CharacterModels:
    """One character n-gram model per language, in the order of ``languages``."""

    order: int
    languages: list[str]
    tables: Broadcast

    @classmethod
    def collect(cls, ngrams: DataFrame, order: int) -> Self:
        """Collect and broadcast models from a size-bounded ``lang, gram, context, share`` table."""
        tables = {
            lang: tuple(
                build_sorted_table(keys, rows.share, order)
                for keys in (rows.gram, rows.context)
            )
            for lang, rows in ngrams.toArrow()
            .to_pandas()
            .sort_values("gram")
            .groupby("lang")
        }
        broadcast_tables = ngrams.sparkSession.sparkContext.broadcast(
            list(tables.values())
        )
        return cls(order, list(tables), broadcast_tables)

    def measure(self, text: str) -> Column:
        """Return the full text's ``length`` and per-model ``entropies``, in bits per character."""
        scorer_factory = partial(EntropyScorer, self.order, self.tables)
        return map_texts(
            scorer_factory, "struct<length: long, entropies: array<double>>", text
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A calibrated language classifier.

    ``usual`` holds each model's baseline entropy on its own language, ``sharpness`` is the inverse
    softmax temperature, and ``known_curve`` holds the logistic regression coefficients for the
    probability that a text is in a known language.
    """

    models: CharacterModels
    usual: list[float] | None = None
    sharpness: float = 1.0
    known_curve: list[float] | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        order: int = NGRAM_ORDER,
        max_texts: int = MAX_TEXTS,
        max_bytes: int = MAX_TRAINING_BYTES,
        max_calibration: int = MAX_CALIBRATION_TEXTS,
    ) -> Self:
        """Train on a bounded sample of the rows that have a language label.

        :func:`sample_texts` draws at most ``max_texts`` distinct, untruncated texts per language
        and ``max_bytes`` in total. The models retain every n-gram in the sample, so at most about
        ``order`` n-grams per sampled byte are collected and broadcast.

        Calibration uses up to ``max_calibration`` held-out texts, scored by models trained without
        them. If there are no held-out texts, unknown-language detection is disabled.
        """
        labelled = docs.select(col(lang).cast("string"), sanitize_text(text)).toDF(
            "label", "text"
        )
        sample = sample_texts(labelled.dropna(), max_texts, max_bytes).toDF(
            "lang", "text"
        )
        sample = sample.withColumn(
            "held_back", xxhash64("text") % _HOLDOUT_MODULUS == 0
        )
        ngram_counter = partial(count_ngrams, order=order)
        counts = materialize(
            sample.mapInArrow(
                ngram_counter, "lang string, held_back boolean, gram string, count long"
            )
            .groupBy("lang", "gram")
            .agg(
                expr("sum(count) AS seen"),
                expr("sum(if(held_back, 0, count)) AS tried"),
            )
            .selectExpr(
                "lang", "gram", "stack(2, false, seen, true, tried) AS (trial, count)"
            )
            .where("count > 0")
        )
        ngrams = materialize(_discount_counts(counts, order))
        final_models = CharacterModels.collect(ngrams.where("NOT trial"), order)
        calibration_models = CharacterModels.collect(ngrams.where("trial"), order)
        return cls(final_models)._calibrated(
            sample.where("held_back"), calibration_models, max_calibration
        )

    def with_language(
        self, docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1, and ``rejected`` (below ``min_score``).

        Ties go to the first language in sort order. Texts without letters, including null and empty
        ones, get ``und`` with a score of 0, as do all texts if no language was trained. Long texts
        are not truncated. All rows are preserved, including duplicates, and empty input gives empty
        output. No shuffle is needed. Existing columns with those three names are overwritten.
        """
        language = lit(UNDETERMINED_LANG)
        score = lit(0.0)
        if self.models.languages:
            docs = docs.withColumn("score", self.models.measure(text))
            length = col("score.length")
            entropies = col("score.entropies")
            best_index = array_position(entropies, array_min(entropies)).cast("int") - 1
            languages = lit(self.models.languages)
            language = when(length > 0, get(languages, best_index)).otherwise(language)
            score = when(
                length > 0, self._confidence(length, entropies, best_index)
            ).otherwise(score)
        predictions = docs.withColumn("lang_pred", language).withColumn("score", score)
        return predictions.withColumn("rejected", col("score") < min_score)

    def _calibrated(
        self, holdout: DataFrame, calibration_models: CharacterModels, max_texts: int
    ) -> Self:
        """Calibrate on labelled texts that were held out when training ``calibration_models``."""
        scored, n_texts = _compute_entropies(holdout, calibration_models)
        if not n_texts:
            return self
        means = scored.groupBy("own").agg(
            expr("sum(entropies[own] * length) / sum(length)")
        )
        entropy_by_lang = {
            calibration_models.languages[label]: entropy
            for label, entropy in means.collect()
        }

        def get_baselines(models: CharacterModels) -> list[float]:
            return [
                entropy_by_lang.get(language, max(entropy_by_lang.values()))
                for language in models.languages
            ]

        sample = sorted(
            bounded_sample(scored, n_texts, max_texts, "key").drop("key").collect()
        )
        sharpness, coefficients = _calibrate(
            *map(
                np.array,
                [*zip(*sample, strict=True), get_baselines(calibration_models)],
            )
        )
        return replace(
            self,
            usual=get_baselines(self.models),
            sharpness=sharpness,
            known_curve=coefficients,
        )

    def _confidence(
        self, length: Column, entropies: Column, best_index: Column
    ) -> Column:
        min_entropy = array_min(entropies)
        normalizer = aggregate(
            entropies,
            lit(0.0),
            lambda acc, entropy: acc
            + F.pow(2.0, (min_entropy - entropy) * length * self.sharpness),
        )
        if self.known_curve is None:
            return 1 / normalizer
        excess = _excess_entropy(min_entropy, get(lit(self.usual), best_index), length)
        return predict_logistic(self.known_curve, excess) / normalizer


def _discount_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return ``trial, lang, gram, context, share`` for the n-grams of every order.

    ``share`` is the discounted probability. Lower orders use continuation counts: the number of
    distinct characters seen before the n-gram.
    """
    model_keys = ["trial", "lang"]
    suffixes_expr = (
        f"explode(transform(sequence(1, {order}), n -> right(gram, n))) AS suffix"
    )
    continuation_counts = (
        counts.selectExpr(*model_keys, suffixes_expr)
        .where("length(suffix) > 1")
        .distinct()
        .groupBy(*model_keys, expr("substr(suffix, 2) AS gram"))
        .count()
    )
    # Window partitions are bounded: a context has at most one row per distinct character.
    ngrams = materialize(
        counts.unionByName(continuation_counts)
        .selectExpr("*", "length(gram) AS n", "left(gram, length(gram) - 1) AS context")
        .withColumn(
            "in_context",
            F.sum("count").over(Window.partitionBy(*model_keys, "context")),
        )
    )
    n_singletons = "count_if(count = 1)"
    n_doubletons = "count_if(count = 2)"
    discounts = ngrams.groupBy(*model_keys, "n").agg(
        expr(
            f"({n_singletons} + 1) / ({n_singletons} + 2 * {n_doubletons} + 2) AS discount"
        )
    )
    probability_expr = "(count - discount) / in_context AS share"
    with_discounts = lookup(
        ngrams, materialize_join_side(discounts), [*model_keys, "n"]
    )
    return with_discounts.selectExpr(*model_keys, "gram", "context", probability_expr)


def _compute_entropies(
    labelled: DataFrame, models: CharacterModels
) -> tuple[DataFrame, int]:
    """Return ``key, own, length, entropies`` for texts in known languages, and the row count.

    ``own`` is the index of the model for the text's true language.
    """
    languages = lit(models.languages).cast("array<string>")
    label_index = array_position(languages, col("lang")).cast("int") - 1
    scored = labelled.select(
        xxhash64("text").alias("key"),
        label_index.alias("own"),
        models.measure("text").alias("found"),
    )
    is_valid = "own >= 0 AND length > 0"
    materialized, count = materialize_with_metric(
        scored.select("key", "own", "found.*"), f"count_if({is_valid})"
    )
    return materialized.where(is_valid), count


def _calibrate(
    labels: np.ndarray,
    lengths: np.ndarray,
    entropies: np.ndarray,
    baselines: np.ndarray,
) -> tuple[float, list[float] | None]:
    """Fit the sharpness that minimizes log loss, and the logistic model for known languages.

    Unknown-language examples are simulated by masking the model of each text's true language.
    """
    label_mask = labels[:, None] == np.arange(len(baselines))

    def log_loss(sharpness: float) -> float:
        logits = -sharpness * entropies * lengths[:, None]
        # Clip the loss so that a mislabelled text cannot flatten the scores of all other texts.
        return np.minimum(
            np.logaddexp2.reduce(logits, axis=1) - logits[label_mask], 10
        ).sum()

    sharpness = float(min(np.geomspace(1, 1 / 256, 17), key=log_loss))
    if len(baselines) < 2:
        return sharpness, None
    masked_entropies = np.where(label_mask, np.inf, entropies)
    known_excess = _excess_entropy(entropies[label_mask], baselines[labels], lengths)
    unknown_excess = _excess_entropy(
        masked_entropies.min(axis=1),
        baselines[masked_entropies.argmin(axis=1)],
        lengths,
    )
    return sharpness, fit_logistic(
        np.append(known_excess, unknown_excess), np.repeat([True, False], len(labels))
    )


def _excess_entropy[T: (Column, np.ndarray)](entropy: T, baseline: T, length: T) -> T:
    return (entropy - baseline) * length / (length + _SHRINKAGE_LENGTH)
