import math
import random
import re
import zlib
from collections import Counter

import pytest

from footfall.llm import plans
from footfall.llm.kernels.kneser_ney import ALPHABET_SIZE
from footfall.llm.language import LanguageIdentifier
from footfall.llm.tables import read_corpus_table
from footfall.llm.training import sample_texts
from tests.helpers import frame, collect_rows
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Syllables for three synthetic languages.
LANGUAGE_A_SYLLABLES = "la li lu ma mé na no".split()
LANGUAGE_B_SYLLABLES = "kra tuk gor bak dra".split()
UNKNOWN_LANGUAGE_SYLLABLES = "phy sew joz".split()


def ngrams(text, order):
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def kneser_ney_entropies(training, texts, order):
    counts = {
        order: Counter(gram for sample in training for gram in ngrams(sample, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    discounts = {}
    context_totals = Counter()
    n_successors = Counter()
    for n, gram_counts in counts.items():
        n1, n2 = (list(gram_counts.values()).count(frequency) for frequency in (1, 2))
        discounts[n] = (n1 + 1) / (n1 + 2 * n2 + 2)
        for gram, count in gram_counts.items():
            context_totals[gram[:-1]] += count
            n_successors[gram[:-1]] += 1

    def probability(gram):
        if not gram:
            return 1 / ALPHABET_SIZE
        context = gram[:-1]
        discount = discounts[len(gram)]
        backoff_prob = probability(gram[1:])
        smoothed_count = (
            max(counts[len(gram)][gram] - discount, 0)
            + discount * n_successors[context] * backoff_prob
        )
        return (
            smoothed_count / context_totals[context]
            if context_totals[context]
            else backoff_prob
        )

    surprisals = (
        [-math.log2(probability(gram)) for gram in ngrams(text, order)]
        for text in texts
    )
    return [sum(bits) / len(bits) for bits in surprisals]


def assert_entropies_match_reference(spark, training, texts, order):
    rows = [(text, lang) for lang, samples in training.items() for text in samples]
    models = LanguageIdentifier.fit(
        frame(spark, rows, LABELLED_SCHEMA), order=order
    ).models
    entropies = models.measure("text").entropies
    actual = dict(collect_rows(make_documents(spark, texts).select("text", entropies)))
    for lang_index, samples in enumerate(training.values()):
        expected = kneser_ney_entropies(samples, texts, order)
        assert [actual[text][lang_index] for text in texts] == pytest.approx(expected)
    return models


@pytest.fixture(scope="module")
def training(spark):
    syllables_by_lang = {"soft": LANGUAGE_A_SYLLABLES, "hard": LANGUAGE_B_SYLLABLES}
    rows = [
        (generate_text(n, 60, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(150)
    ]
    return frame(
        spark,
        rows + [(None, "soft"), ("123", "digits"), (generate_text(0), None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(training):
    return LanguageIdentifier.fit(training)


def test_entropies_match_kneser_ney_reference(spark):
    training = {
        "a": ["The cat, the hat.", "That cat sat"],
        "b": ["Él está allí", "alas 12 alas"],
    }
    assert_entropies_match_reference(
        spark, training, ["the hats", "  ¿Está él?", "x", "日本語"], order=3
    )


def test_models_with_over_a_million_ngrams_are_not_pruned(spark):
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + n) for n in range(1500)]
    *samples, unseen = ("".join(rng.choices(alphabet, k=4000)) for _ in range(96))
    models = assert_entropies_match_reference(
        spark, {"a": samples}, [samples[0], unseen], order=4
    )
    assert sum(len(keys) for (keys, _), _ in models.tables.value) > 1_000_000


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    docs = read_corpus_table(spark, sample_tables, "documents")
    predictions = (
        plans.document_languages(spark, sample_tables).join(docs, "doc_id").toPandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
    assert held_out.rejected.mean() <= 0.05 and predictions.score.between(0, 1).all()


def test_rejects_unknown_languages(spark, identifier):
    texts = [
        generate_text("a", 30, LANGUAGE_A_SYLLABLES),
        generate_text("b", 30, LANGUAGE_B_SYLLABLES),
        generate_text("c", 30, UNKNOWN_LANGUAGE_SYLLABLES),
        "Привет, как дела",
    ]
    predictions = (
        identifier.with_language(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected for row in predictions] == [False, False, True, True]
    assert [row.lang_pred for row in predictions[:2]] == ["soft", "hard"]


def test_handles_edge_case_rows_and_conflicting_columns(spark, identifier):
    mostly_language_b = (
        generate_text("a", 200_000, LANGUAGE_A_SYLLABLES)
        + " "
        + generate_text("b", 300_000, LANGUAGE_B_SYLLABLES)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "lamé"),
        (4, mostly_language_b),
        (5, "tuk"),
        (5, "tuk"),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "lang_pred", "score", "rejected"
    )
    predictions = identifier.with_language(docs)
    assert predictions.columns == docs.columns
    actual = collect_rows(predictions.selectExpr("doc_id", "lang_pred", "score = 0"))
    expected = [(None, "soft", False), *((n, "und", True) for n in (1, 2, 3))]
    assert Counter(actual) == Counter(
        expected + [(n, "hard", False) for n in (4, 5, 5)]
    )


def test_sample_returns_distinct_untruncated_texts_within_count_and_byte_limits(spark):
    rows = [("short", f"{n:03}") for n in range(900)] + [
        ("long", f"{n:0100}") for n in range(900)
    ]
    rows += [("copied", "same")] * 900 + [("copied", "other"), ("copied", "x" * 1001)]
    labelled_df = frame(spark, rows, "label string, text string")
    sample = collect_rows(sample_texts(labelled_df, max_texts=20, max_bytes=3000))
    assert Counter(label for label, _ in sample) == {
        "short": 20,
        "long": 10,
        "copied": 2,
    }
    assert set(sample) <= set(rows)


def test_predicts_correctly_with_few_training_texts(spark, training):
    small_model = LanguageIdentifier.fit(training, max_texts=3)
    predictions = small_model.with_language(
        make_documents(
            spark,
            [
                generate_text("a", 9, LANGUAGE_B_SYLLABLES),
                generate_text("b", 9, LANGUAGE_A_SYLLABLES),
            ],
        )
    )
    assert sorted(collect_rows(predictions.select("doc_id", "lang_pred"))) == [
        (0, "hard"),
        (1, "soft"),
    ]


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = LanguageIdentifier.fit(
        frame(spark, [("same text", "b"), ("same text", "a")], LABELLED_SCHEMA)
    )
    predictions = tied_model.with_language(make_documents(spark, ["text"]))
    assert collect_rows(predictions.select("lang_pred", "score")) == [("a", 0.5)]
