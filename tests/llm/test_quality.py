import base64
import math
import random
import string
import zlib
from itertools import batched

import numpy as np
import pytest
import zstandard

from footfall.llm import plans
from footfall.llm.quality import QualityModel
from footfall.llm.tables import read_corpus_table
from footfall.llm.training import bounded_sample, fit_logistic
from tests.helpers import frame, collect_rows
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed, n_words=100):
    return generate_text(seed, n_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark,
        [
            generate_text(n) if n % 4 else generate_low_quality_text(n)
            for n in range(200)
        ],
    )
    return QualityModel.fit(
        docs, frame(spark, [(n, int(n % 4 > 0)) for n in range(200)], LABELS_SCHEMA)
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_tables):
    labels = read_corpus_table(spark, sample_tables, "labels")
    scored_pdf = (
        plans.quality_scores(spark, sample_tables).join(labels, "doc_id").toPandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in scored_pdf.doc_id
    ]
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.95
    assert (
        (held_out_pdf.score - held_out_pdf.quality) ** 2
    ).mean() < 0.3 * held_out_pdf.quality.var()


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    docs = [
        (n, generate_text(n) if n % 3 else generate_low_quality_text(n), "en", "web", 0)
        for n in range(60)
    ]

    def compute_scores(flip):
        flipped = [flip and zlib.crc32(str(n).encode()) % 5 == 0 for n in range(60)]
        labels = [(n, int((n % 3 > 0) != flipped[n]), 0) for n in range(60)]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), {"documents": docs, "labels": labels}
        )
        return sorted(collect_rows(plans.quality_scores(spark, corpus_dir)))

    assert compute_scores(flip=False) == compute_scores(flip=True)


def test_scores_match_reference_computed_from_compressed_sizes(spark, model):
    def compressed_size(data, dictionary):
        zstd_dict = dictionary and zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            3, zstd_dict, write_content_size=False, write_dict_id=False
        )
        return sum(
            len(compressor.compress(bytes(block))) - 9 for block in batched(data, 1024)
        )

    def reference_score(text):
        data, (prior, length_coef, difference_coef) = text.encode(), model.weights
        good_size, bad_size = (
            compressed_size(data, dictionary) for dictionary in model.dictionaries
        )
        soft_thresholded = math.copysign(
            max(abs(bad_size - good_size) - 6, 0), bad_size - good_size
        )
        difference = (
            soft_thresholded
            if min(good_size, bad_size) < compressed_size(data, None)
            else 0
        )
        difference_per_byte = (
            difference / len(data) * min((good_size + bad_size) / len(data), 1)
        )
        logit_shift = length_coef + difference_coef * math.tanh(
            10 * difference_per_byte
        )
        return 1 / (1 + math.exp(-prior - logit_shift * len(data) / (len(data) + 128)))

    texts = [
        "é",
        generate_text("a", 4),
        generate_text("b", 900),
        generate_low_quality_text("c", 7),
        generate_text("d", 300) + generate_low_quality_text("e", 200),
    ]
    scores = dict(
        collect_rows(
            model.with_score(make_documents(spark, texts)).select("text", "score")
        )
    )
    assert scores == pytest.approx(
        {text: reference_score(text) for text in texts}, rel=1e-9
    )


def test_noise_and_repetition_score_no_higher_than_class_prior(spark, sample_tables):
    rng, texts = random.Random(0), [None, "", "?!"]
    alphabets = [
        string.printable,
        string.hexdigits,
        string.digits + " ",
        string.ascii_lowercase,
    ]
    for size in (30, 3000):
        texts += ["".join(rng.choices(alphabet, k=size)) for alphabet in alphabets]
        texts += ["".join(rng.choices(string.ascii_lowercase + " " * 5, k=size))]
        texts += [base64.b64encode(rng.randbytes(size)).decode(), "the " * 5 * size]
    model = plans.fit_quality_model(spark, sample_tables)
    scores = dict(
        collect_rows(
            model.with_score(make_documents(spark, texts)).select("text", "score")
        )
    )
    labels = read_corpus_table(spark, sample_tables, "labels")
    assert scores[""] == pytest.approx(
        labels.selectExpr("avg(quality)").first()[0], abs=0.03
    )
    assert max(scores.values()) == scores[""] == scores[None]
    assert all(scores[text] < plans.MIN_QUALITY for text in texts[-7:])


def test_long_texts_are_scored_without_truncation(spark, model):
    texts = [
        generate_text("a", 200_000),
        generate_text("b", 2000) + " " + generate_low_quality_text("c", 200_000),
    ]
    scores = dict(
        collect_rows(
            model.with_score(make_documents(spark, texts)).select("doc_id", "score")
        )
    )
    assert scores[0] > 0.9 > 0.1 > scores[1]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text("a")),
        (3, generate_low_quality_text("b")),
        (4, generate_text("c")),
        (4, generate_text("c")),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows), "score")
    scores = dict(collect_rows(model.with_score(docs).select("doc_id", "score")))
    assert scores[1] == scores[2] == pytest.approx(151 / 202)
    filtered_df = model.keep_good(docs, 0.3)
    assert filtered_df.columns == docs.columns
    assert collect_rows(filtered_df.select("doc_id", "score").orderBy("doc_id")) == [
        (doc_id, "my score") for doc_id in (None, 1, 2, 4, 4)
    ]


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], 1 / 2),
        ([(0, 1), (0, 1), (1, 1)], 3 / 4),
        ([(0, 1), (0, 0), (1, None), (9, 0)], 1 / 2),
    ],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs = make_documents(spark, ["a b", None])
    scored_df = QualityModel.fit(docs, frame(spark, labels, LABELS_SCHEMA)).with_score(
        docs
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 2)


def test_fit_handles_tiny_and_empty_training_examples(spark):
    docs = make_documents(spark, ["a", None])
    scored_df = QualityModel.fit(
        docs, frame(spark, [(0, 1), (1, 0)], LABELS_SCHEMA)
    ).with_score(docs)
    assert all(0 < row.score < 1 for row in scored_df.collect())


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_rows(bounded_sample(spark.range(5000).repartition(n), 5000, 40, "id"))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_fit_logistic_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    x = rng.normal(size=50_000)
    is_positive = rng.random(len(x)) < 1 / (1 + np.exp(1 - 2 * x))
    assert fit_logistic(x, is_positive) == pytest.approx([-1, 2], abs=0.05)
