"""Tests for secret detection. All keys and passwords are fake."""

import hashlib
import math
import random
import re
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col, regexp_replace

from footfall.llm import plans
from footfall.llm.secret_samples import build_labelled_samples
from footfall.llm.secret_scan import SHAPE_KINDS, RandomnessModel, with_secrets
from footfall.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, frame, get_physical_plan, collect_rows
from tests.llm.corpus import (
    write_corpus_from_texts,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return RandomnessModel.fit(
        build_labelled_samples(read_corpus_table(spark, sample_tables, "documents"))
    )


def collect_spans(spark, model, texts):
    spans_df = with_secrets(make_documents(spark, texts), model).select(
        "doc_id", "spans"
    )
    return [
        [tuple(span.values()) for span in spans]
        for _, spans in sorted(collect_rows(spans_df))
    ]


def brute_force_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def make_secret_like_texts():
    rng = random.Random(1)
    fragments = [
        *" \"'=:\n😀ſ",
        "token",
        "API_KEY=",
        "secret: ",
        "AKIA",
        "Q7Q7Q7Q7",
        "0123456789ab",
        "abc",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    return texts + [
        "token: token: abcdefgh",
        "ſecret=abcdefgh",
        "é token=abcdef " * 20_000,
    ]


def test_plan_span_counts_and_checksums_match_regex_search(spark, tmp_path):
    texts = [*make_secret_like_texts(), None, f"AKIA{'7' * 24}"]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = brute_force_spans(text or "")
        counts = (sum(span[0] == kind for span in spans) for kind in SHAPE_KINDS)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(
        plans.secret_spans(spark, write_corpus_from_texts(tmp_path, texts)).drop(
            "spans"
        ),
        expected,
    )


def test_log_ratios_match_reference_markov_chains(spark):
    samples = {
        True: ["x9Q+k2", "Zz01aa", "q7q7"],
        False: ["get_name", "setName2", "aa"],
    }
    char_classes = ["^", ascii_lowercase, ascii_uppercase, digits, "+/_-"]
    class_by_char = {
        char: char_class for char_class in char_classes for char in char_class
    }

    def log_likelihood(token, training_tokens):
        transitions = [
            pair for sample in training_tokens for pair in pairwise("^" + sample)
        ]
        total = 0
        for prev_char, char in pairwise("^" + token):
            next_classes = [
                class_by_char[dst]
                for src, dst in transitions
                if class_by_char[src] == class_by_char[prev_char]
            ]
            prior = (
                (next_classes.count(class_by_char[char]) + 1)
                / (len(next_classes) + len(char_classes))
                / len(class_by_char[char])
            )
            next_chars = [dst for src, dst in transitions if src == prev_char]
            smoothed_prob = (next_chars.count(char) + prior) / (len(next_chars) + 1)
            total += math.log(0.9 * smoothed_prob + 0.1 * prior)
        return total

    rows = [(token, label) for label, tokens in samples.items() for token in tokens]
    fitted_model = RandomnessModel.fit(
        frame(spark, rows, "token string, is_random boolean")
    )
    tokens_df = make_documents(spark, ["q7Q+k2Zz", "get_Name", "-", "aaa/0"])
    for token, ratio in collect_rows(
        tokens_df.select("text", fitted_model.log_ratio(col("text")))
    ):
        expected = log_likelihood(token, samples[True]) - log_likelihood(
            token, samples[False]
        )
        assert ratio == pytest.approx(expected, abs=0.0005 * len(token))


def test_pattern_spans_match_regex_search(spark, model):
    texts = make_secret_like_texts()
    for text, spans in zip(texts, collect_spans(spark, model, texts), strict=True):
        assert [span for span in spans if span[0] in SHAPE_KINDS] == brute_force_spans(
            text
        )


def test_model_detects_random_keys_with_no_known_pattern(spark, model):
    rng = random.Random(2)
    alphabets = [
        ascii_letters + digits + "+/",
        ascii_uppercase + digits,
        ascii_lowercase + digits,
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]
    spans_by_doc = collect_spans(spark, model, [f"use {key}." for key in keys])
    assert sum(spans == [("random", 4, 36)] for spans in spans_by_doc) >= 0.98 * len(
        keys
    )


def test_model_does_not_flag_identifiers_or_prose(spark, model, sample_tables):
    identifiers = """
        AbstractSingletonProxyFactoryBean getElementsByTagName MAX_CONCURRENT_DOWNLOADS
        internationalization usr/local/share/applications how-to-bake-sourdough-bread-2024
        4111111111111111 XMLHttpRequestUpload Donaudampfschifffahrt ----------------------
    """.split()
    assert collect_spans(spark, model, identifiers) == [[]] * len(identifiers)
    prose_df = read_corpus_table(spark, sample_tables, "documents").withColumn(
        "text", regexp_replace("text", r"\S*[0-9]\S*", "")
    )
    assert (
        with_secrets(prose_df, model)
        .filter("exists(spans, s -> s.kind = 'random')")
        .isEmpty()
    )


def test_model_learns_from_training_labels(spark):
    rows = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("cccc", None),
        ("", False),
    ] * 50
    fitted_model = RandomnessModel.fit(
        frame(spark, rows, "token string, is_random boolean")
    )
    assert collect_spans(spark, fitted_model, ["ab" * 10, "a" * 20]) == [
        [("random", 0, 20)],
        [],
    ]


def test_handles_edge_case_rows_and_conflicting_columns_without_python_udfs(
    spark, model
):
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 passwd=hunter2"),
        (3, "a" * 24),
        (3, "a" * 24),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows), "spans")
    spans_df = with_secrets(docs, model)
    assert spans_df.columns == docs.columns and "Python" not in get_physical_plan(
        spans_df
    )
    starts = collect_rows(spans_df.select("doc_id", "spans.start").orderBy("doc_id"))
    assert starts == [(None, [2]), (1, []), (2, []), (3, [0]), (3, [0])]
