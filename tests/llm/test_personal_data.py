"""Tests for PII detection and redaction.

All addresses and numbers are fictitious or are examples from the relevant standards.
"""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import plans
from footfall.llm.kernels.anchors import AnchorScanner
from footfall.llm.personal_data import PATTERN_KINDS, with_personal_data
from footfall.llm.spans import SPANS_SCHEMA, redact_spans
from footfall.llm.tables import read_corpus_table
from tests.helpers import collect_rows
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)

SCANNER = AnchorScanner()


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn_check(value: str) -> bool:
    terms = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(term - 9 * (term > 9) for term in terms) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"@.+- ()a0:é😀٣",
    "x.y",
    "255",
    "256",
    "007",
    "1.2.3",
    "+1 (555) ",
    "4111 1111",
    "4111111111111111",
]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_regex_search(text):
    (spans,) = SCANNER([text])
    assert [span for span in spans if span[0] in PATTERN_KINDS] == brute_force_spans(
        text
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.1.1.1", []),
        ("4111 1111 1111 1111 1", []),
        (
            "10.0.0.1@example.com",
            [("email", "10.0.0.1@example.com"), ("ip", "10.0.0.1")],
        ),
        (
            "to jo [at] example [dot] org.",
            [("spelled_email", "jo [at] example [dot] org")],
        ),
        (
            "from 2001:db8::8a2e:370, at 12:30:45, a::b",
            [("ipv6", "2001:db8::8a2e:370")],
        ),
        ("ftp://jo:pw@host/ and https://host/@jo", [("url_login", "jo:pw")]),
        (
            "at 12 Old Mill Road, not the Road or 3 Big Roadsters",
            [("street", "12 Old Mill Road")],
        ),
        (
            f"at 7 Lo{'o' * 200}ng A B C Lane",
            [("street", f"7 Lo{'o' * 200}ng A B C Lane")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("iban BE68 5390 0754 7034 BIC", [("iban", "BE68 5390 0754 7034")]),
        ("IBAN GB83WEST12345698765432", []),
        ("Account no. 0012-3456; accounts 12345678", [("account", "0012-3456")]),
        ("SSN 123-45-6789, SSN 666-45-6789", [("ssn", "123-45-6789")]),
        (
            "Tel: (555) 010-0199, hotel 5550100199",
            [("national_phone", "(555) 010-0199")],
        ),
    ],
)
def test_boundaries_and_validation(text, expected):
    (spans,) = SCANNER([text])
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected


@pytest.mark.parametrize("unit", ["1", "1.", "a@", "+1", "1:", "a", "iban ", "http://"])
def test_long_runs_of_anchors_take_linear_time(unit):
    text = unit * 100_000 + " jo@example.com"
    assert SCANNER([text])[0][-1] == ("email", len(text) - 14, len(text))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, None), (2, ""), (None, "😀 a@b.c"), (3, "a@b.c"), (3, "a@b.c")]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows), "spans")
    spans_df = with_personal_data(docs)
    assert spans_df.columns == docs.columns
    starts = collect_rows(spans_df.select("doc_id", "spans.start").orderBy("doc_id"))
    assert starts == [(None, [2]), (1, []), (2, []), (3, [0]), (3, [0])]


def test_redaction_merges_overlapping_spans(spark):
    docs = make_documents(spark, ["é 10.0.0.1@example.com or 10.0.0.2!", "clean", None])
    redacted_df = (
        with_personal_data(docs).orderBy("doc_id").select(redact_spans("text", "spans"))
    )
    assert collect_rows(redacted_df) == [("é [email] or [ip]!",), ("clean",), ("",)]


def test_redaction_handles_long_text_with_many_spans(spark):
    line = "\U0001f601 10.0.0.1\ufeff and so on\n"
    redacted_df = with_personal_data(make_documents(spark, [line * 100_000])).select(
        redact_spans("text", "spans")
    )
    assert collect_rows(redacted_df) == [(line.replace("10.0.0.1", "[ip]") * 100_000,)]


def test_redaction_handles_nested_and_adjacent_spans(spark):
    spans = [("a", 0, 5), ("b", 1, 2), ("c", 3, 6), ("d", 6, 7), ("e", 9, 10)]
    docs = spark.createDataFrame(
        [("0123456789", spans)], f"text string, spans {SPANS_SCHEMA}"
    )
    assert collect_rows(docs.select(redact_spans("text", "spans"))) == [
        ("[a][d]78[e]",)
    ]


def test_plan_span_counts_and_checksums_match_regex_search(spark, sample_tables):
    texts = dict(
        collect_rows(
            read_corpus_table(spark, sample_tables, "documents").select(
                "doc_id", "text"
            )
        )
    )
    result = collect_rows(plans.personal_data_spans(spark, sample_tables))
    assert len(result) == len(texts) and any(row[1] for row in result)
    for doc_id, *counts, checksum, _ in result:
        spans = brute_force_spans(texts[doc_id])
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert checksum == hashlib.sha256(serialized_spans.encode()).hexdigest()
