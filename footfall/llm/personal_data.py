"""Detect personal data (PII) by anchor expansion.

One Aho-Corasick pass finds at-signs, URL schemes, adjacent digits and context keywords. A small
parser then expands each anchor to the boundaries of a value and validates it. Text without
anchors is scanned only once, and no shuffle is needed.

These kinds are detected by format alone:

- ``email``: ``mailbox@domain`` with a dot in the domain.
- ``ip``: four dot-separated numbers of at most 255.
- ``card``: 14 to 19 digits, separated by single spaces or dashes, that pass the Luhn check.
- ``phone``: a plus sign and 10 to 15 digits, separated by spaces, brackets, dots or dashes.

The other kinds are ``spelled_email`` (``a [at] b [dot] c``), ``ipv6``, ``url_login`` (the
credentials between a URL scheme and an at-sign), ``street``, and, after a context keyword,
``iban``, ``account``, ``ssn`` and ``national_phone``.
"""

from pyspark.sql import DataFrame

from footfall.llm.columns import map_texts
from footfall.llm.kernels.anchors import AnchorScanner
from footfall.llm.spans import SPANS_SCHEMA

PATTERN_KINDS = ("email", "ip", "card", "phone")


def with_personal_data(
    docs: DataFrame, text: str = "text", output: str = "spans"
) -> DataFrame:
    """Add a column of personal data spans, sorted by start and then by kind in the order above.

    Spans of the same kind never overlap: matching is leftmost-longest, and if a candidate fails
    validation, no part of it is retried. Spans of different kinds may overlap.

    Null and empty texts have no spans, and long texts are not truncated. All rows are preserved,
    including duplicates, and empty input gives empty output. An existing ``output`` column is
    overwritten.
    """
    return docs.withColumn(output, map_texts(AnchorScanner, SPANS_SCHEMA, text))
