"""Detect licence mentions in texts and evaluate their combined terms.

One Aho-Corasick pass over the words of a text finds ``SPDX-License-Identifier`` tags, the
``license`` fields of package manifests, licence notice phrases and licence URLs. Words are runs of
digits, letters and non-ASCII characters, matched case-insensitively for A-Z, so a notice is found
across line breaks and comment markers.

A tag contains an expression with AND, OR, WITH and parentheses; notices joined by those operators
also form an expression. A shunting-yard parser evaluates each to the most permissive ``TERMS`` a
user may choose. This is intended for classifying a corpus and is not legal advice.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    when,
)

from footfall.llm.columns import map_texts
from footfall.llm.kernels.license_choice import LicenseChooser
from footfall.llm.kernels.license_notices import LicenseScanner
from footfall.llm.kernels.license_terms import TERMS

# Names of the four most common licences.
COMMON_NAMES = ("gnu general public license", "apache license", "cc by", "mit license")
# Confidence, per mention kind, that the mentioned terms apply to the text itself.
CONFIDENCE_BY_KIND = {
    "tag": 1.0,
    "field": 0.9,
    "notice": 0.9,
    "link": 0.8,
    "reservation": 0.7,
    "name": 0.6,
    "exception": 0.3,
    "denial": 0.1,
}

_MENTION_FIELDS = (
    "kind: string, start: int, end: int, word: long, phrase: string, label: string"
)
_LICENSE_RESULT_SCHEMA = f"n_words: long, mentions: array<struct<{_MENTION_FIELDS}>>, expression: string, terms: string"


def with_licenses(
    docs: DataFrame, text: str = "text", output: str = "license"
) -> DataFrame:
    """Add a struct column with the licence information in each full text, without a shuffle.

    - ``n_words``: the word count of the text.
    - ``mentions``: spans sorted by start, longest first, with the index of their first ``word`` and
      their licence ``label``. A ``name`` is classified as a ``notice`` after the word "under", and
      as a ``denial``, which declares no licence, after phrases like "not licensed under". A
      ``field`` such as ``"license": "MIT"`` counts if its entire value is an expression with a
      known licence.
    - ``expression``: all declarations joined by AND; a malformed tag is ``NOASSERTION``. A ``link``
      adds its licence unless a declaration already names it, and ``+`` allows later versions.
    - ``terms``: the evaluated expression, or ``reserved`` if the text only reserves its rights.
    - ``score``: the highest ``CONFIDENCE_BY_KIND`` value among the mentions.

    Texts that mention no licence, including null and empty ones, get a null expression, null terms
    and a score of 0. Time and memory are linear in text length. All rows are preserved, including
    duplicates, and empty input gives empty output. An existing ``output`` column is overwritten.
    """
    license_col = col(output)
    scanned = docs.withColumn(
        output, map_texts(LicenseScanner, f"struct<{_LICENSE_RESULT_SCHEMA}>", text)
    )
    return scanned.withColumn(
        output,
        license_col.withField("score", _max_confidence(license_col.mentions.kind)),
    )


def filter_by_license(
    docs: DataFrame,
    strictest: str = "permissive",
    unstated: bool = True,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose licence terms are no more restrictive than ``strictest``.

    Rows that declare no terms are included if ``unstated`` is true. Columns are unchanged.
    """
    if strictest not in TERMS:
        raise ValueError(
            f"The terms are {', '.join(TERMS)}; there are no {strictest!r} ones."
        )
    annotated = with_licenses(
        docs.select(struct("*").alias("row"), col(text).alias("text"))
    )
    is_permitted = col("license.terms").isin(TERMS[: TERMS.index(strictest) + 1])
    return annotated.filter(coalesce(is_permitted, lit(unstated))).select("row.*")


def with_chosen_licenses(
    docs: DataFrame,
    accepted: Sequence[str],
    text: str = "text",
    output: str = "used_under",
) -> DataFrame:
    """Add an array of the ``accepted`` SPDX identifiers under which each text may be used.

    The chosen identifiers satisfy the text's entire expression, and each OR resolves to the operand
    listed earlier in ``accepted``. An unversioned identifier accepts its whole licence family, and
    ``+`` or ``-or-later`` matches later versions, whether in the text or in ``accepted``. Exceptions
    need not be listed, but riders that restrict rights, such as ``Commons-Clause``, must be.

    The array is null if no choice satisfies the expression, or if the text only reserves its
    rights. It is empty for texts that declare no licence, including null and empty ones. Rows, long
    texts and an existing ``output`` column are handled as in :func:`with_licenses`.
    """
    if isinstance(accepted, str) or any(name.split() != [name] for name in accepted):
        raise ValueError(
            f"Give the accepted licences as single identifiers, not as {accepted!r}."
        )
    chooser_factory = partial(LicenseChooser, list(accepted))
    return docs.withColumn(output, map_texts(chooser_factory, "array<string>", text))


def format_mention_labels(mentions: Column) -> Column:
    """Return the distinct mention labels as a sorted, comma-separated string."""
    return array_join(array_sort(array_distinct(mentions.label)), ",")


def _max_confidence(kinds: Column) -> Column:
    confidences = (
        when(array_contains(kinds, kind), value)
        for kind, value in CONFIDENCE_BY_KIND.items()
    )
    return greatest(lit(0.0), *confidences)
