"""Tests for license detection. The notices below are synthetic test data and grant no license."""

import re
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.cli import main
from footfall.llm import plans
from footfall.llm.jobs import JOBS
from footfall.llm.kernels.license_choice import LicenseChooser
from footfall.llm.kernels.license_notices import LicenseScanner
from footfall.llm.kernels.license_phrases import PHRASES
from footfall.llm.kernels.license_terms import (
    TERMS,
    evaluate_most_permissive_terms,
    to_postfix,
)
from footfall.llm.licenses import (
    COMMON_NAMES,
    filter_by_license,
    with_chosen_licenses,
    with_licenses,
)
from footfall.llm.plans_sql import COMMON_LICENSE_PLACES
from tests.helpers import assert_same_rows, query_tables, collect_rows
from tests.llm.corpus import (
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

TAG = "SPDX-License-Identifier:"
LABELS = dict(zip(COMMON_NAMES, ["gpl", "apache", "cc-by", "mit"]))
SCANNER = LicenseScanner()


def brute_force_license_matches(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    return len(words), [
        (position, label)
        for position in range(len(words))
        for name, label in LABELS.items()
        if words[position : position + len(name.split())] == name.split()
    ]


@pytest.mark.parametrize(
    "text, expression, terms",
    [
        (f"// {TAG} MIT", "MIT", "permissive"),
        (f"/* {TAG} GPL-2.0-only or mit */", "GPL-2.0-only OR mit", "permissive"),
        (
            f"{TAG} 0BSD OR MIT AND GPL-3.0+",
            "0BSD OR MIT AND GPL-3.0+",
            "public-domain",
        ),
        (f"{TAG} ( 0BSD OR MIT )AND GPL-3.0", "(0BSD OR MIT) AND GPL-3.0", "copyleft"),
        (
            f"{TAG} GPL WITH GCC-exception-3.1",
            "GPL WITH GCC-exception-3.1",
            "weak-copyleft",
        ),
        (f"{TAG} GPL-2.0 WITH Own-exception", "GPL-2.0 WITH Own-exception", "copyleft"),
        (
            f"{TAG} MIT WITH Classpath-exception",
            "MIT WITH Classpath-exception",
            "permissive",
        ),
        (f"{TAG} MIT AND LicenseRef-Mine", "MIT AND LicenseRef-Mine", "unknown"),
        (f"{TAG} CC-BY-SA-4.0.", "CC-BY-SA-4.0", "copyleft"),
        (f"{TAG} MIT and then prose", "MIT", "permissive"),
        (f"{TAG} MIT (See above)\nOR GPL", "MIT", "permissive"),
        (
            f"{TAG} MIT OR ISC\n{TAG} MPL\n{TAG} MPL",
            "(MIT OR ISC) AND MPL",
            "weak-copyleft",
        ),
        (f"{TAG} (MIT OR ISC", "NOASSERTION", "unknown"),
        (f"{TAG} MIT AND", "NOASSERTION", "unknown"),
        (TAG, "NOASSERTION", "unknown"),
        ("An SPDX license identifier is a tag.", None, None),
        ("under the GNU General\n * Public License, version 3.", "GPL-3.0", "copyleft"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "limited-use"),
        ("The MIT License 2 of us chose", "MIT", "permissive"),
        (
            "under the GNU GPL v2 or, at your option, under the Apache License, Version 2.0",
            "GPL-2.0 OR Apache-2.0",
            "permissive",
        ),
        (
            "the GNU GPL with the Classpath exception",
            "GPL WITH Classpath-exception",
            TERMS[2],
        ),
        ("The GNU GPL suits you or the MIT license does", "GPL AND MIT", "copyleft"),
        (
            "All rights reserved. Permission is hereby granted, free of charge",
            "MIT",
            "permissive",
        ),
        ("(c) Someone. All Rights Reserved.", None, "reserved"),
        ("submit licenses, acc by, a classpath exception", None, None),
    ],
)
def test_extracts_expression_and_terms(text, expression, terms):
    assert SCANNER([text])[0][2:] == (expression, terms)


@pytest.mark.parametrize(
    "text, expression",
    [
        ("Creative Commons Attribution-Non-Commercial 3.0", "CC-BY-NC-3.0"),
        ("Creative Commons Attribution-Share Alike 3.0 Unported", "CC-BY-SA-3.0"),
        ("Creative Commons Attribution-NoDerivs-NonCommercial 1.0", "CC-BY-NC-ND-1.0"),
        ("CC Attribution, Noncommercial, No Derivative Works", "CC-BY-NC-ND"),
        ("under the Apache Licence, Version 2.0", "Apache-2.0"),
        ("GPLv2+ or the GNU LGPLv2.1", "GPL-2.0+ OR LGPL-2.1"),
        ("the GNU GPL v2 or later, or the MIT license", "GPL-2.0+ OR MIT"),
        ("the MIT license or later another", "MIT"),
        (
            "# under the terms of the GNU General Public License as published by\n"
            "# the Free Software Foundation; either version 2 of the License, or\n"
            "# (at your option) any later version, with the Classpath exception.",
            "GPL-2.0+ WITH Classpath-exception",
        ),
    ],
)
def test_normalizes_spellings_and_versions(text, expression):
    assert SCANNER([text])[0][2] == expression


@pytest.mark.parametrize(
    "text, expression",
    [
        (
            '<a href="https://creativecommons.org/licenses/by-nc-sa/4.0/">',
            "CC-BY-NC-SA-4.0",
        ),
        ("creativecommons.org/publicdomain/zero/1.0", "CC0-1.0"),
        (
            "Apache License 2.0. See http://www.apache.org/licenses/LICENSE-2.0",
            "Apache-2.0",
        ),
        (
            "GNU GPL <https://www.gnu.org/licenses/gpl-3.0.html> or the MIT license",
            "GPL OR MIT",
        ),
        (
            "CC BY (https://creativecommons.org/licenses/by-nd/2.5/)",
            "CC-BY AND CC-BY-ND-2.5",
        ),
    ],
)
def test_url_adds_license_only_if_not_named_in_text(text, expression):
    assert SCANNER([text])[0][2] == expression


@pytest.mark.parametrize(
    "text, kinds, terms",
    [
        (
            "Not released under the MIT License. All rights reserved",
            "denial reservation",
            TERMS[6],
        ),
        ("It isn't under the GNU GPL or under CC BY-SA", "denial denial denial", None),
        ("It isn’t available under the MIT license", "denial", None),
        (
            "no longer under the GNU GPL but under the MIT license",
            "denial notice",
            "permissive",
        ),
        (
            "under the GNU GPL and not under the MIT license",
            "notice denial",
            "copyleft",
        ),
        ("Like it or not. Licensed under the GNU GPL", "notice", "copyleft"),
        ("It may not be used except under the GNU GPL", "notice", "copyleft"),
        (
            f"Not under the GNU GPL. {TAG} MPL or the MIT license",
            "denial tag name",
            "permissive",
        ),
    ],
)
def test_negated_license_is_reported_but_does_not_affect_terms(text, kinds, terms):
    _, mentions, _, actual_terms = SCANNER([text])[0]
    assert ([mention.kind for mention in mentions], actual_terms) == (
        kinds.split(),
        terms,
    )


@pytest.mark.parametrize(
    "text, expression",
    [
        ('{"name": "x", "license": "(MIT OR Apache-2.0)"}', "(MIT OR Apache-2.0)"),
        ("[package]\nlicense = 'GPL-3.0-or-later'\nedition = 2", "GPL-3.0-or-later"),
        ("License-Expression: ISC AND LicenseRef-Mine\r\n", "ISC AND LicenseRef-Mine"),
        ("Files: *\nLicence: GPL-2+ or Artistic", "GPL-2+ OR Artistic"),
        ("---\nlicense: cc-by-nc-4.0\n---", "cc-by-nc-4.0"),
        ("/** @license MPL-2.0 */", "MPL-2.0"),
        ("License: Apache License, Version 2.0", "Apache-2.0"),
        ("A driving license: MIT students need one", None),
        ('"license": "Unheard-of"', None),
        ("a license MIT", None),
    ],
)
def test_metadata_field_matches_if_entire_value_is_an_expression(text, expression):
    assert SCANNER([text])[0][2] == expression


@pytest.mark.parametrize(
    "text",
    [
        f"{TAG} Apache-2.0 WITH Commons-Clause",
        f"{TAG} BSD-3-Clause-No-Nuclear-License-2014",
        f"{TAG} BSL-1.1",
        "under the Apache License 2.0 with the Commons Clause",
        '"Commons Clause" License Condition v1.0. Otherwise under the MIT license.',
    ],
)
def test_restrictive_clauses_and_variants_are_limited_use(text):
    assert SCANNER([text])[0][-1] == "limited-use"
    assert LicenseChooser(["Apache", "BSD", "BSL", "MIT"])([text]) == [None]


def test_every_phrase_maps_to_a_license_with_known_terms():
    for kind in ("name", "link", "notice"):
        for phrase, identifier in PHRASES[kind].items():
            _, _, expression, terms = SCANNER([phrase])[0]
            assert expression == identifier and terms != "unknown"


def test_mention_spans_use_code_point_offsets():
    text = f"\U0001f600é is under\tCC_BY-SA. {TAG} MIT OR ISC"
    _, mentions, _, _ = SCANNER([text])[0]
    assert [(m.kind, text[m.start : m.end], m.word, m.label) for m in mentions] == [
        ("notice", "CC_BY-SA", 3, "cc-by-sa"),
        ("notice", "CC_BY", 3, "cc-by"),
        ("tag", "MIT", 9, "mit"),
        ("tag", "ISC", 11, "isc"),
    ]


class LicenseRank(int):
    """Restrictiveness rank that lets eval() evaluate expressions, as & binds tighter than |."""

    def __and__(self, other):
        return max(self, other)

    def __or__(self, other):
        return min(self, other)


RANKS = {
    "CC0": LicenseRank(0),
    "MIT": LicenseRank(1),
    "MPL": LicenseRank(2),
    "GPL": LicenseRank(3),
    "Other": LicenseRank(5),
}
OPERANDS = st.sampled_from(list(RANKS))
EXPRESSIONS = st.recursive(
    OPERANDS,
    lambda inner: st.builds(
        "{} {} {}".format, inner, st.sampled_from(["AND", "OR"]), inner
    )
    | st.builds("( {} )".format, inner),
)
TOKEN_SEQUENCES = st.lists(
    OPERANDS | st.sampled_from("AND OR ( )".split()), max_size=7
).map(" ".join)


@settings(max_examples=1000)
@given(EXPRESSIONS | TOKEN_SEQUENCES)
def test_expression_parser_matches_python_eval(expression):
    try:
        expected = TERMS[
            eval(expression.replace("AND", "&").replace("OR", "|"), {}, RANKS)
        ]
    except (SyntaxError, TypeError):
        expected = None
    postfix = to_postfix(expression.split())
    assert (postfix and evaluate_most_permissive_terms(postfix)) == expected


FRAGMENTS = "GNU general public License apache CC by MIT nc gnu_general_public under or é K 2".split()
FRAGMENTS += [
    "not under ",
    "http://",
    "opensource.org/licenses/",
    "licence",
    "license: ",
    '"',
]


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, TAG, *" \n-_\0\x7f\x85\xa0", *"    "]), max_size=40
    )
)
def test_finds_all_occurrences_of_common_license_names(fragments):
    n_words, mentions, _, _ = SCANNER(["".join(fragments)])[0]
    matches = [
        (mention.word, mention.label)
        for mention in mentions
        if mention.phrase in LABELS
    ]
    assert (n_words, matches) == brute_force_license_matches("".join(fragments))


@pytest.mark.parametrize(
    "text, terms",
    [
        (f"{TAG} {'(' * 100_000}GPL{' OR MIT)' * 100_000}", "permissive"),
        (f"{TAG}GPL OR " * 50_000 + "GPL", "copyleft"),
        ("the " * 100_000 + "mit license or the " * 50_000, "permissive"),
        ("not " + "be " * 100_000 + "under the gnu gpl or " * 50_000, None),
        ("gplv3-http://gnu.org/licenses/gpl/" * 50_000, "copyleft"),
        ("License:" * 100_000, None),
    ],
    ids=["brackets", "tags", "names", "denials", "links", "fields"],
)
def test_long_statements_scan_in_linear_time(text, terms):
    assert SCANNER([text])[0][-1] == terms


def test_plan_matches_brute_force_on_edge_case_rows(spark, tmp_path):
    long_text = f"cc by {generate_text(1, 200_000)} under the Apache\nLicense"
    texts = [
        None,
        "",
        "?",
        "CC BY cc-by-nc",
        "MIT license",
        "MIT license",
        long_text,
        f"{TAG} MPL-2.0",
    ]
    rows = [(n or None, text, None, None, None) for n, text in enumerate(texts)]
    extras = [("", 0.0)] * 3 + [("cc-by,cc-by-nc", 0.6)] + [("mit", 0.6)] * 2
    expected = []
    for (doc_id, text, *_), extra in zip(
        rows, [*extras, ("apache,cc-by", 0.9), ("mpl", 1.0)]
    ):
        n_words, matches = brute_force_license_matches(text)
        first_and_last = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (doc_id, n_words, len(matches), *first_and_last, labels, *extra)
        )
    result = plans.document_licenses(spark, write_corpus(tmp_path, {"documents": rows}))
    assert_same_rows(result.drop("expression", "terms"), expected)


def test_plan_matches_reference_sql(spark, sample_tables):
    expected = query_tables(sample_tables, COMMON_LICENSE_PLACES, ["documents"])
    assert any(expected["n_base"].to_pylist())
    result = plans.document_licenses(spark, sample_tables).select(expected.column_names)
    assert_same_rows(result, collect_rows(expected))


def test_filter_by_license_preserves_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, "MIT license"),
        (2, "MIT license"),
        (3, "GNU GPL"),
        (4, "cc by nc"),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows), "license")
    assert with_licenses(docs).columns == docs.columns
    for options, ids in [
        ({}, [1, 2]),
        ({"strictest": "copyleft", "unstated": False}, [2, 3]),
    ]:
        expected = collect_rows(docs.filter(docs.doc_id.isin(ids)))
        assert_same_rows(filter_by_license(docs, **options), expected)
    with pytest.raises(ValueError, match="lenient"):
        filter_by_license(docs, "lenient")


@pytest.mark.parametrize(
    "accepted, stated, chosen",
    [
        ("MIT Apache-2.0", "Apache-2.0 OR MIT", "MIT"),
        ("Apache-2.0 MIT", "(MIT OR Apache-2) AND mit", "Apache-2.0 MIT"),
        ("GPL-3.0", "GPL-2.0-or-later WITH Classpath-exception-2.0", "GPL-3.0"),
        ("GPL-3.0", "GPL-2.0-only", None),
        ("GPL-2.0-only", "GPL-3.0+", None),
        ("CC-BY-3.0+", "CC-BY-4.0", "CC-BY-3.0+"),
        ("CC-BY", "CC-BY-NC-4.0", None),
        ("BSD", "BSD-4-Clause", "BSD"),
        ("BSD-3-Clause", "BSD-3-Clause-Clear OR BSD", None),
        ("MIT Commons-Clause", "MIT WITH Commons-Clause", "MIT Commons-Clause"),
        ("LicenseRef-Mine", "LicenseRef-Yours OR LicenseRef-Mine", "LicenseRef-Mine"),
        ("MIT", "(MIT", None),
        ("GPL-3.0", f"GPL-{'9' * 5000}", None),
    ],
    ids=lambda value: str(value)[:30],
)
def test_chooser_selects_expected_licenses(accepted, stated, chosen):
    assert LicenseChooser(accepted.split())([f"{TAG} {stated}"]) == [
        chosen and chosen.split()
    ]


@settings(max_examples=500)
@given(EXPRESSIONS, st.lists(OPERANDS, unique=True))
def test_chooser_satisfies_expression_with_highest_priority_licenses(
    expression, accepted
):
    def is_satisfied_by(names: list[str]) -> bool:
        truth_values = {name: name in names for name in RANKS}
        return eval(
            expression.replace("AND", "and").replace("OR", "or"), {}, truth_values
        )

    (chosen,) = LicenseChooser(accepted)([f"{TAG} {expression}"])
    shortest_prefix = next(
        filter(is_satisfied_by, accumulate([name] for name in accepted)), None
    )
    assert (chosen and chosen[-1]) == (shortest_prefix and shortest_prefix[-1])
    assert chosen is None or is_satisfied_by(chosen)


def test_accept_licenses_job_preserves_duplicates_and_conflicting_columns(
    spark, tmp_path
):
    long_text = f"{generate_text(1, 50_000)} under the GNU GPL or the MIT license"
    texts = [
        None,
        "",
        long_text,
        long_text,
        "All rights reserved",
        "GNU GPL",
        "license = 'ISC AND MIT'",
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, list(enumerate(texts)) * 2), "used_under"
    )
    docs.write.parquet(f"{tmp_path}/docs")
    main(["accept-licenses", "MIT, ISC", f"{tmp_path}/docs", f"{tmp_path}/out"], JOBS)
    accepted_df = spark.read.parquet(f"{tmp_path}/out")
    expected = [(0, []), (1, []), (2, ["MIT"]), (3, ["MIT"]), (6, ["MIT", "ISC"])]
    assert accepted_df.columns == docs.columns
    assert_same_rows(accepted_df.select("doc_id", "used_under"), expected * 2)
    assert with_chosen_licenses(docs.limit(0), ["MIT"]).isEmpty()
    with pytest.raises(ValueError, match="single identifiers"):
        with_chosen_licenses(docs, ["MIT OR ISC"])
