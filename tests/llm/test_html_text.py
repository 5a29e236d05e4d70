"""Tests for HTML text extraction. All inline pages, including malformed ones, are synthetic."""

import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import plans
from footfall.llm.html_text import with_visible_text
from footfall.llm.kernels.html_layout import render
from footfall.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, frame, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.llm.random_pages import RandomPage

LAYOUT_CASES = [
    (
        "<h1>Title</h1><p>One<p>Two<div>a</div><div>b</div>",
        "Title\n\nOne\n\nTwo\n\na\nb",
    ),
    ("  a \n <b>b</b>c<i> d </i> e<br>f<br><br>g", "a bc d e\nf\n\ng"),
    ("<pre>\n  x  y\r\n\n z</pre>after", "  x  y\n\n z\n\nafter"),
    (
        "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol></ul>",
        "- a\n- b\n  9. c\n  10. d\n      e",
    ),
    (
        "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>q",
        "term\n  meaning\nnext\n\n  q",
    ),
    (
        "<table><th>name<th>n<tr><td>ab<td>10<tr><td><td>2</table>",
        "name  n\nab    10\n      2",
    ),
    (
        "<table><caption>c<tr><td colspan=2>wide cell<td>x<tr><td>a<td>b<td>c",
        "c\nwide cell  x\na  b       c",
    ),
    (
        "<table><tr><td rowspan=2>tall<td>a<tr><td>b<tr><td>c<td>d",
        "tall  a\n      b\nc     d",
    ),
    ("<table><tr><td>日本<td>a<br>b<tr><td>x<td>c", "日本  a\n      b\nx     c"),
    (
        "<table><tr><td>a<td><table><td>1<td>2<tr><td>3<td>4</table><td>z",
        "a  1  2  z\n   3  4",
    ),
    (f"<table><td>menu<td>{'long ' * 20}", "menu  " + "long " * 19 + "long"),
    (
        f"<table><td>{'long ' * 17}<td>a<tr><td>b<td>c",
        f"{'long ' * 16} a\nlong\n{'b':81}c",
    ),
    (f"<table><td>{'日' * 41}<td>a", f"{'日' * 40}  a\n日"),
    (
        "<table><td rowspan=0>a<td>b<tr><td>c<tr><td>d<tbody><td>e",
        "a  b\n   c\n   d\ne",
    ),
    (
        "<ol reversed><li>a<li hidden>x<li>b<ol><li>c</ol><li>d",
        "3. a\n2. b\n   1. c\n1. d",
    ),
    ("<ol start=-1><li>a<li value=7>b<li>c", "-1. a\n7. b\n8. c"),
    (
        "<ol type=a start=26><li>a<li>b<li type=I value=1994>c<li value=0>d",
        "z. a\naa. b\nMCMXCIV. c\n0. d",
    ),
    ("<table>stray<tr><td>cell</table><td>free", "stray\ncell\n\nfree"),
    (
        "<span style='display:block'>a</span>b<div style='display: inline'>c</div>",
        "a\nbc",
    ),
]
VISIBILITY_CASES = [
    (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d",
        "a\nc\nd",
    ),
    ("a<body hidden>b", ""),
    ("<head><title>t</title><style>p{}</style><script>x='</p>'</script>body", "body"),
    (
        "a<!-- <p>b --><template><p>c</template><noscript><p>d</noscript><dialog>e</dialog>f",
        "af",
    ),
    (
        "<p hidden>a<p>b<div STYLE='color:red; Display : NONE'><div>c</div>d</div>e",
        "b\n\ne",
    ),
    (
        "<ol><li hidden>a<li>b</ol><table><tr hidden><td>c<tr><td hidden>d<td>e",
        "1. b\n\ne",
    ),
    ("<div style=visibility:hidden>a<b style=visibility:visible>b</b>c</div>", "b"),
    (
        "<a title='hidden > x' class=hidden>a</a><svg><title/><desc>d</desc><text>b</text></svg>",
        "ab",
    ),
]
STYLESHEET_CASES = [
    (
        "<p class='x off'>a<p id=ad>b<p class=OFF>c<style>.off, #ad {display:none}</style>",
        "c",
    ),
    (
        "<style>#on{display:block} .off{display:none}</style><b id=on class=off>a</b>b",
        "a\nb",
    ),
    (
        "<style>.off{display:none} .on{display:inline}</style><p class='on off'>a</p>b",
        "ab",
    ),
    ("<style>.off{display:none}</style><p class=off style=display:block>a", "a"),
    (
        "<style>.off{display:none !important}</style><p class=off style=display:block>a<p>b",
        "b",
    ),
    (
        "<style>@import 'x'; .a{visibility:hidden} /* .b{display:none} */</style>"
        "<p class=a>a<p class=b>b",
        "b",
    ),
    (
        "<style>.tab{display:none} .tab.open{display:block}</style><p class='tab open'>a",
        "a",
    ),
    (
        r"<style>.off{display:none} @media (min-width:9em){.md\:on{display:block}}</style>"
        "<p class='off md:on'>a<p class=off>b",
        "a",
    ),
    ("<style media=print>.a{display:none}</style><p class=a>a", "a"),
    ("<template><style>.a{display:none}</style></template><p class=a>a", "a"),
    ("<style>}} body{display:none} .a{</style><p class=a>a", "a"),
    ("<style>div.ad{display:none}</style><div class=ad>a</div><p class=ad>b", "b"),
    ("<style><!-- P{display:none} --></style><p>a</p>b", "b"),
    (
        "<style>.a .b{display:none}</style><p class=a><i><i class=b>a</i></i>b<p class=b>c",
        "b\n\nc",
    ),
    (
        "<style>table>tr{display:none} tbody>tr+tr{display:none}</style><table><td>a<tr><td>b",
        "a",
    ),
    (
        "<style>li ul{display:none} li:hover ul{display:block}</style><li>a<ul><li>b",
        "- a",
    ),
    (
        "<style>p:not(.on), p::after, [role='x,y']{display:none}</style>"
        "<p>a<p class=on>b<i role=x,y>c</i><i role=x>d",
        "bd",
    ),
    (
        "<style>li:first-child,li:nth-child(3){display:none}</style><ul><li>a<li>b<li>c",
        "- b",
    ),
    (
        "<style>p:has(b){display:none} @media screen{i{display:none}}</style><p>a<i>b",
        "a",
    ),
    ("<style>p{display:none} @media print{p{display:block}}</style>a<p>b", "a"),
]
MISNESTED_CASES = [
    ('<a style="display:none"><div>x</a>seen</div><p>rest', "seen\n\nrest"),
    ("<b hidden><p>a</b>seen</p>after", "seen\n\nafter"),
    ("<p><b hidden>a<p>b</b>seen", "seen"),
    ("<b><i hidden>a</b>b</i>seen", "seen"),
    ("<b><i hidden><div><div>a</b>b</i>seen</div>too</div>after", "seen\ntoo\nafter"),
    ("<a hidden>a<div><a>seen", "seen"),
    ("<table><td><b hidden>a<td>seen</table>after", "seen\n\nafter"),
    ("<b hidden><table><td></b>a</table></b>seen", "seen"),
]
MALFORMED_CASES = [
    ("&lt;b&gt; &amp;amp; &copy &#x41; &nosuch; 1 < 2", "<b> &amp; © A &nosuch; 1 < 2"),
    ("<b><p>one</b> line</div></span><p>two</p></p>", "one line\n\ntwo"),
    ("<h1>a</h2>b<a href='cut", "a\n\nb"),
    ("a<!-- cut", "a"),
    ("<?xml v?><!DOCTYPE html>a</body></html>b<script>cut", "ab"),
    ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
]


@pytest.mark.parametrize(
    "html, text",
    LAYOUT_CASES
    + VISIBILITY_CASES
    + STYLESHEET_CASES
    + MISNESTED_CASES
    + MALFORMED_CASES,
    ids=lambda value: value[:25],
)
def test_renders_expected_text(html, text):
    assert render(html) == text


@pytest.mark.parametrize("measure", [16, 80])
def test_random_pages_match_recursive_reference_renderer(measure):
    for seed in range(400):
        page = RandomPage(seed, measure)
        assert render(page.html(), measure) == page.text(), page.html()


def test_deeply_nested_lists_preserve_numbering_and_tables():
    html = "<ol start=5><li>x" * 200 + "<table><td>a<td>b<tr><td>cc<td>d"
    lines = ["5. x"] * 200 + ["", "a   b", "cc  d"]
    assert [line.strip() for line in render(html).split("\n")] == lines
    indented = [
        ("   " * min(depth, 200) + line).rstrip() for depth, line in enumerate(lines)
    ]
    assert render(html, measure=None).split("\n") == indented


def test_large_tables_preserve_column_alignment():
    tall_table = render("<table><td rowspan=5000>tall" + "<td>x<tr>" * 5000 + "<td>y")
    assert tall_table.split("\n") == ["tall  x", *["      x"] * 4999, "y"]
    wide_table = render("<table>" + "<td>abc" * 2000 + "<tr>" + "<td>d" * 2000)
    assert wide_table.split("\n") == [
        "  ".join(["abc"] * 2000),
        "    ".join("d" * 2000),
    ]


TAGS = "p div b a ul ol li dd table tr td th tbody caption colgroup pre h1 br select option".split()


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=30,
    )
)
def test_tag_soup_renders_each_word_exactly_once(tags):
    html = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_preserves_text_with_bounded_output_size(opening):
    text = render(f"{opening}x " * 20_000)
    assert text.count("x") == 20_000 and len(text) < 2_000_000


def test_css_rule_matching_runs_in_linear_time():
    css = ".a{display:none}.b{display:block}" * 10_000
    elements = "<i class=a>x</i><i class=b>y</i>"
    assert render(f"<style>{css}</style>{elements * 10_000}").split() == ["y"] * 10_000


class PlainTextParser(HTMLParser):
    text = ""

    def handle_data(self, data):
        if self.lasttag not in ("script", "style", "title"):
            self.text += data


def test_sample_pages_preserve_all_visible_characters(spark, sample_tables):
    pages = read_corpus_table(spark, sample_tables, "pages")
    joined_df = (
        plans.page_texts(spark, sample_tables)
        .join(pages, "page_id")
        .select("html", "text")
    )
    rows = collect_rows(joined_df)
    assert len(rows) == pages.count()
    for html, text in rows:
        parser = PlainTextParser()
        parser.feed(html)
        parser.close()
        assert re.sub(r"[\s-]", "", text) == re.sub(r"[\s-]", "", parser.text)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, None), (2, ""), (None, "<p>a"), (3, "b"), (3, "b")]
    pages = with_conflicting_columns(
        frame(spark, rows, "page_id bigint, html string"), "text"
    )
    result = with_visible_text(pages)
    assert result.columns == pages.columns
    assert_same_rows(
        result.select("page_id", "text"),
        [(1, ""), (2, ""), (None, "a"), (3, "b"), (3, "b")],
    )
