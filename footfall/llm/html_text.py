"""Extract the visible text from HTML pages, preserving its layout.

The parser inserts implied tags, so unclosed paragraphs, list items and cells and misnested
formatting elements are closed as in a browser. The tree is then rendered with these rules:

- Block elements start a new line. Paragraphs, headings, lists and tables are surrounded by blank
  lines.
- List items are prefixed with ``- `` or their number, respecting ``start``, ``reversed``, ``type``
  and ``value``. Nested lists and block quotes are indented.
- Table cells are padded into columns, respecting ``colspan`` and ``rowspan``, for any table size
  and nesting depth.
- Whitespace is collapsed, except in preformatted text.
- Scripts, styles, titles, templates, comments, fallback content and the bodies of closed
  ``details`` are omitted, as is anything hidden by ``hidden``, ``display`` or ``visibility``.
  Inline styles and embedded stylesheets are applied. External stylesheets are not fetched, and
  scripts are not run.

Boilerplate such as menus, ads and footers is visible, so it is not removed.
"""

from functools import partial

from pyspark.sql import DataFrame

from footfall.llm.columns import map_texts
from footfall.llm.kernels.html_layout import DEFAULT_LINE_WIDTH, PageRenderer


def with_visible_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    line_width: int | None = DEFAULT_LINE_WIDTH,
) -> DataFrame:
    """Add a column with the visible text of each full page, without a shuffle.

    ``line_width`` (the typographic measure) acts as the viewport width and only affects whitespace.
    Table cells with another cell to their right wrap at that many characters, and margins are
    capped at that width. None disables both limits, so padding may far exceed the page's size.

    Null and empty pages produce an empty string, truncated pages produce the text up to the
    truncation, and very long or deeply nested pages are parsed in full. All rows are preserved,
    including duplicates, and empty input returns no rows. An existing ``output_col`` is replaced.
    """
    if line_width is not None and line_width < 2:
        raise ValueError(
            "The measure must be at least 2, the width of a wide character."
        )
    return pages.withColumn(
        output_col, map_texts(partial(PageRenderer, line_width), "string", html_col)
    )
