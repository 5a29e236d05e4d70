"""Render the visible content of an HTML tree as plain text."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase
from typing import NamedTuple

from footfall.llm.kernels.html_style import apply_styles
from footfall.llm.kernels.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)
from footfall.llm.kernels.text_boxes import (
    Cell,
    FlowLayout,
    prepend_marker,
    layout_grid,
    render_box,
)

DEFAULT_LINE_WIDTH = 80

# Default element styles of a browser with scripting and media support enabled.
_HIDDEN_TAGS = set(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script"
    " style template title video".split()
)
_PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
_LINE_BREAKING_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option", "textarea"}
_VERTICAL_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTED_TAGS = {"blockquote", "dd"}
# The HTML standard clamps colspan to this value.
_MAX_COLSPAN = 1000
# CSS uses Roman numerals only for values up to 3999.
_ROMAN_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}

_INTEGER = re.compile(r"\s*([-+]?[0-9]{1,18})(?![0-9])")


@dataclass
class _List:
    """Counter state for the next list item. ``kind`` is the numbering type, or None for bullets."""

    kind: str | None = None
    number: int = 1
    step: int = 1

    @classmethod
    def of(cls, element: Element) -> "_List":
        if element.tag != "ol":
            return cls()
        start, step = (
            (_count_list_items(element), -1)
            if "reversed" in element.attributes
            else (1, 1)
        )
        return cls(
            element.attributes.get("type", "1"),
            _get_int_attribute(element, "start", start),
            step,
        )

    def marker(self, item: Element) -> str:
        if self.kind is None:
            return "- "
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return _format_numeral(number, item.attributes.get("type", self.kind)) + ". "


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    flow: FlowLayout
    measure: float
    margin: int = 0
    visible: bool = True
    preformatted: bool = False
    items: _List | None = None


# Each step yields sub-steps that must finish before it resumes, avoiding recursion on deep trees.
_RenderStep = Iterator["_Step"]


@dataclass(frozen=True)
class PageRenderer:
    """Extract the visible text of each HTML page in a batch."""

    measure: int | None = DEFAULT_LINE_WIDTH

    def __call__(self, pages: list[str]) -> list[str]:
        return [render(page, self.measure) for page in pages]


def render(html: str, measure: int | None = DEFAULT_LINE_WIDTH) -> str:
    """Return the visible text of an HTML page."""
    flow, (root, css) = FlowLayout(), parse(html)
    apply_styles(root, css)
    stack = [_render_element(root, _RenderContext(flow, measure or math.inf))]
    while stack:
        if substep := next(stack[-1], None):
            stack.append(substep)
        else:
            stack.pop()
    return render_box(flow.finish())


def _display(element: Element) -> str:
    tag, attributes = element.tag, element.attributes
    hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    default = "none" if hidden else "block" if tag in _LINE_BREAKING_TAGS else "inline"
    return "none" if tag in _HIDDEN_TAGS else element.style.get("display", default)


def _derive_context(element: Element, context: _RenderContext) -> _RenderContext:
    if element.tag in _PREFORMATTED_TAGS:
        context = context._replace(preformatted=True)
    if style := element.style:
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            context = context._replace(visible=style["visibility"] == "visible")
        if "white-space" in style:
            context = context._replace(
                preformatted=style["white-space"].startswith("pre")
            )
    return context


def _render_children(element: Element, context: _RenderContext) -> _RenderStep:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = [child for child in element.elements() if child.tag == "summary"][:1]
    for index, child in enumerate(children):
        if not isinstance(child, str):
            yield _render_element(child, context)
        elif not context.visible:
            context.flow.write(" ")
        elif context.preformatted:
            strip_newline = index == 0 and element.tag in _PREFORMATTED_TAGS
            context.flow.write_preformatted(child.removeprefix("\n" * strip_newline))
        else:
            context.flow.write(child)


def _render_element(element: Element, context: _RenderContext) -> _RenderStep:
    tag = element.tag
    flow = context.flow
    display = _display(element)
    if display == "none":
        return
    if tag == "br":
        flow.break_line()
        return
    context = _derive_context(element, context)
    if display.startswith(("inline", "contents")) and tag != "table":
        yield _render_children(element, context)
        return

    has_vertical_margin = tag in _VERTICAL_MARGIN_TAGS and not (
        tag in LIST_TAGS and context.items
    )
    flow.end_block(has_vertical_margin)
    if tag == "table":
        rows: list[list[Cell]] = []
        yield _collect_cells(element, context, rows, {})
        flow.add_box(layout_grid(rows, context.measure))
    elif tag == "li":
        yield _render_indented(
            element, context, (context.items or _List()).marker(element)
        )
    elif tag in _INDENTED_TAGS:
        yield _render_indented(element, context, "  ")
    elif tag in LIST_TAGS:
        yield _render_children(element, context._replace(items=_List.of(element)))
    else:
        yield _render_children(element, context)
    flow.end_block(has_vertical_margin)


def _render_indented(
    element: Element, context: _RenderContext, marker: str
) -> _RenderStep:
    """Render with a hanging indent, or inline the marker if the indent exceeds the line width."""
    margin = context.margin + len(marker)
    if margin > context.measure:
        context.flow.write(marker * context.visible)
        yield _render_children(element, context._replace(margin=margin))
    else:
        inner_flow = FlowLayout(context.flow.measure)
        yield _render_children(
            element, context._replace(flow=inner_flow, margin=margin)
        )
        context.flow.add_box(prepend_marker(marker, inner_flow.finish()))


def _collect_cells(
    table_part: Element,
    context: _RenderContext,
    rows: list[list[Cell]],
    rowspan_ends: dict[int, float],
) -> _RenderStep:
    """Add cells to ``rows``. Captions and other non-cell content are rendered before the table."""
    cells = [
        cell
        for cell in table_part.elements()
        if cell.tag in CELL_TAGS and _display(cell) != "none"
    ]
    column = 0
    for child in table_part.children:
        if isinstance(child, str) or child.tag not in {
            "tr",
            *CELL_TAGS,
            *ROW_GROUP_TAGS,
        }:
            yield _render_children(Element("", {}, [child]), context)
        elif _display(child) == "none":
            continue
        elif child.tag in ROW_GROUP_TAGS:
            yield _collect_cells(child, _derive_context(child, context), rows, {})
        elif child.tag == "tr":
            rows.append([])
            yield _collect_cells(
                child, _derive_context(child, context), rows, rowspan_ends
            )
        else:
            cell_flow = FlowLayout(
                context.flow.measure if child is cells[-1] else context.measure
            )
            yield _render_children(
                child, _derive_context(child, context)._replace(flow=cell_flow)
            )
            while rowspan_ends.get(column, 0) >= len(rows):
                column += 1
            colspan, rowspan = _get_cell_spans(child)
            if (box := cell_flow.finish()).height:
                rows[-1].append(Cell(column, colspan, box))
            if rowspan > 1:
                rowspan_ends |= dict.fromkeys(
                    range(column, column + colspan), len(rows) + rowspan - 1
                )
            column += colspan


def _get_cell_spans(cell: Element) -> tuple[int, float]:
    """Return ``(colspan, rowspan)``. A ``rowspan`` of 0 extends to the end of the row group."""
    colspan = _get_int_attribute(cell, "colspan", 1)
    rowspan = _get_int_attribute(cell, "rowspan", 1)
    return min(max(colspan, 1), _MAX_COLSPAN), rowspan or math.inf


def _count_list_items(list_element: Element) -> int:
    count, stack = 0, list_element.elements()
    while stack:
        element = stack.pop()
        if element.tag not in LIST_TAGS and _display(element) != "none":
            count += element.tag == "li"
            stack += element.elements()
    return count


def _format_numeral(number: int, numbering_type: str) -> str:
    numeral = ""
    if numbering_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            numeral = ascii_lowercase[letter_index] + numeral
    elif numbering_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    return (numeral.upper() if numbering_type.isupper() else numeral) or str(number)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
