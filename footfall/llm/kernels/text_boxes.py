"""Lay out fixed-width text in nested boxes.

A box references its children by offset, and each line is copied only once, when the root box is
rendered. This allows boxes to be nested to any depth.
"""

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import regex

COLUMN_GAP = 2

_COLLAPSIBLE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_DOUBLE_WIDTH_CHAR = regex.compile(r"(?V1)[[\p{ea=W}\p{ea=F}]--\p{Mn}]")
_ZERO_WIDTH_CHAR = regex.compile(r"\p{Mn}")


class Box(NamedTuple):
    """Strings and child boxes at ``x, y`` offsets. Parts on one line are ordered left to right."""

    width: int
    height: int
    parts: list[tuple[int, int, "Box | str"]]


class Cell(NamedTuple):
    column: int
    span: int
    box: Box


class FlowLayout:
    """Build a box from top to bottom, wrapping lines at ``measure`` columns."""

    def __init__(self, measure: float = math.inf) -> None:
        self.measure = measure
        self._parts: list[tuple[int, int, Box | str]] = []
        self._pieces: list[str] = []
        self._width = self._height = self._blank_lines = 0
        self._space_due = self._blank_due = False

    def write(self, text: str) -> None:
        """Append text, collapsing whitespace."""
        text = _COLLAPSIBLE.sub(" ", text)
        self._space_due |= text.startswith(" ")
        self._put(text.strip(" "))
        self._space_due |= text.endswith(" ")

    def write_preformatted(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self.break_line()
            self._put(line)

    def add_box(self, box: Box) -> None:
        self.end_block()
        if box.height:
            self._place(box, box.width, box.height)

    def break_line(self) -> None:
        unwrapped, self._pieces = "".join(self._pieces).rstrip(), []
        self._blank_lines += not unwrapped
        for line in _wrap_line(unwrapped, self.measure):
            self._place(line, display_width(line), 1)

    def end_block(self, blank_line: bool = False) -> None:
        if self._pieces:
            self.break_line()
        self._blank_due |= blank_line

    def finish(self) -> Box:
        """Return the finished box, without leading or trailing blank lines."""
        self.end_block()
        return Box(self._width, self._height, self._parts)

    def _put(self, fragment: str) -> None:
        if fragment:
            self._pieces += (
                [" ", fragment] if self._space_due and self._pieces else [fragment]
            )
            self._space_due = False

    def _place(self, part: Box | str, width: int, height: int) -> None:
        top = self._height and self._height + max(self._blank_lines, self._blank_due)
        self._parts.append((0, top, part))
        self._width, self._height = max(self._width, width), top + height
        self._blank_lines, self._blank_due = 0, False


def prepend_marker(marker: str, box: Box) -> Box:
    """Indent the box and place ``marker`` in the margin of its first line."""
    return Box(
        len(marker) + box.width, box.height, [(0, 0, marker), (len(marker), 0, box)]
    )


def layout_grid(rows: list[list[Cell]], measure: float) -> Box:
    """Lay out rows of cells as a grid, with each cell left-aligned in its column.

    The last cell of a row has nothing to its right, so it overflows beyond ``measure`` columns
    instead of widening the other rows.
    """
    cell_widths = [(cell, cell.box.width) for row in rows for cell in row[:-1]]
    cell_widths += [
        (cell, min(cell.box.width, measure)) for row in rows for cell in row[-1:]
    ]
    column_widths = [0] * max(
        (cell.column + cell.span for cell, _ in cell_widths), default=0
    )
    for cell, width in sorted(
        cell_widths, key=lambda entry: (entry[0].span, entry[0].column)
    ):
        end = cell.column + cell.span
        column_widths[end - 1] += max(
            0, width + COLUMN_GAP - sum(column_widths[cell.column : end])
        )

    column_offsets, parts, top = list(accumulate(column_widths, initial=0)), [], 0
    for row in filter(None, rows):
        parts += [(column_offsets[cell.column], top, cell.box) for cell in row]
        top += max(cell.box.height for cell in row)
    return Box(max((x + box.width for x, _, box in parts), default=0), top, parts)


def render_box(root: Box) -> str:
    """Render a box as text, padding with spaces."""
    lines: list[list[tuple[int, str]]] = [[] for _ in range(root.height)]
    stack: list[tuple[int, int, Box | str]] = [(0, 0, root)]
    while stack:
        left, top, part = stack.pop()
        if isinstance(part, str):
            lines[top].append((left, part))
        else:
            stack += [
                (left + x, top + y, child) for x, y, child in reversed(part.parts)
            ]
    return "\n".join("".join(_pad_line(line)) for line in lines)


def display_width(text: str) -> int:
    """Return the number of columns the text occupies in a fixed-width font."""
    if text.isascii():
        return len(text)
    return (
        len(text)
        + len(_DOUBLE_WIDTH_CHAR.findall(text))
        - len(_ZERO_WIDTH_CHAR.findall(text))
    )


def _pad_line(line: list[tuple[int, str]]) -> Iterator[str]:
    for (prev_x, prev_text), (x, text) in zip([(0, ""), *line], line):
        yield " " * (x - prev_x - display_width(prev_text)) + text


def _wrap_line(line: str, measure: float) -> Iterator[str]:
    """Wrap at the last space that fits, splitting a word only if there is no such space."""
    start = 0
    while start < len(line):
        stop = min(start + measure, len(line))
        while (
            measure < math.inf
            and (overflow := display_width(line[start:stop]) - measure) > 0
        ):
            stop -= (overflow + 1) // 2
        last_space = line.rfind(" ", start + 1, stop + 1) if stop < len(line) else -1
        yield line[start : stop if last_space < 0 else last_space]
        start = stop if last_space < 0 else last_space + 1
