"""Random HTML pages with hidden elements, and a simple recursive reference renderer."""

import random
import textwrap
from dataclasses import dataclass, field
from itertools import count, zip_longest

CONTENT_NODE_TYPES = [
    "text",
    "text",
    "span",
    "b",
    "div",
    "blockquote",
    "ul",
    "ol",
    "table",
    "details",
]
REQUIRED_CHILD_TAGS = {
    "ul": "li",
    "ol": "li",
    "table": "tbody",
    "tbody": "tr",
    "tr": "td",
}
COMPOUND_SELECTORS = [
    "span",
    "li",
    "td",
    "div",
    ".a",
    ".b",
    ".c",
    "div.a",
    "li.b",
    ".a.c",
]


@dataclass(eq=False)
class Node:
    tag: str
    parent: "Node | None" = None
    classes: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    children: list["Node | str"] = field(default_factory=list)

    def __str__(self) -> str:
        start_tag = " ".join(
            [self.tag, f"class='{' '.join(self.classes)}'", *self.flags]
        )
        return f"<{start_tag}>{''.join(map(str, self.children))}</{self.tag}>"

    def related(self, combinator: str) -> list["Node"]:
        if not self.parent:
            return []
        if combinator in " >":
            return [
                self.parent,
                *(self.parent.related(" ") if combinator == " " else []),
            ]
        siblings = [node for node in self.parent.children if isinstance(node, Node)]
        preceding_siblings = siblings[: siblings.index(self)]
        return preceding_siblings if combinator == "~" else preceding_siblings[-1:]

    def matches(self, selector: list[str]) -> bool:
        tag, *classes = selector[-1].split(".")
        if tag not in ("", self.tag) or not set(classes) <= set(self.classes):
            return False
        prefix = selector[:-2]
        return not prefix or any(
            node.matches(prefix) for node in self.related(selector[-2])
        )


class RandomPage:
    def __init__(self, seed: int, measure: int) -> None:
        self._chance = random.Random(seed)
        self._words = count()
        self._measure = measure
        self._body = self._grow(Node("body"), depth=3)
        self._rules = [
            (self._selector(), self._chance.random() < 0.7) for _ in range(4)
        ]

    def html(self) -> str:
        rules = (
            f"{''.join(selector)}{{display:{'none' if is_hidden else 'block'}}}"
            for selector, is_hidden in self._rules
        )
        return f"<style>{''.join(rules)}</style>{self._body}"

    def text(self) -> str:
        return "\n".join(line.rstrip() for line in self._lines(self._body, wrap=False))

    def _grow(self, node: Node, depth: int) -> Node:
        rng = self._chance
        tags = (
            [REQUIRED_CHILD_TAGS[node.tag]]
            if node.tag in REQUIRED_CHILD_TAGS
            else CONTENT_NODE_TYPES[: 1 + 9 * depth]
        )
        sampled_tags = rng.choices(tags, k=rng.randint(1, 3))
        for tag in ["summary"] * (node.tag == "details") + sampled_tags:
            if tag == "text":
                words = (
                    f"w{next(self._words)} " for _ in range(rng.choice([1, 1, 2, 9]))
                )
                node.children.append("".join(words))
                continue
            classes = tuple(name for name in "abc" if rng.random() < 0.15)
            flags = ("hidden",) * (rng.random() < 0.05) + ("open",) * (
                rng.random() < 0.5
            )
            child = Node(tag, node, classes, flags)
            node.children.append(
                self._grow(child, max(depth - (tag in CONTENT_NODE_TYPES), 0))
            )
        return node

    def _selector(self) -> list[str]:
        selector = [self._chance.choice(COMPOUND_SELECTORS)]
        while self._chance.random() < 0.6:
            selector += [
                self._chance.choice("  >+~"),
                self._chance.choice(COMPOUND_SELECTORS),
            ]
        return selector

    def _display(self, node: Node) -> str:
        matching_rules = [
            (
                "".join(selector).count("."),
                sum(part[0].isalpha() for part in selector),
                source_order,
                is_hidden,
            )
            for source_order, (selector, is_hidden) in enumerate(self._rules)
            if node.matches(selector)
        ]
        if matching_rules:
            return "none" if max(matching_rules)[-1] else "block"
        default_display = "inline" if node.tag in ("span", "b") else "block"
        return "none" if "hidden" in node.flags else default_display

    def _shown(self, node: Node) -> list[Node | str]:
        """Return the visible text and block children of a node, flattening inline elements."""
        is_collapsed = node.tag == "details" and "open" not in node.flags
        visible = []
        for child in node.children[: 1 if is_collapsed else None]:
            if isinstance(child, str) or self._display(child) == "block":
                visible.append(child)
            elif self._display(child) == "inline":
                visible += self._shown(child)
        return visible

    def _lines(self, node: Node, wrap: bool) -> list[str]:
        """Render a node as a standalone box, collapsing blank lines and trimming both ends."""
        raw_lines = self._loose_lines(node, wrap)
        lines = [
            line
            for previous, line in zip(["", *raw_lines], raw_lines)
            if previous or line
        ]
        return lines[:-1] if lines and not lines[-1] else lines

    def _loose_lines(self, node: Node, wrap: bool) -> list[str]:
        lines, text_buffer = [], ""
        for position, child in enumerate([*self._shown(node), None], 1):
            if isinstance(child, str):
                text_buffer += child
                continue
            lines += textwrap.wrap(text_buffer, self._measure if wrap else 10**9)
            lines += self._block(child, position, wrap) if child else []
            text_buffer = ""
        return lines

    def _block(self, node: Node, position: int, wrap: bool) -> list[str]:
        if node.tag in ("li", "blockquote"):
            marker = {"ol": f"{position}. ", "ul": "- "}.get(node.parent.tag, "  ")
            indexed_lines = enumerate(self._lines(node, wrap))
            lines = [
                (" " * len(marker) if i else marker) + line for i, line in indexed_lines
            ]
        else:
            lines = (self._table if node.tag == "table" else self._loose_lines)(
                node, wrap
            )
        in_list = any(ancestor.tag in ("ul", "ol") for ancestor in node.related(" "))
        has_margin = (
            node.tag in ("blockquote", "table")
            or node.tag in ("ul", "ol")
            and not in_list
        )
        return ["", *lines, ""] if has_margin else lines

    def _table(self, table: Node, wrap: bool) -> list[str]:
        cells = [
            self._shown(row)
            for group in self._shown(table)
            for row in self._shown(group)
        ]
        rows = [
            [self._lines(cell, wrap or cell is not row[-1]) for cell in row]
            for row in cells
        ]
        required_widths = []
        for row in rows:
            widths = [
                max((len(line.rstrip()) + 2 for line in cell), default=0)
                for cell in row
            ]
            trailing_flags = [not any(row[i + 1 :]) for i in range(len(row))]
            required_widths.append(
                [
                    min(w, self._measure + 2) if is_trailing else w
                    for w, is_trailing in zip(widths, trailing_flags)
                ]
            )
        widths = list(map(max, zip_longest(*required_widths, fillvalue=0)))
        return [
            "".join(part.rstrip().ljust(width) for part, width in zip(parts, widths))
            for row in rows
            for parts in zip_longest(*row, fillvalue="")
        ]
