"""Parse possibly malformed HTML into a tree, inferring omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise, takewhile

# Element categories from the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"dir", "menu", "ol", "ul"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
        " footer form header hgroup hr legend li listing main nav p pre search section summary table"
        " xmp".split()
    )
)
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_ESCAPABLE_RAW_TEXT_TAGS = {"textarea", "title"}
_RAW_TEXT_TAGS = _ESCAPABLE_RAW_TEXT_TAGS | {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "xmp",
}
# Unclosed formatting elements from outside these elements are not reopened inside them.
_FORMATTING_MARKER_TAGS = CELL_TAGS | {"caption", "object", "template"}
# The standard reopens at most three identical formatting elements (the "Noah's Ark" clause).
_MAX_IDENTICAL_FORMATTING = 3

# A tag cannot close elements beyond the innermost open boundary element of its scope.
_SCOPE_BOUNDARIES = {
    "#table": {"table", "template"},
    "#scope": CELL_TAGS | {"button", "caption", "object", "table", "template"},
    "#item": (BLOCK_TAGS | CELL_TAGS | {"template"}) - {"address", "div", "p"},
    "#block": BLOCK_TAGS | TABLE_PART_TAGS | {"template"},
    "#none": set(),
}
_SCOPES_BY_TAG = {
    tag: [scope for scope, tags in _SCOPE_BOUNDARIES.items() if tag in tags]
    for tag in set().union(*_SCOPE_BOUNDARIES.values())
}
# Maps a start tag to the open elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "button": ({"button"}, "#scope"),
    "li": ({"li"}, "#item"),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, "#item")),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, "#block")),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, "#block")),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, "#block")),
}
_END_TAG_SCOPES = {
    **dict.fromkeys(BLOCK_TAGS | {"button", "object"}, "#scope"),
    **dict.fromkeys(TABLE_PART_TAGS | {"table"}, "#table"),
    "li": "#item",
    "template": "#none",
}

# Matches a comment, tag or declaration. An unterminated token extends to the end of the input.
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?ai)</{tag}[\s/>]|\Z") for tag in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element with its attributes and ordered children. ``style`` is set after parsing."""

    tag: str
    attributes: dict[str, str]
    children: list["Element | str"] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)

    def elements(self) -> list["Element"]:
        return [child for child in self.children if not isinstance(child, str)]


def parse(html: str) -> tuple[Element, str]:
    """Parse a page, even if malformed, and return its root element and embedded CSS."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    builder, pos = _TreeBuilder(), 0
    while token := _TOKEN.search(html, pos):
        builder.add_text(html[pos : token.start()])
        pos = token.end()
        closing_slash, tag, attributes = token.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif (
            tag
            and builder.start(tag := tag.lower(), attributes)
            and tag in _RAW_TEXT_TAGS
        ):
            content = html[pos : _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()]
            builder.add_raw_text(content)
            pos += len(content)
    builder.add_text(html[pos:])
    return builder.root, "\n".join(builder.styles)


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse an attribute string, keeping the first value of any duplicate attribute."""
    pairs = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): "".join(value) for name, *value in pairs}


class _TreeBuilder:
    """Build a tree using a stack of open elements, indexed by element, tag and scope boundary.

    Formatting elements also stay in a list of active formatting elements until their own end tag.
    If another tag closes them first, they are reopened before the next text node.
    """

    def __init__(self) -> None:
        self._open = [Element("body", {})]
        self.root = Element("html", {}, [*self._open])
        self.styles: list[str] = []
        self._places: dict[str, list[int]] = defaultdict(lambda: [0])
        self._place_of: dict[Element, int] = {}
        self._formatting: list[list[Element]] = [[]]

    def add_text(self, text: str) -> None:
        if text:
            self._reopen_formatting()
            self._open[-1].children.append(_decode_entities(text))

    def add_raw_text(self, content: str) -> None:
        """Append raw text to the current element, collecting it as CSS for a style element."""
        element = self._open[-1]
        element.children.append(
            _decode_entities(content)
            if element.tag in _ESCAPABLE_RAW_TEXT_TAGS
            else content
        )
        if element.tag == "style" and not self._innermost(("template",)):
            media = element.attributes.get("media")
            self.styles.append(f"@media {media}{{{content}}}" if media else content)

    def start(self, tag: str, attributes: str = "") -> bool:
        """Handle a start tag and return whether its element was pushed onto the stack."""
        if tag in ("html", "body"):
            existing = self.root if tag == "html" else self._open[0]
            existing.attributes = _parse_attributes(attributes) | existing.attributes
            return False
        if tag == "head" or tag in TABLE_PART_TAGS and not self._enter_table(tag):
            return False
        if tag in BLOCK_TAGS:
            self._close(("p",), "#scope")
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in ("a", "nobr"):
            self._end_formatting(tag)
        if tag not in _SCOPE_BOUNDARIES["#block"]:
            self._reopen_formatting()

        element = Element(tag, _parse_attributes(attributes))
        if tag in _VOID_TAGS or attributes.endswith("/") and self._is_foreign(tag):
            self._open[-1].children.append(element)
            return False
        self._push(element)
        if tag in _FORMATTING_TAGS:
            self._list_formatting(element)
        return True

    def end(self, tag: str) -> None:
        """Handle an end tag. Unmatched end tags are ignored, except ``</p>`` and ``</br>``."""
        if tag in _FORMATTING_TAGS and self._end_formatting(tag):
            return
        tags = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
        if not self._close(tags, _END_TAG_SCOPES.get(tag, "#block")) and tag in (
            "p",
            "br",
        ):
            self._open[-1].children.append(Element(tag, {}))

    def _list_formatting(self, element: Element) -> None:
        active = self._formatting[-1]
        duplicates = [
            entry
            for entry in active
            if entry.tag == element.tag and entry.attributes == element.attributes
        ]
        if len(duplicates) == _MAX_IDENTICAL_FORMATTING:
            active.remove(duplicates[0])
        active.append(element)

    def _reopen_formatting(self) -> None:
        active = self._formatting[-1]
        if active and active[-1] not in self._place_of:
            closed = list(
                takewhile(lambda entry: entry not in self._place_of, reversed(active))
            )
            active[-len(closed) :] = map(self._reopened, reversed(closed))

    def _reopened(self, element: Element) -> Element:
        self._push(Element(element.tag, element.attributes))
        return self._open[-1]

    def _end_formatting(self, tag: str) -> bool:
        """Close the last active formatting element with this tag and return whether one exists."""
        active = self._formatting[-1]
        for index in reversed(range(len(active))):
            if active[index].tag == tag:
                depth = self._place_of.get(active[index])
                if not depth:
                    del active[index]
                elif depth > self._places["#scope"][-1]:
                    del active[index]
                    self._close_around_blocks(depth)
                return True
        return False

    def _close_around_blocks(self, depth: int) -> None:
        """Close a formatting element but keep its nested blocks open (adoption agency algorithm).

        Each block is moved out of the element, and its existing children are wrapped in a clone
        of that element.
        """
        formatting_element, active, block_tags = (
            self._open[depth],
            self._formatting[-1],
            _SCOPE_BOUNDARIES["#block"],
        )
        descendants = self._open[depth + 1 : self._places["#block"][-1] + 1]
        self._pop_to(depth)
        for parent, element in pairwise([formatting_element, *descendants]):
            if element.tag in block_tags:
                parent.children.pop()
        for element in descendants:
            if element.tag in block_tags:
                element.children = [
                    Element(
                        formatting_element.tag,
                        formatting_element.attributes,
                        element.children,
                    )
                ]
                self._push(element)
            elif element in active:
                active[active.index(element)] = self._reopened(element)

    def _enter_table(self, tag: str) -> bool:
        """Make the current element a valid parent for a table part. Return False outside a table."""
        table_depth = self._places["#table"][-1]
        if not table_depth:
            return False
        parent_tags = (
            {"tr", *ROW_GROUP_TAGS}
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS if tag == "tr" else ()
        )
        self._pop_to(max(table_depth, self._innermost(parent_tags)) + 1)
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self.start("tr")
        elif tag == "tr" and self._open[-1].tag not in ROW_GROUP_TAGS:
            self.start("tbody")
        return True

    def _is_foreign(self, tag: str) -> bool:
        return tag in ("math", "svg") or self._innermost(("math", "svg")) > 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max([self._places[tag][-1] for tag in tags], default=0)

    def _close(self, tags: Iterable[str], scope: str) -> bool:
        depth = self._innermost(tags)
        if not depth or depth < self._places[scope][-1]:
            return False
        self._pop_to(depth)
        return True

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._place_of[element] = len(self._open)
        for name in (element.tag, *_SCOPES_BY_TAG.get(element.tag, ())):
            self._places[name].append(len(self._open))
        self._open.append(element)
        if element.tag in _FORMATTING_MARKER_TAGS:
            self._formatting.append([])

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            del self._place_of[element]
            for name in (element.tag, *_SCOPES_BY_TAG.get(element.tag, ())):
                self._places[name].pop()
            if element.tag in _FORMATTING_MARKER_TAGS:
                self._formatting.pop()
