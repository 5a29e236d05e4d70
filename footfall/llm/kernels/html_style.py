"""Resolve the CSS cascade for the properties that control text visibility and layout.

Some rules, such as ``min-width`` media queries, cannot be evaluated without a viewport. To avoid
losing text, their declarations are applied unless they would hide content.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from footfall.llm.kernels.html_selectors import SelectorIndex
from footfall.llm.kernels.html_tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_SCREEN_MEDIA_QUERY = re.compile(
    r"\s*@media\s+(?:only\s+)?(?:all|screen)\s*", re.IGNORECASE
)
_NON_SCREEN_MEDIA_QUERY = re.compile(
    r"\s*@media\s+(?:only\s+)?(?:print|speech)\b[^,]*", re.IGNORECASE
)
_HIDDEN_VALUES = {"collapse", "hidden", "none"}
_NEVER, _PERHAPS, _ALWAYS = range(3)


class _Declaration(NamedTuple):
    """A CSS declaration. For the same property, the one that sorts last takes precedence."""

    important: bool
    specificity: float
    place: tuple[int, int]
    name: str
    value: str


def apply_styles(root: Element, css: str) -> None:
    """Set each element's style to the cascaded values of the stylesheet and its inline style."""
    selectors = SelectorIndex()
    declarations_by_step = defaultdict(dict)
    for selector_list, declarations, applicability in _rules(css):
        for step in selectors.add(selector_list):
            cascaded = declarations_by_step[step.number]
            for decl in declarations:
                if (
                    applicability == _ALWAYS
                    and step.certain
                    or decl.value not in _HIDDEN_VALUES
                ):
                    decl = decl._replace(specificity=step.specificity)
                    cascaded[decl.name] = max(decl, cascaded.get(decl.name, decl))

    for element, step_ids in selectors.matches(root):
        if step_ids or "style" in element.attributes:
            declarations = _parse_declarations(element.attributes.get("style", ""))
            declarations += [
                decl
                for step_id in step_ids
                for decl in declarations_by_step[step_id].values()
            ]
            element.style = {decl.name: decl.value for decl in sorted(declarations)}


def _rules(css: str) -> Iterator[tuple[str, list[_Declaration], int]]:
    """Yield the selector list, declarations and applicability of each relevant rule."""
    tokens = re.split("([{}])", _COMMENT.sub("", css) + "}")
    open_blocks: list[tuple[str, int]] = []
    applicability, invalid_prelude = _ALWAYS, False
    for index, (text, brace) in enumerate(zip(tokens[::2], tokens[1::2])):
        if brace == "{":
            prelude = text.rpartition(";")[2]
            open_blocks.append(("" if invalid_prelude else prelude, applicability))
            applicability = min(applicability, _classify_prelude(prelude))
            invalid_prelude = False
        elif open_blocks:
            prelude, applicability = open_blocks.pop()
            if applicability != _NEVER and (
                declarations := _parse_declarations(text, index)
            ):
                yield prelude, declarations, applicability
        else:
            # Browsers parse an unmatched closing brace as part of the next selector, invalidating it.
            invalid_prelude = True


def _classify_prelude(prelude: str) -> int:
    """Return the applicability of rules nested in a block with this prelude."""
    if _SCREEN_MEDIA_QUERY.fullmatch(prelude):
        return _ALWAYS
    return _NEVER if _NON_SCREEN_MEDIA_QUERY.fullmatch(prelude) else _PERHAPS


def _parse_declarations(block: str, block_index: int = 0) -> list[_Declaration]:
    """Return the highest-precedence declaration per property, with inline-style specificity."""
    declarations = (
        _Declaration(bool(important), math.inf, (block_index, position), name, value)
        for position, (name, value, important) in enumerate(
            _DECLARATION.findall(block.lower())
        )
    )
    return list({decl.name: decl for decl in sorted(declarations)}.values())
