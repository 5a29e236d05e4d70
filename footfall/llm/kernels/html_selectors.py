"""Match CSS selectors against an HTML tree in a single top-down traversal.

A selector is a chain of *steps*, each holding the conditions on one element. The traversal keeps
bitmasks of the steps matched by ancestors and preceding siblings, so it never needs to backtrack.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

from footfall.llm.kernels.html_tree import Element

_NAME = r"(?:[\w-]|\\.)++"
_ARGUMENT = r"\((?:[^()]|\([^()]*+\))*+\)"
_SIMPLE_SELECTOR = re.compile(
    rf"\*|[.#]?{_NAME}|\[[^\]]*+\]|::?{_NAME}(?:{_ARGUMENT})?"
)
_COMPOUND_SELECTOR = re.compile(rf"(?:{_SIMPLE_SELECTOR.pattern})++")
_SELECTOR_STEP = re.compile(rf"\s*+([,>+~]?)\s*+({_COMPOUND_SELECTOR.pattern})\s*+")
_SELECTOR_LIST = re.compile(rf"(?!\s*[,>+~])(?:{_SELECTOR_STEP.pattern})++")
_ATTRIBUTE_SELECTOR = re.compile(
    r"""\[\s*([\w-]+)\s*(?:([~|^$*]?=)\s*("[^"]*"|'[^']*'|[\w-]+)\s*)?\]"""
)

_ATTRIBUTE_OPERATORS = {
    None: lambda actual, expected: True,
    "=": lambda actual, expected: actual == expected,
    "~=": lambda actual, expected: expected in actual.split(),
    "|=": lambda actual, expected: f"{actual}-".startswith(f"{expected}-"),
    "^=": lambda actual, expected: expected != "" and actual.startswith(expected),
    "$=": lambda actual, expected: expected != "" and actual.endswith(expected),
    "*=": lambda actual, expected: expected != "" and expected in actual,
}
# Pseudo-classes that require user interaction, and pseudo-elements, which are not in the tree.
_NEVER_MATCHING_PSEUDOS = set(
    ":active :after :before :first-letter :first-line :focus :focus-visible :focus-within :hover"
    " :target :visited".split()
)
# Specificity weights of type, class and ID selectors.
_TYPE, _CLASS, _ID = 1, 1 << 32, 1 << 64


class Subject(NamedTuple):
    """An element with its type, class and ID selectors, 1-based position and sibling count."""

    element: Element
    names: set[str]
    number: int
    n_siblings: int


Condition = Callable[[Subject], bool]
_STRUCTURAL_PSEUDO_CLASSES: dict[str, Condition] = {
    ":root": lambda subject: subject.element.tag == "html",
    ":empty": lambda subject: not subject.element.children,
    ":checked": lambda subject: "checked" in subject.element.attributes,
    ":first-child": lambda subject: subject.number == 1,
    ":last-child": lambda subject: subject.number == subject.n_siblings,
    ":only-child": lambda subject: subject.n_siblings == 1,
}


class SelectorStep(NamedTuple):
    """A step linked to its predecessor. ``certain`` is False if the chain has an unsupported condition."""

    number: int
    previous: int | None
    combinator: str
    conditions: list[Condition]
    specificity: int
    certain: bool


class SelectorIndex:
    """Deduplicated selector steps, indexed by an ID, class or tag name that each one requires."""

    def __init__(self) -> None:
        self._steps: dict[tuple, SelectorStep] = {}
        self._by_name: dict[str, list[SelectorStep]] = defaultdict(list)

    def add(self, selector_list: str) -> list[SelectorStep]:
        """Index a selector list and return the final step of each selector.

        As in browsers, the whole list is ignored if any selector is malformed.
        """
        final_steps: list[SelectorStep] = []
        if _SELECTOR_LIST.fullmatch(selector_list):
            for combinator, compound in _SELECTOR_STEP.findall(selector_list):
                previous = (
                    final_steps.pop() if final_steps and combinator != "," else None
                )
                final_steps.append(
                    self._step(previous, combinator.strip(","), compound)
                )
        return final_steps

    def matches(self, root: Element) -> Iterator[tuple[Element, list[int]]]:
        """Yield every element in the tree with the IDs of the steps it matches."""
        stack = [([root], 0, 0)]
        while stack:
            siblings, ancestor_mask, parent_mask = stack.pop()
            masks = {"": ancestor_mask, ">": parent_mask, "~": 0, "+": 0}
            for position, element in enumerate(siblings, 1):
                step_ids = (
                    self._completed(element, position, len(siblings), masks)
                    if self._steps
                    else []
                )
                yield element, step_ids
                masks["+"] = element_mask = sum(1 << step_id for step_id in step_ids)
                masks["~"] |= element_mask
                if children := element.elements():
                    stack.append((children, ancestor_mask | element_mask, element_mask))

    def _completed(
        self, element: Element, position: int, n_siblings: int, masks: dict
    ) -> list[int]:
        names = {"*", element.tag, "#" + element.attributes.get("id", "")}
        names.update(f".{name}" for name in element.attributes.get("class", "").split())
        subject = Subject(element, names, position, n_siblings)
        return [
            step.number
            for name in names
            for step in self._by_name.get(name, ())
            if step.previous is None or masks[step.combinator] >> step.previous & 1
            if all(condition(subject) for condition in step.conditions)
        ]

    def _step(
        self, previous: SelectorStep | None, combinator: str, compound: str
    ) -> SelectorStep:
        key = previous and previous.number, combinator, compound
        if key not in self._steps:
            parts = _SIMPLE_SELECTOR.findall(compound)
            conditions, weights = zip(*map(_compile_condition, parts), strict=True)
            self._steps[key] = SelectorStep(
                len(self._steps),
                *key[:2],
                conditions=list(filter(None, conditions)),
                specificity=sum(weights) + (previous.specificity if previous else 0),
                certain=all(conditions) and (not previous or previous.certain),
            )
            # Pick the most selective index key: IDs sort before classes, and classes before tags.
            names = (_normalize_name(part) for part in parts if part[0] not in "*[:")
            self._by_name[min(names, default="*")].append(self._steps[key])
        return self._steps[key]


def _compile_condition(simple: str) -> tuple[Condition | None, int]:
    """Return a simple selector's predicate (None if unsupported) and its specificity."""
    if simple[0] == "[":
        return _compile_attribute_condition(simple), _CLASS
    if simple[0] != ":":
        name, weight = _normalize_name(simple), {"*": 0, ".": _CLASS, "#": _ID}.get(
            simple[0], _TYPE
        )
        return lambda subject: name in subject.names, weight
    name, _, argument = simple.removesuffix(")").partition("(")
    name, argument = name.lower(), argument.strip()
    if name in _NEVER_MATCHING_PSEUDOS or name.startswith("::"):
        return lambda subject: False, _CLASS
    if name == ":nth-child" and argument.isdecimal():
        return lambda subject: str(subject.number) == argument, _CLASS
    if name == ":not" and _COMPOUND_SELECTOR.fullmatch(argument):
        negated, weights = zip(
            *map(_compile_condition, _SIMPLE_SELECTOR.findall(argument)), strict=True
        )
        if all(negated):
            return lambda subject: not all(
                condition(subject) for condition in negated
            ), sum(weights)
    return _STRUCTURAL_PSEUDO_CLASSES.get(name), _CLASS


def _compile_attribute_condition(simple: str) -> Condition | None:
    match = _ATTRIBUTE_SELECTOR.fullmatch(simple)
    if not match:
        return None
    name = match[1].lower()
    compare = _ATTRIBUTE_OPERATORS[match[2]]
    expected = match[3] or ""

    def matches_attribute(subject: Subject) -> bool:
        actual = subject.element.attributes.get(name)
        return actual is not None and compare(actual, expected.strip("\"'"))

    return matches_attribute


def _normalize_name(name: str) -> str:
    return name.replace("\\", "") if name[0] in ".#" else name.lower()
