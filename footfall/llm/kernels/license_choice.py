"""Evaluate license expressions against a user-provided allowlist of licenses."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from footfall.llm.kernels.license_notices import LicenseScanner
from footfall.llm.kernels.license_terms import (
    RESTRICTIONS,
    get_license_family,
    is_operand,
    to_postfix,
    get_license_rank,
)

_IDENTIFIER_SUFFIX = re.compile(
    r"(?:-([0-9]{1,9}(?:\.[0-9]{1,9})*+))?(.*?)(\+|-or-later|-only)?"
)
_EXPRESSION_TOKEN = re.compile(r"[()]|[^() ]+")


class _License(NamedTuple):
    family: str
    rank: int
    version: tuple[int, ...]
    variant: str
    or_later: bool


class LicenseChooser:
    """Select the ``accepted`` licenses under which each text may be used, or None if it may not.

    A selection is a bitmask with one bit per accepted license, in order of preference. The smaller
    of two masks therefore omits the least preferred license on which they differ.
    """

    def __init__(self, accepted: Sequence[str]) -> None:
        self._scanner = LicenseScanner()
        self._accepted = {name: _parse_license(name) for name in accepted}

    def __call__(self, texts: list[str]) -> list[list[str] | None]:
        return [self._names(*scan_result[2:]) for scan_result in self._scanner(texts)]

    def _names(self, expression: str | None, terms: str | None) -> list[str] | None:
        if expression is None:
            return None if terms else []
        mask = self._choose(to_postfix(_EXPRESSION_TOKEN.findall(expression)))
        return [
            name for bit, name in enumerate(self._accepted) if mask >> bit & 1
        ] or None

    def _choose(self, postfix: Sequence[str]) -> int:
        """Evaluate a postfix expression to a license bitmask, or 0 if it cannot be satisfied."""
        stack: list[int] = []
        for index, token in enumerate(postfix):
            if is_operand(token):
                stack.append(self._first_admitting(_parse_license(token)))
                continue
            right, left = stack.pop(), stack.pop()
            if token == "OR":
                stack.append(min(left, right) or max(left, right))
            elif (
                token == "AND" or get_license_family(postfix[index - 1]) in RESTRICTIONS
            ):
                stack.append(left and right and left | right)
            else:
                stack.append(left)
        return stack.pop()

    def _first_admitting(self, declared: _License) -> int:
        candidates = enumerate(self._accepted.values())
        return next(
            (
                1 << bit
                for bit, accepted in candidates
                if _versions_overlap(accepted, declared)
            ),
            0,
        )


def _parse_license(identifier: str) -> _License:
    family = get_license_family(identifier)
    version_str, variant, suffix = _IDENTIFIER_SUFFIX.fullmatch(
        identifier.lower(), len(family)
    ).groups()
    version = [int(part) for part in version_str.split(".")] if version_str else []
    while len(version) > 1 and not version[-1]:
        version.pop()
    or_later = suffix in ("+", "-or-later")
    return _License(
        family, get_license_rank(identifier), tuple(version), variant, or_later
    )


def _versions_overlap(accepted: _License, declared: _License) -> bool:
    """Return whether the two licenses have a version in common.

    A declared license without a version could mean any version, so it only matches an accepted
    license that is also unversioned.
    """
    if (accepted.family, accepted.rank) != (declared.family, declared.rank):
        return False
    if not accepted.version:
        return True
    if not declared.version or accepted.variant != declared.variant:
        return False
    older = min(accepted, declared, key=lambda lic: lic.version)
    return older.or_later or accepted.version == declared.version
