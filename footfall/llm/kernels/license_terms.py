"""Classify licenses by their terms, and parse and evaluate SPDX license expressions."""

import re
from collections.abc import Sequence

# SPDX license families grouped by their terms, from most permissive to most restrictive.
FAMILIES_BY_TERMS = {
    "public-domain": "0BSD CC0 Unlicense WTFPL",
    "permissive": "Apache Artistic BSD BSL CC-BY ISC MIT ODC-By OFL PSF Python Zlib",
    "weak-copyleft": "CDDL EPL LGPL MPL",
    "copyleft": "AGPL CC-BY-SA EUPL GFDL GPL ODbL",
    "limited-use": "BUSL CC-BY-NC CC-BY-NC-ND CC-BY-NC-SA CC-BY-ND SSPL",
    "unknown": "",
    "reserved": "",
}
TERMS = list(FAMILIES_BY_TERMS)
# Exceptions that allow other works to link against a copyleft work.
LINKING_EXCEPTIONS = {"classpath-exception", "gcc-exception", "linux-syscall-note"}
# Additional clauses that remove rights from the base license.
RESTRICTIONS = {"commons-clause"}
# Prefixes of identifiers that are limited-use even though their family is not. BSL-1.0 is the
# Boost license, while BSL-1.1 is a common spelling of the Business Source License.
RESTRICTED_VARIANTS = ("bsd-3-clause-no-military", "bsd-3-clause-no-nuclear", "bsl-1.1")

_RANK_BY_FAMILY = {
    family.lower(): rank
    for rank, families in enumerate(FAMILIES_BY_TERMS.values())
    for family in families.split()
}
_WEAK_COPYLEFT, _COPYLEFT, _LIMITED_USE, _UNKNOWN = map(
    TERMS.index, ("weak-copyleft", "copyleft", "limited-use", "unknown")
)

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}

_VERSION = re.compile(r"(?:-[0-9]|\+).*")
_TOKEN = re.compile(r"[ \t]*+([()]|[A-Za-z0-9]++(?:[.:-][A-Za-z0-9]++)*+\+?)")


def get_license_family(identifier: str) -> str:
    """Return the lowercased identifier without its version suffix."""
    return _VERSION.sub("", identifier).lower()


def get_license_rank(identifier: str) -> int:
    """Return the index of the license's terms in ``TERMS``."""
    family = get_license_family(identifier)
    if family in RESTRICTIONS or identifier.lower().startswith(RESTRICTED_VARIANTS):
        return _LIMITED_USE
    return _RANK_BY_FAMILY.get(family, _UNKNOWN)


def is_known(identifier: str) -> bool:
    """Return whether the license's terms are known."""
    return get_license_rank(identifier) != _UNKNOWN


def is_operand(token: str) -> bool:
    """Return whether the token is a license or exception identifier."""
    return token not in PRECEDENCE and token not in ("(", ")")


def tokenize_expression(text: str, offset: int) -> list[tuple[str, int, int]]:
    """Return ``(token, start, end)`` tuples from ``offset`` until the line ends or prose begins."""
    tokens: list[tuple[str, int, int]] = []
    expects_operator = False
    while match := _TOKEN.match(text, offset):
        token = match[1].upper() if match[1].upper() in PRECEDENCE else match[1]
        if token.isalpha() and token.islower() and token not in _RANK_BY_FAMILY:
            return tokens[:-1] if tokens and not expects_operator else tokens
        if expects_operator and (is_operand(token) or token == "("):
            break
        tokens.append((token, *match.span(1)))
        expects_operator = is_operand(token) or token == ")"
        offset = match.end()
    return tokens


def to_postfix(tokens: Sequence[str]) -> list[str] | None:
    """Convert infix tokens to postfix (shunting-yard algorithm), or return None if malformed."""
    output, stack, expects_operator = [], [], False
    for token in tokens:
        if expects_operator != (token == ")" or token in PRECEDENCE):
            return None
        if expects_operator:
            while stack and PRECEDENCE.get(stack[-1], -1) >= PRECEDENCE.get(token, 0):
                output.append(stack.pop())
        if token != ")":
            (output if is_operand(token) else stack).append(token)
        elif stack:
            stack.pop()
        else:
            return None
        expects_operator = is_operand(token) or token == ")"
    return output + stack[::-1] if expects_operator and "(" not in stack else None


def evaluate_most_permissive_terms(postfix: Sequence[str]) -> str:
    """Evaluate a postfix expression: OR takes the most permissive terms, AND the strictest."""
    ranks: list[int] = []
    for index, token in enumerate(postfix):
        if is_operand(token):
            ranks.append(get_license_rank(token))
            continue
        right, left = ranks.pop(), ranks.pop()
        if token != "WITH":
            ranks.append(min(left, right) if token == "OR" else max(left, right))
        elif get_license_family(postfix[index - 1]) in RESTRICTIONS:
            ranks.append(max(left, right))
        elif (
            left == _COPYLEFT
            and get_license_family(postfix[index - 1]) in LINKING_EXCEPTIONS
        ):
            ranks.append(_WEAK_COPYLEFT)
        else:
            ranks.append(left)
    return TERMS[ranks.pop()]
