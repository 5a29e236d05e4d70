"""Detect PII by matching anchors with Aho-Corasick and expanding each match with a small parser.

A parser takes the text, the start and end offsets of its anchor, and ``floor``, the offset up to
which it has already consumed the text. It returns the consumed span and whether that span is
valid, or None if there is no match.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import product
from string import ascii_letters, digits, hexdigits

import ahocorasick

ParseResult = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], ParseResult]

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_DIGITS = re.compile(r"[ ().0-9-]*+")
_COLON_HEX = re.compile(r"[0-9A-Fa-f:]++(?:\.[0-9]++){0,3}")
_USER_INFO = re.compile(r"(?a)[\w.~%!$&*+,;=:-]++(?=@[\w\[])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SOCIAL_SECURITY = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}\b"
)
_NATIONAL_NUMBER = re.compile(r"\(?[0-9](?:[ ()./-]{0,2}[0-9])++")
_KEYWORD_SUFFIX = re.compile(
    r"(?ai)\.?(?: ?(?:number|no\.?|nr\.?))?(?: is)?[ :#=]{1,4}"
)
_MAX_STREET_NAME_WORDS = 4
_HOUSE_AND_STREET = re.compile(
    rf"\b[0-9]{{1,5}}[A-Za-z]?(?: (?:[A-Z][\w'.-]*+|[0-9]++[a-z]{{2}})){{1,{_MAX_STREET_NAME_WORDS}}}\Z"
)


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _expand_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end)
    return (span_start, domain.end(), True) if domain and span_start < start else None


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    start -= text[start - 1 : start] == " "
    span_start = _expand_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (span_start, domain.end(), True) if domain and span_start < start else None


def _parse_ipv4(text: str, start: int, _end: int, floor: int) -> ParseResult:
    match = _DOTTED_QUAD.match(text, _expand_left(text, start, floor, digits))
    if not match:
        return None
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return *match.span(), all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _parse_ipv6(text: str, start: int, _end: int, floor: int) -> ParseResult:
    span_start, span_end = _COLON_HEX.match(
        text, _expand_left(text, start, floor, hexdigits + ":")
    ).span()
    address = text[span_start:span_end]
    # Avoid false positives on source code identifiers such as a::b, which are also valid addresses.
    is_plausible = sum(map(bool, address.split(":"))) >= 3 and _has_word_boundaries(
        text, span_start, span_end
    )
    try:
        return (
            span_start,
            span_end,
            is_plausible and bool(ipaddress.IPv6Address(address)),
        )
    except ValueError:
        return span_start, span_end, False


def _parse_card(text: str, start: int, _end: int, _floor: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    number = _extract_digits(match[0])
    return *match.span(), 14 <= len(number) <= 19 and _passes_luhn(number)


def _parse_phone(text: str, start: int, end: int, _floor: int) -> ParseResult:
    number = text[start : _PHONE_DIGITS.match(text, end).end()].rstrip(" ().-")
    return start, start + len(number), 10 <= len(_extract_digits(number)) <= 15


def _parse_url_credentials(
    text: str, _start: int, end: int, _floor: int
) -> ParseResult:
    match = _USER_INFO.match(text, end)
    return match and (*match.span(), True)


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    search_start = start
    for _ in range(1 + _MAX_STREET_NAME_WORDS):
        search_start = max(text.rfind(" ", floor, search_start), floor)
    match = _HOUSE_AND_STREET.search(text, search_start, start)
    return match and (
        match.start(),
        end,
        _has_word_boundaries(text, match.start(), end),
    )


def _make_keyword_parser(
    pattern: re.Pattern, get_valid_prefix: Callable[[str], str]
) -> Parser:
    """Build a parser for a value that follows a keyword and matches ``pattern``."""

    def parse(text: str, start: int, end: int, _floor: int) -> ParseResult:
        suffix = _has_word_boundaries(text, start, end) and _KEYWORD_SUFFIX.match(
            text, end
        )
        match = suffix and pattern.match(text, suffix.end())
        valid_prefix = match and get_valid_prefix(match[0])
        return (
            (match.start(), match.start() + len(valid_prefix), True)
            if valid_prefix
            else None
        )

    return parse


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], str]:
    return lambda value: (
        value if min_digits <= len(_extract_digits(value)) <= max_digits else ""
    )


def _longest_valid_iban_prefix(value: str) -> str:
    """Return the longest prefix that passes the ISO 13616 check, as a word may trail the IBAN."""
    while len(compact := value.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return value
        value = value.rpartition(" ")[0]
    return ""


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _expand_left(text: str, start: int, floor: int, alphabet: str) -> int:
    while start > floor and text[start - 1] in alphabet:
        start -= 1
    return start


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def _build_separator_anchors(
    separators: Iterable[str], alphabet: str = digits
) -> list[str]:
    return list(map("".join, product(alphabet, separators, alphabet)))


def _expand_case_variants(*words: str) -> list[str]:
    return [variant for word in words for variant in (word, word.title(), word.upper())]


_SCHEMES = (
    "http https ftp ssh smtp imap amqp redis mysql postgres postgresql mongodb".split()
)

# One (kind, anchors, parser) per PII type. Spans with the same start are returned in this order.
RULES: list[tuple[str, list[str], Parser]] = [
    ("email", ["@"], _parse_email),
    ("ip", _build_separator_anchors("."), _parse_ipv4),
    ("card", _build_separator_anchors(["", " ", "-"]), _parse_card),
    ("phone", [f"+{digit}" for digit in digits], _parse_phone),
    ("spelled_email", _expand_case_variants("[at]", "(at)"), _parse_obfuscated_email),
    ("ipv6", ["::", *_build_separator_anchors(":", hexdigits)], _parse_ipv6),
    (
        "url_login",
        _expand_case_variants(*(f"{scheme}://" for scheme in _SCHEMES)),
        _parse_url_credentials,
    ),
    (
        "street",
        _expand_case_variants(
            " street", " avenue", " road", " lane", " drive", " boulevard"
        ),
        _parse_street_address,
    ),
    (
        "iban",
        _expand_case_variants("iban"),
        _make_keyword_parser(_IBAN, _longest_valid_iban_prefix),
    ),
    (
        "account",
        _expand_case_variants("account", "acct"),
        _make_keyword_parser(_GROUPED_DIGITS, _make_digit_count_validator(6, 20)),
    ),
    (
        "ssn",
        _expand_case_variants("ssn", "social security"),
        _make_keyword_parser(_SOCIAL_SECURITY, _make_digit_count_validator(9, 9)),
    ),
    (
        "national_phone",
        _expand_case_variants("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(_NATIONAL_NUMBER, _make_digit_count_validator(7, 15)),
    ),
]


class AnchorScanner:
    """Finds the valid ``(kind, start, end)`` PII spans of each text in a single pass."""

    def __init__(self) -> None:
        rules_by_anchor = defaultdict(list)
        for rule_id, (_, anchors, _) in enumerate(RULES):
            for anchor in anchors:
                rules_by_anchor[anchor].append(rule_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, rule_ids in rules_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), rule_ids))
        self._anchors.make_automaton()

    def __call__(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        return [self._scan(text) for text in texts]

    def _scan(self, text: str) -> list[tuple[str, int, int]]:
        consumed_until, spans = [0] * len(RULES), []
        for last_index, (length, rule_ids) in self._anchors.iter(text):
            anchor_start = last_index + 1 - length
            for rule_id in rule_ids:
                if anchor_start < consumed_until[rule_id]:
                    continue
                if parsed := RULES[rule_id][2](
                    text, anchor_start, last_index + 1, consumed_until[rule_id]
                ):
                    start, consumed_until[rule_id], is_valid = parsed
                    if is_valid:
                        spans.append((start, rule_id, consumed_until[rule_id]))
        return [
            (RULES[rule_id][0], start, end) for start, rule_id, end in sorted(spans)
        ]
