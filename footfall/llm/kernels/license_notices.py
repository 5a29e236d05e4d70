"""Detect license tags and notices in a single Aho-Corasick pass over the words of a text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np

from footfall.llm.kernels.arrays import to_code_points
from footfall.llm.kernels.license_phrases import PHRASES
from footfall.llm.kernels.license_terms import (
    PRECEDENCE,
    RESTRICTIONS,
    get_license_family,
    evaluate_most_permissive_terms,
    is_known,
    is_operand,
    to_postfix,
    tokenize_expression,
)

# Words allowed between "under" or an operator and the license name.
_FILLER_WORDS = set(b"a an at conditions either gnu of option terms the your".split())
# Words that negate a license notice, and the verbs allowed between a negation and "under".
_NEGATIONS = set("aren’t cannot isn’t longer neither never nor not t".encode().split())
_VERBS = set(
    b"available be been distributed licenced licensed offered published released".split()
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_IS_WORD_BYTE = np.frombuffer(_NORMALIZE_TABLE, np.uint8) != 32
_COLON = re.compile(r"[ \t]*+:")
_ASSIGNMENT = re.compile(r"""["']?[ \t]*+[:=][ \t]*+["']?|(?<=@licen[cs]e)[ \t]""")
_END_OF_VALUE = re.compile(r"""[ \t]*+(?:["'\r\n]|\*/|\Z)""")
_URL = re.compile(r"(?ai)\W*+https?://[^\s<>()\"]++")
_VERSION = re.compile(
    r"(?ai)(?:[/-]|[ ,(]*+)(?:(?:version\W++|v\.? ?)(\d)|(\d)(?=\.\d))(\.\d)?\b"
)
# A space in these patterns matches any word separator, including line breaks and comment markers.
_PUBLISHER, _OR_LATER = (
    re.compile(pattern.replace(" ", r"\W++"), re.ASCII | re.IGNORECASE)
    for pattern in (
        " as published by the free software foundation (?:either )?",
        r"\+|(?: of the licen[cs]e)? or (?:at your option )?(?:any |a )?later(?: version)?\b",
    )
)


class Mention(NamedTuple):
    """A span that names a license, with the index of its first word and the matched phrase."""

    kind: str
    start: int
    end: int
    word: int
    phrase: str
    label: str


class LicenseScanner:
    """Return the word count, license mentions, SPDX expression and terms for each text."""

    def __init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for kind, phrases in PHRASES.items():
            for phrase in phrases:
                self._automaton.add_word(f" {phrase} ", (phrase, kind))
        self._automaton.make_automaton()

    def __call__(self, texts: list[str]) -> list[tuple]:
        return [self._scan(text) for text in texts]

    def _scan(self, text: str) -> tuple:
        words = text.encode().translate(_NORMALIZE_TABLE).split()
        if not (matches := list(self._places(words))):
            return len(words), [], None, None
        parser = _StatementParser(text, words)
        for match in matches:
            parser.read(*match)
        mentions = sorted(
            parser.mentions, key=lambda mention: (mention.start, -mention.end)
        )
        if tokens := parser.expression():
            expression = " ".join(tokens).replace("( ", "(").replace(" )", ")")
            return (
                len(words),
                mentions,
                expression,
                evaluate_most_permissive_terms(to_postfix(tokens)),
            )
        is_reserved = any(mention.kind == "reservation" for mention in mentions)
        return len(words), mentions, None, "reserved" if is_reserved else None

    def _places(self, words: list[bytes]) -> Iterator[tuple[int, str, str]]:
        """Yield ``(word_index, phrase, kind)`` for each match, left to right and longest first."""
        line = (b" %b " % b" ".join(words)).decode("latin-1")
        hits = (
            (end - len(hit[0]) - 1, -end, *hit)
            for end, hit in self._automaton.iter(line)
        )
        word_index = prev_offset = 0
        for offset, _, phrase, kind in sorted(hits):
            word_index += line.count(" ", prev_offset, offset)
            prev_offset = offset
            yield word_index, phrase, kind


class _StatementParser:
    """Parse the matched phrases of a text into mentions and statements (lists of tokens)."""

    def __init__(self, text: str, words: list[bytes]) -> None:
        is_word_char = _IS_WORD_BYTE[np.minimum(to_code_points(text), 255)]
        bounds = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
        self._text = text
        self._words = words
        self._starts = bounds[::2]
        self._ends = bounds[1::2]
        self._statements: list[list[str]] = []
        self._linked: dict[int, str] = {}
        self._read_to = self._tried_to = 0
        self._denying = False
        self.mentions: list[Mention] = []

    def read(self, word_index: int, phrase: str, kind: str) -> None:
        """Process the next match. One nested in a longer phrase or a tag only adds a mention."""
        start = int(self._starts[word_index])
        end = int(self._ends[word_index + phrase.count(" ")])
        identifier = PHRASES[kind][phrase]
        is_new = start >= self._read_to
        if kind == "tag":
            if is_new and (colon := _COLON.match(self._text, end)):
                self._take_expression(
                    kind, phrase, tokenize_expression(self._text, colon.end())
                )
            return
        if kind == "field":
            if is_new and start >= self._tried_to:
                self._read_field(phrase, end)
            return
        if kind == "name":
            kind = (
                "denial"
                if self._denying and not is_new
                else self._kind_of_name(word_index)
            )
        self.mentions.append(
            Mention(
                kind, start, end, word_index, phrase, get_license_family(identifier)
            )
        )
        if kind == "link":
            self._linked.setdefault(word_index, self._versioned(identifier, end)[0])
        elif is_new and kind != "reservation":
            self._read_prose(word_index, end, identifier, kind)

    def expression(self) -> list[str]:
        """Return the tokens of all distinct statements, joined with AND.

        A link counts as a statement only if no other statement names its license family.
        """
        families = {
            get_license_family(token)
            for statement in self._statements
            for token in set(statement)
        }
        links = [
            [name]
            for name in self._linked.values()
            if get_license_family(name) not in families
        ]
        distinct = dict.fromkeys(map(tuple, self._statements + links))
        tokens = []
        for statement in distinct:
            needs_parens = "OR" in statement and len(distinct) > 1
            tokens += (
                ["AND", "(", *statement, ")"] if needs_parens else ["AND", *statement]
            )
        return tokens[1:]

    def _read_field(self, phrase: str, offset: int) -> None:
        """Parse a license metadata field.

        The word "license" also occurs in prose, so the entire value must be a valid expression
        that contains a known license.
        """
        assignment = _ASSIGNMENT.match(self._text, offset)
        if not (
            spans := assignment and tokenize_expression(self._text, assignment.end())
        ):
            return
        tokens, self._tried_to = [token for token, _, _ in spans], spans[-1][2]
        is_full_value = _END_OF_VALUE.match(self._text, self._tried_to)
        if is_full_value and to_postfix(tokens) and any(map(is_known, tokens)):
            self._take_expression("field", phrase, spans)

    def _take_expression(
        self, kind: str, phrase: str, spans: list[tuple[str, int, int]]
    ) -> None:
        self._denying = False
        for token, start, end in spans:
            if is_operand(token):
                word_index = self._word_from(start)
                self.mentions.append(
                    Mention(
                        kind, start, end, word_index, phrase, get_license_family(token)
                    )
                )
            self._read_to = end
        tokens = [token for token, _, _ in spans]
        self._statements.append(tokens if to_postfix(tokens) else ["NOASSERTION"])

    def _kind_of_name(self, word_index: int) -> str:
        """Classify a mention as a bare name, a notice ("under X") or a denial ("not under X")."""
        if self._denying and self._joining_word(word_index) in ("OR", "NOR"):
            return "denial"
        prev_index, prev_word = self._before(word_index, _FILLER_WORDS)
        if prev_word != b"under":
            return "name"
        leading_index, leading_word = self._before(prev_index, _VERBS)
        if leading_word not in _NEGATIONS:
            return "notice"
        between = self._text[self._ends[leading_index] : self._ends[prev_index]]
        return "denial" if between.replace(" ", "").isalpha() else "notice"

    def _read_prose(
        self, word_index: int, end: int, identifier: str, kind: str
    ) -> None:
        """Extend the last statement if only an operator separates them, or start a new one."""
        identifier, end = self._versioned(identifier, end)
        operator = (
            self._joining_word(word_index)
            if self._statements and not self._denying
            else ""
        )
        self._denying, is_exception = kind == "denial", kind == "exception"
        self._read_to = url.end() if (url := _URL.match(self._text, end)) else end
        if self._denying:
            return
        if operator in PRECEDENCE and (operator == "WITH") == is_exception:
            self._statements[-1] += [operator, identifier]
        elif not is_exception or get_license_family(identifier) in RESTRICTIONS:
            self._statements.append([identifier])

    def _versioned(self, identifier: str, end: int) -> tuple[str, int]:
        """Return the identifier with any trailing version ("+" for "or later") and its end."""
        if get_license_family(identifier) == identifier.lower():
            publisher = _PUBLISHER.match(self._text, end)
            version = _VERSION.match(self._text, publisher.end() if publisher else end)
            if not version:
                return identifier, end
            identifier = f"{identifier}-{version[1] or version[2]}{version[3] or '.0'}"
            end = version.end()
        or_later = _OR_LATER.match(self._text, end)
        return (f"{identifier}+", or_later.end()) if or_later else (identifier, end)

    def _joining_word(self, word_index: int) -> str:
        """Return the sole non-filler word since the last license, uppercased, or else ``""``."""
        prev_index, prev_word = self._before(word_index, _FILLER_WORDS | {b"under"})
        return (
            prev_word.decode().upper()
            if prev_index == self._word_from(self._read_to)
            else ""
        )

    def _before(self, word_index: int, skip_words: set[bytes]) -> tuple[int, bytes]:
        """Return ``(index, word)`` for the nearest preceding word not in ``skip_words``."""
        preceding = (
            (index, self._words[index]) for index in range(word_index - 1, -1, -1)
        )
        return next(
            (entry for entry in preceding if entry[1] not in skip_words), (-1, b"")
        )

    def _word_from(self, offset: int) -> int:
        return int(self._starts.searchsorted(offset))
