"""Word tokenization into 64-bit hashes, and Karp-Rabin hashing of word shingles."""

from collections.abc import Iterator, Sequence

import numpy as np
import regex

from footfall.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    build_character_table,
    to_code_points,
    mix64,
    concat_ranges,
)

# Approximate chunk size for tokenization, in characters.
STRETCH_CHARACTERS = 1 << 17

_WORD_CHAR = r"[\p{L}\p{M}\p{N}]"
# Scripts written without spaces between words.
_UNSPACED_SCRIPT_CHAR = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)
_REST_OF_WORD = regex.compile(rf"(?V1)[{_WORD_CHAR}--{_UNSPACED_SCRIPT_CHAR}]*")
_JOINS, _STANDS_ALONE = 1, 2


class KarpRabin:
    """Computes polynomial hashes modulo 2**64 of arbitrary array slices from one prefix sum."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def running(self, values: np.ndarray) -> np.ndarray:
        """Return the hash of each prefix of ``values``, starting with the empty prefix."""
        if len(values) >= len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(values) * 5 // 4 + 1, base, np.uint64))
                for base in (GOLDEN_GAMMA, pow(int(GOLDEN_GAMMA), -1, 1 << 64))
            )
        sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[: len(values)], out=sums[1:])
        return np.cumsum(sums, out=sums)

    def between(
        self, prefix_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a position-independent hash of each ``[start, end)`` slice."""
        return mix64(
            (prefix_hashes[ends] - prefix_hashes[starts]) * self._inverses[starts]
        )


class WordHasher(KarpRabin):
    """Tokenizes and hashes texts. A word is a lowercased run of letters, marks and digits.

    In scripts that are written without spaces, every character is a word.
    """

    def __init__(self) -> None:
        super().__init__()
        char_classes = np.where(
            build_character_table(_UNSPACED_SCRIPT_CHAR), _STANDS_ALONE, _JOINS
        ).astype(np.uint8)
        self._kinds = char_classes * (build_character_table(_WORD_CHAR) > 0)

    def words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes in order, and each text's offsets into that array."""
        lowercased = [text.lower() for text in texts]
        chunks = self._in_stretches(" ".join(lowercased) + " ")
        hashes, starts = map(np.concatenate, zip(*chunks, strict=True))
        return hashes, np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in lowercased])
        )

    def shingles(
        self, texts: Sequence[str], width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``width`` words, and each text's offsets.

        With ``keep_short``, a text with at least one but fewer than ``width`` words is one shingle.
        """
        word_hashes, offsets = self.words(texts)
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - width + 1, (lengths > 0) & keep_short)
        starts = concat_ranges(offsets[:-1], counts)
        ends = starts + np.repeat(np.minimum(lengths, width), counts)
        return self.between(
            self.running(word_hashes), starts, ends
        ), lengths_to_offsets(counts)

    def _in_stretches(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's word hashes and the start offsets of those words in ``text``."""
        start = 0
        while start < len(text):
            stop = _REST_OF_WORD.match(text, start + STRETCH_CHARACTERS).end()
            code_points = to_code_points(text[start:stop])
            char_classes = self._kinds.take(code_points)
            is_word_char = char_classes > 0
            is_word_start = char_classes > 0
            is_word_start[1:] &= char_classes[1:] & char_classes[:-1] != _JOINS
            hashes = _multilinear_hash(
                code_points[is_word_char], np.flatnonzero(is_word_start[is_word_char])
            )
            yield hashes, start + np.flatnonzero(is_word_start)
            start = stop


def _multilinear_hash(code_points: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Hash each word with an independent coefficient per position (Lemire and Kaser, 2014).

    A polynomial hash would suffice for short words, but has known collisions for long ones.
    """
    lengths = np.diff(word_starts, append=len(code_points))
    coefficients = mix64(
        np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return mix64(
        np.add.reduceat(
            coefficients.take(concat_ranges(0 * word_starts, lengths)) * code_points,
            word_starts,
        )
    )
