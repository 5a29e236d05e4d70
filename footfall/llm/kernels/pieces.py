r"""Pre-tokenize texts into the pieces that byte-level tokenizers encode independently.

The splits match this pattern, but are vectorized over a whole chunk using character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np
import pyarrow as pa

from footfall.llm.kernels.arrays import (
    lengths_to_offsets,
    build_character_table,
    to_code_points,
)

_SYMBOL, _LETTER, _DIGIT, _SPACE, _BORDER = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and digits added after Unicode 16. The tokenizers library treats them as symbols.
_NEWER_CHARACTERS = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f"
)


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    patterns = {
        _SYMBOL: f"[{_NEWER_CHARACTERS}]",
        _LETTER: r"\p{L}",
        _DIGIT: r"\p{N}",
        _SPACE: r"\s",
    }
    masks = [build_character_table(pattern) != 0 for pattern in patterns.values()]
    return np.select(masks, list(patterns), _SYMBOL).astype(np.uint8)


def split_pieces(
    texts: list[str], class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 pieces of all texts and the indices of the separators around each text."""
    joined = "\0".join(["", *texts, ""])
    code_points = to_code_points(joined)
    separators = lengths_to_offsets([len(text) + 1 for text in texts])
    classes = class_table.take(code_points)
    classes[separators] = _BORDER
    is_start = np.append(True, classes[1:] != classes[:-1])
    is_start[separators] = True

    # The last whitespace character before a word starts a new piece, and is attached to the word
    # only if it is a plain space.
    last_spaces = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    data = joined.encode()
    starts = np.flatnonzero(is_start)
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(np.append(byte_offsets[starts], len(data))),
        pa.py_buffer(data),
    ]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pieces, np.searchsorted(starts, separators)
