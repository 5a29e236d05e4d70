"""Backtracking byte-pair encoding (BPE), and decoding with an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023). The encoder therefore greedily picks the longest
token that is compatible with the previous one, and backtracks if there is none. Positions that it
has backtracked from are never revisited, so it runs in linear time.

Bytes are represented as Latin-1 strings because the automaton searches strings.
"""

import math
import re
import struct
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from footfall.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from footfall.llm.kernels.pieces import split_pieces

# A task clears its cache of encoded pieces or token pairs when it exceeds these limits.
_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHE_BYTES = 1 << 24


class PairTable:
    """Checks whether two tokens can be adjacent in a valid encoding.

    ``merges`` maps a token pair to its merge rank, and ``origins`` maps each merged token to
    its ``(rank, left, right)``.
    """

    def __init__(
        self, merges: dict[tuple[int, int], int], origins: dict[int, tuple]
    ) -> None:
        self._merges, self._origins = merges, origins

    def compatible(self, left: int, right: int, before: float = math.inf) -> bool:
        """Return whether no merge ranked below ``before`` would cross the token boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the
        tokens at the boundary must not merge before the last undone merge. Ties go to the leftmost.
        """
        single_byte_origin = (-1, None, None)
        while self._merges.get((left, right), math.inf) >= before:
            left_rank, _, left_suffix = self._origins.get(left, single_byte_origin)
            right_rank, right_prefix, _ = self._origins.get(right, single_byte_origin)
            if left_rank > right_rank:
                left, before = left_suffix, left_rank
            elif right_rank >= 0:
                right, before = right_prefix, right_rank + 1
            else:
                return True
        return False


class _MemoCache(dict):
    """Memoizes a single-argument function, clearing all entries when full."""

    def __init__(self, func: Callable) -> None:
        super().__init__()
        self._function = func

    def __missing__(self, key: object) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value


class Encoder:
    """Encodes each text as token ids."""

    def __init__(self, broadcast_tables: Broadcast) -> None:
        tables = broadcast_tables.value
        self._classes = tables["classes"]
        self._special = tables["special"]
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._automaton = tables["automaton"]
        self._shorter = tables["shorter"]
        self._lengths = np.diff(tables["offsets"]).tolist()
        self._pairs = PairTable(tables["merges"], tables["origins"])
        self._followers, self._pieces = _MemoCache(self._follower), _MemoCache(
            self._encode_piece
        )
        self._bytes_held = 0

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(packed, "<i4") for packed in self.packed(texts)]

    def packed(self, texts: list[str]) -> list[bytes]:
        """Return each text's token ids packed as little-endian unsigned 32-bit integers."""
        split_texts = [self._special_pattern.split(text) for text in texts]
        encoded_parts = iter(
            self._encode_plain(
                list(chain.from_iterable(parts[::2] for parts in split_texts))
            )
        )
        for parts in split_texts:
            parts[::2] = [next(encoded_parts) for _ in parts[::2]]
            parts[1::2] = [
                struct.pack("<I", self._special[token]) for token in parts[1::2]
            ]
        return [b"".join(parts) for parts in split_texts]

    def _encode_plain(self, texts: list[str]) -> list[pa.Buffer]:
        if self._bytes_held > _MAX_CACHE_BYTES:
            self._pieces.clear()
            self._bytes_held = 0
        pieces, separator_indices = split_pieces(texts, self._classes)
        pieces = pieces.dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            list(map(self._pieces.__getitem__, distinct_pieces)), pa.large_binary()
        )
        _, offsets, data = encoded.take(pieces.indices).buffers()
        offsets = np.frombuffer(offsets, np.int64)
        return [
            data[offsets[left + 1] : offsets[right]]
            for left, right in pairwise(separator_indices)
        ]

    def _encode_piece(self, piece: bytes) -> bytes:
        lengths = self._lengths
        next_token_cache = self._followers
        search = self._automaton.iter_long
        data, size = piece.decode("latin-1"), len(piece)
        self._bytes_held += size
        ids = []
        dead_ends = set()
        pos = 0
        token = next(search(data))[1]
        while True:
            if token is None:
                dead_ends.add(pos)
                token = ids.pop()
                pos -= lengths[token]
            end = pos + lengths[token]
            if end in dead_ends:
                token = self._shorter.get(token)
                if ids and token is not None:
                    token = next_token_cache[ids[-1] * len(lengths) + token]
            else:
                ids.append(token)
                if end == size:
                    return struct.pack(f"<{len(ids)}I", *ids)
                pos = end
                token = next_token_cache[
                    token * len(lengths) + next(search(data, end))[1]
                ]

    def _follower(self, pair_key: int) -> int | None:
        """Return the longest prefix token of a pair's right token that can follow its left one."""
        left, token = divmod(pair_key, len(self._lengths))
        while token is not None and not self._pairs.compatible(left, token):
            token = self._shorter.get(token)
        return token


class Decoder:
    """Decodes token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

    def __init__(self, broadcast_tables: Broadcast) -> None:
        self._offsets = broadcast_tables.value["offsets"]
        self._bytes = np.frombuffer(broadcast_tables.value["bytes"], np.uint8)

    def __call__(self, ids: np.ndarray) -> str:
        ids = ids[(ids >= 0) & (ids < len(self._offsets) - 1)]
        starts = self._offsets.take(ids)
        data = self._bytes.take(
            concat_ranges(starts, self._offsets.take(ids + 1) - starts)
        )
        return data.tobytes().decode(errors="replace")


class RoundTrip:
    """Encodes and then decodes each text, returning its packed ids and the decoded text."""

    def __init__(self, broadcast_tables: Broadcast) -> None:
        self._encoder = Encoder(broadcast_tables)
        self._decode = Decoder(broadcast_tables)

    def __call__(self, texts: list[str]) -> list[tuple[bytes, str]]:
        encoded = self._encoder.packed(texts)
        return [
            (packed, self._decode(np.frombuffer(packed, "<i4"))) for packed in encoded
        ]


def build_offset_table(tokens: dict[int, bytes]) -> dict:
    """Return the concatenated ``bytes`` of all tokens in id order, and their start ``offsets``."""
    token_bytes = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
    return {
        "bytes": b"".join(token_bytes),
        "offsets": lengths_to_offsets(list(map(len, token_bytes))),
    }
