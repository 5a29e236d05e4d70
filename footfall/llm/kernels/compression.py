"""Train Zstandard dictionaries, and use them to measure the compressed size of texts."""

import zlib
from collections.abc import Sequence

import zstandard

# Compress in blocks; otherwise a long text would effectively act as its own dictionary.
BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
# Combined size of the magic number, the frame header and a single block header.
_FRAME_OVERHEAD_BYTES = 9


def train_dictionary(data: bytes, max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, falling back to the raw data if too short."""
    try:
        return zstandard.train_dictionary(
            max_bytes, _split_blocks(data), k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return data[:max_bytes]


class SizeMeter:
    """Measures each text's size in bytes: raw, and compressed with the good and bad dictionaries.

    If neither dictionary beats the no-dictionary baseline, as with random data, both compressed
    sizes are set to the baseline. Given several dictionary pairs, the text's CRC-32 selects one.
    """

    def __init__(self, dictionary_pairs: Sequence[tuple[bytes, bytes]]) -> None:
        self._pairs = [
            [_make_compressor(dictionary) for dictionary in pair]
            for pair in dictionary_pairs
        ]
        self._unaided = _make_compressor(b"")

    def __call__(self, texts: list[str]) -> list[tuple[int, int, int]]:
        return [self._measure(text.encode()) for text in texts]

    def _measure(self, data: bytes) -> tuple[int, int, int]:
        blocks = _split_blocks(data)
        good_size, bad_size, baseline_size = (
            sum(map(len, map(compressor.compress, blocks)))
            - _FRAME_OVERHEAD_BYTES * len(blocks)
            for compressor in (
                *self._pairs[zlib.crc32(data) % len(self._pairs)],
                self._unaided,
            )
        )
        return (
            (len(data), good_size, bad_size)
            if min(good_size, bad_size) < baseline_size
            else (len(data), baseline_size, baseline_size)
        )


def _split_blocks(data: bytes) -> list[bytes]:
    return [
        data[offset : offset + BLOCK_BYTES]
        for offset in range(0, len(data), BLOCK_BYTES)
    ]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
