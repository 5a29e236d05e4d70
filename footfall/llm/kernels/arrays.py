"""NumPy and Arrow utilities shared by the kernels."""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard

# Approximate amount of text per kernel call. A single longer text is not split.
CHUNK_BYTES = 1 << 19
# Added to each row's size to bound the number of rows in a chunk of short texts.
_ROW_OVERHEAD_BYTES = 512

# Constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_by_size(
    sizes: np.ndarray, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices whose ``sizes`` sum to roughly ``target_bytes`` each."""
    chunk_ids = np.cumsum(sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES) // target_bytes
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def iter_text_chunks(*columns: pa.Array) -> Iterator[list[list[str]]]:
    """Yield chunks of non-null string columns as Python lists."""
    for row_slice in slice_by_size(
        sum(pc.binary_length(column).to_numpy() for column in columns)
    ):
        yield [column[row_slice].to_pylist() for column in columns]


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of roughly ``target_bytes``; ``column`` should dominate row size."""
    pending, pending_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max(1, target_bytes // 8)
        ):
            pending.append(batch[row_slice])
            pending_bytes += pending[-1].nbytes
            if pending_bytes >= target_bytes:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def pack_ids(ids: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit ids, so that unused high bytes take almost no space."""
    return zstandard.compress(
        ids.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack_ids(packed: bytes) -> np.ndarray:
    """Decompress ids that were packed by :func:`pack_ids`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).view("<i8").ravel()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_character_table(pattern: str) -> np.ndarray:
    """Map each code point in the character class ``pattern`` to itself, and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.zeros_like(code_points)
    for match in regex.finditer(
        f"{pattern}+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        table[match.start() : match.end()] = code_points[match.start() : match.end()]
    return table
