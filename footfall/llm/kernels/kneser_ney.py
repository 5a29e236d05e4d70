"""Count character n-grams and score texts with Kneser-Ney models stored as sorted hash arrays.

N-grams are represented as rows of a code point matrix. Each text is lowercased, has every run of
non-letters collapsed to a single space, and is left-padded with spaces to fill the first context.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast

from footfall.llm.kernels.arrays import (
    CHUNK_BYTES,
    GOLDEN_GAMMA,
    lengths_to_offsets,
    build_character_table,
    to_code_points,
    concat_ranges,
    iter_text_chunks,
)

# Sorted n-gram hashes and their corresponding values.
NgramTable = tuple[np.ndarray, np.ndarray]
NgramCounts = tuple[np.ndarray, np.ndarray]

# The lowest order backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16
# A task merges its buffered counts above this limit, then flushes if still above half the limit.
_MAX_BUFFERED_COUNTS = 1 << 20


def build_sorted_table(
    ngrams: Sequence[str], values: np.ndarray, order: int
) -> NgramTable:
    """Sum ``values`` per distinct n-gram into a table sorted by hash for binary search."""
    code_points = to_code_points(
        "".join(ngram.rjust(order, "\0") for ngram in ngrams)
    ).reshape(-1, order)
    keys, inverse = np.unique(_hash_ngrams(code_points), return_inverse=True)
    return keys, np.bincount(inverse, values)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= GOLDEN_GAMMA
        hashes += column
    return hashes


def _unique_ngrams(
    ngrams: np.ndarray, rows: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams among ``rows`` (default: all) and the inverse indices."""
    rows = np.arange(len(ngrams)) if rows is None else rows
    encoded = pa.array(_hash_ngrams(ngrams)[rows]).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_rows = np.empty(len(encoded.dictionary), np.int64)
    unique_rows[inverse] = rows
    return ngrams[unique_rows], inverse


class _NgramReader:
    def __init__(self, order: int) -> None:
        self._order = order
        self._letters = build_character_table(r"[\p{L}\p{M}]")

    def ngrams(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield distinct n-grams and each character's n-gram and text indices, in bounded chunks."""
        context_size = self._order - 1
        padded = [f"{' ' * context_size}{text.lower()} " for text in texts]
        offsets = lengths_to_offsets(list(map(len, padded)))
        code_points = self._letters.take(to_code_points("".join(padded)))
        target_mask = code_points != 0
        target_mask[1:] |= code_points[:-1] != 0
        keep_mask = target_mask.copy()
        keep_mask[concat_ranges(offsets[:-1], np.full(len(texts), context_size))] = True

        windows = sliding_window_view(
            np.append(np.maximum(code_points[keep_mask], 32), code_points[:1]),
            self._order,
        )
        rows = np.flatnonzero(target_mask[keep_mask]) - context_size
        text_indices = np.repeat(
            np.arange(len(texts)), np.add.reduceat(target_mask, offsets[:-1])
        )
        for start in range(0, len(rows), 2 * CHUNK_BYTES):
            chunk = slice(start, start + 2 * CHUNK_BYTES)
            yield *_unique_ngrams(windows, rows[chunk]), text_indices[chunk]


def count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``lang, held_back, text`` rows into partial counts: ``lang, held_back, gram, count``."""
    reader = _NgramReader(order)
    buffer = defaultdict(list)

    def count_buffered() -> int:
        return sum(
            len(counts) for partials in buffer.values() for _, counts in partials
        )

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            group_key, partials = buffer.popitem()
            ngrams, counts = _merge_counts(partials)
            columns = [pa.repeat(value, len(counts)) for value in group_key]
            columns += [pa.array(ngrams.view(f"<U{order}").ravel().tolist()), counts]
            yield pa.record_batch(columns, ["lang", "held_back", "gram", "count"])

    for group_key, texts in _group_texts(batches):
        for ngrams, inverse, _ in reader.ngrams(texts):
            buffer[group_key].append((ngrams, np.bincount(inverse)))
        if count_buffered() > _MAX_BUFFERED_COUNTS:
            buffer.update(
                {key: [_merge_counts(partials)] for key, partials in buffer.items()}
            )
            if count_buffered() > _MAX_BUFFERED_COUNTS // 2:
                yield from flush()
    yield from flush()


def _group_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, list[str]]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            lang_mask = pc.equal(batch["lang"], lang)
            for is_holdout in (False, True):
                group_mask = pc.and_(
                    lang_mask, pc.equal(batch["held_back"], is_holdout)
                )
                for (texts,) in iter_text_chunks(batch["text"].filter(group_mask)):
                    yield (lang, is_holdout), texts


def _merge_counts(partials: list[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partials, strict=True))
    ngrams, inverse = _unique_ngrams(ngrams)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def compute_probabilities(
    ngrams: np.ndarray, models: Sequence[tuple[NgramTable, NgramTable]]
) -> np.ndarray:
    """Return P(last character | context) for each n-gram, with one row per model.

    A model stores the discounted probability of each n-gram and the sum of those probabilities
    per context. The remaining probability mass is the backoff weight for the next lower order.
    """
    if not ngrams.shape[1]:
        return np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    suffixes, inverse = _unique_ngrams(ngrams[:, 1:])
    discounted_probs, context_mass = zip(*models, strict=True)
    backoff_probs = compute_probabilities(suffixes, models)[:, inverse]
    return (
        _lookup_ngrams(discounted_probs, ngrams)
        + (1 - _lookup_ngrams(context_mass, ngrams[:, :-1])) * backoff_probs
    )


def _lookup_ngrams(tables: Sequence[NgramTable], ngrams: np.ndarray) -> np.ndarray:
    query_keys, inverse = np.unique(_hash_ngrams(ngrams), return_inverse=True)
    result = np.zeros((len(tables), len(query_keys)))
    for row, (keys, values) in zip(result, tables, strict=True):
        if len(keys):
            positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
            row += values[positions] * (keys[positions] == query_keys)
    return result[:, inverse]


class EntropyScorer(_NgramReader):
    """Compute each text's length (0 if it has no letters) and bits per character under each model."""

    def __init__(self, order: int, models: Broadcast) -> None:
        super().__init__(order)
        self._models = models.value

    def __call__(self, texts: list[str]) -> list[tuple[int, list[float]]]:
        lengths = np.zeros(len(texts), np.int64)
        bits = np.zeros((len(self._models), len(texts)))
        for ngrams, inverse, text_indices in self.ngrams(texts):
            text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            lengths[text_indices[text_starts]] += np.diff(
                text_starts, append=len(text_indices)
            )
            for model_bits, probs in zip(
                bits, compute_probabilities(ngrams, self._models), strict=True
            ):
                model_bits[text_indices[text_starts]] -= np.add.reduceat(
                    np.log2(probs).take(inverse), text_starts
                )
        entropies = (bits / np.maximum(lengths, 1)).T.tolist()
        lengths *= [any(map(str.isalpha, text)) for text in texts]
        return list(zip(lengths.tolist(), entropies, strict=True))
