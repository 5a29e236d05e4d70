"""Find benchmark overlap using n-gram hashes (seeds) and greedy string tiling (Wise, 1993)."""

import json
from collections import defaultdict, deque
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from footfall.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from footfall.llm.kernels.words import KarpRabin, WordHasher

Tile = tuple[int, int, int]

# A seed's lowest bits select a filter word; the six-bit fields at these shifts select its bits.
BLOOM_FILTER_SHIFTS = (40, 46, 52)
# Sentinel that replaces omitted words so that no tile can span them.
_GAP = 0


class SeedLister:
    """Return the hashes of each text's ``width``-word shingles, in order."""

    def __init__(self, width: int) -> None:
        self._width = width
        self._hasher = WordHasher()

    def __call__(self, texts: list[str]) -> pa.Array:
        seeds, offsets = self._hasher.shingles(texts, self._width)
        return pa.ListArray.from_arrays(offsets, seeds.view(np.int64))


class SeedFilter:
    """Return each text's distinct seeds that pass a Bloom filter."""

    def __init__(self, width: int, bloom_filter: Broadcast) -> None:
        self._width = width
        self._filter = bloom_filter.value
        self._hasher = WordHasher()

    def __call__(self, texts: list[str]) -> list[list[int]]:
        seeds, offsets = self._hasher.shingles(texts, self._width)
        filter_words = self._filter[seeds & (len(self._filter) - 1)]
        hits = np.flatnonzero(filter_words)
        for shift in BLOOM_FILTER_SHIFTS:
            hits = hits[filter_words[hits] >> (seeds[hits] >> shift & 63) & 1 == 1]
        candidates = seeds[hits].view(np.int64).tolist()
        return [
            sorted({*candidates[start:end]})
            for start, end in pairwise(np.searchsorted(hits, offsets))
        ]


class Tiler:
    """Tile each text against each of its benchmark items, given as a JSON list of strings."""

    def __init__(self, min_length: int) -> None:
        self._min_length = min_length
        self._hasher = WordHasher()

    def __call__(
        self, items_json: list[str], texts: list[str]
    ) -> list[list[list[Tile]]]:
        return list(map(self._tile, map(json.loads, items_json), texts))

    def _tile(self, items: list[str], text: str) -> list[list[Tile]]:
        words, offsets = self._hasher.words([text, *items])
        text_words, *item_sequences = np.split(words, offsets[1:-1])
        return list(
            map(
                IndexedText(text_words, self._min_length, self._hasher).tiles,
                item_sequences,
            )
        )


class IndexedText:
    """A text with a sorted seed index, so tiling an item only processes the spans they share."""

    def __init__(self, words: np.ndarray, min_length: int, hasher: KarpRabin) -> None:
        self._words = words
        self._min_length = min_length
        self._hasher = hasher
        seeds = self._seeds_of(words)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item_words: np.ndarray) -> list[Tile]:
        """Return the same tiles as :func:`greedy_string_tiling` on the item and the full text."""
        item_seeds = np.unique(self._seeds_of(item_words))
        left, right = (
            self._seeds.searchsorted(item_seeds, side) for side in ("left", "right")
        )
        starts = self._starts[concat_ranges(left, right - left)]
        positions = np.unique(starts[:, None] + np.arange(self._min_length))
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt, positions = np.insert(self._words[positions], gaps, _GAP), np.insert(
            positions, gaps, -1
        )
        tiles = greedy_string_tiling(
            item_words, excerpt, self._min_length, self._hasher
        )
        return [
            (item_start, int(positions[excerpt_start]), length)
            for item_start, excerpt_start, length in tiles
        ]

    def _seeds_of(self, words: np.ndarray) -> np.ndarray:
        return _MarkedSequence(words, self._hasher).windows(self._min_length)[1]


class _MarkedSequence:
    """A word sequence with a mask of the words already covered by tiles."""

    def __init__(self, words: np.ndarray, hasher: KarpRabin) -> None:
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._hasher = hasher
        self._running = hasher.running(words)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each window of ``length`` unmarked words."""
        marked_cumsum = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hasher.between(self._running, starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Earlier tiles are at least as long as the window, so any overlap covers an endpoint.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_string_tiling(
    item_words: np.ndarray, text_words: np.ndarray, min_length: int, hasher: KarpRabin
) -> list[Tile]:
    """Return ``(item_start, text_start, length)`` for non-overlapping common runs, longest first.

    Ties are broken by the earliest position in the item, then in the text.
    """
    item = _MarkedSequence(item_words, hasher)
    text = _MarkedSequence(text_words, hasher)
    tiles = []
    max_length = min(len(item_words), len(text_words))
    while length := _longest_common_run_length(item, text, min_length, max_length):
        tiles += _mark_matches(item, text, length)
        max_length = min(length - 1, int(np.count_nonzero(~item.marked)))
    return tiles


def _longest_common_run_length(
    item: _MarkedSequence, text: _MarkedSequence, low: int, high: int
) -> int:
    """Return the longest unmarked common run length in ``[low, high]``, or 0 if there is none."""

    def has_common_run(length: int) -> bool:
        item_hashes = np.sort(item.windows(length)[1])
        text_hashes = text.windows(length)[1]
        indices = item_hashes.searchsorted(text_hashes)
        return (
            len(item_hashes) > 0
            and (item_hashes.take(indices, mode="clip") == text_hashes).any()
        )

    if high < low or not has_common_run(low):
        return 0
    # Items usually match in full, so start the binary search at the upper bound.
    mid = high
    while low < high:
        low, high = (mid, high) if has_common_run(mid) else (low, mid - 1)
        mid = (low + high + 1) // 2
    return low


def _mark_matches(
    item: _MarkedSequence, text: _MarkedSequence, length: int
) -> list[Tile]:
    item_starts, item_hashes = item.windows(length)
    text_starts, text_hashes = text.windows(length)
    is_shared = np.isin(text_hashes, item_hashes)
    starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        text_starts[is_shared].tolist(), text_hashes[is_shared].tolist(), strict=True
    ):
        starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(
        item_starts.tolist(), item_hashes.tolist(), strict=True
    ):
        candidates = starts_by_hash.get(window_hash)
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        if candidates and item.is_free(start, length):
            item_span = slice(start, start + length)
            text_span = slice(candidates[0], candidates[0] + length)
            if np.array_equal(item.words[item_span], text.words[text_span]):
                item.marked[item_span] = text.marked[text_span] = True
                tiles.append((start, text_span.start, length))
    return tiles
