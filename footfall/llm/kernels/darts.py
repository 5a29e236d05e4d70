"""DartMinHash (Christiani, 2020) and the exact weighted Jaccard similarity that it estimates.

Each element has a weight-by-rank plane, divided into unit areas. Hashing generates a
Poisson-distributed number of points ("darts") per area and assigns each to a signature coordinate.
A weighted set selects the darts below its weights, and keeps the lowest-ranked one per coordinate.
The collision probability of two sets equals their similarity. Only the lowest ranks need to be
generated, so k coordinates cost about k log k darts plus the set's total weight, rather than k
times that weight.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from footfall.llm.kernels.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from footfall.llm.kernels.words import WordHasher

# Generate darts in batches of this many strips to bound their memory use on long texts.
STRIPS_AT_ONCE = 1 << 17

_NO_DART = np.iinfo(np.uint64).max
# Ranks are fixed-point numbers with this many fractional bits.
_RANK_BITS = 44
# The CDF of Poisson(1), scaled to the range of a 32-bit hash.
_POISSON_CDF = (
    np.cumsum([2**32 / math.e / math.factorial(n) for n in range(12)])
).astype(np.uint64)


def dart_minhash(
    elements: np.ndarray, weights: np.ndarray, set_ids: np.ndarray, n_sets: int, k: int
) -> np.ndarray:
    """Compute each set's signature: the minimum dart rank for each of ``k`` coordinates.

    A rank also identifies its dart. ``set_ids`` holds the set index of each element. Weights must
    be positive, and sets must not be empty.
    """
    # A strip is the part of an element's plane between two consecutive integer weights.
    n_strips = np.ceil(weights).astype(np.int64)
    weight_level = concat_ranges(np.zeros_like(n_strips), n_strips)
    strip_hashes = mix64(
        np.repeat(elements, n_strips) + weight_level.view(np.uint64) * GOLDEN_GAMMA
    )
    residual_weights = np.repeat(weights, n_strips) - weight_level
    set_ids = np.repeat(set_ids, n_strips)

    min_ranks = np.full((n_sets, k), _NO_DART)
    ranks_per_iteration = np.ceil(
        2 * k / np.bincount(set_ids, np.minimum(residual_weights, 1))
    ).astype(np.int64)
    iteration = 0
    while len(strip_hashes):
        for start in range(0, len(strip_hashes), STRIPS_AT_ONCE):
            n_areas = ranks_per_iteration[set_ids[start : start + STRIPS_AT_ONCE]]
            strip_idx = np.repeat(start + np.arange(len(n_areas)), n_areas)
            integer_rank = concat_ranges(iteration * n_areas, n_areas).view(np.uint64)
            area_idx, dart_hashes = _generate_darts(
                mix64(strip_hashes[strip_idx] + integer_rank * GOLDEN_GAMMA)
            )
            strip_idx = strip_idx[area_idx]
            random_bits = mix64(dart_hashes)
            rank = integer_rank[area_idx] << _RANK_BITS | dart_hashes >> (
                64 - _RANK_BITS
            )
            rank[(random_bits >> 32) >= residual_weights[strip_idx] * 2**32] = _NO_DART
            coordinate = ((random_bits & 0xFFFFFFFF) * k >> 32).view(np.int64)
            np.minimum.at(
                min_ranks.reshape(-1), set_ids[strip_idx] * k + coordinate, rank
            )

        incomplete = (min_ranks == _NO_DART).any(axis=1)[set_ids]
        strip_hashes = strip_hashes[incomplete]
        residual_weights = residual_weights[incomplete]
        set_ids = set_ids[incomplete]
        iteration += 1
    return min_ranks


def _generate_darts(area_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate a Poisson(1) number of darts per area, and return their area indices and hashes."""
    random_bits = area_hashes >> 32
    areas_by_ordinal = [np.flatnonzero(random_bits >= _POISSON_CDF[0])]
    for threshold in _POISSON_CDF[1:]:
        areas_by_ordinal.append(
            areas_by_ordinal[-1][random_bits[areas_by_ordinal[-1]] >= threshold]
        )
    area_idx = np.concatenate(areas_by_ordinal)
    ordinals = np.repeat(
        np.arange(1, len(areas_by_ordinal) + 1, dtype=np.uint64),
        list(map(len, areas_by_ordinal)),
    )
    return area_idx, mix64(area_hashes[area_idx] + ordinals * GOLDEN_GAMMA)


class ShingleCounter:
    """Converts texts to weighted sets of word shingles, using occurrence counts as weights."""

    def __init__(self, width: int) -> None:
        self._width = width
        self._hasher = WordHasher()

    def counts(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's sorted shingles and counts. A text without words is one shingle."""
        shingles, offsets = self._hasher.shingles(texts, self._width, keep_short=True)
        return [
            np.unique(
                shingles[start:end] if start < end else _hash_text(text),
                return_counts=True,
            )
            for text, (start, end) in zip(
                texts, pairwise(offsets.tolist()), strict=True
            )
        ]


class Sketcher(ShingleCounter):
    """Computes each text's total ``weight`` and one LSH bucket hash per signature band."""

    def __init__(self, width: int, bands: int, rows: int) -> None:
        super().__init__(width)
        self._bands, self._rows = bands, rows

    def __call__(self, texts: list[str]) -> pa.Array:
        shingles, counts = zip(*self.counts(texts), strict=True)
        set_ids = np.repeat(np.arange(len(texts)), list(map(len, shingles)))
        weights = np.concatenate(counts)
        k = self._bands * self._rows
        signatures = dart_minhash(
            np.concatenate(shingles), weights, set_ids, len(texts), k
        )
        salted_hashes = mix64(signatures + np.arange(k, dtype=np.uint64) * GOLDEN_GAMMA)
        buckets = (
            salted_hashes.reshape(len(texts), self._bands, self._rows)
            .sum(axis=2)
            .view(np.int64)
        )
        total_weights = np.bincount(set_ids, weights).astype(np.int64)
        return pa.StructArray.from_arrays(
            [total_weights, pa.array(list(buckets))], ["weight", "buckets"]
        )


class ShingleExtractor(ShingleCounter):
    """Extracts a list of ``shingle, times`` structs from each text."""

    def __call__(self, texts: list[str]) -> pa.Array:
        shingles, counts = zip(*self.counts(texts), strict=True)
        entries = pa.StructArray.from_arrays(
            [np.concatenate(shingles).view(np.int64), np.concatenate(counts)],
            ["shingle", "times"],
        )
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, shingles)]), entries)


class JaccardScorer(ShingleCounter):
    """Computes the weighted Jaccard similarity of each pair of texts."""

    def __call__(self, left_texts: list[str], right_texts: list[str]) -> list[float]:
        distinct_texts = list({*left_texts, *right_texts})
        sets_by_text = dict(
            zip(distinct_texts, self.counts(distinct_texts), strict=True)
        )
        return [
            _weighted_jaccard(*sets_by_text[a], *sets_by_text[b])
            for a, b in zip(left_texts, right_texts, strict=True)
        ]


def _weighted_jaccard(
    a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray
) -> float:
    b_idx = np.minimum(np.searchsorted(b, a), len(b) - 1)
    intersection = np.minimum(a_counts, b_counts[b_idx]) @ (b[b_idx] == a)
    return intersection / (a_counts.sum() + b_counts.sum() - intersection)


def _hash_text(text: str) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(text.encode())], np.uint64)
