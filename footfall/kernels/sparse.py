"""Compare two blocks of sparse rows, one row slice of the first block at a time.

Columns that are populated in many rows of both blocks are worth storing densely. For the remaining
columns, co-occurring rows are found by lookup.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Approximate number of row pairs per slice, chosen so that its matrices fit in the CPU cache.
STRIP_PAIRS = 1 << 16


class Entries(NamedTuple):
    """The stored entries of a sparse matrix, in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def take(self, indexer: np.ndarray) -> "Entries":
        return Entries(*(field[indexer] for field in self))


class Cooccurrences:
    """Pairs of entries, one from each block, that share a column."""

    def __init__(self, first: Entries, second: Entries) -> None:
        self._first = first.take(first.row.argsort())
        self._second = second.take(second.column.argsort())
        self._starts, self._stops = (
            self._second.column.searchsorted(self._first.column, side)
            for side in ("left", "right")
        )

    def of(self, row_slice: slice) -> tuple[Entries, Entries]:
        """Return both entries of every co-occurrence for the given rows of the first block."""
        first_idx = np.arange(
            *self._first.row.searchsorted([row_slice.start, row_slice.stop])
        )
        counts = self._stops[first_idx] - self._starts[first_idx]
        second_idx = (self._stops[first_idx] - counts.cumsum()).repeat(
            counts
        ) + np.arange(counts.sum())
        return self._first.take(first_idx.repeat(counts)), self._second.take(second_idx)


def split_dense_sparse_columns(
    first: Entries, second: Entries, min_cooccurrences: float
) -> tuple[int, Entries, Entries, Cooccurrences]:
    """Split the columns into dense and sparse by their co-occurrence count.

    Returns the number of dense columns, each block's entries in those columns (reindexed), and the
    co-occurrences in the sparse columns.
    """
    sides = first, second
    n_columns = max(side.column.max(initial=0) for side in sides) + 1
    first_counts, second_counts = (
        np.bincount(side.column, minlength=n_columns) for side in sides
    )
    is_dense = first_counts * second_counts >= min_cooccurrences
    dense_idx = is_dense.cumsum() - 1
    dense_blocks = (
        side._replace(column=dense_idx[side.column]).take(is_dense[side.column])
        for side in sides
    )
    return (
        is_dense.sum(),
        *dense_blocks,
        Cooccurrences(*(side.take(~is_dense[side.column]) for side in sides)),
    )


def iter_row_slices(n_first: int, n_second: int) -> Iterator[slice]:
    """Iterate over consecutive row slices of the first block."""
    step = STRIP_PAIRS // max(n_second, 1) + 1
    return (
        slice(start, min(start + step, n_first)) for start in range(0, n_first, step)
    )


def label_connected_components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label connected components with a vectorized union-find.

    Each iteration links every tree to its smallest neighbour, then compresses the paths.
    """
    labels = np.arange(n)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
        src, dst = labels[src], labels[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return labels
