"""Compute the Pearson moments of two blocks of rating vectors with matrix products.

A tile has one ``side, id, bridge, value`` row per rating in its blocks 1 and 2, where ``bridge`` is
the vector dimension. Each moment is a product of the two block matrices, with their values raised
to the power 0, 1 or 2.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from footfall.functions.correlation import ZERO_VARIANCE_WEIGHT, VARIANCE_TOLERANCE
from footfall.kernels.sparse import Entries, split_dense_sparse_columns, iter_row_slices

Batches = Iterator[pa.RecordBatch]

# A dimension uses dense multiplication if at least one in this many of a tile's pairs share it.
SPARSEST = 32

_MOMENT_EXPONENTS = {
    "common": (0, 0),
    "sum_1": (1, 0),
    "sum_2": (0, 1),
    "squares_1": (2, 0),
    "squares_2": (0, 2),
    "products": (1, 1),
}
_COUNT_COLUMNS = ("n_flat", "n_weighty", "n_voters")


def tally_votes(batches: Batches) -> Batches:
    """Aggregate the votes of the raters in block 2 into one row per request in block 1.

    Each rater has a ``rating`` and represents ``copies`` neighbours. A rater that shares a
    dimension not yet ``counted`` votes using all shared dimensions, and its earlier vote based on
    the counted ones is subtracted.
    """
    tile = _Tile(batches)
    counted = tile.column("counted")
    new_product = tile.product(~counted)
    counted_product = tile.product(counted)
    ratings, copies = (
        tile.of_second(name).astype(float) for name in ("rating", "copies")
    )
    totals = np.zeros((2 + len(_COUNT_COLUMNS), tile.shape[0]))
    for row_slice in iter_row_slices(*tile.shape):
        neighbours = new_product.partners(row_slice)
        moments = new_product.moments(row_slice, neighbours)
        voters = moments[0] > 0, ratings[neighbours], copies[neighbours]
        if counted.any():
            previous_moments = counted_product.moments(row_slice, neighbours)
            totals[:, row_slice] -= _aggregate_votes(previous_moments, *voters)
            moments += previous_moments
        totals[:, row_slice] += _aggregate_votes(moments, *voters)
    weighted_sum, abs_weight_sum, *counts = totals
    key_cols = {
        name: np.full(len(weighted_sum), tile.column(name)[0])
        for name in ("element", "level")
    }
    count_cols = {
        name: count.astype(np.int64)
        for name, count in zip(_COUNT_COLUMNS, counts, strict=True)
    }
    yield pa.record_batch(
        {
            "id": tile.ids[0],
            **key_cols,
            "pull": weighted_sum,
            "mass": abs_weight_sum,
            **count_cols,
        }
    )


def partial_moments(batches: Batches) -> Batches:
    """Yield ``id_1, id_2`` and this tile's partial moments for each pair sharing a dimension."""
    tile = _Tile(batches)
    if not all(tile.shape):
        return
    product = tile.product(True)
    for row_slice in iter_row_slices(*tile.shape):
        neighbours = product.partners(row_slice)
        moments = product.moments(row_slice, neighbours)
        rows, columns = moments[0].nonzero()
        pairs = {
            "id_1": tile.ids[0][row_slice][rows],
            "id_2": tile.ids[1][neighbours[columns]],
        }
        yield pa.record_batch(
            pairs | dict(zip(_MOMENT_EXPONENTS, moments[:, rows, columns], strict=True))
        )


class _Tile:
    """The rows of a tile, with each block's vectors and the dimensions indexed from 0."""

    def __init__(self, batches: Batches) -> None:
        self._table = pa.Table.from_batches(batches)
        self._sides = [self.column("side") == side for side in (1, 2)]
        self.ids, vector_idx = [], np.empty(len(self._table), np.int64)
        for side in self._sides:
            ids, vector_idx[side] = np.unique(
                self.column("id")[side], return_inverse=True
            )
            self.ids.append(ids)
        self.shape = tuple(map(len, self.ids))
        _, dimension_idx = np.unique(self.column("bridge"), return_inverse=True)
        self._entries = Entries(
            vector_idx, dimension_idx, self.column("value").astype(float)
        )

    def column(self, name: str) -> np.ndarray:
        return self._table[name].to_numpy()

    def of_second(self, name: str) -> np.ndarray:
        """Return one value per vector in block 2, from a column that is constant per vector."""
        _, first_idx = np.unique(self._entries.row[self._sides[1]], return_index=True)
        return self.column(name)[self._sides[1]][first_idx]

    def product(self, rows: np.ndarray | bool) -> "_Product":
        return _Product(
            *(self._entries.take(side & rows) for side in self._sides), self.shape
        )


class _Product:
    """Pairwise moments between the vectors of two blocks."""

    def __init__(self, first: Entries, second: Entries, shape: tuple[int, int]) -> None:
        n_dense, *dense, self._meetings = split_dense_sparse_columns(
            first, second, np.prod(shape) / SPARSEST
        )
        self._first, self._second = (
            np.zeros((3, n_vectors, n_dense)) for n_vectors in shape
        )
        for powers, entries in zip((self._first, self._second), dense, strict=True):
            powers[:, entries.row, entries.column] = (
                entries.value ** np.arange(3)[:, None]
            )

    def partners(self, row_slice: slice) -> np.ndarray:
        """Return the indices of second-block vectors that share a dimension with the slice."""
        overlap = self._second[0] @ self._first[0, row_slice].sum(axis=0)
        overlap[self._meetings.of(row_slice)[1].row] = 1
        return np.flatnonzero(overlap)

    def moments(self, row_slice: slice, neighbours: np.ndarray) -> np.ndarray:
        """Return one ``row_slice`` by ``neighbours`` matrix per moment."""
        first = self._first[:, row_slice]
        second = self._second[:, neighbours]
        positions = np.full(self._second.shape[1], -1)
        positions[neighbours] = np.arange(len(neighbours))
        matches = self._meetings.of(row_slice)
        left, right = (side.take(positions[matches[1].row] >= 0) for side in matches)
        flat_idx = (left.row - row_slice.start) * len(neighbours) + positions[right.row]

        moments = np.empty((len(_MOMENT_EXPONENTS), first.shape[1], len(neighbours)))
        for matrix, (left_exp, right_exp) in zip(
            moments, _MOMENT_EXPONENTS.values(), strict=True
        ):
            np.matmul(first[left_exp], second[right_exp].T, out=matrix)
            np.add.at(
                matrix.reshape(-1),
                flat_idx,
                left.value**left_exp * right.value**right_exp,
            )
        return moments


def _aggregate_votes(
    moments: np.ndarray, is_voter: np.ndarray, ratings: np.ndarray, copies: np.ndarray
) -> list[np.ndarray]:
    """Return ``pull, mass`` and the counts per row, using the same rules as the SQL weight.

    ``pull`` is the weighted sum of mean-centred ratings, and ``mass`` the sum of absolute weights.
    """
    n_common, sum_1, sum_2, squares_1, squares_2, products = moments
    scale_1 = n_common * squares_1
    scale_2 = n_common * squares_2
    variance_1 = scale_1 - sum_1**2
    variance_2 = scale_2 - sum_2**2
    covariance = n_common * products - sum_1 * sum_2

    is_voter = is_voter & (n_common > 0)
    has_variance = (
        is_voter
        & (variance_1 > VARIANCE_TOLERANCE * scale_1)
        & (variance_2 > VARIANCE_TOLERANCE * scale_2)
    )
    is_constant = is_voter & ~has_variance
    is_correlated = has_variance & (
        covariance**2 > VARIANCE_TOLERANCE**2 * scale_1 * squares_2
    )
    weight = (
        covariance
        * is_correlated
        / np.sqrt(variance_1 * variance_2 * is_correlated + ~is_correlated)
    )
    weighted_deviation = (weight + ZERO_VARIANCE_WEIGHT * is_constant) * (
        ratings - sum_2 / np.maximum(n_common, 1)
    )
    return [
        matrix @ copies
        for matrix in (
            weighted_deviation,
            np.abs(weight),
            is_constant,
            is_correlated,
            is_voter,
        )
    ]
