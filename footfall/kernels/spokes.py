"""Count and connect the triangles that start in a batch of vertices, without enumerating them.

Edges are directed. The batch's outgoing edges are called *spokes*, and each spoke head has a bitset
of its in-neighbours in the batch. An edge between two heads is called a *rim*. It closes one
triangle for each bit in the intersection of its endpoints' bitsets.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from footfall.kernels.sparse import label_connected_components

Batches = Iterator[pa.RecordBatch]

OUTPUT_SCHEMA = "edge long, joined long, at_tail long, at_head long"
# Number of rim edges processed per chunk.
STRIP_RIMS = 4096

_MIXED = -1


def closed_edges(batches: Batches) -> Batches:
    """Yield the edges in triangles, each with a ``joined`` edge connected to it by triangles.

    A triangle is counted once per vertex, in ``at_tail`` or ``at_head`` of one of its edges.
    The input rows ``turn, tail, onward`` must be sorted by ``turn``: an even turn holds the
    adjacency lists of a vertex batch, and the next turn holds those of its heads.
    """
    for _, runs in groupby(_group_by_turn(batches), lambda run: run[0] // 2):
        turns = (
            (adjacency for _, adjacency in turn)
            for _, turn in groupby(runs, itemgetter(0))
        )
        forest = _SpokeForest(pa.concat_batches(list(next(turns))))
        for adjacency in next(turns, ()):
            yield from forest.closed_rims(adjacency)
        yield forest.closed()


class _SpokeForest:
    """A union-find forest over a batch's spokes, sorted by head, with running triangle counts."""

    def __init__(self, adjacency: pa.RecordBatch) -> None:
        tails, heads, edges = _flatten_adjacency_lists(adjacency)
        self._heads, heads = np.unique(heads, return_inverse=True)
        self._width = -(-len(adjacency) // 64) * 64
        flat_idx = heads * self._width + tails
        order = flat_idx.argsort()
        self._cells = flat_idx[order]
        self._edges = edges[order]
        self._firsts = self._spoke(np.arange(len(self._heads)), 0)
        self._tails = np.zeros((len(self._heads), self._width // 64), "<u8")
        bits = np.uint64(1) << (tails % 64).astype(np.uint64)
        np.bitwise_or.at(self._tails, (heads, tails // 64), bits)
        self._counts = np.zeros(len(edges), np.int64)
        self._set_roots(np.arange(len(edges)))

    def closed_rims(self, adjacency: pa.RecordBatch) -> Batches:
        """Record the triangles closed by the given heads' outgoing edges, and yield those edges."""
        rows, targets, edges = _flatten_adjacency_lists(adjacency)
        first = self._heads.searchsorted(adjacency["tail"].to_numpy())[rows]
        second = self._heads.searchsorted(targets).clip(max=len(self._heads) - 1)
        rims = np.flatnonzero(self._heads[second] == targets)
        for chunk in np.split(rims, range(STRIP_RIMS, len(rims), STRIP_RIMS)):
            common = self._tails[first[chunk]] & self._tails[second[chunk]]
            counts = np.bitwise_count(common).sum(axis=1, dtype=np.int64)
            chunk, common, counts = [
                column[counts > 0] for column in (chunk, common, counts)
            ]
            if len(chunk):
                apex_mask = np.unpackbits(
                    common.view(np.uint8), axis=1, bitorder="little"
                )
                self._count(first[chunk], apex_mask)
                root_edges = self._join(first[chunk], second[chunk], apex_mask)
                yield _rows(edges[chunk], root_edges, counts, counts)

    def closed(self) -> pa.RecordBatch:
        """Return the spokes that belong to at least one triangle."""
        in_triangle = np.bincount(self._roots)[self._roots] > 1
        counts = self._counts[in_triangle]
        return _rows(
            self._edges[in_triangle],
            self._edges[self._roots[in_triangle]],
            counts,
            0 * counts,
        )

    def _count(self, first: np.ndarray, apex_mask: np.ndarray) -> None:
        """Add each triangle to the count of the spoke that points to its rim's first endpoint."""
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        sums = np.add.reduceat(
            apex_mask, starts, dtype=np.min_scalar_type(len(apex_mask))
        )
        runs, tails = sums.nonzero()
        self._counts[self._spoke(first[starts][runs], tails)] += sums[runs, tails]

    def _join(
        self, first: np.ndarray, second: np.ndarray, apex_mask: np.ndarray
    ) -> np.ndarray:
        """Union the spokes of each rim's triangles, and return the root edge for each rim.

        In a dense graph most rims need no union, because all spokes of both endpoints are already
        in the same tree.
        """
        representatives = self._spoke(first, apex_mask.argmax(axis=1))
        head_roots = self._tree_of_head
        (pending,) = np.nonzero(
            (head_roots[first] != head_roots[second]) | (head_roots[first] == _MIXED)
        )
        rims, tails = apex_mask[pending].nonzero()
        rims = pending[rims]
        spokes = np.concatenate(
            [self._spoke(endpoints[rims], tails) for endpoints in (first, second)]
        )
        src_roots = self._roots[np.tile(representatives[rims], 2)]
        dst_roots = self._roots[spokes]
        if (unmerged := src_roots != dst_roots).any():
            labels = label_connected_components(
                len(self._roots), src_roots[unmerged], dst_roots[unmerged]
            )
            self._set_roots(labels[self._roots])
        return self._edges[self._roots[representatives]]

    def _set_roots(self, roots: np.ndarray) -> None:
        min_root, max_root = (
            ufunc.reduceat(roots, self._firsts) for ufunc in (np.minimum, np.maximum)
        )
        self._roots, self._tree_of_head = roots, np.where(
            min_root == max_root, min_root, _MIXED
        )

    def _spoke(self, heads: np.ndarray, tails: np.ndarray | int) -> np.ndarray:
        return self._cells.searchsorted(heads * self._width + tails)


def _group_by_turn(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        turns = batch["turn"].to_numpy()
        for start, stop in pairwise(
            np.flatnonzero(np.diff(turns, prepend=-1, append=-1))
        ):
            yield turns[start], batch[start:stop]


def _flatten_adjacency_lists(adjacency: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row index, head vertex and edge id of each outgoing edge."""
    out_edges = adjacency["onward"]
    rows = np.arange(len(adjacency)).repeat(out_edges.value_lengths().to_numpy())
    return [rows, *(column.to_numpy() for column in out_edges.flatten().flatten())]


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["edge", "joined", "at_tail", "at_head"])
