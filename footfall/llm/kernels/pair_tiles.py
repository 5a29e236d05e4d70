"""Count adjacent rank pairs in a tiled co-occurrence matrix.

The high bits of two ranks select a *tile*, and the low bits select a *cell* within it. Low ranks
are the most frequent, so the first tiles are dense and are counted by direct indexing. The
remaining tiles are sparse and are stored as sorted lists of cells.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa

from footfall.llm.kernels.arrays import GOLDEN_GAMMA, mix64, pack_ids, unpack_ids

Batches = Iterator[pa.RecordBatch]

SIDE_BITS = 10
CELL_BITS = 2 * SIDE_BITS
# A tile ID stores its column in this many low bits and its row in the bits above.
COLUMN_BITS = 32
# Tiles with at least this many entries are counted by direct indexing.
DENSE_ENTRIES = 1 << (CELL_BITS - 4)
# Partial counts are merged into the totals once this many entries are buffered.
MERGE_ENTRIES = 1 << 19


def find_adjacent_pairs(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, tile and cell of each pair of adjacent nonzero ranks."""
    starts = np.flatnonzero((ranks[:-1] > 0) & (ranks[1:] > 0))
    high = ranks >> SIDE_BITS
    low = (ranks % (1 << SIDE_BITS)).astype(np.int32)
    return (
        starts,
        high[starts] << COLUMN_BITS | high[starts + 1],
        low[starts] << SIDE_BITS | low[starts + 1],
    )


def aggregate_pair_counts(
    tiles: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Sum the counts per ``(tile, cell)`` and return the three columns, grouped by tile."""
    codes, unique_tiles = pd.factorize(tiles)
    is_dense = np.bincount(codes) >= DENSE_ENTRIES

    sparse_rows = np.flatnonzero(~is_dense[codes])
    pair_keys = codes[sparse_rows] << CELL_BITS | cells[sparse_rows]
    order = pair_keys.argsort()
    group_starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    sparse_rows = sparse_rows[order]
    totals = np.add.reduceat(counts[sparse_rows], group_starts, dtype=np.int64)
    parts = [
        (tiles[sparse_rows[group_starts]], cells[sparse_rows[group_starts]], totals)
    ]

    for code in np.flatnonzero(is_dense):
        in_tile = codes == code
        totals = np.bincount(cells[in_tile], counts[in_tile]).astype(np.int64)
        nonzero_cells = np.flatnonzero(totals).astype(cells.dtype)
        parts.append(
            (
                np.full(len(nonzero_cells), unique_tiles[code]),
                nonzero_cells,
                totals[nonzero_cells],
            )
        )
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def partial_counts(batches: Batches, n_shares: int) -> Batches:
    """Yield ``share, entries``: each block's pair counts, hash-partitioned into shards and packed.

    This spreads a dense tile across all shards and avoids a separate row for each of the many
    sparse tiles: a block produces at most ``n_shares`` rows, regardless of the matrix size.
    """
    for batch in batches:
        for packed_ids in batch["ids"]:
            _, tiles, cells = find_adjacent_pairs(unpack_ids(packed_ids.as_py()))
            entries = np.stack(
                aggregate_pair_counts(tiles, cells, np.ones(len(cells), np.int32))
            )
            tiles, cells, _ = entries.view(np.uint64)
            shards = (mix64(tiles * GOLDEN_GAMMA + cells) % n_shares).astype(
                np.min_scalar_type(n_shares)
            )
            order = shards.argsort(kind="stable")
            unique_shards, shard_starts = np.unique(shards[order], return_index=True)
            payloads = [
                pack_ids(entries[:, indices].ravel())
                for indices in np.split(order, shard_starts)[1:]
            ]
            columns = [unique_shards.astype(np.int64), pa.array(payloads, pa.binary())]
            yield pa.record_batch(columns, ["share", "entries"])


def frequent_cells(batches: Batches, min_count: int) -> Batches:
    """Merge partial counts and yield ``tile, cell, count`` for pairs that reach ``min_count``.

    The input must be sorted by ``share``. Only one shard is held in memory at a time.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["share"].to_pylist(), batch["entries"])
    )
    for _, shard_rows in groupby(rows, itemgetter(0)):
        partials = (
            unpack_ids(entries.as_py()).reshape(3, -1) for _, entries in shard_rows
        )
        totals = _merge_pair_counts(partials)
        tiles, cells, counts = totals[:, totals[-1] >= min_count]
        yield pa.record_batch(
            [tiles, cells.astype(np.int32), counts], ["tile", "cell", "count"]
        )


def _merge_pair_counts(partials: Iterable[np.ndarray]) -> np.ndarray:
    """Sum partial counts, each given as an array with three rows: tiles, cells and counts."""
    buffer, n_buffered = [], 0
    for entries in partials:
        if n_buffered >= MERGE_ENTRIES:
            buffer = [np.stack(aggregate_pair_counts(*np.hstack(buffer)))]
            n_buffered = 0
        buffer.append(entries)
        n_buffered += entries.shape[1]
    return np.stack(aggregate_pair_counts(*np.hstack(buffer)))
