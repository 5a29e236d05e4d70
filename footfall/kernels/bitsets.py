"""Compute pairwise set overlaps in a tile using bitsets, and aggregate them within the task.

A tile contains the rows ``id, size, copies, core, place`` of its ``block_1`` and ``block_2``.
``core`` holds the set elements to compare. A pair that shares an element before the offset
``place`` belongs to another tile and is skipped.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.kernels.sparse import (
    Entries,
    label_connected_components,
    split_dense_sparse_columns,
    iter_row_slices,
)

Batches = Iterator[pa.RecordBatch]

# An element is stored in the dense bitset if at least 1 / SPARSEST of a tile's pairs share it.
SPARSEST = 1024

_NUM_SIMILARITY_BINS = 11


def spanning_forests(
    batches: Batches, bounds: Sequence[int], jaccard: float
) -> Batches:
    """Yield a spanning forest for each overlap threshold as ``threshold, id_1, id_2`` edges.

    Each forest has fewer edges than the tile has sets. It preserves the connected components of
    the pairs that meet both the overlap threshold and the minimum ``jaccard`` similarity.
    """
    for first, second in _sides(batches)[:1]:
        ids = (
            first["id"]
            if first is second
            else pa.concat_arrays([first["id"], second["id"]])
        )
        forests = np.tile(np.arange(len(ids)), (len(bounds), 1))
        for row_slice, common in _iter_overlaps(first, second):
            if jaccard:
                common *= (
                    _jaccard_similarity(first[row_slice], second, common) >= jaccard
                )
            for bound, roots in zip(bounds, forests, strict=True):
                left_roots = roots[row_slice]
                right_roots = roots[-len(second) :]
                rows, columns = np.nonzero(
                    (common >= bound) & (left_roots[:, None] != right_roots)
                )
                roots[:] = label_connected_components(
                    len(ids), left_roots[rows], right_roots[columns]
                )[roots]
            if not forests.any():
                break
        for bound, roots in zip(bounds, forests, strict=True):
            non_roots = np.flatnonzero(roots != np.arange(len(ids)))
            edges = {"id_1": ids.take(roots[non_roots]), "id_2": ids.take(non_roots)}
            yield pa.record_batch(
                {"threshold": np.full(len(non_roots), bound, np.int32), **edges}
            )


def partner_counts(batches: Batches, bounds: Sequence[int]) -> Batches:
    """Yield each set's match count per overlap threshold as ``threshold, id, n``.

    Matches are weighted by ``copies``. Each pair is compared once and counts toward both sets.
    If the tile has a ``palette`` column, pairs with the same ``palette`` value are skipped.
    """
    for first, second in _sides(batches)[:1]:
        blocks = [first] if first is second else [first, second]
        counts = [np.zeros((len(bounds), len(block)), np.int64) for block in blocks]
        left_duplicates, right_duplicates = (
            block["copies"].to_numpy() - 1 for block in (first, second)
        )
        duplicated_indices = np.flatnonzero(right_duplicates)
        min_overlaps = np.minimum(bounds, np.iinfo(np.uint16).max).astype(np.uint16)[
            :, None, None
        ]
        for row_slice, common in _iter_cross_palette_overlaps(first, second):
            matches = common >= min_overlaps
            popcounts = np.bitwise_count(np.packbits(matches, axis=2))
            counts[0][:, row_slice] = popcounts.sum(axis=2, dtype=np.uint32)
            counts[0][:, row_slice] += (
                common.take(duplicated_indices, axis=1) >= min_overlaps
            ) @ right_duplicates[duplicated_indices]
            if first is not second:
                count_dtype = np.min_scalar_type(len(common))
                counts[1] += matches.view(np.uint8).sum(axis=1, dtype=count_dtype)
                for row in np.flatnonzero(left_duplicates[row_slice]):
                    counts[1] += matches[:, row] * left_duplicates[row_slice][row]
        for block, block_counts in zip(blocks, counts, strict=True):
            bound_indices, set_indices = block_counts.nonzero()
            thresholds = np.array(bounds, np.int32)[bound_indices]
            columns = [
                thresholds,
                block["id"].take(set_indices),
                block_counts[bound_indices, set_indices],
            ]
            yield pa.record_batch(columns, ["threshold", "id", "n"])


def matched_sums(batches: Batches, bound: int) -> Batches:
    """Yield ``id, value`` per set in ``block_1``, summing over its matches in ``block_2``."""
    for first, second in _sides(batches)[:1]:
        values = second["value"].to_numpy()
        sums = np.zeros(len(first))
        for row_slice, common in _iter_overlaps(first, second):
            sums[row_slice] = np.where(common >= bound, values, 0).sum(axis=1)
        nonzero_rows = np.flatnonzero(sums)
        yield pa.record_batch(
            [first["id"].take(nonzero_rows), sums[nonzero_rows]], ["id", "value"]
        )


def best_partners(batches: Batches, bound: int, by_jaccard: bool) -> Batches:
    """Yield at least the top ``quota`` matches of each set, among those with overlap >= ``bound``.

    Matches are ranked by Jaccard similarity if ``by_jaccard`` is set, otherwise by overlap size.
    Ties are broken by the smallest id.
    """
    for first, second in _sides(batches):
        first = first.sort_by("quota")
        second = second.sort_by("id")
        for row_slice, common in _iter_overlaps(first, second):
            query_sets = first[row_slice]
            common *= common >= bound
            score = (
                _jaccard_similarity(query_sets, second, common)
                if by_jaccard
                else common
            )
            top_k = min(query_sets["quota"][-1].as_py(), len(second))
            cutoff = np.partition(score, -top_k, axis=1)[:, -top_k, None]
            above_cutoff = score > cutoff
            tied = score == cutoff
            tied &= tied.cumsum(axis=1) <= top_k - above_cutoff.sum(
                axis=1, keepdims=True
            )
            rows, columns = np.nonzero((above_cutoff | tied) & (common > 0))
            left = query_sets.drop_columns("core")
            right = second.drop_columns("core")
            left, right = left.take(rows), right.take(columns)
            yield pa.record_batch(
                {"id_1": left["id"], "size_1": left["size"], "quota": left["quota"]}
                | {
                    "id_2": right["id"],
                    "size_2": right["size"],
                    "copies": right["copies"],
                }
                | {"common": common[rows, columns].astype(np.int64)}
            )


def similarity_counts(batches: Batches, bound: int) -> Batches:
    """Yield a Jaccard similarity histogram with bins of width 0.1 as ``tenth, pairs, meetings``.

    Only pairs with at least ``bound`` common elements and a shared ``marks`` value are counted,
    weighted by ``copies``. Each ordered pair adds one to ``pairs`` in its similarity bin. It also
    adds its overlap size to ``meetings``, in the bin it would fall in with an overlap of one.
    """
    for first, second in _sides(batches)[:1]:
        marks = np.unique(
            np.append(first["marks"].flatten(), second["marks"].flatten())
        )
        mark_entries = (_entries(block, marks, "marks") for block in (first, second))
        mark_counter = _IntersectionCounter(*mark_entries, (len(first), len(second)))
        pair_counts, cooccurrence_counts = counts = np.zeros(
            (2, _NUM_SIMILARITY_BINS), np.int64
        )
        for row_slice, common in _iter_overlaps(first, second):
            rows, columns = np.nonzero(
                (common >= bound) & (mark_counter.of(row_slice) > 0)
            )
            overlaps = common[rows, columns].astype(np.int64)
            size_sums = (
                first["size"][row_slice].to_numpy()[rows]
                + second["size"].to_numpy()[columns]
            )
            weights = (
                first["copies"][row_slice].to_numpy()[rows]
                * second["copies"].to_numpy()[columns]
            )
            np.add.at(pair_counts, 10 * overlaps // (size_sums - overlaps), weights)
            np.add.at(cooccurrence_counts, 10 // (size_sums - 1), weights * overlaps)
        counts *= 1 if first is second else 2
        bins = np.arange(_NUM_SIMILARITY_BINS, dtype=np.int32)
        yield pa.record_batch([bins, *counts], ["tenth", "pairs", "meetings"])


class _IntersectionCounter:
    """Compute pairwise intersection sizes between the sets of two blocks."""

    def __init__(self, first: Entries, second: Entries, shape: tuple[int, int]) -> None:
        n_bits, *dense_entries, self._meetings = split_dense_sparse_columns(
            first, second, np.prod(shape) / SPARSEST
        )
        self._first, self._second = (
            np.zeros((-(-n_bits // 64), n), np.uint64) for n in shape
        )
        for words, entries in zip(
            (self._first, self._second), dense_entries, strict=True
        ):
            word_index, bit_index = np.divmod(entries.column, 64)
            np.bitwise_or.at(
                words,
                (word_index, entries.row),
                np.uint64(1) << bit_index.astype(np.uint64),
            )

    def of(self, row_slice: slice) -> np.ndarray:
        common = np.zeros(
            (row_slice.stop - row_slice.start, self._second.shape[1]), np.uint16
        )
        for left, right in zip(self._first[:, row_slice], self._second, strict=True):
            common += np.bitwise_count(left[:, None] & right)
        left, right = self._meetings.of(row_slice)
        flat_indices = (left.row - row_slice.start) * common.shape[1] + right.row
        np.add.at(common.reshape(-1), flat_indices, np.uint16(1))
        return common


def _sides(batches: Batches) -> list[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Return the tile's two blocks in both orders, or a single block paired with itself."""
    tile = pa.concat_batches(list(batches))
    block_ids = {tile[column][0].as_py() for column in ("block_1", "block_2")}
    blocks = [
        tile.filter(pc.equal(tile["block"], block_id)) for block_id in sorted(block_ids)
    ]
    return (
        list(zip(blocks, reversed(blocks), strict=True))
        if all(map(len, blocks))
        else []
    )


def _iter_overlaps(
    first: pa.RecordBatch, second: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray]]:
    """Iterate over row slices of ``first`` and their overlap sizes with ``second``.

    Pairs that belong to another tile get an overlap of 0.
    """
    shape = len(first), len(second)
    elements = np.unique(np.append(first["core"].flatten(), second["core"].flatten()))
    block_entries = [_entries(block, elements) for block in (first, second)]
    suffix_counter = _IntersectionCounter(
        *(entries.take(entries.value >= 0) for entries in block_entries), shape
    )
    if not all((entries.value < 0).any() for entries in block_entries):
        return (
            (row_slice, suffix_counter.of(row_slice))
            for row_slice in iter_row_slices(*shape)
        )
    prefix_counter = _IntersectionCounter(
        *(entries.take(entries.value < 0) for entries in block_entries), shape
    )
    return (
        (row_slice, suffix_counter.of(row_slice) * (prefix_counter.of(row_slice) == 0))
        for row_slice in iter_row_slices(*shape)
    )


def _iter_cross_palette_overlaps(
    first: pa.RecordBatch, second: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray]]:
    """Like :func:`_iter_overlaps`, but with 0 for pairs with the same non-null ``palette``."""
    overlaps = _iter_overlaps(first, second)
    if "palette" not in first.column_names:
        return overlaps
    left_palettes = first["palette"].fill_null(-1).to_numpy()
    right_palettes = second["palette"].fill_null(-2).to_numpy()
    return (
        (row_slice, common * (left_palettes[row_slice, None] != right_palettes))
        for row_slice, common in overlaps
    )


def _entries(
    block: pa.RecordBatch, elements: np.ndarray, column: str = "core"
) -> Entries:
    """Flatten a list column into sparse entries whose values are offsets from ``place``."""
    element_lists = block[column]
    row_indices = element_lists.value_parent_indices().to_numpy()
    lengths = element_lists.value_lengths().to_numpy()
    start_offsets = lengths.cumsum() - lengths + block["place"].to_numpy()
    return Entries(
        row_indices,
        elements.searchsorted(element_lists.flatten()),
        np.arange(len(row_indices)) - start_offsets[row_indices],
    )


def _jaccard_similarity(
    first: pa.RecordBatch, second: pa.RecordBatch, common: np.ndarray
) -> np.ndarray:
    return common / (
        first["size"].to_numpy()[:, None] + second["size"].to_numpy() - common
    )
