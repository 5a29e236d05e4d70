"""Count overlaps among small sets by inclusion-exclusion, without pairwise comparisons.

The number of sets that share at least ``t`` elements with ``A`` is the sum, over the subsets ``S``
of ``A`` with ``s >= t`` elements, of ``(-1)^(s - t) C(s - 1, t - 1)`` times the number of supersets
of ``S``. Both sums use an array with one entry per subset, one element at a time (Yates, 1937).
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from math import comb

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 1 << 18


def partner_counts(
    batches: Iterator[pa.RecordBatch], bounds: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield ``threshold, palette, bits, n`` for each threshold in ``bounds``.

    ``n`` counts the sets, weighted by ``copies``, that share at least ``threshold`` elements with
    the bitmask ``bits``. The input rows ``palette, width, bits, copies`` must all have the same
    ``palette``. Intermediate sums may overflow, but every count that fits in a long is still exact.
    """
    first_batch = next(batches)
    palette = first_batch["palette"][0].as_py()
    width = first_batch["width"][0].as_py()
    support = np.zeros(1 << width, np.int64)
    for batch in chain([first_batch], batches):
        np.add.at(support, batch["bits"].to_numpy(), batch["copies"].to_numpy())
    observed_masks = np.flatnonzero(support)
    _zeta_transform(support, into=0)
    sizes = np.bitwise_count(np.arange(len(support), dtype=np.uint32))
    for threshold in bounds:
        coefficients = np.zeros(width + 1, np.int64)
        for size in range(threshold, width + 1):
            coefficients[size] = (-1) ** (size - threshold) * comb(
                size - 1, threshold - 1
            )
        counts = coefficients[sizes]
        counts *= support
        _zeta_transform(counts, into=1)
        for start in range(0, len(observed_masks), _BATCH_ROWS):
            bits = observed_masks[start : start + _BATCH_ROWS]
            constant_cols = np.full(len(bits), threshold, np.int32), np.full(
                len(bits), palette, np.int64
            )
            names = ["threshold", "palette", "bits", "n"]
            yield pa.record_batch([*constant_cols, bits, counts[bits]], names)


def _zeta_transform(table: np.ndarray, into: int) -> None:
    """Replace each entry in place with the sum over its supersets (``into=0``) or subsets (1)."""
    for bit in range(len(table).bit_length() - 1):
        halves = table.reshape(-1, 2, 1 << bit)
        halves[:, into] += halves[:, 1 - into]
