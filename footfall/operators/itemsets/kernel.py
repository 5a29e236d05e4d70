"""Executor-side depth-first mining (Eclat) of the small branches of the itemset search tree."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

_OUTPUT_ROWS = 50_000


def mine_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand ``..., needed, occurrences`` rows into ``..., suffix, support`` rows.

    ``occurrences`` lists a branch's ``(item, basket, copies)`` entries, where ``copies`` is the
    basket's multiplicity. Emits one row per itemset with a support of at least ``needed``.
    """
    for batch in batches:
        occurrences = batch["occurrences"]
        items, baskets, weights = occurrences.flatten().flatten()
        items = items.dictionary_encode()
        columns = items.indices, baskets.dictionary_encode().indices, weights
        triples = zip(*(column.to_numpy().tolist() for column in columns))
        branches = zip(
            occurrences.value_lengths().to_pylist(), batch["needed"].to_pylist()
        )
        results = (
            (row_index, suffix, support)
            for row_index, (length, min_support) in enumerate(branches)
            for suffix, support in _mine(islice(triples, length), min_support)
        )
        keys = batch.drop_columns(["needed", "occurrences"])
        while chunk := list(islice(results, _OUTPUT_ROWS)):
            row_indices, suffixes, supports = zip(*chunk)
            codes = pa.array(suffixes, pa.list_(pa.int32()))
            suffix = pa.ListArray.from_arrays(
                codes.offsets, items.dictionary.take(codes.values)
            )
            yield (
                keys.take(list(row_indices))
                .append_column("suffix", suffix)
                .append_column("support", pa.array(supports, pa.int64()))
            )


def _mine(
    occurrences: Iterable[tuple[int, int, int]], min_support: int
) -> Iterator[tuple[tuple, int]]:
    """Yield frequent itemsets and their supports, storing sets of baskets as integer bitsets."""
    bit_positions: dict[int, int] = {}
    by_item = defaultdict(int)
    by_weight = defaultdict(int)
    for item, basket, weight in occurrences:
        bit = 1 << bit_positions.setdefault(basket, len(bit_positions))
        by_item[item] |= bit
        by_weight[weight] |= bit

    def support(baskets: int) -> int:
        return sum(
            weight * (baskets & bits).bit_count() for weight, bits in by_weight.items()
        )

    def extend(
        prefix: tuple, extensions: list[tuple[int, int]]
    ) -> Iterator[tuple[tuple, int]]:
        for i, (item, baskets) in enumerate(extensions):
            itemset = (*prefix, item)
            yield itemset, support(baskets)
            candidates = (
                (other, baskets & other_baskets)
                for other, other_baskets in extensions[i + 1 :]
            )
            yield from extend(
                itemset,
                [entry for entry in candidates if support(entry[1]) >= min_support],
            )

    return extend((), list(by_item.items()))
