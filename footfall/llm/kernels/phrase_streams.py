"""Encode texts as blocks of IDs, with one ID per phrase start position and 0 for a gap.

Each block is dictionary-encoded: it lists its distinct phrases, and each position stores the
1-based index (*slot*) of its phrase in that list. Once the phrases are ranked, the ranks replace
the slots. The top ranks are held in a broadcast lookup, the *head*, which returns 0 for an unranked
phrase and ``_UNKNOWN`` for one that may be ranked outside the head.
"""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.kernels.arrays import pack_ids, rebatch_by_size, unpack_ids
from footfall.llm.kernels.pair_tiles import CELL_BITS, find_adjacent_pairs

Batches = Iterator[pa.RecordBatch]
KeyExtractor = Callable[[pa.RecordBatch, Any], tuple[dict, np.ndarray, np.ndarray]]

# Approximate block size: in bytes of text (a single text may exceed it), and later in ranks.
BLOCK_BYTES = 6 << 20
BLOCK_RANKS = 1 << 19
# Bloom filter size in bits (a prime). Each pair ranked outside the head sets one bit, and the
# bits of adjacent tiles are FILTER_STEP apart.
FILTER_BITS = 67_108_859
FILTER_STEP = 41_475_557

_UNKNOWN = -1

# Lowercases A-Z and replaces all phrase delimiters with periods.
_NORMALIZE_TABLE = bytes.maketrans(b",;:!?\n\v\f\r", b".........").lower()


def word_blocks(batches: Batches) -> Batches:
    """Encode ``lang, text`` rows as blocks of ``terms`` (with counts) and packed slot ``ids``."""
    for rows in rebatch_by_size(batches, "text", BLOCK_BYTES):
        yield _build_word_block(rows)
        # Otherwise Arrow retains the memory used for the words for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def _build_word_block(rows: pa.Table) -> pa.RecordBatch:
    words, lengths = _dictionary_encode_words(rows["text"])
    langs = rows["lang"].combine_chunks().dictionary_encode()
    n_langs = len(langs.dictionary)
    keys = words.indices.to_numpy().astype(np.int64)
    # The first token is always a period, so it is word 0 in every language and gets slot 0.
    keys *= n_langs
    keys += np.repeat(langs.indices.to_numpy(), lengths) * (keys > 0)
    slots, terms = pd.factorize(keys, size_hint=len(words.dictionary))
    term_structs = pa.StructArray.from_arrays(
        [
            langs.dictionary.take(terms[1:] % n_langs),
            words.dictionary.take(terms[1:] // n_langs).cast(langs.dictionary.type),
            np.bincount(slots)[1:],
        ],
        ["lang", "word", "count"],
    )
    term_list = pa.ListArray.from_arrays([0, len(term_structs)], term_structs)
    return pa.record_batch([term_list, [pack_ids(slots)]], ["terms", "ids"])


def _dictionary_encode_words(
    texts: pa.ChunkedArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the encoded tokens, with periods around each segment, and the token count per text."""
    padded = (
        b". %b ." % text.as_py().translate(_NORMALIZE_TABLE).replace(b".", b" . ")
        for text in texts
    )
    tokens = pc.ascii_split_whitespace(pa.array(padded, pa.large_string()))
    return tokens.flatten().dictionary_encode(), tokens.value_lengths().to_numpy()


def keyed_by_words(
    block: pa.RecordBatch, head: pa.Table
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return a word block's ``lang, word`` keys, their ranks in the head, and the slots."""
    terms = block["terms"].flatten()
    keys = {name: terms.field(name) for name in ("lang", "word")}
    # Arrow builds the hash table from the right side, so the side that grows with the corpus
    # must be on the left.
    matched = head.join(
        _with_slots(keys), list(keys), join_type="inner", use_threads=False
    )
    ranks = np.full(len(terms), _UNKNOWN)
    ranks[matched["slot"].to_numpy() - 1] = matched["rank"].to_numpy()
    return keys, ranks, unpack_ids(block["ids"][0].as_py())


def build_pair_head(first: pa.Table, filter_table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the sorted tiles, keys and ranks of the top pairs (``first``) and the Bloom filter.

    ``filter_table`` holds each nonzero filter ``word`` and its index (``place``). Every returned
    array ends with a sentinel that keeps lookups in bounds.
    """
    tiles, codes = np.unique(first["tile"].to_numpy(), return_inverse=True)
    pair_keys = codes << CELL_BITS | first["cell"].to_numpy()
    order = pair_keys.argsort()
    word_indices = filter_table["place"].to_numpy()
    bloom_filter = np.zeros(word_indices.max(initial=0) + 2, np.int64)
    bloom_filter[word_indices] = filter_table["word"].to_numpy()
    arrays = tiles, pair_keys[order], first["rank"].to_numpy()[order]
    return (
        *(np.append(values, np.iinfo(np.int64).max) for values in arrays),
        bloom_filter,
    )


def keyed_by_pairs(
    block: pa.RecordBatch, head: tuple
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return the ``tile, cell`` keys of a block's pairs, their ranks in the head, and the slots."""
    tiles, pair_keys, slots = _distinct_pairs(unpack_ids(block["ids"][0].as_py()))
    codes, cells = np.divmod(pair_keys, 1 << CELL_BITS)
    head_tiles, head_keys, head_ranks, bloom_filter = head
    head_codes = head_tiles.searchsorted(tiles)
    lookup_keys = (
        np.where(head_tiles[head_codes] == tiles, head_codes, -1)[codes] << CELL_BITS
        | cells
    )
    indices = head_keys.searchsorted(lookup_keys)
    bits = ((tiles % FILTER_BITS * FILTER_STEP)[codes] + cells) % FILTER_BITS
    in_filter = bloom_filter.take(bits >> 6, mode="clip") >> (bits & 63) & 1
    ranks = np.where(
        head_keys[indices] == lookup_keys, head_ranks[indices], _UNKNOWN * in_filter
    )
    return {"tile": tiles[codes], "cell": cells.astype(np.int32)}, ranks, slots


def _distinct_pairs(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct tiles and distinct pair keys, both sorted, and the slots."""
    starts, tiles, cells = find_adjacent_pairs(ranks)
    codes, unique_tiles = pd.factorize(tiles, sort=True)
    pair_keys, pair_indices = np.unique(codes << CELL_BITS | cells, return_inverse=True)
    slots = np.zeros_like(ranks)
    slots[starts] = pair_indices + 1
    return unique_tiles, pair_keys, slots


def unranked_keys(batches: Batches, keyed: KeyExtractor, head) -> Batches:
    """Yield ``block, slot`` and the key columns for keys that may be ranked outside ``head``."""
    for block in _iter_single_rows(batches):
        keys, ranks, _ = keyed(block, head.value)
        missing = _with_slots(keys).filter(ranks == _UNKNOWN)
        block_ids = np.full(len(missing), block["block"][0].as_py())
        yield from missing.add_column(0, "block", [block_ids]).to_batches()


def packed_tail(found: pa.Table) -> pa.Table:
    """Pack one block's ``block, slot, rank`` rows into a single ``block, tail`` row."""
    found = found.sort_by("slot")
    packed = pack_ids(
        np.concatenate([found["slot"].to_numpy(), found["rank"].to_numpy()])
    )
    return pa.table({"block": found["block"][:1], "tail": [packed]})


def ranked_blocks(batches: Batches, keyed: KeyExtractor, head) -> Batches:
    """Yield ``length, ids``, replacing slots with ranks from ``head`` and any per-block ``tail``.

    Unranked phrases become gaps, and ranks that are no longer part of a pair are dropped.
    """
    buffer: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        ranks = np.concatenate(buffer)
        buffer.clear()
        return pa.record_batch([[len(ranks)], [pack_ids(ranks)]], ["length", "ids"])

    for block in _iter_single_rows(batches):
        _, head_ranks, slots = keyed(block, head.value)
        rank_by_slot = np.append(0, head_ranks.clip(min=0))
        if "tail" in block.column_names and (tail := block["tail"][0].as_py()):
            tail_slots, tail_ranks = unpack_ids(tail).reshape(2, -1)
            rank_by_slot[tail_slots] = tail_ranks
        ranks = rank_by_slot[slots]
        is_pair_start = (ranks > 0) & (np.roll(ranks, -1) > 0)
        if is_pair_start.any():
            buffer.append(
                ranks[
                    is_pair_start
                    | np.roll(is_pair_start, 1)
                    | np.roll(is_pair_start, 2)
                ]
            )
        if sum(map(len, buffer)) >= BLOCK_RANKS:
            yield flush()
    if buffer:
        yield flush()


def _iter_single_rows(batches: Batches) -> Batches:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1)
            pa.default_memory_pool().release_unused()


def _with_slots(keys: dict) -> pa.Table:
    table = pa.table(keys)
    return table.add_column(0, "slot", [np.arange(1, len(table) + 1)])
