"""Pre-filter rows by join key, to avoid shuffling texts that the join would discard."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from footfall.llm.columns import fingerprint
from footfall.operators import joins
from footfall.operators.joins import lookup
from footfall.scratch import materialize, materialize_with_metric

# Maximum keys per 64-bit Bloom filter word, which keeps the false positive rate under 1%.
KEYS_PER_WORD = 4
# Maximum number of Bloom filter words to broadcast (512 MB).
MAX_BLOOM_WORDS = 1 << 26

_RANGE_WORDS = 64


@dataclass(frozen=True)
class KeyFilter:
    """A shuffle-free key membership filter, with possible false positives but no false negatives.

    Small key sets are broadcast directly. Large ones are hashed into a Bloom filter of ``n_words``
    words, stored as one bit array per hash range. The filter grows with the key count up to 268
    million keys. At a billion keys the false positive rate is about one in six, which costs time
    but does not affect results.
    """

    key: list[str]
    table: DataFrame
    n_words: int | None

    @classmethod
    def of(cls, keys: DataFrame, max_words: int = MAX_BLOOM_WORDS) -> Self:
        """Build a filter from already distinct ``keys``, using all columns as a composite key."""
        keys, n_keys = materialize_with_metric(keys)
        if n_keys <= joins.MAX_BROADCAST_ROWS:
            return cls(keys.columns, keys, None)
        n_words = min(1 << (n_keys // KEYS_PER_WORD).bit_length(), max_words)
        bit_positions = keys.select(*_place(xxhash64(*keys.columns), n_words))
        dense_words_expr = f"transform(sequence(0, {_RANGE_WORDS - 1}), slot -> coalesce(words[slot], 0))"
        bit_arrays = (
            bit_positions.toDF("_range", "slot", "mask")
            .groupBy("_range", "slot")
            .agg(bit_or("mask").alias("word"))
            .groupBy("_range")
            .agg(expr("map_from_entries(collect_list(struct(slot, word))) AS words"))
            .selectExpr("_range", f"{dense_words_expr} AS _words")
        )
        return cls(keys.columns, materialize(bit_arrays), n_words)

    def mark(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Add a boolean ``caught`` column that is true where ``key_cols`` match the filter."""
        if self.n_words is None:
            broadcast_keys = broadcast(self.table.withColumn("caught", lit(True)))
            flagged = lookup(
                df, broadcast_keys, dict(zip(key_cols, self.key, strict=True)), "left"
            )
            return flagged.fillna({"caught": False})
        range_start, slot, mask = _place(col("_hash"), self.n_words)
        return (
            df.withColumn("_hash", xxhash64(*key_cols))
            .join(broadcast(self.table), range_start == col("_range"), "left")
            .withColumn("caught", get("_words", slot).bitwiseAND(mask).eqNullSafe(mask))
            .drop("_hash", "_range", "_words")
        )


def lookup_texts(targets: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Join the ``text`` from ``docs`` onto the narrow ``targets`` table by ``fingerprint``."""
    targets, n_targets = materialize_with_metric(targets)
    texts = docs.select(fingerprint(text).alias("fingerprint"), col(text).alias("text"))
    if n_targets <= joins.MAX_BROADCAST_ROWS:
        targets = broadcast(targets)
        candidates = lookup(texts, targets, "fingerprint", "semi")
    else:
        key_filter = KeyFilter.of(targets.select("fingerprint").distinct())
        candidates = (
            key_filter.mark(texts, "fingerprint").filter("caught").drop("caught")
        )
    return lookup(candidates.distinct(), targets, "fingerprint")


def _place(key_hash: Column, n_words: int) -> tuple[Column, Column, Column]:
    """Return a hash's Bloom filter range, word slot and three-bit mask; shifts are modulo 64."""
    bits = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, shift).cast("int")
        )
        for shift in (40, 46, 52)
    )
    word_index = pmod(key_hash, lit(n_words))
    slot = word_index % _RANGE_WORDS
    return word_index - slot, slot.cast("int"), reduce(Column.bitwiseOR, bits)
