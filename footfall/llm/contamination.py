"""Detect benchmark contamination in documents with greedy string tiling.

An item is tiled with the longest word sequences that it shares with a document, then with the
longest among the unmatched words on both sides, and so on. The document is contaminated if the
tiles cover enough of the item, in any order. Words are lowercased runs of letters and digits.

Only pairs that share enough seeds (word n-grams of the minimum tile length) are tiled. A Bloom
filter of bounded size removes almost all non-matching seeds before the join. The benchmark can be
of any size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from footfall.llm.columns import fingerprint, map_texts
from footfall.llm.kernels.tiling import (
    BLOOM_FILTER_SHIFTS,
    SeedFilter,
    SeedLister,
    Tiler,
)
from footfall.llm.sieve import KeyFilter, lookup_texts
from footfall.operators import joins
from footfall.operators.joins import broadcast_if_small, lookup, materialize_join_side
from footfall.scratch import materialize, materialize_with_metric

# Seeds that occur more often than this in the benchmark are used as join keys only if necessary.
COMMON_SEED_THRESHOLD = 32
# Approximate text size of each hash bucket of the benchmark; an item batch comes from one bucket.
PART_BYTES = 1 << 20
# Maximum number of 64-bit words in the Bloom filter of a benchmark's seeds.
MAX_BLOOM_FILTER_WORDS = 1 << 22

_TILES_SCHEMA = "array<struct<item_start: int, text_start: int, length: int>>"


@dataclass(frozen=True)
class Benchmark:
    """A table of test items and the thresholds at which a document counts as contaminated.

    Items with fewer than ``min_tile_words`` words, including null and empty ones, never match.
    Items are deduplicated by text, keeping the smallest id.
    """

    items: DataFrame
    item_id: str = "item_id"
    text: str = "text"
    min_tile_words: int = 5
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_tile_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "Tiles need a word, and the coverage must be above 0 and at most 1."
            )


def find_contamination(
    docs: DataFrame, benchmark: Benchmark, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's id with ``contaminated, n_items, item_id, coverage, tiles``.

    The last three describe the item with the highest coverage, with ties broken by smallest id.
    Tile positions are zero-based word offsets. Clean documents, including null and empty ones, have
    a null item, zero coverage and no tiles. Long texts are searched in full. Duplicate rows are all
    returned, an empty table gives no rows, and an empty benchmark marks every row as clean. Other
    columns are ignored regardless of their names.
    """
    doc_keys, matches, n_tiles = _find_matches(docs, benchmark, doc_id, text)
    best_matches = matches.groupBy("fingerprint").agg(
        count("*").alias("n_items"),
        expr("min(struct(-coverage, item_id, coverage, tiles)) AS best"),
    )
    return lookup(
        doc_keys, broadcast_if_small(best_matches, n_tiles), "fingerprint", "left"
    ).select(
        col("id").alias(doc_id),
        expr("best IS NOT NULL AS contaminated"),
        expr("coalesce(n_items, 0) AS n_items"),
        "best.item_id",
        expr("coalesce(best.coverage, 0) AS coverage"),
        expr("coalesce(best.tiles, array()) AS tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows that :func:`find_contamination` marks as clean, with columns unchanged."""
    _, matches, n_tiles = _find_matches(docs, benchmark, doc_id, text)
    contaminated_keys = matches.select("fingerprint")
    keyed_docs = docs.select(
        fingerprint(text).alias("fingerprint"), struct("*").alias("row")
    )
    if n_tiles <= joins.MAX_BROADCAST_ROWS:
        return lookup(
            keyed_docs, broadcast(contaminated_keys), "fingerprint", "anti"
        ).select("row.*")
    flagged = KeyFilter.of(contaminated_keys.distinct()).mark(keyed_docs, "fingerprint")
    false_positives = lookup(
        flagged.filter("caught"), contaminated_keys, "fingerprint", "anti"
    )
    return flagged.filter("NOT caught").union(false_positives).select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: Benchmark, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return each row's ``id, fingerprint``, the matches, and an upper bound on their tile count.

    The matches have the columns ``fingerprint, item_id, coverage, tiles``.
    """
    ngram_size = benchmark.min_tile_words
    items = _deduplicate_items(benchmark)
    index, n_seeds = materialize_with_metric(_build_seed_index(items, benchmark))
    make_seed_filter = partial(
        SeedFilter, ngram_size, _build_bloom_filter(index, n_seeds)
    )
    doc_seeds = materialize(
        docs.select(
            col(doc_id).alias("id"),
            fingerprint(text).alias("fingerprint"),
            map_texts(make_seed_filter, "array<long>", text).alias("seeds"),
        )
    )

    seeds = doc_seeds.selectExpr("fingerprint", "explode(seeds) AS seed")
    candidates = (
        lookup(seeds, broadcast_if_small(index, n_seeds), "seed")
        .groupBy("fingerprint", "item", "words_needed")
        .agg(expr("collect_set(struct(seed, words)) AS found"))
        .filter(
            "aggregate(found.words, 0L, (total, words) -> total + words) >= words_needed"
        )
        .select("fingerprint", "item")
    )
    tiled = _tile_candidates(materialize(candidates), items, docs, text, ngram_size)
    tiled, n_tiles = materialize_with_metric(tiled, "coalesce(sum(size(tiles)), 0)")
    coverage = "aggregate(tiles, 0, (total, tile) -> total + tile.length) / n_words AS coverage"
    matches = tiled.selectExpr("fingerprint", "item_id", coverage, "tiles")
    return (
        doc_seeds.drop("seeds"),
        matches.filter(col("coverage") >= benchmark.min_coverage),
        n_tiles,
    )


def _tile_candidates(
    candidates: DataFrame, items: DataFrame, docs: DataFrame, text: str, ngram_size: int
) -> DataFrame:
    """Return ``fingerprint, item_id, n_words, tiles`` for materialized ``fingerprint, item`` pairs.

    Each text is joined to its items in batches, so a text that quotes an entire benchmark is not
    shuffled and re-read for every item.
    """
    n_bytes = items.agg(F.sum(octet_length("item_text"))).first()[0] or 0
    item_batches = (
        lookup(candidates, items, "item")
        .groupBy("fingerprint", pmod(xxhash64("item"), lit(n_bytes // PART_BYTES + 1)))
        .agg(expr("collect_list(struct(item_id, n_words, item_text)) AS items"))
    )
    texts = lookup_texts(candidates.select("fingerprint").distinct(), docs, text)
    make_tiler = partial(Tiler, ngram_size)
    items_json = to_json("items.item_text")
    explode_items = "inline(arrays_zip(items.item_id, items.n_words, found))"
    return (
        lookup(item_batches, texts, "fingerprint")
        .withColumn(
            "found",
            map_texts(make_tiler, f"array<{_TILES_SCHEMA}>", items_json, "text"),
        )
        .selectExpr("fingerprint", f"{explode_items} AS (item_id, n_words, tiles)")
    )


def _deduplicate_items(benchmark: Benchmark) -> DataFrame:
    """Return ``item, item_id, item_text, seeds, n_words`` for each distinct item text.

    ``n_words`` is only accurate for items with at least one seed.
    """
    ngram_size = benchmark.min_tile_words
    distinct_items = benchmark.items.groupBy(
        col(benchmark.text).alias("item_text")
    ).agg(F.min(benchmark.item_id).alias("item_id"))
    return materialize(
        distinct_items.withColumn("item", fingerprint("item_text"))
        .withColumn(
            "seeds",
            map_texts(partial(SeedLister, ngram_size), "array<long>", "item_text"),
        )
        .withColumn("n_words", F.size("seeds") + ngram_size - 1)
    )


def _build_seed_index(items: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Build an inverted index with the columns ``seed, item, words, words_needed``.

    ``words`` is the most words a seed can cover, and ``words_needed`` is the total that an item's
    matched seeds must reach. Common seeds, such as those of a question template, are pruned from an
    item as long as they could not produce a match on their own. The words they could cover are
    assumed to match.
    """
    ngram_size = benchmark.min_tile_words
    needed_expr = (
        f"greatest(ceil({benchmark.min_coverage}D * n_words - 1e-9), 1) AS needed"
    )
    postings = items.selectExpr(
        "item", needed_expr, "posexplode(seeds) AS (start, seed)"
    )
    common_seeds = materialize_join_side(
        postings.groupBy("seed").count().filter(col("count") > COMMON_SEED_THRESHOLD)
    )
    flagged = lookup(postings, common_seeds, "seed", "left").withColumn(
        "common", isnotnull("count")
    )
    position_window = Window.partitionBy("item", "common").orderBy("start")
    new_words = least(
        col("start") - lag("start").over(position_window), lit(ngram_size)
    )
    is_pruned = expr("common AND covered < needed")
    pruned_words = F.max(is_pruned.cast("int") * col("covered")).over(
        Window.partitionBy("item")
    )
    return (
        flagged.repartition("item")
        .withColumn("new_words", new_words)
        .withColumn("covered", F.sum("new_words").over(position_window))
        .withColumn("words_needed", col("needed") - pruned_words)
        .filter(~is_pruned)
        .groupBy("seed", "item", "words_needed")
        .agg((count("*") * ngram_size).alias("words"))
    )


def _build_bloom_filter(index: DataFrame, n_seeds: int) -> Broadcast:
    """Build and broadcast a Bloom filter of the indexed seeds.

    It uses about one 64-bit word per seed, capped at ``MAX_BLOOM_FILTER_WORDS``.
    """
    size = min(1 << n_seeds.bit_length(), MAX_BLOOM_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in BLOOM_FILTER_SHIFTS
    )
    nonzero_words = (
        index.groupBy(expr(f"seed & {size - 1}"))
        .agg(expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return index.sparkSession.sparkContext.broadcast(words.view(np.uint64))
