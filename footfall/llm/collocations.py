"""Mine collocations: phrases that occur far more often than their parts would by chance.

Matching is case-insensitive for A-Z. Words are separated by spaces and tabs, and phrases never span
``. , ; : ! ?`` or a line break. All counts are exact and computed per language.

Frequent words are ranked by count, and the corpus is dictionary-encoded as blocks of those ranks.
Each pair of adjacent ranks is counted in one cell of a tiled co-occurrence matrix. The frequent
pairs are then ranked and replace the ranks in the blocks. Adjacent entries now overlap in all but
one word, so repeating the step counts phrases that are one word longer.

The texts are read once and never shuffled.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from footfall.llm.columns import limit_arrow_batch_size, sanitize_text
from footfall.llm.kernels import pair_tiles, phrase_streams
from footfall.llm.kernels.pair_tiles import COLUMN_BITS, SIDE_BITS
from footfall.llm.kernels.phrase_streams import FILTER_BITS, FILTER_STEP
from footfall.operators.joins import (
    lookup,
    materialize_join_side,
    add_column_suffix,
    union_all,
)
from footfall.operators.ranking import running_totals, with_row_number
from footfall.scratch import materialize, materialize_with_metric

MIN_COUNT = 100
MAX_WORDS = 5
UNDETERMINED_LANG = "und"

# The top ranks (the head) are broadcast up to this size. The rest (the tail) are joined in.
HEAD_BYTES = 32 << 20
# Approximate upper limit on the number of text positions that one task aggregates.
POSITIONS_PER_TASK = 8_000_000

_WORD_BLOCK_SCHEMA = (
    "terms array<struct<lang: string, word: string, count: long>>, ids binary"
)
_TAIL_SCHEMA = "block long, tail binary"
# Each task gets several splits of the pairs to balance load, and holds one in memory at a time.
_SPLITS_PER_TASK = 4


def find_frequent_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return all words and phrases of up to ``max_words`` that occur at least ``min_count`` times.

    The columns are ``lang, phrase, n_words, count``, and:

    - ``heads``: the counts of its prefixes, from the first word up to the whole phrase;
    - ``tails``: the counts of its suffixes, from the whole phrase down to the last word;
    - ``in_longer``: the highest count of a longer phrase in the result that contains it, or 0;
    - ``total``: the number of words in its language.

    Occurrences may overlap, and duplicate rows are all counted. A null language becomes ``und``.
    Null and empty texts have no words, long texts are never truncated, other columns are ignored,
    and an empty table gives no rows.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("A phrase needs at least one word and one occurrence.")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        coalesce(make_valid_utf8(lang), lit(UNDETERMINED_LANG)).alias("lang"),
        sanitize_text(text).cast("binary").alias("text"),
    )
    blocks = _with_block_id(
        texts.mapInArrow(phrase_streams.word_blocks, _WORD_BLOCK_SCHEMA)
    )
    blocks = materialize(blocks, large_rows=True)
    terms = blocks.select(inline("terms"))
    word_counts = terms.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    frequent = materialize(word_counts.filter(col("count") >= min_count))
    ranked = _rank_by_count(frequent, "octet_length(lang) + octet_length(word) + 16")
    levels = [_describe_words(ranked)]
    collect_head = _collect_word_head

    while len(levels) < max_words:
        blocks, n_positions = _encode_as_ranks(
            blocks, collect_head, ranked, frequent.drop("count").columns
        )
        if not n_positions:
            break
        frequent = materialize(_count_frequent_pairs(blocks, n_positions, min_count))
        ranked = _rank_by_count(frequent, "20")
        collect_head = _collect_pair_head
        levels.append(materialize(_describe_pairs(ranked, levels[-1])))

    totals = materialize_join_side(
        terms.groupBy("lang").agg(F.sum("count").alias("total"))
    )
    return lookup(_with_max_extension_count(union_all(levels)), totals, "lang")


def score_collocations(phrases: DataFrame, absorbed_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from :func:`find_frequent_phrases` by its lowest-scoring split.

    A split scores ``floor(1000 * count * total / (left * right))`` in exact arithmetic, where
    ``left`` and ``right`` are the counts of the two parts; ties go to the first split. A phrase is
    dropped if a single longer phrase accounts for at least ``absorbed_percent`` of its count.

    Returns ``lang, phrase, count, left, right, total, score``.
    """
    left, right = "heads[k - 1]", "tails[k]"
    score = f"1000 * cast(count AS decimal(19)) * total div (cast({left} AS decimal(19)) * {right})"
    split = f"struct({score} AS score, k, {left} AS left, {right} AS right)"
    return (
        phrases.filter(f"n_words > 1 AND 100 * in_longer < {absorbed_percent} * count")
        .withColumn(
            "cut", expr(f"array_min(transform(sequence(1, n_words - 1), k -> {split}))")
        )
        .select(
            "lang", "phrase", "count", "cut.left", "cut.right", "total", "cut.score"
        )
    )


def get_top_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` collocations per language, with their ``rank``.

    They are ordered by descending score and count, then by phrase in byte order. Ranking is
    range-partitioned, so a language is not processed in a single task.
    """
    order = [desc("score"), desc("count"), "phrase"]
    return with_row_number(materialize(scored), order, "rank", by=["lang"]).filter(
        f"rank <= {top}"
    )


def _with_block_id(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("block", monotonically_increasing_id())


def _rank_by_count(frequent: DataFrame, row_bytes: str) -> DataFrame:
    """Add ``rank`` by descending count, and ``bytes``, the cumulative size of keys and ranks."""
    order = [desc("count"), *frequent.drop("count").columns]
    return materialize(
        running_totals(frequent, order, {"rank": "1L", "bytes": row_bytes})
    )


def _collect_word_head(
    first: DataFrame, tail: DataFrame
) -> tuple[phrase_streams.KeyExtractor, Any]:
    return phrase_streams.keyed_by_words, first.toArrow()


def _collect_pair_head(
    first: DataFrame, tail: DataFrame
) -> tuple[phrase_streams.KeyExtractor, Any]:
    """Collect the top-ranked pairs and a bitmap filter of the ``tail``.

    Most pairs are infrequent, and the filter keeps those out of the join with the tail.
    """
    bits = tail.selectExpr(
        f"(tile % {FILTER_BITS} * {FILTER_STEP} + cell) % {FILTER_BITS} AS bit"
    )
    bits_by_word = bits.groupBy(expr("int(bit >> 6) AS place"))
    bitmap = bits_by_word.agg(expr("bit_or(1L << int(bit & 63)) AS word"))
    return phrase_streams.keyed_by_pairs, phrase_streams.build_pair_head(
        first.toArrow(), bitmap.toArrow()
    )


def _encode_as_ranks(
    blocks: DataFrame, collect_head: Callable, ranked: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the blocks with phrases replaced by ranks, and the number of remaining positions."""
    in_head = col("bytes") <= HEAD_BYTES
    head, tail = (
        ranked.filter(condition).select(*key, "rank")
        for condition in (in_head, ~in_head)
    )
    key_extractor, head_data = collect_head(head, tail)
    head_broadcast = blocks.sparkSession.sparkContext.broadcast(head_data)
    if not tail.isEmpty():
        schema = tail.selectExpr("rank AS block", "rank AS slot", *key).schema
        kernel = partial(
            phrase_streams.unranked_keys, keyed=key_extractor, head=head_broadcast
        )
        tail_ranks = lookup(blocks.mapInArrow(kernel, schema), tail, key).select(
            "block", "slot", "rank"
        )
        # A collect_list aggregate would keep the lists of over a hundred blocks on the heap at once.
        packed_tails = tail_ranks.groupBy("block").applyInArrow(
            phrase_streams.packed_tail, _TAIL_SCHEMA
        )
        blocks = lookup(
            blocks, materialize(packed_tails, large_rows=True), "block", "left"
        )
    kernel = partial(
        phrase_streams.ranked_blocks, keyed=key_extractor, head=head_broadcast
    )
    encoded = _with_block_id(blocks.mapInArrow(kernel, "length long, ids binary"))
    result = materialize_with_metric(
        encoded, "coalesce(sum(length), 0)", large_rows=True
    )
    head_broadcast.destroy()
    return result


def _count_frequent_pairs(
    blocks: DataFrame, n_positions: int, min_count: int
) -> DataFrame:
    """Return ``tile, cell, count`` for adjacent ranks that occur at least ``min_count`` times."""
    shuffle_partitions = int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(shuffle_partitions, n_positions // POSITIONS_PER_TASK)
    count_pairs = partial(
        pair_tiles.partial_counts, n_shares=_SPLITS_PER_TASK * n_tasks
    )
    merge_counts = partial(pair_tiles.frequent_cells, min_count=min_count)
    return (
        blocks.mapInArrow(count_pairs, "share long, entries binary")
        .repartition(n_tasks, "share")
        .sortWithinPartitions("share")
        .mapInArrow(merge_counts, "tile long, cell int, count long")
    )


def _describe_words(ranked: DataFrame) -> DataFrame:
    return ranked.selectExpr(
        "rank",
        "array(0L, 0L) AS parts",
        "lang",
        "array(word) AS words",
        "array(count) AS heads",
        "array(count) AS tails",
    )


def _describe_pairs(ranked: DataFrame, shorter: DataFrame) -> DataFrame:
    """Build each pair's phrase from its ``parts``: the prefix and suffix one word shorter."""
    tile_size = 1 << SIDE_BITS
    pairs = ranked.selectExpr(
        "rank",
        "count",
        f"(tile >> {COLUMN_BITS}) * {tile_size} + cell div {tile_size} AS rank_1",
        f"tile % {1 << COLUMN_BITS} * {tile_size} + cell % {tile_size} AS rank_2",
    )
    for part in (1, 2):
        pairs = lookup(pairs, add_column_suffix(shorter, part), f"rank_{part}")
    return pairs.selectExpr(
        "rank",
        "array(rank_1, rank_2) AS parts",
        "lang_1 AS lang",
        "array_append(words_1, element_at(words_2, -1)) AS words",
        "array_append(heads_1, count) AS heads",
        "array_prepend(tails_2, count) AS tails",
    )


def _with_max_extension_count(ngrams: DataFrame) -> DataFrame:
    """Add ``in_longer``, the highest count of any longer phrase that contains each phrase.

    Only one-word extensions are checked, since the maximum is always reached by one of them.
    """
    phrases = ngrams.selectExpr("*", "size(words) AS n_words", "tails[0] AS count")
    subphrases = phrases.filter("n_words > 1").selectExpr(
        "n_words - 1 AS n_words", "explode(parts) AS rank", "count"
    )
    max_counts = subphrases.groupBy("n_words", "rank").agg(
        F.max("count").alias("in_longer")
    )
    return lookup(phrases, max_counts, ["n_words", "rank"], "left").selectExpr(
        "lang",
        "array_join(words, ' ') AS phrase",
        "n_words",
        "count",
        "heads",
        "tails",
        "coalesce(in_longer, 0) AS in_longer",
    )
