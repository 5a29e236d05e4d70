import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import collocations as mining
from footfall.llm import plans
from footfall.llm.collocations import (
    get_top_per_language,
    score_collocations,
    find_frequent_phrases,
)
from footfall.llm.kernels import pair_tiles, phrase_streams
from footfall.llm.kernels.arrays import pack_ids
from footfall.llm.plans_sql import TOP_COLLOCATIONS
from footfall.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    frame,
    measured_work,
    query_tables,
    collect_rows,
)
from tests.llm.corpus import with_conflicting_columns

pytestmark = pytest.mark.usefixtures("scalable_steps")


def brute_force_collocations(
    rows: list[tuple], min_count: int, percent: int, top_k: int
) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            totals[lang] += len(words)
            for width in range(1, 6):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(width)))
                )
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), count in frequent.items()
        for stop in range(len(words) + 1)
        for start in range(stop == len(words), stop)
        if 100 * count >= percent * counts[lang, words[start:stop]]
    }
    scored = []
    for lang, words in frequent.keys() - subsumed:
        count, total = frequent[lang, words], totals[lang]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        splits = [
            (left, right, total, 1000 * count * total // (left * right))
            for left, right in split_counts
        ]
        scored.append(
            (lang, " ".join(words), count, *min(splits, key=lambda split: split[-1]))
        )
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    by_language = ([row for row in scored if row[0] == lang][:top_k] for lang in totals)
    return [
        (*row, rank) for top_rows in by_language for rank, row in enumerate(top_rows, 1)
    ]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(3)
    words = "a A b c É é ｚ \U0001f601 x\xa0y x\x1fy \0 - New\tYork  one two three four five six"
    vocabulary = [*words.split(" ", 14), *(f"rare{n}" for n in range(9))]
    separators = [*".,;:!?\n\v\f\r\t", *" " * 60]

    def random_text(length: int) -> str:
        sampled = rng.choices(vocabulary, [9] * 4 + [3] * 11 + [1] * 9, k=length)
        return "".join(word + rng.choice(separators) for word in sampled)

    rows = [
        (rng.choice(["en", "en", "", None, "und"]), random_text(n)) for n in range(90)
    ]
    return [
        *rows,
        *rows[-5:],
        ("en", None),
        ("fr", ""),
        ("fr", ". ."),
        ("la", "ha " * 30_000),
    ]


@pytest.mark.parametrize(
    "head_bytes", [mining.HEAD_BYTES, 200], ids=["broadcast", "joined"]
)
def test_scores_and_ranks_match_brute_force(spark, odd_rows, monkeypatch, head_bytes):
    monkeypatch.setattr(mining, "HEAD_BYTES", head_bytes)
    monkeypatch.setattr(phrase_streams, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(phrase_streams, "BLOCK_RANKS", 700)
    docs = frame(spark, odd_rows, "lang string, text string").repartition(3)
    phrases = find_frequent_phrases(
        with_conflicting_columns(docs, "word", "rank", "block"), min_count=4
    )
    for percent, top_k in [(100, 100_000), (60, 25)]:
        expected = brute_force_collocations(odd_rows, 4, percent, top_k)
        assert {row[1].count(" ") for row in expected} >= {1, 2, 4}
        assert_same_rows(
            get_top_per_language(score_collocations(phrases, percent), top_k), expected
        )


def test_plan_matches_reference_sql(spark, sample_tables):
    expected = query_tables(sample_tables, TOP_COLLOCATIONS, ["documents"])
    result = plans.top_collocations(spark, sample_tables).toArrow()
    assert len(expected) and result.schema.types == expected.schema.types
    assert result.column_names == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 - 1
    left = 10**13 + 7
    right = 3 * 10**13 + 1
    total = 9 * 10**14 + 30
    phrases = spark.range(1).selectExpr(
        "'en' AS lang, 'a b' AS phrase, 2 AS n_words, 0L AS in_longer".split(", ")
        + [f"{count} AS count", f"{total} AS total"]
        + [f"array({left}, {count}) AS heads", f"array({count}, {right}) AS tails"]
    )
    assert (
        score_collocations(phrases).first().score
        == 1000 * count * total // (left * right)
        == 29_999
    )


@pytest.mark.parametrize(
    "dense_entries", [1, 500, 10**9], ids=["dense", "mixed", "sparse"]
)
def test_tiles_count_every_pair_once(monkeypatch, dense_entries):
    monkeypatch.setattr(pair_tiles, "DENSE_ENTRIES", dense_entries)
    monkeypatch.setattr(pair_tiles, "MERGE_ENTRIES", 20)
    ranks = np.array([0, 1, 2, 3, 1023, 1024, 1025, 5000, 2**40 + 5])
    blocks = ranks[
        np.minimum(np.random.default_rng(0).zipf(1.3, (6, 3000)) - 1, len(ranks) - 1)
    ]
    batch = pa.record_batch([[pack_ids(block) for block in blocks]], ["ids"])
    partial = pa.Table.from_batches(pair_tiles.partial_counts([batch], n_shares=6))
    actual = []
    for task in range(2):
        partition = partial.filter(partial["share"].to_numpy() % 2 == task).sort_by(
            "share"
        )
        actual += collect_rows(
            pa.Table.from_batches(
                pair_tiles.frequent_cells(partition.to_batches(7), 20)
            )
        )
    pair_counts = Counter(
        pair for block in blocks.tolist() for pair in zip(block, block[1:])
    )
    assert sorted(actual) == sorted(
        (a // 1024 * 2**32 + b // 1024, a % 1024 * 1024 + b % 1024, count)
        for (a, b), count in pair_counts.items()
        if a and b and count >= 20
    )


def test_hot_tile_is_partitioned_evenly():
    ranks = np.minimum(np.random.default_rng(0).zipf(1.2, 200_000), 1000)
    batches = pair_tiles.partial_counts(
        [pa.record_batch([[pack_ids(ranks)]], ["ids"])], 16
    )
    sizes = [
        len(entries) for _, entries in collect_rows(pa.Table.from_batches(batches))
    ]
    assert len(sizes) == 16 and max(sizes) < 1.2 * min(sizes)


def test_sparse_tiles_are_packed_into_one_row_per_partition():
    ranks = np.random.default_rng(0).integers(1, 10**7, 100_000)
    batches = pair_tiles.partial_counts(
        [pa.record_batch([[pack_ids(ranks)]], ["ids"])], 16
    )
    assert sum(map(len, batches)) == 16


def test_rejects_invalid_min_count(spark):
    with pytest.raises(ValueError):
        find_frequent_phrases(frame(spark, [], "lang string, text string"), min_count=0)


def test_rare_pairs_are_pruned_before_tail_rank_join(spark, monkeypatch):
    monkeypatch.setattr(mining, "HEAD_BYTES", 200)
    words = random.Random(5).choices([f"w{n}" for n in range(2000)], k=200_000)
    phrases = [f"w{n} w{n + 1}" for n in range(50)]
    rows = [("en", " ".join(words)), ("en", ". ".join(phrases * 20))]
    with measured_work(spark) as metrics:
        docs = frame(spark, rows, "lang string, text string")
        result = find_frequent_phrases(docs, min_count=20, max_words=3).filter(
            "n_words > 1"
        )
        assert_same_rows(result.select("phrase"), zip(phrases))
    assert 0 < metrics.shuffled < len(words) / 4


def test_large_blocks_are_written_in_small_row_groups(spark):
    rng = random.Random(6)
    packed = [rng.randbytes(1 << 20) for _ in range(12)]
    blocks = spark.createDataFrame(pa.table({"ids": packed}))
    (path,) = materialize(blocks.coalesce(1), large_rows=True).inputFiles()
    metadata = pq.read_metadata(path)
    assert metadata.num_rows == 12
    assert (
        max(metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)) <= 2
    )
