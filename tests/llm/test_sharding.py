from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, octet_length, xxhash64

from footfall.llm import plans, sharding
from footfall.llm.sharding import with_shard, write_shards
from footfall.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    write_corpus_from_texts,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)

TEXTS = ["é" * (n * 37 % 50) for n in range(400)]


def split_recursively(rows, max_bytes, prefix=""):
    """Map each ``doc_id`` to its shard by recursively splitting oversized buckets on hash prefix.

    ``rows`` are ``(doc_id, hash bit string, size in bytes)`` tuples.
    """
    if sum(size for *_, size in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: f"b{prefix}" for doc_id, *_ in rows}
    shards = {}
    for child_prefix in (prefix + "0", prefix + "1"):
        shards |= split_recursively(
            [row for row in rows if row[1].startswith(child_prefix)],
            max_bytes,
            child_prefix,
        )
    return shards


def collect_shards(docs, *args, **kwargs):
    return dict(
        collect_rows(with_shard(docs, *args, **kwargs).select("doc_id", "shard"))
    )


@pytest.mark.parametrize(
    "limit, options",
    [(10**6, {}), (90, {}), (1000, {"bits_per_pass": 2, "max_broadcast": 0})],
)
def test_splits_only_oversized_buckets(spark, limit, options):
    docs = make_documents(spark, TEXTS)
    hash_bits = lpad(F.bin(xxhash64("doc_id", "text")), 64, "0")
    rows = collect_rows(docs.select("doc_id", hash_bits, octet_length("text")))
    assert collect_shards(docs, limit, **options) == split_recursively(rows, limit)


def test_plan_shards_match_recursive_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(plans, "write_shards", partial(write_shards, max_bytes=3000))
    corpus_dir = write_corpus_from_texts(tmp_path, TEXTS)
    docs = read_corpus_table(spark, corpus_dir, "documents")
    hash_bits = lpad(F.bin(xxhash64("doc_id", "text")), 64, "0")
    rows = collect_rows(docs.select("doc_id", hash_bits, octet_length("text")))
    shards = split_recursively(rows, 3000)
    expected = [(doc_id, shards[doc_id], size) for doc_id, _, size in rows]
    assert_same_rows(plans.document_shards(spark, corpus_dir), expected)


def test_adding_documents_preserves_shard_prefixes(spark):
    before, after = (
        collect_shards(make_documents(spark, TEXTS[:n]), 1000) for n in (300, 400)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert any(after[doc_id] == shard for doc_id, shard in before.items())


def test_duplicate_rows_use_overflow_pages_and_oversized_texts_get_own_shard(spark):
    rows = (
        [(7, "x" * 30)] * 100
        + [(None, "y" * 500)] * 2
        + [(1, "z" * 500), (2, None), (None, "")]
    )
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows), "shard")
    sharded_df = with_shard(docs, 100)
    assert sharded_df.columns == docs.columns and "Python" not in get_physical_plan(
        sharded_df
    )
    sharded_rows = collect_rows(sharded_df.select("doc_id", "text", "shard"))
    sizes_by_shard = defaultdict(list)
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    for _, text, shard in sharded_rows:
        sizes_by_shard[shard].append(len(text or ""))
    assert all(sum(sizes) <= 100 or sizes == [500] for sizes in sizes_by_shard.values())
    assert sum(30 in sizes for sizes in sizes_by_shard.values()) == 34


def test_writes_one_file_per_shard(spark, tmp_path):
    written_df = write_shards(make_documents(spark, TEXTS), str(tmp_path / "out"), 4000)
    assert_same_rows(written_df.drop("shard"), enumerate(TEXTS))
    file_counts = [
        len(list(shard_dir.glob("part-*")))
        for shard_dir in tmp_path.glob("out/shard=*")
    ]
    assert len(file_counts) > 4 and set(file_counts) == {1}


def test_write_task_count_scales_with_data_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "TASK_BYTES", 1)
    written_df = write_shards(make_documents(spark, TEXTS), str(tmp_path / "out"), 1000)
    assert_same_rows(written_df.drop("shard"), enumerate(TEXTS))
    shards_per_task = Counter(
        file.name.split("-")[1] for file in tmp_path.glob("out/*/part-*")
    )
    assert len(shards_per_task) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(shards_per_task.values()) <= 4


@pytest.mark.parametrize("n_copies, n_pages", [(0, 0), (1, 1), (6, 2)])
def test_overflow_pages_are_written_by_different_tasks(
    spark, tmp_path, n_copies, n_pages
):
    rows = [(7, "x" * 30)] * n_copies
    written_df = write_shards(
        make_documents_with_ids(spark, rows), str(tmp_path / "out"), 100
    )
    assert_same_rows(written_df.drop("shard"), rows)
    assert (
        len({file.name.split("-")[1] for file in tmp_path.glob("out/*/part-*")})
        == n_pages
    )
