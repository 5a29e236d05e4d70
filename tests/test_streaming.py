"""Streaming results match batch results, regardless of micro-batch boundaries and restarts."""

import json
import random
from datetime import date
from functools import partial
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.jobs import streams
from footfall.operators.overlap import SetIndex
from footfall.plans import graph_sql, reviews_sql, similarity_sql, streams_sql
from footfall.scratch import materialize
from footfall.sources import committed
from footfall.sources.committed import AppendTable
from footfall.sources.readers import stream_table
from footfall.sources.tables import SCHEMAS, table_path
from footfall.streaming import history
from footfall.streaming.visits import (
    SimilarBusinessesStream,
    UserGraphStream,
    WatchedSetStream,
)
from tests.helpers import (
    assert_same_rows,
    frame,
    measured_work,
    query_tables,
    collect_rows,
)
from tests.tables import make_arrow_table

# (job, arguments preceding the state directory, reference SQL). "*" marks the streaming input.
STREAMS = [
    (streams.follow_profile, ["*reviews"], reviews_sql.REVIEW_PROFILE),
    (
        streams.follow_state_averages,
        ["*reviews", "businesses"],
        streams_sql.STATE_MEANS,
    ),
    (streams.follow_daily_counts, ["*reviews"], streams_sql.DAILY_REVIEW_COUNTS),
    (streams.follow_latest_reviews, ["*reviews"], streams_sql.LATEST_REVIEWS),
    (
        streams.follow_watched_sets,
        ["*interactions", "watched_sets"],
        streams_sql.SUPPORTED_WATCHED_SETS,
    ),
    (
        streams.follow_similar_businesses,
        ["*interactions"],
        similarity_sql.SIMILAR_BUSINESSES,
    ),
    (streams.follow_user_links, [7, "*interactions"], graph_sql.USER_GRAPH_EDGES),
    (
        streams.follow_requests,
        ["train_ratings", "*test_ratings"],
        streams_sql.UNFILLED_ITEM_BASED_PREDICTIONS,
    ),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize(
    ("job", "inputs", "sql"), STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, awkward_tables, inbox, tmp_path, monkeypatch, job, inputs, sql
):
    (stream_input,) = (name for name in inputs if str(name).startswith("*"))
    rows = pq.read_table(table_path(awkward_tables, stream_input[1:]))
    paths = {name: table_path(awkward_tables, name) for name in SCHEMAS} | {
        stream_input: str(inbox)
    }
    job_args = [*(paths.get(name, name) for name in inputs), str(tmp_path / "state")]
    original_commit = AppendTable.commit

    def write_input_file(part: int) -> None:
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), inbox / f"{part}.parquet"
        )

    def commit_and_crash(*args) -> None:
        original_commit(*args)
        raise RuntimeError("simulated crash")

    write_input_file(0)
    job(spark, *job_args)
    write_input_file(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(AppendTable, "commit", commit_and_crash)
        job(spark, *job_args)
    write_input_file(2)
    assert_same_rows(
        job(spark, *job_args), collect_rows(query_tables(awkward_tables, sql))
    )


def test_similar_pair_is_removed_and_restored_as_similarity_changes(
    spark, inbox, tmp_path
):
    batches = [
        (["1a", "1b"], [("a", "b", 1.0)]),
        (["2a", "3a", "1a"], []),
        (["2b"], [("a", "b", 2 / 3)]),
    ]
    for batch_id, (visits, expected) in enumerate(batches):
        table = make_arrow_table(list(map(tuple, visits)), SCHEMAS["interactions"])
        pq.write_table(table, inbox / f"{batch_id}.parquet")
        pairs_df = streams.follow_similar_businesses(
            spark, str(inbox), str(tmp_path / "state")
        )
        assert_same_rows(pairs_df, expected)


def test_stored_pairs_are_rescored_without_indexing_unchanged_sets(
    spark, tmp_path, monkeypatch
):
    stream = SimilarBusinessesStream(spark, str(tmp_path))
    visits = [(f"u{n}", business) for n in range(100) for business in "abc"]
    stream.apply(frame(spark, [*visits, ("new", "c")], "interactions"), 0)
    indexed_businesses = set()
    build_index = SetIndex.of

    def spy_build_index(df, **options):
        indexed_businesses.update(business for business, _ in collect_rows(df))
        return build_index(df, **options)

    monkeypatch.setattr(SetIndex, "of", spy_build_index)
    stream.apply(frame(spark, [("new", "a")], "interactions"), 1)
    expected = [("a", "b", 100 / 101), ("a", "c", 1.0), ("b", "c", 100 / 101)]
    assert_same_rows(stream.result(), expected)
    assert indexed_businesses == {"a", "c"}


def watching_one_set(spark, folder):
    return WatchedSetStream(
        spark, folder, frame(spark, [(1, ["b7", "b9"])], "watched_sets")
    )


@pytest.mark.parametrize(
    ("new_stream", "expected"),
    [
        (partial(UserGraphStream, threshold=2), [("u7", "u8", 2)]),
        (partial(SimilarBusinessesStream, threshold=0.6), [("b8", "b9", 2 / 3)]),
        (watching_one_set, [(1, 1)]),
    ],
    ids=["links", "similar", "watched"],
)
def test_small_batch_avoids_full_scan_of_history(
    spark, tmp_path, monkeypatch, new_stream, expected
):
    monkeypatch.setattr(history, "PART_ROWS", 1000)
    stream = new_stream(spark, str(tmp_path))
    n_visits = 200_000
    visit_exprs = (
        "concat('u', id div 2) AS user_id",
        "concat('b', (id + 1) div 2) AS business_id",
    )
    stream.apply(materialize(spark.range(n_visits).selectExpr(*visit_exprs)), 0)
    with measured_work(spark) as metrics:
        stream.apply(frame(spark, [("u7", "b9"), ("u7", "b8")], "interactions"), 1)
    assert_same_rows(stream.result(), expected)
    assert 0 < metrics.read < n_visits / 5


def test_small_batch_avoids_full_scan_of_similar_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "PART_ROWS", 1000)
    stream = SimilarBusinessesStream(spark, str(tmp_path))
    n_pairs = 60_000
    exprs = (
        "concat('u', id div 2) AS user_id",
        "concat('b', id div 2, '-', id % 2) AS business_id",
    )
    stream.apply(materialize(spark.range(2 * n_pairs).selectExpr(*exprs)), 0)
    visits = [("x", "b1-0"), ("y", "b2-1"), ("v", "b3-0"), ("w", "b3-1")]
    with measured_work(spark) as metrics:
        stream.apply(frame(spark, visits, "interactions"), 1)
    expected = [("b1-0", "b1-1", 0.5), ("b2-0", "b2-1", 0.5)]
    assert_same_rows(stream.result().filter("similarity < 1"), expected)
    assert stream.result().count() == n_pairs - 1
    assert 0 < metrics.read < n_pairs and metrics.shuffled < n_pairs / 20


def test_small_batch_avoids_full_scan_of_watched_sets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "PART_ROWS", 1000)
    n_sets = 30_000
    # Every set contains the hot key, and the last set is a duplicate of the first.
    set_exprs = (
        "id AS set_id",
        f"array('hot', concat('b', id % {n_sets})) AS business_ids",
    )
    watched_df = materialize(spark.range(n_sets + 1).selectExpr(*set_exprs))
    stream = WatchedSetStream(spark, str(tmp_path), watched_df)
    visit_exprs = (
        "concat('u', set_id) AS user_id",
        "explode(business_ids) AS business_id",
    )
    stream.apply(materialize(watched_df.selectExpr(*visit_exprs)), 0)
    with measured_work(spark) as metrics:
        stream.apply(frame(spark, [("u7", "b0"), ("new", "hot")], "interactions"), 1)
    assert_same_rows(stream.result().filter("support <> 1"), [(0, 3), (n_sets, 3)])
    assert stream.result().count() == n_sets + 1
    assert 0 < metrics.read < n_sets / 3 and metrics.shuffled < n_sets / 20


def test_keyed_table_lookup_reflects_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "PART_ROWS", 10)
    monkeypatch.setattr(committed, "FOLD", 2)
    schema = "key bigint, other bigint, value bigint"
    rng = random.Random(4)
    states = [{}]
    table = history.HashPartitionedKeyedTable(
        spark, str(tmp_path), schema, "key", ["key", "other"]
    )
    for version, size in enumerate([40, 6, 25]):
        sampled_keys = rng.sample(list(product(range(12), range(4))), size)
        upserts, deletes = (
            dict.fromkeys(sampled_keys[size // 3 :], version),
            sampled_keys[: size // 3],
        )
        upserts_df = frame(spark, [(*pair, version) for pair in upserts], schema)
        table.commit(
            version,
            upserts_df,
            deletes=frame(spark, deletes, "key bigint, other bigint"),
        )
        states.append(
            {pair: n for pair, n in states[-1].items() if pair not in deletes} | upserts
        )
    keys_df = frame(spark, [(key,) for key in range(0, 15, 2)], "key bigint")
    for before_version, state in enumerate(states):
        expected = [
            (key, other, n) for (key, other), n in state.items() if key % 2 == 0
        ]
        assert_same_rows(table.having(keys_df, before_version), expected)


def test_partitioned_table_lookup_handles_varying_commit_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "PART_ROWS", 20)
    monkeypatch.setattr(committed, "FOLD", 2)
    schema, rows = "key bigint, value bigint", []
    table = history.History(spark, str(tmp_path), schema, "key")
    for version, size in enumerate([100, 5, 0, 30, 9]):
        new_rows = [(n % 3 and n, version) for n in range(size)]
        table.commit(version, frame(spark, new_rows, schema))
        rows += new_rows
    keys_df = frame(spark, [(0,), (4,), (29,), (77,), (500,)], "key bigint")
    for before in (0, 1, 3, 5):
        expected = [
            (key, value)
            for key, value in rows
            if key in (0, 4, 29, 77) and value < before
        ]
        assert_same_rows(table.having(keys_df, before), expected)
    assert_same_rows(table.read(), rows)


def test_streams_visits_from_csv(spark, inbox, tmp_path):
    (inbox / "1.csv").write_text(
        "user_id,business_id\na,x\n\nuser_id,business_id\nb,\n"
    )
    (inbox / "2.csv").write_text(
        "user_id, business_id, stars\nb,x,5\nc,business_id,1\n"
    )
    links_df = streams.follow_user_links(
        spark, 1, f"{inbox}/*.csv", str(tmp_path / "state")
    )
    assert_same_rows(links_df, [("a", "b", 1)])


def test_streams_reviews_from_json_lines(spark, inbox, tmp_path):
    timestamps = {
        "posted_at": "2022-01-31T23:30:00Z",
        "loaded_at": "2022-02-03T00:00:00Z",
    }
    (inbox / "1.json").write_text(
        json.dumps({"review_id": "r", "stars": 5, **timestamps})
    )
    daily_counts_df = streams.follow_daily_counts(
        spark, f"{inbox}/*.json", str(tmp_path / "state")
    )
    assert_same_rows(daily_counts_df, [(date(2022, 1, 31), 1, 0, 1, 1)])


def test_backlog_is_split_into_size_limited_batches(spark, inbox):
    for i in range(3):
        (inbox / f"{i}.csv").write_text(f"user_id,business_id\nu{i},b\n")
    visits_df = stream_table(spark, f"{inbox}/*.csv", "interactions", batch_bytes=1)
    sizes = []
    writer = visits_df.writeStream.foreachBatch(
        lambda batch_df, _: sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert sizes == [1, 1, 1]


def test_missing_request_id_column_raises_descriptive_error(spark, inbox):
    (inbox / "requests.csv").write_text("user_id,business_id,stars\nu,b,4\n")
    writer = stream_table(spark, f"{inbox}/*.csv", "test_ratings").writeStream.format(
        "noop"
    )
    with pytest.raises(StreamingQueryException, match="first column named request_id"):
        writer.trigger(availableNow=True).start().awaitTermination()
