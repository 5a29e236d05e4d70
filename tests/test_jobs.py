"""End-to-end tests that run the jobs through the CLI. All input data is synthetic."""

import json
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from footfall.cli import main
from footfall.functions.layouts import format_plain_number
from footfall.jobs.ingest import get_rating_table
from footfall.sources import state_export, writers
from footfall.sources.raw_lines import LINE_COLUMNS
from footfall.sources.readers import read_ratings
from footfall.sources.reports import write_communities, write_itemset_report
from footfall.sources.state_export import get_current_version_path, read_state_ratings
from tests.helpers import (
    assert_same_rows,
    frame,
    collect_rows,
    spark_settings,
    read_output_text,
)

REVIEWS = [
    ("u1", "b1", 5.0, 2, "great"),
    ("u1", "b2", 2.0, 0, "ok"),
    ("u2", "b1", 5.0, 1, "lovely"),
    ("u2", "b3", 4.0, 0, "fine"),
    ("u3", "b9", 1.0, 0, "bad"),
]
STATES = [("b1", "NV"), ("b2", "NV"), ("b3", "AZ"), ("b4", "OH")]
VISITS = "u1,a u1,a u1,b u1,c u2,a u2,b u2,c u3,a u3,b u4,b u4,d"
RATINGS = "A,x,5 A,y,3 A,z,1 B,x,4 B,y,2 B,t,5 C,x,1 C,y,3 C,t,1 D,z,2 D,t,4"
# Two triangles of users connected by a bridge. Each edge represents one shared business.
BRIDGED_TRIANGLE_VISITS = " ".join(
    f"{user},{edge}" for edge in "ab ac bc cd de df ef".split() for user in edge
)


class Workspace:
    def __init__(self, base_dir: Path):
        self.folder = base_dir
        self.out = base_dir / "out"
        self.other = base_dir / "other"

    def lines(self, name: str, lines: list[str]) -> Path:
        (self.folder / name).write_text("\n".join(lines))
        return self.folder / name

    def csv(self, name: str, rows: str) -> Path:
        return self.lines(name, ["user_id, business_id, stars", *rows.split()])

    def reviews(self, rows: list[tuple], *malformed_lines: str) -> Path:
        keys = ["user_id", "business_id", "stars", "useful", "text"]
        records = (json.dumps(dict(zip(keys, row))) for row in rows)
        return self.lines("reviews.json", [*records, *malformed_lines])

    def businesses(self, rows: list[tuple]) -> Path:
        return self.lines(
            "b.json", [json.dumps({"business_id": b, "state": s}) for b, s in rows]
        )

    def run(self, *args: object) -> None:
        main(list(map(str, args)))


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(tmp_path)


def assert_loaded(
    spark, output: Path, records: list[tuple], quarantined: list[tuple]
) -> None:
    valid_df, quarantine_df = (
        spark.read.parquet(f"{output}/status={s}") for s in ("ok", "rejected")
    )
    assert_same_rows(valid_df.drop(*LINE_COLUMNS), records)
    assert_same_rows(quarantine_df.select("file_name", "line_no", "line"), quarantined)


def test_profile_writes_single_json_object(work):
    work.run("profile-reviews", work.reviews(REVIEWS), work.out)
    assert list(json.loads(read_output_text(work.out)).items()) == [
        ("n_review_useful", 2),
        ("n_review_5_star", 2),
        ("n_characters", 6),
        ("n_user", 3),
        ("top20_user", [["u1", 2], ["u2", 2], ["u3", 1]]),
        ("n_business", 4),
        ("top20_business", [["b1", 2], ["b2", 1], ["b3", 1], ["b9", 1]]),
    ]


def test_profile_of_empty_input_keeps_all_keys(work):
    work.run("profile-reviews", work.reviews([]), work.out)
    assert list(json.loads(read_output_text(work.out)).values()) == [
        0,
        0,
        None,
        0,
        [],
        0,
        [],
    ]


def test_states_are_ranked_by_average_stars_then_name(work):
    businesses = work.businesses([*STATES, ("b9", ""), ("b2", "A,B")])
    work.run("rank-states", work.reviews(REVIEWS), businesses, work.out)
    assert (
        read_output_text(work.out) == 'state,stars\nAZ,4.0\nNV,4.0\n"A,B",2.0\n,1.0\n'
    )


def test_existing_output_is_not_overwritten(work):
    work.out.mkdir()
    (work.out / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        work.run(
            "rank-states", work.reviews(REVIEWS), work.businesses(STATES), work.out
        )
    assert (work.out / "keep.txt").read_text() == "mine"


def test_malformed_lines_are_quarantined_with_file_name_and_line_number(spark, work):
    reviews = work.reviews(REVIEWS, '{"business_id": "b1", "st')
    work.run(
        "rank-states-leniently", reviews, work.businesses(STATES), work.out, work.other
    )
    assert read_output_text(work.out) == "state,stars\nAZ,4.0\nNV,4.0\n"
    quarantine_df = spark.read.parquet(f"{work.other}/*").drop("line_id")
    assert_same_rows(quarantine_df, [("reviews.json", 6, '{"business_id": "b1", "st')])


@pytest.mark.parametrize(
    ("job", "loaded", "rejected"),
    [
        ("load-ratings", [("a", "b", 4.0)], [(3, "a,c,five"), (4, "a")]),
        ("load-interactions", [("a", "b"), ("a", "c")], [(4, "a")]),
    ],
)
def test_csv_ingestion_splits_valid_and_quarantined_rows(
    spark, work, job, loaded, rejected
):
    work.run(job, work.csv("ratings_1.csv", "a,b,4 a,c,five a"), work.out)
    assert_loaded(
        spark, work.out, loaded, [("ratings_1.csv", *line) for line in rejected]
    )


def test_review_ingestion_splits_valid_and_quarantined_rows(spark, work):
    work.run("load-reviews", work.reviews(REVIEWS, "null"), work.out)
    assert_loaded(spark, work.out, REVIEWS, [("reviews.json", 6, "null")])


def test_rerun_replaces_previous_export(spark, work):
    work.run(
        "export-state-ratings", work.reviews(REVIEWS), work.businesses(STATES), work.out
    )
    nevada_path = f"{get_current_version_path(spark, str(work.out))}/state=NV"
    assert read_output_text(nevada_path).startswith("user_id,business_id,stars\n")
    expected = [("u1", "b1", 5.0), ("u1", "b2", 2.0), ("u2", "b1", 5.0)]
    assert_same_rows(read_ratings(spark, nevada_path), expected)

    (work.out / "notes.txt").write_text("mine")
    work.run(
        "export-state-ratings",
        work.reviews(REVIEWS[3:]),
        work.businesses(STATES),
        work.out,
    )
    assert_same_rows(
        read_state_ratings(spark, str(work.out)), [("AZ", "u2", "b3", 4.0)]
    )
    raw_df = spark.read.csv(
        str(work.out), header=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    assert_same_rows(raw_df, [("u2", "b3", "4.0")])
    assert (work.out / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("renames_done", [0, 1])
def test_interrupted_export_never_exposes_two_versions(
    spark, tmp_path, monkeypatch, renames_done
):
    def export(stars: float) -> None:
        schema = "state string, user_id string, business_id string, stars double"
        state_export.write_state_ratings(
            frame(spark, [("NV", "u", "b", stars)], schema), output_path
        )

    def read_visible_rows() -> list[tuple]:
        reader = spark.read.schema("user_id string, business_id string, stars double")
        return collect_rows(
            reader.csv(output_path, header=True, recursiveFileLookup=True)
        )

    def rename_or_fail(*args) -> None:
        if not allowed_renames:
            raise OSError("stopped")
        allowed_renames.pop()(*args)

    output_path = str(tmp_path)
    allowed_renames = [state_export.rename] * renames_done
    export(1.0)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(state_export, "rename", rename_or_fail)
        export(2.0)
    assert read_visible_rows() == ([] if renames_done else [("u", "b", 1.0)])
    assert_same_rows(read_state_ratings(spark, output_path), [("NV", "u", "b", 1.0)])
    export(3.0)
    assert read_visible_rows() == [("u", "b", 3.0)]
    assert_same_rows(read_state_ratings(spark, output_path), [("NV", "u", "b", 3.0)])


def test_upsert_ratings_is_idempotent(spark, work):
    work.run("upsert-ratings", work.csv("old.csv", "a,x,5 a,x,4 a,y,3"), work.out)
    for _ in range(2):
        work.run(
            "upsert-ratings", work.csv("new.csv", "a,x,1 a,x,2 b,x,4 b,y,"), work.out
        )
        stored_df = get_rating_table(spark, str(work.out)).read()
        assert_same_rows(stored_df, [("a", "x", 2.0), ("a", "y", 3.0), ("b", "x", 4.0)])


def test_itemset_report_is_correct_across_multiple_part_files(spark, work):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        work.run("mine-itemsets", 1, 2, work.csv("visits.csv", VISITS), work.out)
    section = "('a'),('b'),('c')\n\n('a', 'b'),('a', 'c'),('b', 'c')\n\n('a', 'b', 'c')"
    assert len(list(work.out.glob("part-*"))) > 1
    assert (
        read_output_text(work.out)
        == f"Candidates:\n{section}\n\nFrequent Itemsets:\n{section}"
    )


def test_mines_user_itemsets_in_two_chunks(work):
    work.run(
        "mine-itemsets", 2, 3, work.csv("visits.csv", VISITS), work.out, "--chunks", 2
    )
    candidates, frequent = read_output_text(work.out).split("\n\nFrequent Itemsets:\n")
    assert frequent == "('u1'),('u2')\n\n('u1', 'u2')"
    assert all(entry in candidates for entry in ["('u1')", "('u2')", "('u1', 'u2')"])


def test_empty_itemset_report_keeps_section_headers(work):
    work.run("mine-active-itemsets", 3, 2, work.csv("visits.csv", VISITS), work.out)
    assert read_output_text(work.out) == "Candidates:\n\nFrequent Itemsets:\n"


def test_similar_businesses_report_has_header_and_sorted_rows(work):
    work.run(
        "find-similar-businesses",
        work.csv("visits.csv", f'{VISITS} u4,"e",5'),
        work.out,
    )
    assert read_output_text(work.out).splitlines() == [
        "business_id_1, business_id_2, similarity",
        '"e",d,1.0',
        "a,b,0.75",
        f"a,c,{2 / 3}",
        "b,c,0.5",
    ]


@pytest.mark.parametrize(
    ("case", "expected"),
    [(2, [3.761905, 4.523810, 3.0]), (3, [3.333333, 4.238095, 3.785714])],
)
def test_predictions_preserve_input_order(work, case, expected):
    test = work.csv("test.csv", "new,t,1 A,t,1 A,new,1")
    work.run("predict-ratings", work.csv("train.csv", RATINGS), test, case, work.out)
    header, *lines = read_output_text(work.out).splitlines()
    pairs, values = zip(*(line.rsplit(",", 1) for line in lines))
    assert header == "user_id, business_id, prediction"
    assert pairs == ("new,t", "A,t", "A,new")
    assert list(map(float, values)) == pytest.approx(expected)


def test_saved_model_predictions_match_freshly_trained_model(work):
    train = work.csv("train.csv", RATINGS)
    test = work.csv("test.csv", "A,t D,x new,t")
    work.run("predict-ratings", train, test, 1, work.out)
    work.run("train-factors", train, work.folder / "model")
    work.run("predict-from-factors", work.folder / "model", test, work.other)
    assert read_output_text(work.other) == read_output_text(work.out)


def test_betweenness_and_community_reports(work):
    visits = work.csv("visits.csv", f"{BRIDGED_TRIANGLE_VISITS} y,yz z,yz")
    work.run("detect-communities", 1, visits, work.out, work.other)
    assert read_output_text(work.out).splitlines() == [
        "('c', 'd'), 9.0",
        *(f"('{a}', '{b}'), 4.0" for a, b in ["ac", "bc", "de", "df"]),
        *(f"('{a}', '{b}'), 1.0" for a, b in ["ab", "ef", "yz"]),
    ]
    assert read_output_text(work.other) == "'y', 'z'\n'a', 'b', 'c'\n'd', 'e', 'f'\n"


def test_large_graph_jobs_match_exact_jobs_on_small_graph(spark, work):
    visits = work.csv("visits.csv", BRIDGED_TRIANGLE_VISITS)
    work.run("score-links", 1, visits, work.out)
    work.run("estimate-link-scores", 1, visits, work.other)
    assert read_output_text(work.other) == read_output_text(work.out)

    work.run("detect-large-communities", 1, visits, work.folder / "groups")
    expected = [(user, group[0], 5 / 14) for group in ["abc", "def"] for user in group]
    assert_same_rows(spark.read.parquet(str(work.folder / "groups")), expected)


def test_component_report(work):
    work.run(
        "report-components",
        1,
        work.csv("v.csv", f"{BRIDGED_TRIANGLE_VISITS} y,yz z,yz alone,x"),
        work.out,
    )
    assert read_output_text(work.out) == "'y', 'z'\n'a', 'b', 'c', 'd', 'e', 'f'\n"


def read_part_file_lines(output_dir: Path) -> list[str]:
    part_files = sorted(output_dir.glob("part-*"))
    assert len(part_files) > 1
    return [line for path in part_files for line in path.read_text().splitlines()]


def test_communities_are_not_split_across_part_files(spark, tmp_path):
    rows = [
        (vertex, group[0], len(group))
        for group in ["abcde", "yz", "m"]
        for vertex in group
    ]
    membership_df = frame(spark, rows, "vertex string, community string, size bigint")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_communities(membership_df, str(tmp_path / "out"))
    assert (
        read_output_text(tmp_path / "out") == "'m'\n'y', 'z'\n'a', 'b', 'c', 'd', 'e'\n"
    )
    assert (
        read_part_file_lines(tmp_path / "out")
        == read_output_text(tmp_path / "out").splitlines()
    )


def test_itemset_lines_are_not_split_across_part_files(spark, work):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        work.run("mine-itemsets", 1, 2, work.csv("visits.csv", VISITS), work.out)
    report_lines = read_output_text(work.out).splitlines()
    assert list(filter(None, read_part_file_lines(work.out))) == list(
        filter(None, report_lines)
    )


def test_long_itemset_lines_are_concatenated_from_chunks(spark, work, monkeypatch):
    monkeypatch.setattr(writers, "CHUNK_ROWS", 50)
    ids = sorted(["a ", "a'", "a(", "é", "ｚ", "\U0001f601", *map(str, range(20))])
    levels = [list(combinations(ids, size)) for size in (1, 2, 3)]
    rows = [
        (list(itemset), len(itemset)) for level in levels for itemset in reversed(level)
    ]
    itemsets_df = frame(spark, rows, "itemset array<string>, size int").repartition(5)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_itemset_report(itemsets_df, itemsets_df.filter("size < 3"), str(work.out))
    lines = [
        ",".join("('" + "', '".join(itemset) + "')" for itemset in level)
        for level in levels
    ]
    assert read_output_text(
        work.out
    ) == "Candidates:\n{}\n\nFrequent Itemsets:\n{}".format(
        "\n\n".join(lines), "\n\n".join(lines[:2])
    )
    assert set(lines) < set(read_part_file_lines(work.out))


def test_single_line_is_sorted_and_concatenated_in_parallel(spark):
    df = spark.range(100_000).selectExpr("0 AS line", "id")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        chunks_df = writers.concat_text_chunks(
            df, col("id").cast("string"), ["line"], ["id"], ","
        )
        _, chunk_ids, texts = zip(*sorted(collect_rows(chunks_df)))
    assert ",".join(texts) == ",".join(map(str, range(100_000)))
    partition_ids = {
        (chunk_id + 1) * writers.CHUNK_ROWS >> 33 for chunk_id in chunk_ids
    }
    assert len(partition_ids) == 8 and len(texts) < 30


def test_users_and_businesses_with_too_few_ratings_are_pruned(spark, work):
    train = work.csv("train.csv", f"{RATINGS} E,x,2 E,w,3 F,w,1 F,w,2")
    work.run("keep-dense-ratings", 2, train, work.out)
    expected = [(*row.split(",")[:2], float(row[-1])) for row in RATINGS.split()]
    assert_same_rows(spark.read.parquet(str(work.out)), expected)


def test_large_scores_are_formatted_without_scientific_notation(spark):
    scores = [0.5, 9999999.5, 1e7, 123456789.125, 2e15]
    formatted_df = frame(spark, zip(scores), "score double").select(
        format_plain_number("score")
    )
    assert collect_rows(formatted_df) == [(str(score),) for score in scores]


@pytest.mark.parametrize(
    "arguments",
    [
        "mine-itemsets 3 2 {} out",
        "mine-itemsets 1 2 {} out --chunks 2",
        "predict-ratings {0} {0} 4 out",
        "find-similar-businesses {} out --method guess",
        "detect-communities 0 {} out other",
    ],
)
def test_invalid_arguments_are_rejected(work, arguments):
    with pytest.raises(ValueError):
        work.run(*arguments.format(work.csv("visits.csv", VISITS)).split())
