"""Tests for the file readers. The malformed input lines are synthetic and intentional."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from footfall.sources import raw_lines, readers
from footfall.sources.data_folder import read_table
from footfall.sources.writers import UNQUOTED_CSV_OPTIONS
from tests.helpers import assert_same_rows, frame, collect_rows, spark_settings

VALID_REVIEW_JSON = (
    '{"user_id": "u", "business_id": "b", "stars": 4, "useful": 2, "text": "t"}'
)
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "0",
}


def write(directory, name: str, *lines: str) -> str:
    (directory / name).write_text("".join(f"{line}\n" for line in lines))
    return str(directory / name)


def make_raw_lines(spark, lines):
    return frame(
        spark, [(n, "file", n, line) for n, line in enumerate(lines, 1)], "csv_lines"
    )


def with_field(field: str) -> str:
    return f"{VALID_REVIEW_JSON[:-1]}, {field}}}"


def test_json_reader_ignores_extra_fields_and_keeps_nulls(spark, tmp_path):
    sparse = json.dumps(
        {"text": ' "a"\n\U0001f601', "stars": None, "more": {"user_id": "inner"}}
    )
    path = write(tmp_path, "reviews.json", VALID_REVIEW_JSON, "", sparse)
    expected = [("u", "b", 4.0, 2, "t"), (None, None, None, None, ' "a"\n\U0001f601')]
    assert_same_rows(readers.read_reviews(spark, path), expected)


@pytest.mark.parametrize(
    "line",
    [
        VALID_REVIEW_JSON[:-5],
        "null",
        f"[{VALID_REVIEW_JSON}]",
        f"{VALID_REVIEW_JSON} x",
        f"{VALID_REVIEW_JSON},{VALID_REVIEW_JSON}",
        '{"stars": "five"}',
    ],
)
def test_malformed_json_line_fails_job(spark, tmp_path, line):
    reviews = readers.read_reviews(
        spark, write(tmp_path, "reviews.json", VALID_REVIEW_JSON, line)
    )
    with pytest.raises(Exception, match="(?i)malformed"):
        reviews.select("stars").collect()


def test_csv_reader_drops_repeated_headers_per_file(spark, tmp_path):
    write(
        tmp_path,
        "1.csv",
        "user_id,business_id",
        "a,b",
        "user_id,business_id",
        "",
        "a,b",
    )
    header = "who, where, stars"
    write(tmp_path, "2.csv", header, '"c, d" ,5', header, ",e", "f", "g\\,h")
    expected = [
        ("a", "b"),
        ("a", "b"),
        ('"c', ' d" '),
        (None, "e"),
        ("f", None),
        ("g\\", "h"),
    ]
    assert_same_rows(readers.read_interactions(spark, str(tmp_path)), expected)


def test_ratings_may_be_padded_or_missing(spark, tmp_path):
    path = write(
        tmp_path, "r.csv", "user_id,business_id,stars", "a,b, 4.5 ,extra", "a,c,", "a,d"
    )
    expected = [("a", "b", 4.5), ("a", "c", None), ("a", "d", None)]
    assert_same_rows(readers.read_ratings(spark, path), expected)


@pytest.mark.parametrize(
    "line", ["a,b,five", "a,b,NaN", "a,b,Infinity", "a,b,4d", ",b,five"]
)
def test_non_numeric_rating_fails_job(spark, tmp_path, line):
    path = write(tmp_path, "r.csv", "user_id,business_id,stars", line)
    ratings = readers.read_ratings(spark, path)
    with pytest.raises(PySparkException, match="not a number"):
        ratings.filter("user_id IS NOT NULL").collect()


def test_request_ids_follow_file_order_across_partitions(spark, tmp_path):
    path = write(
        tmp_path,
        "t.csv",
        "user_id,business_id,stars",
        *(f"u{n},b,?" for n in range(200)),
    )
    with spark_settings(spark, SMALL_PARTITIONS_CONF):
        requests = sorted(collect_rows(readers.read_requests(spark, path)))
    assert [row[1:] for row in requests] == [(f"u{n}", "b", None) for n in range(200)]
    assert len({row[0] for row in requests}) == 200


def test_existing_request_ids_are_preserved(spark, tmp_path):
    path = write(
        tmp_path, "t.csv", "request_id,user_id,business_id,stars", "7,a,b,3", "9,,b,"
    )
    assert_same_rows(
        readers.read_requests(spark, path), [(7, "a", "b", 3.0), (9, None, "b", None)]
    )


def test_lines_are_numbered_per_file_across_partitions(spark, tmp_path):
    files = {
        "long.txt": [f"line {n}" if n % 7 else "" for n in range(200)],
        "short.txt": ["x"],
    }
    for name, lines in files.items():
        write(tmp_path, name, *lines)
    with spark_settings(spark, SMALL_PARTITIONS_CONF):
        result = readers.read_lines(spark, str(tmp_path))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_same_rows(result.drop("line_id"), expected)
    assert result.select("line_id").distinct().count() == 201


def test_raw_json_is_accepted_only_if_all_fields_match_schema(spark):
    accepted = {
        f" \t{VALID_REVIEW_JSON} ": ("u", "b", 4.0, 2, "t"),
        with_field('"stars": 25e-1'): ("u", "b", 2.5, 2, "t"),
        with_field('"useful": -9223372036854775808'): ("u", "b", 4.0, -(2**63), "t"),
        with_field('"te\\u0078t": " \\ud83d\\ude01\\n"'): (
            "u",
            "b",
            4.0,
            2,
            " \U0001f601\n",
        ),
        with_field('"text": 1, "text": ""'): ("u", "b", 4.0, 2, ""),
        with_field('"Text": 1, "x": {"stars": "a", "stars": []}'): (
            "u",
            "b",
            4.0,
            2,
            "t",
        ),
        with_field('"_seal": "anything"'): ("u", "b", 4.0, 2, "t"),
    }
    bad_fields = [
        '"useful": 2.0',
        '"useful": 2e0',
        '"useful": 9223372036854775808',
        '"stars": "4"',
    ]
    bad_fields += [
        '"stars": NaN',
        '"stars": true',
        '"text": null',
        '"text": 5',
        '"text": {"a": "b"}',
    ]
    bad_fields += ['"text": ["t"]', "'x': 1", '"x": 01', '"x": "\t"', '"x": 1,']
    bad_lines = [
        "",
        "null",
        "7",
        "{}",
        VALID_REVIEW_JSON[:-1],
        f"[{VALID_REVIEW_JSON}]",
        f"{VALID_REVIEW_JSON}x",
        f"{VALID_REVIEW_JSON}]",
        VALID_REVIEW_JSON * 2,
    ]
    bad_lines += [
        f"{VALID_REVIEW_JSON},{VALID_REVIEW_JSON}",
        f'{VALID_REVIEW_JSON},{{"_seal": 0}}]',
        VALID_REVIEW_JSON.replace("text", "TEXT"),
    ]
    rejected = [*map(with_field, bad_fields), *bad_lines]

    lines = make_raw_lines(spark, [*accepted, *rejected])
    parsed = raw_lines.parse_json_lines(lines, readers.REVIEW_FIELDS)
    assert_same_rows(
        parsed.select("line", "status", *readers.REVIEW_FIELDS),
        [(line, "ok", *values) for line, values in accepted.items()]
        + [(line, "rejected", *[None] * 5) for line in rejected],
    )


def test_raw_ratings_must_be_plain_decimals(spark):
    ratings = {"4": 4.0, " +4.50 ": 4.5, "-17": -17.0, "3,x": 3.0}
    ratings |= dict.fromkeys(["4.", ".5", "1e1", "NaN", "\t4", "4 ", "٤", "", "4 4"])
    lines = make_raw_lines(spark, ["head", *(f"a,b,{rating}" for rating in ratings)])
    parsed = raw_lines.parse_rating_lines(lines).select("line", "status", "stars")
    expected = [
        (f"a,b,{r}", "rejected" if v is None else "ok", v) for r, v in ratings.items()
    ]
    assert_same_rows(parsed, [("head", "header", None), *expected])


@pytest.mark.parametrize(
    "file", ["reviews.json", "businesses.json", "interactions.csv", "test_ratings.csv"]
)
def test_read_table_supports_json_and_csv(spark, awkward_tables, tmp_path, file):
    name, file_format = file.split(".")
    table = read_table(spark, awkward_tables, name)
    options = {
        **UNQUOTED_CSV_OPTIONS,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    }
    table.write.format(file_format).options(**options).save(str(tmp_path / file))
    assert_same_rows(read_table(spark, str(tmp_path), name), collect_rows(table))


def test_raw_json_parser_matches_stdlib_on_fuzzed_lines(spark):
    rng = random.Random(13)
    valid_line = with_field(
        '"more": {"stars": [1.5e3, true, null], "text": "a\\u00e9\\n"}'
    )
    lines = []
    for _ in range(20_000):
        characters = list(valid_line)
        for position in rng.sample(range(len(valid_line)), rng.randint(1, 2)):
            noise = rng.choice('{}[]",:\\ \t-+.0e1n')
            characters[position] = rng.choice(["", noise, characters[position] + noise])
        lines.append("".join(characters))

    def parse_with_stdlib(line: str) -> list:
        try:
            values = [json.loads(line)[name] for name in readers.REVIEW_FIELDS]
        except (ValueError, KeyError, TypeError):
            return [None] * 5
        valid_types = [[str, str, stars_type, int, str] for stars_type in (int, float)]
        return values if list(map(type, values)) in valid_types else [None] * 5

    parsed = raw_lines.parse_json_lines(
        make_raw_lines(spark, lines), readers.REVIEW_FIELDS
    )
    for line, *values in collect_rows(parsed.select("line", *readers.REVIEW_FIELDS)):
        assert values == parse_with_stdlib(line), line


def test_extra_field_may_share_sentinel_field_name(spark, tmp_path):
    path = write(tmp_path, "reviews.json", VALID_REVIEW_JSON[:-1] + ', "_seal": "wax"}')
    assert readers.read_reviews(spark, path).collect() == [("u", "b", 4.0, 2, "t")]
