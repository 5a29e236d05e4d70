"""Small synthetic tables that cover edge cases in the input data."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

# IDs that differ only in case or whitespace, contain quotes, or sort differently in UTF-16.
_EDGE_CASE_IDS = [
    "a",
    "A",
    "a ",
    " a",
    '"a"',
    "o'b",
    "10",
    "9",
    "é",
    "ｚ",
    "\U0001f601",
    "#x\\y",
]
USERS = [*_EDGE_CASE_IDS, *(f"{'uv'[n % 2]}{n}" for n in range(188))]
BUSINESSES = [*_EDGE_CASE_IDS, *(f"b{n}" for n in range(108))]
STATES = ["XA", "xa", "XA ", "XB", "01", ""]


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from ``rows`` and a flat schema of the form ``name type, ...``."""
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def write_tables(directory: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            table_path(str(directory), name),
        )
    return str(directory)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows with nulls, duplicates, ties, identical baskets, and hot business and user keys."""
    rng = random.Random(seed)
    users = [*USERS, "unseen", None]
    businesses = [*BUSINESSES, "hot", "unseen", None]
    stars = [1.0, 2.0, 2.5, 3.0, 4.0, 5.0, 5.0, 0.0, None]
    visits = _generate_visits(rng)
    train_pairs = _generate_visits(rng)
    test_pairs = rng.sample(train_pairs, 60)
    test_pairs += zip(rng.choices(users, k=150), rng.choices(businesses, k=150))
    test_pairs += [
        (None, None),
        ("unseen", "hot"),
        ("roamer", "own3"),
        ("twin0", "shop1"),
        *test_pairs[:5],
    ]
    business_rows = [
        (b, "name", None, rng.choice([*STATES, None, "XA", "XA"]))
        for b in businesses[3:-1]
    ]
    business_rows += [(b, "name", "city", "XA") for b in BUSINESSES[:30]]
    reviews = _reviews(rng, visits, stars)
    watched_sets = [
        None,
        [],
        [None],
        ["hot"],
        ["hot", "hot", None],
        ["hot", "unseen"],
        BUSINESSES,
    ]
    watched_sets += [
        rng.sample([*BUSINESSES[:12], "hot"], rng.randint(1, 4)) for _ in range(40)
    ]

    def generate_pairs(ids: list) -> list[tuple]:
        edge_cases = [
            (None, None),
            (ids[0], None),
            ("unseen", "unseen"),
            (ids[0], ids[0]),
        ]
        return _add_line_ids(
            [*edge_cases, *zip(rng.choices(ids[:40], k=80), rng.choices(ids, k=80))] * 2
        )

    return {
        "reviews": reviews,
        "businesses": business_rows,
        "interactions": visits,
        "train_ratings": [(*pair, rng.choice(stars)) for pair in train_pairs],
        "test_ratings": _add_line_ids(
            [(*pair, rng.choice(stars)) for pair in test_pairs]
        ),
        "review_lines": _make_json_lines(
            reviews, "review_id user_id business_id stars useful text"
        ),
        "business_lines": _make_json_lines(
            business_rows, "business_id name city state"
        ),
        "csv_lines": _make_csv_lines(),
        "watched_sets": _add_line_ids([(ids,) for ids in watched_sets]),
        "business_pairs": generate_pairs(businesses),
        "user_pairs": generate_pairs(users),
    }


def _generate_visits(rng: random.Random) -> list[tuple]:
    rows = [(user, "hot") for user in USERS if rng.random() < 0.8]
    rows += [(user, BUSINESSES[-1]) for user in USERS if rng.random() < 0.4]
    rows += [
        (user, business) for user in USERS for business in rng.sample(BUSINESSES, 2)
    ]
    for i, user in enumerate(USERS[:48]):
        cluster_businesses = BUSINESSES[i // 12 * 7 :][:10]
        visited = rng.sample(cluster_businesses, 7)
        rows += [(user, business) for business in [*visited, *visited[: i % 8]]]
    rows += [("roamer", business) for business in BUSINESSES[25:]]
    rows += [("roamer", f"own{n}") for n in range(9)]
    rows += [(f"twin{n}", f"shop{k}") for n in range(3) for k in range(7)]
    rows += [(None, "hot"), ("a", None), (None, None), *rng.sample(rows, 150)]
    rng.shuffle(rows)
    return rows


def _reviews(rng: random.Random, visits: list[tuple], stars: list) -> list[tuple]:
    texts = ["fine", "", None, ' "two"\nlines ', "\U0001f601" * 9, "é" * 7]
    day = timedelta(days=1)
    delays = [0 * day, day, day + timedelta(microseconds=1), 40 * day]
    rows = []
    for i, pair in enumerate([*visits[:400], (None, "hot"), ("a", None)]):
        posted_at = datetime(2022, 1, 30, tzinfo=UTC) + timedelta(
            hours=rng.randrange(96)
        )
        for delay in rng.sample(delays, rng.choice([1, 1, 2])):
            content = rng.choice(stars), rng.choice([0, 3, -1, None]), rng.choice(texts)
            timestamps = posted_at if i % 50 else None, posted_at + delay
            rows.append((f"r{i}", *pair, *content, *timestamps))
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _make_json_lines(rows: list[tuple], keys: str) -> list[tuple]:
    lines = [json.dumps(dict(zip(keys.split(), row))) for row in rows]
    # Deliberately malformed lines.
    lines += [
        "",
        "null",
        lines[0][:-3],
        f"[{lines[0]}]",
        f"{lines[0]} x",
        '{"business_id": 1}',
    ]
    return _add_line_ids(
        [("dump.json", line_number, line) for line_number, line in enumerate(lines, 1)]
    )


def _make_csv_lines() -> list[tuple]:
    # A deliberate mix of valid and malformed lines.
    body = ["a,b,4", "a,b,4", "a,b, 4.5 ,x", '"a", b ,-1']
    body += ["", "a", "a,,3", ",b,3", "a,b,NaN", "a,b"]
    header = "user_id,business_id,stars"
    spaced_header = "user_id, business_id, stars"
    files = {
        "ratings_1.csv": [header, *body, header, spaced_header],
        "ratings_2.csv": [spaced_header, *body, header, spaced_header],
        "visits_1.csv": ["user_id,business_id", *body],
    }
    return _add_line_ids(
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ]
    )


def _add_line_ids(rows: list[tuple]) -> list[tuple]:
    return [(3 * i, *row) for i, row in enumerate(rows)]
