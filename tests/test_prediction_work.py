"""With short rating vectors, predictions shuffle and store far fewer rows than neighbour pairs."""

import random

from footfall.plans import recommend, streams
from tests.helpers import measured_work, collect_rows
from tests.tables import write_tables

N_SUBJECTS = 600


def assert_no_row_per_vote(spark, output_dir, plan, kind: str) -> None:
    """Assert that ``plan`` does not shuffle or store one row per request-neighbour pair.

    In the generated data, every user or business (per ``kind``) is a neighbour of every other.
    """
    rng = random.Random(9)
    step = 1 if kind == "user" else -1
    pairs = [
        (f"s{n}", target)[::step] for n in range(N_SUBJECTS) for target in "abcdeft"
    ]
    train = [(*pair, float(rng.randint(1, 5))) for pair in pairs]
    requests = [
        (n, *pair, 3.0) for n, pair in enumerate(pair for pair in pairs if "t" in pair)
    ]
    data_dir = write_tables(
        output_dir, {"train_ratings": train, "test_ratings": requests}
    )
    with measured_work(spark) as metrics:
        predictions = collect_rows(
            plan(spark, data_dir).select("request_id", "prediction")
        )
    assert sorted(request_id for request_id, _ in predictions) == list(
        range(N_SUBJECTS)
    )
    assert all(0 <= prediction <= 5 for _, prediction in predictions)
    assert 0 < metrics.shuffled + metrics.stored < N_SUBJECTS**2 / 2


def test_streaming_predictions(spark, tmp_path):
    assert_no_row_per_vote(
        spark, tmp_path, streams.stream_item_based_predictions, "business"
    )


def test_item_based_predictions(spark, tmp_path):
    assert_no_row_per_vote(spark, tmp_path, recommend.predict_item_based, "business")


def test_user_based_predictions(spark, tmp_path):
    assert_no_row_per_vote(spark, tmp_path, recommend.predict_user_based, "user")
