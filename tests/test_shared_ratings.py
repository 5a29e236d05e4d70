from footfall.operators.recommend.ratings import encode_ratings_and_requests
from tests.helpers import assert_same_rows, frame


def test_encoding_preserves_duplicate_ratings_and_all_requests(spark):
    train = [
        ("b", "x", 1.0),
        ("b", "x", 2.0),
        ("a", "y", 3.0),
        ("c", "y", None),
        (None, "z", 4.0),
    ]
    requests = [
        (1, "a", "x", 5.0),
        (2, "c", "y", None),
        (3, None, "z", 1.0),
        (4, "a", "x", 5.0),
    ]
    tables = frame(spark, train, "train_ratings"), frame(
        spark, requests, "test_ratings"
    )
    encoded_ratings, encoded_requests = encode_ratings_and_requests(*tables)
    assert_same_rows(
        encoded_ratings.orderBy("stars"), [(1, 0, 1.0), (1, 0, 2.0), (0, 1, 3.0)]
    )
    expected = [
        (1, 0, 0, 5.0),
        (2, None, 1, None),
        (3, None, None, 1.0),
        (4, 0, 0, 5.0),
    ]
    assert_same_rows(encoded_requests, expected)
