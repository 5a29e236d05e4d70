"""Pearson weights between users or between businesses, computed over common ratings only."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType

from footfall.functions.correlation import MOMENTS, PEARSON_WEIGHT
from footfall.operators.codes import IdEncoding, encode_known_ids
from footfall.operators.overlap import SetIndex, Threshold
from footfall.operators.recommend.ratings import (
    RATING_KEY,
    drop_incomplete_ratings,
    build_rating_matrix,
)
from footfall.operators.sets import shared_elements
from footfall.scratch import materialize

# Maps each kind of neighbour to its (vector id column, vector element column).
ROLES = {"user": ("user_id", "business_id"), "business": ("business_id", "user_id")}


class RatingVectors(NamedTuple):
    """Materialized, integer-encoded ``members`` with encodings for ``ids`` and ``elements``."""

    members: DataFrame
    ids: IdEncoding
    elements: IdEncoding


def build_rating_vectors(ratings: DataFrame, kind: str) -> RatingVectors:
    """Materialize the rating matrix as ``id, element, value`` rows, with ids of ``kind``.

    Rows are sorted so that most vectors are aggregated map-side, before any shuffle.
    """
    valid_df = drop_incomplete_ratings(ratings)
    is_encoded = {
        name: valid_df.schema[name].dataType == LongType() for name in RATING_KEY
    }
    encodings = {
        name: (
            IdEncoding(None)
            if is_encoded[name]
            else IdEncoding.numbered(valid_df, name)
        )
        for name in RATING_KEY
    }
    matrix = build_rating_matrix(encode_known_ids(valid_df, encodings)).select(
        *ROLES[kind], "stars"
    )
    members = materialize(
        matrix.toDF("id", "element", "value").orderBy("id", "element")
    )
    return RatingVectors(members, *(encodings[name] for name in ROLES[kind]))


def compute_all_weights(vectors: RatingVectors, min_common: int = 2) -> DataFrame:
    """Compute weights for all pairs ``id_1 < id_2`` with at least ``min_common`` common ratings."""
    moments = SetIndex.of(vectors.members).pairs(Threshold(common=min_common), MOMENTS)
    return vectors.ids.decode(weights_from_moments(moments), "id_1", "id_2")


def weights_of(
    pairs: DataFrame, vectors: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute weights for the ``pairs`` that have at least one rating in common.

    ``pairs`` must include both summaries and be unique on ``id_1, id_2`` plus the ``keep`` columns.
    """
    co_rated = shared_elements(pairs, vectors.select("id", "element", "value"), keep)
    sums = (
        expr(f"sum({term}) AS {name}")
        for name, term in {"common": "1L", **MOMENTS}.items()
    )
    return weights_from_moments(
        co_rated.groupBy("id_1", "id_2", *keep).agg(*sums), keep
    )


def weights_from_moments(moments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive ``id_1, id_2, n_common, mean_1, mean_2, weight`` from each pair's moments."""
    return moments.selectExpr(
        "id_1",
        "id_2",
        "common AS n_common",
        "sum_1 / common AS mean_1",
        "sum_2 / common AS mean_2",
        f"{PEARSON_WEIGHT} AS weight",
        *keep,
    )
