"""Extract k-cores of the rating matrix, the dense subsets used to benchmark recommenders."""

from pyspark.sql import DataFrame

from footfall.operators.codes import IdEncoding
from footfall.operators.graph.shells import core_numbers
from footfall.operators.graph.structure import to_directed_edges
from footfall.operators.joins import lookup
from footfall.operators.recommend.ratings import drop_incomplete_ratings

_KINDS = ("user", "business")


def rating_core_numbers(ratings: DataFrame) -> DataFrame:
    """Return ``kind, id, n_ratings, core_number`` for every user and business with a rating.

    The core number is the largest ``k`` for which the id is in the k-core of the user-business
    graph. Duplicate pairs count as one rating, and rows containing a null are ignored.
    """
    vertex_exprs = (f"concat('{kind}:', {kind}_id)" for kind in _KINDS)
    edges = (
        drop_incomplete_ratings(ratings).selectExpr(*vertex_exprs).toDF("src", "dst")
    )
    vertex_encoding = IdEncoding.of(to_directed_edges(edges), "vertex")
    vertex_cores = core_numbers(vertex_encoding.encode(edges, "src", "dst").distinct())
    return vertex_encoding.decode(vertex_cores, "vertex").selectExpr(
        "substring_index(vertex, ':', 1) AS kind",
        "substr(vertex, instr(vertex, ':') + 1) AS id",
        "degree AS n_ratings",
        "core_number",
    )


def rating_core(ratings: DataFrame, k: int) -> DataFrame:
    """The most ``user_id, business_id, stars`` rows in which everyone has ``k`` ratings or more."""
    core_ids = rating_core_numbers(ratings).filter(f"core_number >= {k}")
    df = drop_incomplete_ratings(ratings)
    for kind in _KINDS:
        df = lookup(
            df, core_ids.filter(f"kind = '{kind}'"), {f"{kind}_id": "id"}, "semi"
        )
    return df
