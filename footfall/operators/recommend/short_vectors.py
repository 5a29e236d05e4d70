"""Compute neighbour votes between short vectors in the same stage as the join that pairs them.

Each short vector is packed into one row and joined to its requests and to the targets it rated.
A joined row then holds everything needed for the pair's weight, so only per-request tallies are
shuffled afterwards. A rater's vector is pruned to the ratings that may match the combined bitmap
of the target's requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, broadcast, expr, map_keys

from footfall.functions import bitmaps
from footfall.functions.correlation import MOMENTS
from footfall.operators import joins
from footfall.operators.joins import lookup
from footfall.operators.recommend.pearson import weights_from_moments
from footfall.operators.recommend.votes import votes_to_tallies
from footfall.operators.tiles import plan_blocks, tiled_join
from footfall.scratch import materialize, materialize_with_metric

# Approximate total number of ratings in the vectors that one task sorts.
TASK_RATINGS = 2_000_000


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize ``id, copies, ratings`` with an element-to-value map. Vectors must be short."""
    ratings_map = expr(
        "map_from_entries(sort_array(collect_list(struct(element, value))))"
    )
    return materialize(
        vectors.groupBy("id", "copies").agg(ratings_map.alias("ratings"))
    )


def compute_short_tallies(requests: DataFrame, packed: DataFrame) -> DataFrame:
    """Compute partial tallies for requests whose subject and neighbours are both in ``packed``.

    ``requests`` must be unique on ``id, element`` and include the id's summary columns and the
    element's ``askers, raters`` counts.
    """
    bitmap_aggs = [f"bit_or({word}) AS {word}" for word in bitmaps.WORD_COLUMNS]
    size_aggs = ["max(askers) AS rows_1", "max(raters) AS rows_2", "sum(size) AS size"]
    targets, (n_targets, n_subject_ratings, n_rater_rows) = materialize_with_metric(
        requests.groupBy("element").agg(*map(expr, [*bitmap_aggs, *size_aggs])),
        "struct(count(*), coalesce(sum(size), 0), coalesce(sum(rows_2), 0))",
    )
    # Each vector is exploded into one row per rating, so use the size-weighted mean size.
    mean_size_expr = "coalesce(sum(pow(size(ratings), 2)) / sum(size(ratings)), 0)"
    n_ratings = n_subject_ratings + int(
        n_rater_rows * packed.selectExpr(mean_size_expr).first()[0]
    )
    subjects = lookup(requests.select("id", "element"), packed, "id")
    raters = _get_target_raters(
        packed, targets.select("element", *bitmaps.WORD_COLUMNS), n_targets
    )
    blocks = plan_blocks(targets, ["element"])
    moments = (
        tiled_join(
            subjects, raters, ["element"], blocks, min_tasks=n_ratings // TASK_RATINGS
        )
        .withColumn(
            "shared", array_intersect(map_keys("ratings_1"), map_keys("ratings_2"))
        )
        .filter("size(shared) > 0")
        .selectExpr("*", "rating_2 AS rating", "size(shared) AS common")
        .selectExpr("*", f"inline(array({_moments_sql()}))")
    )
    votes = weights_from_moments(
        moments, ["element", "rating", "copies_2 AS n"]
    ).selectExpr(
        "id_1 AS id", "element", "weight", "n * (rating - mean_2) AS deviation", "n"
    )
    return votes_to_tallies(votes)


def _get_target_raters(
    packed: DataFrame, targets: DataFrame, n_targets: int
) -> DataFrame:
    """Return each target's raters with their ``rating`` of it and bitmap-filtered ``ratings``."""
    exploded = packed.selectExpr("*", "explode(map_keys(ratings)) AS element")
    if n_targets <= joins.MAX_BROADCAST_ROWS:
        exploded = exploded.join(broadcast(targets), "element")
    else:
        # Join the bitmaps first to avoid shuffling a full vector for every exploded row.
        exploded = lookup(
            lookup(exploded.select("id", "element"), targets, "element"), packed, "id"
        )
    pruned_ratings_expr = (
        f"map_filter(ratings, (key, value) -> {bitmaps.may_contain('key')})"
    )
    return exploded.selectExpr(
        "id",
        "element",
        "copies",
        "ratings[element] AS rating",
        f"{pruned_ratings_expr} AS ratings",
    ).filter("size(ratings) > 0")


def _moments_sql() -> str:
    """Return SQL for a struct of moments over the ``shared`` keys of the two rating maps."""
    pairs = "transform(shared, key -> struct(ratings_1[key] AS value_1, ratings_2[key] AS value_2))"
    zeros = ", ".join(f"0D AS {name}" for name in MOMENTS)
    sums = ", ".join(
        f"total.{name} + {term.replace('value_', 'pair.value_')} AS {name}"
        for name, term in MOMENTS.items()
    )
    return f"aggregate({pairs}, struct({zeros}), (total, pair) -> struct({sums}))"
