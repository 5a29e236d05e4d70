"""Pearson weights between long vectors, such as those of popular businesses.

A pairwise join scans the shorter vector of each pair, rereading a popular vector for every pair
it is in. This module instead groups vectors into blocks and hash-partitions each tile (a pair of
blocks) by element (``bridge``) into task-sized slices. Matrix multiplication gives each slice's
partial moments for all pairs in the tile, and these are then summed. Tiles with few requested
pairs fall back to the pairwise join when it reads less data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from footfall.functions.correlation import MOMENTS
from footfall.kernels.moments import partial_moments
from footfall.operators.joins import lookup
from footfall.operators.ranking import with_row_number
from footfall.operators.recommend.pearson import weights_from_moments, weights_of
from footfall.operators.sets import join_pair_attributes
from footfall.operators.tiles import in_tiles
from footfall.scratch import materialize

BLOCK_VECTORS = 256
SLICE_RATINGS = 250_000

_TILE_KEY = ["block_1", "block_2"]
_STACK_PAIR_SQL = "stack(2, 1, id_1, size_1, 2, id_2, size_2) AS (side, id, size)"
_SUM_COLUMNS = ["common", *MOMENTS]


def weights_in_slices(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the same weights as :func:`weights_of` for distinct ``pairs`` of integer ids."""
    vector_sizes = pairs.selectExpr(_STACK_PAIR_SQL).select("id", "size").distinct()
    ranked = with_row_number(vector_sizes, [desc("size"), "id"], "place")
    blocks = ranked.selectExpr("id", f"(place - 1) div {BLOCK_VECTORS} AS block")
    tiled_pairs = materialize(join_pair_attributes(pairs, blocks))

    tile_members = (
        tiled_pairs.selectExpr(
            *_TILE_KEY, _STACK_PAIR_SQL, "least(size_1, size_2) / 2 AS steps"
        )
        .groupBy(*_TILE_KEY, "side", "id", "size")
        .agg(F.sum("steps").alias("steps"))
    )
    costs = tile_members.groupBy(*_TILE_KEY).agg(
        F.sum("size").alias("size"), F.sum("steps").alias("steps")
    )
    dense_tiles = materialize(
        costs.filter("size < steps").selectExpr(
            *_TILE_KEY, f"ceil(size / {SLICE_RATINGS}) AS slices"
        )
    )

    sliced_ratings = lookup(
        vectors, lookup(tile_members, dense_tiles, _TILE_KEY), "id"
    ).selectExpr(
        *_TILE_KEY,
        "pmod(xxhash64(element), slices) AS slice",
        "side",
        "id",
        "element AS bridge",
        "value",
    )
    schema = "id_1 long, id_2 long, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    moments = (
        in_tiles(sliced_ratings, [*_TILE_KEY, "slice"], partial_moments, schema)
        .groupBy("id_1", "id_2")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumn("common", col("common").cast("long"))
    )
    dense_weights = weights_from_moments(
        lookup(moments, tiled_pairs, ["id_1", "id_2"], "semi")
    )
    return dense_weights.union(
        weights_of(lookup(tiled_pairs, dense_tiles, _TILE_KEY, "anti"), vectors)
    )
