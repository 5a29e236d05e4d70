"""Aggregate neighbour votes for hot targets, which have both many requests and many raters.

Neighbours are found by joining on *bridges*, the elements rated by a request's subject. Requests
and raters are partitioned into blocks, and each pair of blocks that shares a bridge forms a tile.
Within a tile, matrix products compute the moments of all pairs, producing one tally per request. A
tile receives only the ratings that the opposite block can use, so very long vectors are split by
bridge.

A bridge common to all vectors would cause a cross join of the blocks. Bridges are therefore binned
into *levels* by the number of pairs they generate, and votes are computed from the highest level
down. At each level, pairs that share one of its bridges replace their vote from the higher levels
with one that includes this level. Vectors that are identical down to a level are deduplicated at
that level, which leaves few distinct vectors on the most popular bridges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, desc, expr, lit

from footfall.kernels.moments import tally_votes
from footfall.operators.joins import lookup, prefilter_by_keys
from footfall.operators.ranking import running_totals
from footfall.operators.recommend.votes import REQUEST_KEY, TALLY_SCHEMA, sum_tallies
from footfall.operators.sets import (
    join_pair_attributes,
    digest_aggregates,
    shared_elements,
    summarize_sets,
)
from footfall.operators.tiles import (
    in_tiles,
    plan_blocks,
    count_rows_per_side,
    tiled_join,
)
from footfall.scratch import materialize

# Growth factor in pairs per bridge from one level to the next.
LEVEL_STEP = 16
# Target ratings per block. Each vector adds a fixed overhead, which caps the vectors per block.
BLOCK_RATINGS = 65_536
_VECTOR_RATINGS = 8

_SPAN_KEY = ["element", "bridge"]
_VECTOR_KEY = ["element", "side", "id"]
_STAGE_KEY = ["element", "level", "side"]
_PROFILE_KEY = [*_STAGE_KEY, "size", "digest_a", "digest_b"]


def compute_popular_tallies(
    requests: DataFrame, vectors: DataFrame, voters: DataFrame
) -> DataFrame:
    """Compute partial tallies of ``voters``, a subset of the vectors, for ``id, element`` requests.

    The requests must be distinct. Either the request vectors or the voter vectors may be very long,
    but not both, because the block on the short side bounds the tile size.
    """
    bridge_values = _get_bridge_values(requests, vectors, voters)
    profiles = _build_level_profiles(bridge_values)
    groups = _in_blocks(profiles)
    tile_key = ["element", "level", "block_1", "block_2"]
    tallies = in_tiles(
        _assign_to_tiles(bridge_values, groups),
        tile_key,
        tally_votes,
        f"level int, {TALLY_SCHEMA}",
    )
    request_profiles = lookup(
        profiles.filter("side = 1"),
        groups.select(*_PROFILE_KEY, "leader"),
        _PROFILE_KEY,
    )
    return lookup(
        request_profiles.select(*REQUEST_KEY, "level", "leader"),
        sum_tallies(tallies, "level"),
        {"leader": "id", "element": "element", "level": "level"},
    ).drop("level", "leader")


def _get_bridge_values(
    requests: DataFrame, vectors: DataFrame, voters: DataFrame
) -> DataFrame:
    """Return the ``value`` of each request (side 1) and rater (side 2) on their shared bridges."""
    bridges = prefilter_by_keys(vectors, requests.select("id")).selectExpr(
        "id", "element AS bridge", "value"
    )
    request_values = materialize(lookup(requests.select(*REQUEST_KEY), bridges, "id"))
    rater_values = materialize(
        _get_bridge_raters(request_values.select(*_SPAN_KEY).distinct(), voters)
    )
    widths = count_rows_per_side(request_values, rater_values, _SPAN_KEY).filter(
        "rows_2 > 0"
    )
    widths = widths.selectExpr(
        *_SPAN_KEY, f"log({LEVEL_STEP}, double(rows_1) * rows_2) AS width"
    )
    both_sides = request_values.selectExpr(
        "*", "0D AS rating", "1L AS copies", "1 AS side"
    ).unionByName(rater_values.withColumn("side", lit(2)))
    return materialize(lookup(both_sides, widths, _SPAN_KEY))


def _get_bridge_raters(target_bridges: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each ``id`` that has both a ``rating`` for a target and a ``value`` for its bridge."""
    filtered = prefilter_by_keys(
        vectors, target_bridges.selectExpr("stack(2, element, bridge) AS element")
    )
    raters = filtered.selectExpr("element AS id", "id AS element", "value", "copies")
    pairs = join_pair_attributes(
        target_bridges.toDF("id_1", "id_2"), summarize_sets(raters)
    )
    return shared_elements(pairs, raters).selectExpr(
        "id_1 AS element",
        "id_2 AS bridge",
        "element AS id",
        "value_1 AS rating",
        "value_2 AS value",
        "copies_1 AS copies",
    )


def _build_level_profiles(bridge_values: DataFrame) -> DataFrame:
    """Return per vector and level its ``widest`` bridge and a digest of this and higher levels."""
    level_aggs = [
        "count(*) AS size",
        *digest_aggregates("bridge, value"),
        "max(struct(width, bridge)) AS widest",
    ]
    running_window = Window.partitionBy(*_VECTOR_KEY).orderBy(desc("level"))
    running_aggs = {"size": F.sum, "digest_a": bit_xor, "digest_b": bit_xor}
    return materialize(
        bridge_values.groupBy(
            *_VECTOR_KEY, "rating", "copies", expr("int(width) AS level")
        )
        .agg(*map(expr, level_aggs))
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in running_aggs.items()
            }
        )
    )


def _in_blocks(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles to one ``leader`` each and assign a ``block``, clustering by bridge."""
    groups = profiles.groupBy(*_PROFILE_KEY, "widest.bridge").agg(
        expr("min(id) AS leader"),
        expr("sum(copies * rating) / sum(copies) AS rating"),
        expr("sum(copies) AS copies"),
    )
    cost = f"(size + {_VECTOR_RATINGS})"
    cumulative = running_totals(
        groups, ["bridge", "leader"], {"filled": cost}, by=_STAGE_KEY
    )
    block = f"(filled - {cost}) div {BLOCK_RATINGS} AS block"
    return materialize(
        cumulative.selectExpr(*_PROFILE_KEY, "leader", "rating", "copies", block)
    )


def _assign_to_tiles(bridge_values: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign ratings to tiles, sending ``counted`` ones only where their vector has uncounted ones."""
    representatives = groups.selectExpr(
        *_STAGE_KEY, "leader AS id", "block", "rating", "copies"
    )
    ratings = materialize(
        lookup(bridge_values.drop("rating", "copies"), representatives, _VECTOR_KEY)
        .filter("width >= level")
        .selectExpr(
            *representatives.columns, "bridge", "value", "int(width) > level AS counted"
        )
    )
    join_keys = [*_STAGE_KEY, "bridge"]

    def get_required_bridges(df: DataFrame) -> DataFrame:
        """Return the bridges on which each block ``id`` needs the ratings of the other side."""
        return df.selectExpr(
            *_SPAN_KEY, "level", "3 - side AS side", "block AS id"
        ).distinct()

    uncounted = ratings.filter("NOT counted")
    counted = ratings.filter("counted")
    blocks = materialize(get_required_bridges(uncounted))
    joined = tiled_join(
        uncounted,
        blocks,
        join_keys,
        plan_blocks(count_rows_per_side(uncounted, blocks, join_keys), join_keys),
    )
    payload_cols = (
        f"{name}_1 AS {name}" for name in ratings.columns if name not in join_keys
    )
    joined = materialize(
        joined.selectExpr(*join_keys, *payload_cols, "id_2 AS partner")
    )

    replicated = lookup(
        joined.select(*_STAGE_KEY, "id", "partner").distinct(),
        counted,
        [*_STAGE_KEY, "id"],
    )
    required = get_required_bridges(counted).withColumnRenamed("id", "partner")
    return joined.unionByName(
        lookup(replicated, required, [*join_keys, "partner"], "semi")
    ).selectExpr(
        *ratings.drop("block").columns,
        "if(side = 1, block, partner) AS block_1",
        "if(side = 1, partner, block) AS block_2",
    )
