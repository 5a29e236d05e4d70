"""Communities in large graphs by local moves and contraction (Blondel et al., 2008).

Vertices move to the neighbouring community that raises modularity most, communities are
contracted to vertices, and so on until no two communities gain by merging. The original
vertices then move once more, which mends early mistakes.

The moves are joins with arcs that are partitioned once per level. The original graph always takes
that way, at any size. Only the last levels, which have few edges and would each cost as many jobs
as the first, are finished in a task.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from footfall.kernels.local_moves import merge_to_the_end
from footfall.operators.graph.components import connected_components
from footfall.operators.graph.modularity import modularity_of
from footfall.operators.graph.paths import StepFunction, stepping
from footfall.operators.graph.structure import (
    contract_edges,
    degrees,
    join_vertex_attributes,
    filter_edges,
)
from footfall.operators.joins import lookup
from footfall.scratch import materialize, materialize_with_metric

# A contracted graph with at most this many edges is finished in a task.
MAX_TASK_EDGES = 20_000

# A level is contracted once its open moves promise only this share of what they did at most.
_CONVERGENCE_THRESHOLD = 0.25
_HASH_RANGE = 2**40


def louvain_communities(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """``vertex, community, modularity``. Communities are connected and named by their minimum."""
    edges, n_edges = materialize_with_metric(
        edges.selectExpr("src", "dst", "1L AS weight")
    )
    state = _init_singleton_communities(degrees(edges))
    with _build_level(edges, state, 2 * n_edges, depth=0) as finest:
        state = finest.merged(state, max_task_edges)
        if (mended := finest.improved(state)) is not None:
            state = mended

    # A move can leave a community in two parts, and separating them always raises modularity.
    inside = filter_edges(
        join_vertex_attributes(edges, state), "community_src = community_dst"
    )
    membership = connected_components(inside).selectExpr(
        "vertex", "component AS community"
    )
    modularity = lit(modularity_of(edges, membership)).cast("double")
    return membership.withColumn("modularity", modularity)


@dataclass(frozen=True)
class _MoveEvaluation:
    """A partition with each vertex's best ``choice``, and the ``gain`` if it alone moved there.

    ``merit`` rises and falls with modularity, and ``keenest`` is the hash of the vertex that
    would gain most.
    """

    moves: DataFrame
    merit: float
    total_gain: float
    n_movers: int
    keenest: int

    def after_moves(self, share: float, salt: str) -> DataFrame:
        """The partition once the keenest vertex and a random ``share`` of the others have moved.

        Moves into larger communities cannot swap vertices or run in circles. Others can, and so
        get half the chance.
        """
        chance = f"{share * _HASH_RANGE}D * if(is_upward, 1, 0.5D)"
        drawn = f"pmod(xxhash64('{salt}', vertex), {_HASH_RANGE}) < {chance}"
        moves = f"gain > 0 AND ({drawn} OR xxhash64(vertex) = {self.keenest}L)"
        community = f"if({moves}, choice, community) AS community"
        return self.moves.selectExpr("vertex", "volume", community)


@dataclass(frozen=True)
class _Level:
    """A weighted graph. A vertex's ``volume`` is the degree sum of all that it stands for."""

    edges: DataFrame
    step: StepFunction
    n_ends: int
    depth: int

    def merged(self, alone: DataFrame, max_task_edges: int) -> DataFrame:
        """The partition that the moves on this level and on all coarser ones lead to."""
        state = self.improved(alone)
        if state is None:
            return alone
        parallel = contract_edges(self.edges, state, "community").groupBy("src", "dst")
        between, n_edges = materialize_with_metric(
            parallel.agg(F.sum("weight").alias("weight"))
        )
        coarse = _init_singleton_communities(_community_volumes(state))
        if n_edges <= max_task_edges:
            return _propagate_communities(
                state, _merge_in_single_task(between, coarse, self.n_ends)
            )
        with _build_level(between, coarse, self.n_ends, self.depth + 1) as coarser:
            return _propagate_communities(state, coarser.merged(coarse, max_task_edges))

    def improved(self, state: DataFrame) -> DataFrame | None:
        """A ``vertex, volume, community`` of higher modularity, or None if no move gives one.

        Moves that are made together can spoil each other. Such a step is taken back and tried
        with fewer vertices, down to a single one.
        """
        start = current = self._outlook(state)
        share, most_gain = 1.0, start.total_gain
        for step in count():
            if current.total_gain <= _CONVERGENCE_THRESHOLD * most_gain:
                break
            trial = self._outlook(current.after_moves(share, f"{self.depth}/{step}"))
            if trial.merit > current.merit:
                current = trial
                most_gain = max(most_gain, trial.total_gain)
            elif share:
                share = share / 2 if share * current.n_movers > 2 else 0
            else:
                break
        return None if current is start else current.moves.select(state.columns)

    def _outlook(self, state: DataFrame) -> _MoveEvaluation:
        # Each vertex tells its neighbours its community's total, so the options need no join.
        told = lookup(state, _community_volumes(state), "community").withColumnRenamed(
            "community", "choice"
        )
        own = told.selectExpr("vertex", "volume", "choice", "total", "0L AS weight")
        heard = self.step(told).selectExpr(
            "neighbour", "volumes - volume", *own.columns[2:]
        )
        others = "total - if(is_own, volume, 0)"
        score = f"weight * {self.n_ends}D - double(volume) * ({others})"
        moves = (
            own.union(heard)
            .groupBy("vertex", "volume", "choice", "total")
            .agg(F.sum("weight").alias("weight"), expr("min(weight) = 0 AS is_own"))
            .withColumn("score", expr(score))
            .groupBy("vertex", "volume")
            .agg(
                expr("max(if(is_own, struct(score, choice, total), NULL)) AS own"),
                expr(
                    "max(struct(score, xxhash64(vertex, choice), choice, total)) AS best"
                ),
            )
            .selectExpr(
                "vertex",
                "volume",
                "own.choice AS community",
                "own.score AS merit",
                "best.choice",
                "best.score - own.score AS gain",
                "best.total > own.total AS is_upward",
            )
        )
        measures = (
            "struct(sum(merit), coalesce(sum(gain), 0), count_if(gain > 0),"
            " max(struct(gain, xxhash64(vertex) AS code)).code)"
        )
        stored, measured = materialize_with_metric(moves, measures)
        return _MoveEvaluation(stored, *measured)


@contextmanager
def _build_level(
    edges: DataFrame, vertices: DataFrame, n_ends: int, depth: int
) -> Iterator[_Level]:
    """An arc carries the ``volumes`` of both its ends together, which saves a join per step."""
    described = join_vertex_attributes(edges, vertices.select("vertex", "volume"))
    weighed = described.selectExpr(*edges.columns, "volume_src + volume_dst AS volumes")
    with stepping(materialize(weighed), "weight", "volumes") as step:
        yield _Level(edges, step, n_ends, depth)


def _merge_in_single_task(
    edges: DataFrame, vertices: DataFrame, n_ends: int
) -> DataFrame:
    described = join_vertex_attributes(
        edges, vertices.select("vertex", "volume")
    ).repartition(1)
    schema = vertices.select("vertex", "community").schema
    return described.mapInArrow(partial(merge_to_the_end, n_ends=n_ends), schema)


def _init_singleton_communities(volumes: DataFrame) -> DataFrame:
    return materialize(
        volumes.toDF("vertex", "volume").withColumn("community", col("vertex"))
    )


def _community_volumes(state: DataFrame) -> DataFrame:
    return state.groupBy("community").agg(F.sum("volume").alias("total"))


def _propagate_communities(state: DataFrame, coarse: DataFrame) -> DataFrame:
    """Put each vertex where its community went at the coarser level, if it is listed there."""
    merged = coarse.selectExpr("vertex AS community", "community AS merged")
    moved = lookup(state, merged, "community", "left")
    community = coalesce("merged", "community").alias("community")
    return materialize(moved.select("vertex", "volume", community))
