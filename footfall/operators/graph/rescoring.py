"""Incrementally update edge betweenness and find each component's top edge to nine decimals.

A shortest path between two vertices of a biconnected block stays within that block. Each block
can therefore be scored independently, with each vertex weighted by the number of vertices that
reach the block through it (Puzis et al., 2012). Removing an edge requires rescoring one block.
Removing a bridge changes one weight in every other block, which takes one search per block to
correct.

Every ``score`` has a ``slack``, an upper bound on its rounding error. If that makes the ninth
decimal of a top-edge candidate ambiguous, its score is recomputed with exact integer arithmetic.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from footfall.operators.graph import block_kernels
from footfall.operators.graph.betweenness import MAX_SEARCH_ROWS, edge_betweenness
from footfall.operators.graph.components import MAX_TASK_EDGES, ComponentGraph
from footfall.operators.graph.kernels import TIE_DECIMALS
from footfall.operators.graph.paths import TASK_WORK, Sources, shortest_paths_from
from footfall.operators.graph.structure import degrees
from footfall.operators.joins import lookup, add_column_suffix, task_count, union_all
from footfall.operators.ranking import top_per_group
from footfall.operators.shipping import register_pickle_by_value
from footfall.operators.tiles import in_tiles
from footfall.scratch import (
    materialize,
    materialize_with_metric,
    new_scratch_path,
    temporary_scratch,
)
from footfall.sources.tables import write_table

register_pickle_by_value(block_kernels)

# Maximum relative error that a join-based search adds to a score, per vertex in the component.
JOIN_ROUNDING = 2e-15

_EDGE_KEY = ["src", "dst"]
_BLOCK_KEY = ["component", "block"]
_SCORE_TYPE = "decimal(36, 18)"
_UNSCORED_DEFAULTS = {
    "block_edges": "0L",
    "weight_src": "0L",
    "weight_dst": "0L",
    "score": f"cast(0 AS {_SCORE_TYPE})",
    "slack": "0D",
}
# Precision lost when a task's partial score is cast to decimal.
_CONVERSION_ERROR = 1e-15


def update_betweenness(
    edges: DataFrame,
    earlier: DataFrame | None = None,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Compute and materialize ``score`` and ``slack`` for ``component, n_edges, src, dst`` rows.

    ``earlier`` is this function's previous result; each connected component may have lost at
    most one edge since then. A component too large for a single task is not split into blocks:
    it has a null ``block`` and is fully recomputed with a join-based search.
    """
    edges = edges.select("component", "n_edges", *_EDGE_KEY)
    unscored = edges.selectExpr(
        "*", *(f"{default} AS {name}" for name, default in _UNSCORED_DEFAULTS.items())
    )
    initial = (
        unscored
        if earlier is None
        else edges.join(earlier.select(*_EDGE_KEY, *_UNSCORED_DEFAULTS), _EDGE_KEY)
    )
    scores = _score_by_blocks(initial.filter(f"n_edges <= {max_task_edges}"))
    oversized = unscored.filter(f"n_edges > {max_task_edges}")
    if not oversized.isEmpty():
        recomputed = edge_betweenness(ComponentGraph.of(oversized), max_task_edges)
        error_bound = recomputed.betweenness * (oversized.n_edges + 1) * JOIN_ROUNDING
        score_cols = {
            "score": recomputed.betweenness.cast(_SCORE_TYPE),
            "slack": error_bound,
        }
        oversized = (
            oversized.join(recomputed, _EDGE_KEY)
            .withColumns(score_cols)
            .drop("betweenness")
        )
        scores = scores.unionByName(oversized, allowMissingColumns=True)
    return materialize(scores)


def find_most_central_edges(scores: DataFrame) -> DataFrame:
    """Return ``component, src, dst, betweenness, key`` for the top edge of each component.

    Edges are ranked by ``key``, the score rounded to nine decimals and scaled to an integer.
    Ties are broken by the smallest ``src, dst``.
    """

    def key_bound(sign: str) -> str:
        rounded = f"bround(score {sign} cast(slack AS {_SCORE_TYPE}), {TIE_DECIMALS})"
        return f"cast({rounded} * {10**TIE_DECIMALS} AS decimal(38, 0))"

    with_bounds = scores.selectExpr(
        "*", f"{key_bound('-')} AS low", f"{key_bound('+')} AS high"
    )
    cutoffs = with_bounds.groupBy("component").agg(F.max("low").alias("bar"))
    candidates, (n_unsure_in_blocks, n_unsure_oversized) = materialize_with_metric(
        lookup(with_bounds, cutoffs, "component").filter("high >= bar"),
        "struct(count_if(low < high AND block >= 0), count_if(low < high AND block IS NULL))",
    )
    unsure, terms = candidates.filter("low < high"), []
    if n_unsure_in_blocks:
        terms.append(_score_terms_in_tasks(scores, unsure.filter("block IS NOT NULL")))
    if n_unsure_oversized:
        terms.append(_score_terms_by_joins(scores, unsure.filter("block IS NULL")))
    resolved = candidates.filter("low = high").withColumn("key", F.col("low"))
    if terms:
        schema = resolved.select(*_EDGE_KEY, "key").schema
        exact_keys = in_tiles(
            union_all(terms), _EDGE_KEY, block_kernels.recounted_key, schema
        )
        resolved = resolved.unionByName(unsure.join(materialize(exact_keys), _EDGE_KEY))
    top_edges = top_per_group(resolved, ["component"], [desc("key"), *_EDGE_KEY], 1)
    return top_edges.selectExpr(
        "component", *_EDGE_KEY, "double(score) AS betweenness", "key"
    )


def _score_by_blocks(edges: DataFrame) -> DataFrame:
    plan_cols = (
        "0L AS block",
        "true AS kept",
        "0L AS n_sources",
        "0D AS factor_src",
        "0D AS factor_dst",
    )
    schema = edges.selectExpr("*", *plan_cols).schema
    planned = materialize(
        in_tiles(edges, ["component"], block_kernels.plan_searches, schema)
    )
    credit_cols = "0L AS whole", "0D AS fraction", "0D AS error"
    credits = (
        _apply_block_kernel(
            planned.filter("n_sources > 0"), block_kernels.block_credits, *credit_cols
        )
        .groupBy(_EDGE_KEY)
        .agg(
            expr(
                f"sum(cast(whole AS {_SCORE_TYPE}) + cast(fraction AS {_SCORE_TYPE})) AS credit"
            ),
            expr(f"sum(error + {_CONVERSION_ERROR}) AS error"),
        )
    )
    # Every path between the two sides of a bridge crosses it.
    base_score = "CASE WHEN block_edges = 1 THEN weight_src * weight_dst WHEN kept THEN score ELSE 0 END"
    return lookup(planned, credits, _EDGE_KEY, "left").selectExpr(
        *planned.drop("score", "slack").columns,
        f"cast({base_score} + coalesce(credit, 0) AS {_SCORE_TYPE}) AS score",
        "if(kept, slack, 0) + coalesce(error, 0) AS slack",
    )


def _apply_block_kernel(
    blocks: DataFrame, kernel: Callable, *columns: str
) -> DataFrame:
    """Replicate each block according to its workload and run ``kernel`` on each replica."""
    n_replicas = f"least({task_count(blocks)}, n_sources, ceil(n_sources * block_edges / {TASK_WORK}))"
    replicas = blocks.selectExpr("*", f"{n_replicas} AS shares").selectExpr(
        "*", "explode(sequence(0, shares - 1)) AS share"
    )
    return in_tiles(
        replicas,
        [*_BLOCK_KEY, "share"],
        kernel,
        blocks.selectExpr(*_EDGE_KEY, *columns).schema,
    )


def _score_terms_in_tasks(scores: DataFrame, unsure: DataFrame) -> DataFrame:
    """Return exact fractions that sum to each ``unsure`` edge's score, one per block replica."""
    flags = unsure.selectExpr(*_EDGE_KEY, "true AS unsure")
    blocks = lookup(
        lookup(scores, unsure, _BLOCK_KEY, "semi"), flags, _EDGE_KEY, "left"
    )
    source_factors = {
        f"factor_{endpoint}": F.col(f"weight_{endpoint}") / 2 for endpoint in _EDGE_KEY
    }
    blocks = blocks.fillna({"unsure": False}).withColumns(
        source_factors | {"n_sources": F.col("block_edges")}
    )
    columns = "0L AS times", "'' AS numerator", "'' AS denominator"
    return _apply_block_kernel(blocks, block_kernels.recounted_credits, *columns)


def _score_terms_by_joins(scores: DataFrame, unsure: DataFrame) -> DataFrame:
    """Return fractions that sum to each ``unsure`` edge's score, using a join-based search.

    Each vertex pair contributes the fraction of its shortest paths that cross the edge. Path
    counts are doubles, so the fractions are exact for up to 2**53 paths per pair.
    """
    edges = lookup(scores, unsure, "component", "semi").select(_EDGE_KEY)
    edges, n_edges = materialize_with_metric(edges)
    endpoint_paths = add_column_suffix(
        shortest_paths_from(edges, degrees(unsure)), "end"
    )
    src_paths, dst_paths = (
        lookup(unsure.select(_EDGE_KEY), endpoint_paths, {col: "source_end"})
        for col in _EDGE_KEY
    )
    src_paths = add_column_suffix(src_paths, 1, _EDGE_KEY)
    dst_paths = add_column_suffix(dst_paths, 2, _EDGE_KEY)
    vertices, n_vertices = materialize_with_metric(degrees(edges))
    vertices = vertices.withColumn("size", lit(n_vertices))
    terms = []
    for batch in Sources().batches(max(1, MAX_SEARCH_ROWS // n_edges), n_vertices):
        output_path = new_scratch_path(edges.sparkSession, "terms")
        with temporary_scratch(edges.sparkSession):
            pairs = shortest_paths_from(
                edges, vertices.filter(batch.includes("vertex"))
            )
            pairs = lookup(pairs, src_paths, {"source": "vertex_end_1"})
            pairs = lookup(
                pairs, dst_paths, {"vertex": "vertex_end_2", "src": "src", "dst": "dst"}
            )
            fractions = pairs.filter(
                "distance_end_1 + 1 + distance_end_2 = distance"
            ).selectExpr(
                *_EDGE_KEY,
                "string(paths_end_1 * paths_end_2) AS numerator",
                "string(paths) AS denominator",
            )
            fraction_counts = fractions.groupBy(fractions.columns).agg(
                expr("count(*) AS times")
            )
            terms.append(write_table(fraction_counts, output_path))
    return union_all(terms)
