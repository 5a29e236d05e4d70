"""K-core decomposition: compute the core number of each vertex (Seidman, 1983).

The k-core is the largest subgraph in which every vertex has degree at least k. A vertex's degree
is an upper bound on its core number, as is the h-index of its neighbours' bounds. Iterating the
h-index update converges to the core numbers for all k at once (Montresor, De Pellegrini and
Miorandi, 2013).

Each iteration propagates a change by one hop, so a long chain would need one iteration per edge.
However, a *tight* vertex has exactly enough neighbours to support its bound, which drops as soon
as one of them stops supporting it. Connected tight vertices therefore drop together, so every few
iterations these cascades are resolved in one go using connected components.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from footfall.operators.graph.components import connected_components
from footfall.operators.graph.paths import StepFunction, stepping
from footfall.operators.graph.structure import degrees
from footfall.operators.joins import lookup, add_column_suffix
from footfall.scratch import materialize, materialize_with_metric

STEPS_PER_AVALANCHE = 8


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree, core_number`` for distinct ``src, dst`` edges without self-loops."""
    edges = materialize(edges.select("src", "dst"))
    bounds = degrees(edges).withColumn("bound", col("degree"))
    bounds, total = materialize_with_metric(bounds, "sum(bound)")
    with stepping(edges) as step:
        for iteration in count(1):
            new_bounds, new_total = materialize_with_metric(
                _compute_h_indices(bounds, step), "sum(bound)"
            )
            if new_total == total:
                return new_bounds.selectExpr("vertex", "degree", "bound AS core_number")
            if iteration % STEPS_PER_AVALANCHE == 0:
                cascaded = _cascade_decrements(bounds, new_bounds, step)
                new_bounds, new_total = materialize_with_metric(cascaded, "sum(bound)")
            bounds, total = new_bounds, new_total


def _compute_h_indices(bounds: DataFrame, step: StepFunction) -> DataFrame:
    """Compute each vertex's next bound as the h-index of its neighbours' bounds.

    Bounds are pre-aggregated, so a hub gets one row per distinct bound, not one per neighbour.
    """
    bound_counts = (
        step(bounds.select("vertex", "bound")).groupBy("neighbour", "bound").count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("neighbour").orderBy(desc("bound"))
    )
    return (
        bound_counts.withColumn("as_high", cumulative_count)
        .groupBy("neighbour")
        .agg(
            expr("sum(count) AS degree"),
            expr("max(struct(least(bound, as_high) AS bound, as_high)) AS best"),
        )
        .select("neighbour", "degree", "best.*")
        .selectExpr(
            "neighbour AS vertex", "degree", "bound", "as_high = bound AS tight"
        )
    )


def _cascade_decrements(
    before: DataFrame, after: DataFrame, step: StepFunction
) -> DataFrame:
    """Decrement the bounds of tight vertices that just lost a supporting neighbour.

    The decrement cascades to all connected tight vertices with the same bound.
    """
    states = lookup(after, before.selectExpr("vertex", "bound AS earlier"), "vertex")
    neighbours = lookup(
        step(after.filter("tight")),
        add_column_suffix(states, 2),
        {"neighbour": "vertex_2"},
    )
    lost_support = "bound_2 < bound AND bound <= earlier_2"
    # A self-loop flags a vertex that has lost a supporting neighbour.
    tight_edges = materialize(
        neighbours.filter(f"{lost_support} OR tight_2 AND bound_2 = bound").selectExpr(
            "vertex AS src", f"if({lost_support}, vertex, neighbour) AS dst"
        )
    )
    components = connected_components(tight_edges)
    seeds = lookup(
        components, tight_edges.filter("src = dst"), {"vertex": "src"}, "semi"
    )
    affected = lookup(components, seeds.select("component").distinct(), "component")
    return lookup(after, affected, "vertex", "left").selectExpr(
        "vertex", "degree", "bound - int(component IS NOT NULL) AS bound"
    )
