"""Modularity: the fraction of edges within communities minus the fraction expected by chance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from footfall.operators.graph.bundles import MultiThresholdGraph
from footfall.operators.graph.components import connected_components
from footfall.operators.graph.structure import join_vertex_attributes
from footfall.operators.joins import lookup
from footfall.operators.ranking import top_per_group
from footfall.scratch import materialize, materialize_with_metric


def community_scores(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Score a ``vertex, community`` assignment, which need not cover every vertex.

    Returns one row per community with at least one edge: ``size, inner_edges, degree_sum``,
    its ``contribution``, and the overall ``modularity`` (the sum of all contributions).
    """
    return _compute_community_scores(_edge_ends(edges, membership))


def modularity_of(edges: DataFrame, membership: DataFrame) -> float | None:
    """Return the modularity of a complete ``vertex, community`` assignment, or None without edges."""
    aggregates = F.sum("inner_degree").alias("inside"), F.sum("degree").alias("volume")
    totals = _edge_ends(edges, membership).groupBy("community").agg(*aggregates)
    modularity_sql = (
        "sum(inside) / sum(volume) - sum(pow(volume, 2)) / pow(sum(volume), 2)"
    )
    return materialize_with_metric(totals, modularity_sql)[1]


def cooccurrence_scores(
    members: DataFrame, threshold: int, membership: DataFrame
) -> DataFrame:
    """Compute :func:`community_scores` on the graph of sets sharing at least ``threshold`` elements.

    Edges due solely to high-frequency elements are counted without being enumerated.
    """
    graph = MultiThresholdGraph.of(members, [threshold])
    membership = materialize(membership.select("vertex", "community"))
    inner_degrees = (
        graph.inside(membership).degrees().selectExpr("vertex", "0L", "degree")
    )
    vertex_degrees = (
        graph.degrees()
        .selectExpr("vertex", "degree", "0L AS inner_degree")
        .union(inner_degrees)
    )
    return _compute_community_scores(
        lookup(vertex_degrees, membership, "vertex", "left")
    )


def summarize_thresholds(members: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Summarize size and connectivity of the graph of sets sharing at least ``threshold`` elements.

    The graphs for all thresholds are labelled in one run as a disjoint union. Edges due solely
    to high-frequency elements are counted without being enumerated.
    """

    def prefix_with_threshold(column: str) -> str:
        return f"concat_ws(':', threshold, {column}) AS {column}"

    graph = MultiThresholdGraph.of(members, thresholds)
    components = connected_components(
        graph.spanning_edges().selectExpr(
            prefix_with_threshold("src"), prefix_with_threshold("dst")
        )
    )
    summaries = (
        graph.degrees()
        .selectExpr("threshold", prefix_with_threshold("vertex"), "degree")
        .join(components, "vertex")
        .groupBy("threshold", "component", "size")
        .agg(F.sum("degree").alias("degree_sum"), F.max("degree").alias("max_degree"))
        .groupBy("threshold")
        .agg(
            expr("sum(size) AS n_vertices"),
            expr("sum(degree_sum) div 2 AS n_edges"),
            expr("max(max_degree) AS max_degree"),
            expr("count(*) AS n_components"),
            expr("max(size) AS largest_component"),
            expr("1 - sum(pow(degree_sum, 2)) / pow(sum(degree_sum), 2) AS modularity"),
        )
    )
    requested_thresholds = members.sparkSession.tvf.explode(lit(list(thresholds))).toDF(
        "threshold"
    )
    return requested_thresholds.join(summaries, "threshold", "left").fillna(
        0, summaries.columns[1:-1]
    )


def top_elements_per_community(
    membership: DataFrame, members: DataFrame, top: int
) -> DataFrame:
    """Return ``community, rank, element, n_members`` for each community's most frequent elements."""
    community_elements = lookup(
        members, membership.select("vertex", "community"), {"id": "vertex"}
    )
    counts = community_elements.groupBy("community", "element").agg(
        count("*").alias("n_members")
    )
    ranked = top_per_group(counts, ["community"], [desc("n_members"), "element"], top)
    return ranked.select("community", "rank", "element", "n_members")


def _edge_ends(edges: DataFrame, membership: DataFrame) -> DataFrame:
    return join_vertex_attributes(
        edges, membership.select("vertex", "community"), "left"
    ).selectExpr(
        "stack(2, src, community_src, dst, community_dst) AS (vertex, community)",
        "1L AS degree",
        "bigint(community_src <=> community_dst) AS inner_degree",
    )


def _compute_community_scores(vertex_degrees: DataFrame) -> DataFrame:
    """Compute scores from ``vertex, community, degree, inner_degree``, summing each vertex's rows."""
    totals = vertex_degrees.groupBy("community").agg(
        expr("count(DISTINCT vertex) AS size"),
        expr("sum(inner_degree) div 2 AS inner_edges"),
        expr("sum(degree) AS degree_sum"),
    )
    totals, total_degree = materialize_with_metric(
        totals, "coalesce(sum(degree_sum), 0)"
    )
    contribution = expr(
        f"2 * inner_edges / {total_degree} - pow(degree_sum / {total_degree}, 2)"
    )
    scores = totals.filter("community IS NOT NULL").withColumn(
        "contribution", contribution
    )
    return scores.withColumn("modularity", scores.agg(F.sum("contribution")).scalar())
