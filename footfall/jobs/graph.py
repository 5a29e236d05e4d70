"""Jobs on the user co-occurrence graph, whose edges connect users with businesses in common."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.concurrency import run_concurrently
from footfall.operators.graph.betweenness import (
    edge_betweenness,
    estimate_edge_betweenness,
)
from footfall.operators.graph.components import ComponentGraph, cluster_matching_sets
from footfall.operators.graph.girvan_newman import INNER_EDGES, RemovalLog
from footfall.operators.graph.louvain import louvain_communities
from footfall.operators.graph.structure import cooccurrence_edges
from footfall.operators.graph.triangles import triangle_communities
from footfall.operators.overlap import Threshold
from footfall.operators.sets import build_memberships
from footfall.scratch import materialize
from footfall.sources import reports
from footfall.sources.readers import read_interactions
from footfall.sources.tables import write_table


def link_users(
    spark: SparkSession, threshold: int, interactions: str, table: str
) -> DataFrame:
    """Write the edges between users who share at least a threshold number of businesses."""
    edges = _edges(spark, threshold, interactions)
    return write_table(edges.toDF("user_id_1", "user_id_2", "shared"), table)


def score_links(
    spark: SparkSession, threshold: int, interactions: str, output: str
) -> DataFrame:
    """Report the exact betweenness of every edge, in descending order."""
    graph = ComponentGraph.of(_edges(spark, threshold, interactions))
    return _write_scores(edge_betweenness(graph), output)


def estimate_link_scores(
    spark: SparkSession, threshold: int, interactions: str, output: str
) -> DataFrame:
    """Report approximate edge betweenness, for graphs with a giant component."""
    graph = ComponentGraph.of(_edges(spark, threshold, interactions))
    return _write_scores(estimate_edge_betweenness(graph), output)


def detect_communities(
    spark: SparkSession,
    threshold: int,
    interactions: str,
    betweenness_output: str,
    communities_output: str,
    *,
    inner_edges: str = "surviving",
) -> DataFrame:
    """Report betweenness and Girvan-Newman communities (inner edges: surviving or original)."""
    if inner_edges not in INNER_EDGES:
        raise ValueError(
            f"Inner edges must be one of {list(INNER_EDGES)}, not {inner_edges!r}."
        )
    graph = ComponentGraph.of(_edges(spark, threshold, interactions))
    write_report = partial(_write_scores, edge_betweenness(graph), betweenness_output)
    removal_log, _ = run_concurrently(
        spark, [partial(RemovalLog.of, graph), write_report]
    )
    return reports.write_communities(
        removal_log.best_communities(inner_edges), communities_output
    )


def detect_large_communities(
    spark: SparkSession, threshold: int, interactions: str, table: str
) -> DataFrame:
    """Write each connected user's Louvain community, for graphs too large for Girvan-Newman."""
    membership = louvain_communities(_edges(spark, threshold, interactions))
    return write_table(membership.withColumnRenamed("vertex", "user_id"), table)


def detect_overlapping_communities(
    spark: SparkSession, threshold: int, interactions: str, table: str
) -> DataFrame:
    """Write the members of communities of adjacent triangles; a user may belong to several."""
    members = triangle_communities(_edges(spark, threshold, interactions))
    alias_exprs = (
        "name.src AS community_1",
        "name.dst AS community_2",
        "vertex AS user_id",
    )
    return write_table(members.selectExpr(*alias_exprs, *members.columns[2:]), table)


def report_components(
    spark: SparkSession, threshold: int, interactions: str, output: str
) -> DataFrame:
    """Report the connected components of the user graph, one per line, excluding isolated users."""
    components = cluster_matching_sets(
        _read_baskets(spark, interactions), Threshold(common=threshold)
    )
    membership = components.filter("size > 1").withColumnRenamed(
        "component", "community"
    )
    return reports.write_communities(membership, output)


def _read_baskets(spark: SparkSession, interactions: str) -> DataFrame:
    return build_memberships(
        read_interactions(spark, interactions), "user_id", "business_id"
    )


def _edges(spark: SparkSession, threshold: int, interactions: str) -> DataFrame:
    return cooccurrence_edges(_read_baskets(spark, interactions), threshold)


def _write_scores(scores: DataFrame, output: str) -> DataFrame:
    scores = materialize(scores)
    reports.write_betweenness(scores, output)
    return scores
