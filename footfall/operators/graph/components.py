"""Connected components by repeated contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each task first reduces its own edges to a spanning forest. While the combined forests
are too large to merge in one task, joins contract each vertex into a neighbour, which
shrinks the graph by a constant factor regardless of its diameter.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from footfall.operators.cores import CoreIndex
from footfall.operators.graph import kernels
from footfall.operators.graph.structure import (
    to_directed_edges,
    contract_edges,
    join_vertex_attributes,
)
from footfall.operators.joins import lookup
from footfall.operators.overlap import SetIndex, Threshold
from footfall.operators.shipping import register_pickle_by_value
from footfall.scratch import materialize, materialize_with_metric

register_pickle_by_value(kernels)

# Maximum number of edges that a task holds in memory at a time.
MAX_TASK_EDGES = 2_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``vertex, component, size``, using each component's smallest vertex as its ID.

    Edges may be duplicated and in either direction. To include an isolated vertex, add a self-loop.
    """

    def label_partitions(graph: DataFrame) -> DataFrame:
        schema = graph.selectExpr(
            "src AS vertex", "src AS component", "0L AS size"
        ).schema
        kernel = partial(kernels.label_components, max_edges=max_task_edges)
        return graph.select("src", "dst").mapInArrow(kernel, schema)

    def build_spanning_forest(graph: DataFrame) -> tuple[DataFrame, int]:
        star_edges = label_partitions(graph).filter("vertex <> component OR size = 1")
        return materialize_with_metric(
            star_edges.selectExpr("component AS src", "vertex AS dst")
        )

    parent_maps = []
    forest, n_edges = build_spanning_forest(edges)
    while n_edges > max_task_edges:
        parent_maps.append(materialize(_choose_parents(forest, seed=len(parent_maps))))
        forest, n_edges = build_spanning_forest(
            contract_edges(forest, parent_maps[-1], "parent").distinct()
        )
    # The edge count above guarantees that the remaining forest fits in one task.
    labels = materialize(label_partitions(forest.coalesce(1)))
    if not parent_maps:
        return labels

    for parents in reversed(parent_maps):
        parent_labels = lookup(parents, labels, {"parent": "vertex"}, "left")
        component = coalesce("component", "parent").alias("component")
        labels = materialize(parent_labels.select("vertex", component))
    return _label_and_size_components(labels)


def cluster_matching_sets(members: DataFrame, threshold: Threshold) -> DataFrame:
    """Return ``vertex, component, size`` for every set in the graph of matching sets.

    Identical sets are deduplicated into one vertex. Matches due solely to high-frequency
    elements are reduced to a spanning forest, so dense subgraphs are never enumerated.
    """
    duplicate_groups, representatives = SetIndex.of(members).without_copies()
    if cores := CoreIndex.of(representatives, threshold):
        forest = cores.spanning_pairs([threshold.common], connected_components).drop(
            "threshold"
        )
        pairs = cores.listed_pairs().select("id_1", "id_2").union(forest)
    else:
        pairs = representatives.pairs(threshold).select("id_1", "id_2")
    components = connected_components(pairs.toDF("src", "dst")).drop("size")
    fallback_sql = f"if({threshold.met_by('size', 'size', 'size')}, leader, id)"
    labels = lookup(duplicate_groups, components, {"leader": "vertex"}, "left")
    labels = labels.selectExpr(
        "id AS vertex", f"coalesce(component, {fallback_sql}) AS component"
    )
    return _label_and_size_components(labels)


def with_connected(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``connected``: ``src`` and ``dst`` are equal or share a component; null if either is null."""
    labelled = join_vertex_attributes(
        pairs, components.select("vertex", "component"), "left"
    )
    return labelled.selectExpr(
        *pairs.columns,
        "src = dst OR coalesce(component_src = component_dst, false) AS connected",
    )


@dataclass(frozen=True)
class ComponentGraph:
    """A graph whose ``vertices`` and ``edges`` are labelled by :func:`connected_components`.

    Each edge has its ``component`` and that component's ``size`` and ``n_edges``.
    """

    vertices: DataFrame
    edges: DataFrame
    most_edges: int

    @classmethod
    def of(cls, edges: DataFrame) -> Self:
        """Split a graph into connected components, evaluating ``edges`` only once."""
        edges = materialize(edges.select("src", "dst"))
        vertices = connected_components(edges)
        labelled = lookup(edges, vertices, {"src": "vertex"})
        edge_counts = labelled.groupBy("component").agg(count("*").alias("n_edges"))
        edges_with_counts = lookup(labelled, edge_counts, "component")
        return cls(
            vertices,
            *materialize_with_metric(edges_with_counts, "coalesce(max(n_edges), 0)"),
        )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the min-hash vertex in its closed neighbourhood, then pointer-jump once."""
    candidates = to_directed_edges(edges).selectExpr(
        "vertex", "explode(array(vertex, neighbour)) AS parent"
    )
    first_hop = candidates.groupBy("vertex").agg(
        expr(f"min(struct(xxhash64({seed}, parent), parent)).parent AS via")
    )
    return lookup(first_hop, first_hop.toDF("via", "parent"), "via").drop("via")


def _label_and_size_components(labels: DataFrame) -> DataFrame:
    component_stats = labels.groupBy("component").agg(
        F.min("vertex").alias("name"), count("*").alias("size")
    )
    labels_with_stats = lookup(labels, component_stats, "component")
    return materialize(
        labels_with_stats.selectExpr("vertex", "name AS component", "size")
    )
