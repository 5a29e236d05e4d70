"""Build co-occurrence graphs from overlapping sets, with basic vertex and edge operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, greatest, least, sort_array

from footfall.operators.joins import lookup, add_column_suffix
from footfall.operators.overlap import SetIndex, Threshold


def cooccurrence_edges(members: DataFrame, threshold: int) -> DataFrame:
    """Return ``src, dst, shared`` edges between sets that share at least ``threshold`` elements."""
    pairs = SetIndex.of(members).pairs(Threshold(common=threshold))
    return pairs.selectExpr("id_1 AS src", "id_2 AS dst", "common AS shared")


def to_directed_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Return every edge in both directions as ``vertex, neighbour``, plus ``columns``."""
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (vertex, neighbour)", *columns
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``vertex``."""
    return to_directed_edges(edges).groupBy("vertex").agg(count("*").alias("degree"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree, neighbours`` with sorted neighbour lists.

    Intended for export; algorithms use :func:`to_directed_edges`.
    """
    neighbours = sort_array(collect_list("neighbour")).alias("neighbours")
    return (
        to_directed_edges(edges)
        .groupBy("vertex")
        .agg(count("*").alias("degree"), neighbours)
    )


def join_vertex_attributes(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the columns of ``vertices`` onto both endpoints, suffixed ``_src`` and ``_dst``."""
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            add_column_suffix(vertices, endpoint, keep=["vertex"]),
            {endpoint: "vertex"},
            how,
        )
    return edges


def filter_edges(edges: DataFrame, condition: str) -> DataFrame:
    """Keep edges matching ``condition``, adding self-loops so components retain every vertex."""
    return edges.selectExpr(
        f"stack(2, src, if({condition}, dst, src), dst, dst) AS (src, dst)"
    )


def contract_edges(edges: DataFrame, vertices: DataFrame, label: str) -> DataFrame:
    """Replace each endpoint with its ``label`` and drop the resulting self-loops."""
    label_cols = f"{label}_src", f"{label}_dst"
    return (
        join_vertex_attributes(edges, vertices.select("vertex", label))
        .withColumns({"src": least(*label_cols), "dst": greatest(*label_cols)})
        .filter("src <> dst")
        .drop(*label_cols)
    )
