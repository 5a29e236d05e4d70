"""Overlapping community detection by clique percolation on triangles (Palla et al., 2005).

Each edge is oriented from its lower-degree endpoint (tail) to the other (head). This bounds every
out-degree by ``sqrt(2 m)``, even for hubs, and each triangle is found from exactly one vertex.

Vertices with similar out-neighbours are grouped into batches of bounded size, and each batch
fetches the adjacency list of each of its heads once. Bitset operations then find up to a full
batch of triangles per edge. Triangles are never materialized as rows: each task returns per-edge
counts and a spanning forest over the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from footfall import kernels
from footfall.kernels import spokes
from footfall.operators.graph.components import connected_components
from footfall.operators.graph.structure import degrees, join_vertex_attributes
from footfall.operators.joins import lookup, task_count
from footfall.operators.ranking import running_totals
from footfall.operators.shipping import register_pickle_by_value
from footfall.scratch import materialize

register_pickle_by_value(kernels)

# Maximum vertices and edges per batch. The edge limit excludes the first vertex's edges.
BATCH_VERTICES = 512
BATCH_EDGES = 1 << 19


def triangle_communities(edges: DataFrame) -> DataFrame:
    """Find communities of triangles connected by shared edges, given distinct ``src < dst`` edges.

    Returns one row per community and member: ``name``, the community's smallest edge; ``vertex``;
    the community's ``size``; ``n_triangles``, the number of its triangles containing the vertex;
    and the vertex's ``n_communities``. Vertices that are not in any triangle are omitted.
    """
    edges = _orient_edges(materialize(edges.select("src", "dst")))
    closed_edges = materialize(_find_closed_edges(_batch_adjacency_lists(edges)))
    communities = connected_components(
        closed_edges.selectExpr("edge AS src", "joined AS dst")
    )
    counts = closed_edges.groupBy("edge").agg(
        *(F.sum(col).alias(col) for col in ("at_tail", "at_head"))
    )
    unpivot_expr = (
        "stack(2, src, if(upward, at_tail, at_head), dst, if(upward, at_head, at_tail))"
    )
    members = materialize(
        edges.join(counts, "edge")
        .join(
            communities.selectExpr("vertex AS edge", "component AS community"), "edge"
        )
        .selectExpr(
            "community", "struct(src, dst) AS link", f"{unpivot_expr} AS (vertex, n)"
        )
        .groupBy("community", "vertex")
        .agg(F.sum("n").alias("n_triangles"), F.min("link").alias("link"))
    )
    community_stats = members.groupBy("community").agg(F.min("link"), count("*"))
    community_stats = community_stats.toDF("community", "name", "size")
    vertex_stats = members.groupBy("vertex").agg(count("*").alias("n_communities"))
    return lookup(
        lookup(members, community_stats, "community"), vertex_stats, "vertex"
    ).select("name", "vertex", "size", "n_triangles", "n_communities")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges by degree and add numeric ``edge``, ``tail`` and ``head`` ids.

    ``upward`` is true when ``src`` is the tail.
    """
    vertices = materialize(
        degrees(edges).withColumn("code", monotonically_increasing_id())
    )
    return materialize(
        join_vertex_attributes(edges, vertices)
        .withColumn("upward", expr("degree_src <= degree_dst"))
        .selectExpr(
            *edges.columns,
            "upward",
            "monotonically_increasing_id() AS edge",
            "if(upward, code_src, code_dst) AS tail",
            "if(upward, code_dst, code_src) AS head",
        )
    )


def _batch_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Group adjacency lists into batches, returning ``batch, tail, onward``.

    Lists are ordered by MinHash, since lists with the same minimum hash tend to share heads.
    """
    adjacency = edges.groupBy("tail").agg(
        expr("collect_list(struct(head, edge)) AS onward"),
        expr("min(xxhash64(head)) AS mark"),
    )
    load_expr = f"greatest(size(onward), {BATCH_EDGES // BATCH_VERTICES})"
    cumulative = running_totals(adjacency, ["mark", "tail"], {"load": load_expr})
    batch_expr = f"(load - 1) div {BATCH_EDGES} AS batch"
    return materialize(cumulative.selectExpr(batch_expr, "tail", "onward"))


def _find_closed_edges(adjacency: DataFrame) -> DataFrame:
    """Stream each batch, then its heads' adjacency lists, through :func:`spokes.closed_edges`."""
    heads = adjacency.selectExpr("batch", "explode(onward.head) AS tail").distinct()
    head_lists = lookup(heads, adjacency.drop("batch"), "tail").selectExpr(
        "*", "2 * batch + 1 AS turn"
    )
    shuffle_partitions = int(
        adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        head_lists.unionByName(adjacency.selectExpr("*", "2 * batch AS turn"))
        .repartition(max(shuffle_partitions, task_count(adjacency)), "batch")
        .sortWithinPartitions("turn")
        .mapInArrow(spokes.closed_edges, spokes.OUTPUT_SCHEMA)
    )
