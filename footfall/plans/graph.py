"""Plans over the co-occurrence graph of users who have businesses in common."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import graph as jobs
from footfall.operators.codes import encode_members
from footfall.operators.graph import (
    betweenness,
    modularity,
    paths,
    structure,
    suggestions,
)
from footfall.operators.graph.components import (
    ComponentGraph,
    cluster_matching_sets,
    with_connected,
)
from footfall.operators.graph.girvan_newman import RemovalLog
from footfall.operators.graph.louvain import louvain_communities
from footfall.operators.overlap import Threshold
from footfall.operators.sets import build_memberships
from footfall.operators.states import infer_home_states
from footfall.plans.arguments import job_paths
from footfall.scratch import new_scratch_path
from footfall.sources.data_folder import read_table
from footfall.sources.reports import format_community_lines

# Minimum shared businesses per edge. STRICT yields many small components, LOOSE a giant one.
STRICT_EDGE_THRESHOLD = 7
MEDIUM_EDGE_THRESHOLD = 5
LOOSE_EDGE_THRESHOLD = 3

_USER_COLUMN_RENAMES = {
    "src": "user_id_1",
    "dst": "user_id_2",
    "vertex": "user_id",
    "source": "source_id",
}


def user_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the edges of the strict graph, with the number of shared businesses."""
    return jobs.link_users(
        spark, STRICT_EDGE_THRESHOLD, *_get_job_paths(spark, data_dir)
    )


def user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's neighbours in the loose graph."""
    return structure.adjacency_lists(
        _edges(spark, data_dir, LOOSE_EDGE_THRESHOLD)
    ).withColumnsRenamed(_USER_COLUMN_RENAMES)


def suggest_user_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest for each user in the loose graph the ten non-adjacent users with most common neighbours."""
    baskets, user_encoding, _ = encode_members(_read_baskets(spark, data_dir))
    suggested = suggestions.suggest_links(
        structure.cooccurrence_edges(baskets, LOOSE_EDGE_THRESHOLD), 10
    )
    suggested = user_encoding.decode(suggested, "vertex", "suggested")
    return suggested.withColumnsRenamed(
        {"vertex": "user_id", "suggested": "suggested_id"}
    )


def graph_summary_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize graph size and connectivity at several thresholds, to help choose one."""
    return modularity.summarize_thresholds(
        _read_baskets(spark, data_dir),
        [LOOSE_EDGE_THRESHOLD, MEDIUM_EDGE_THRESHOLD, STRICT_EDGE_THRESHOLD, 10],
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's component in the loose graph. Isolated users form singleton components."""
    components = cluster_matching_sets(
        _read_baskets(spark, data_dir), Threshold(common=LOOSE_EDGE_THRESHOLD)
    )
    return components.withColumnsRenamed(_USER_COLUMN_RENAMES)


def component_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one report line per component of the strict graph."""
    return format_community_lines(
        jobs.report_components(
            spark, STRICT_EDGE_THRESHOLD, *_get_job_paths(spark, data_dir)
        )
    )


def pair_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested pair of users is connected by a path in the medium graph."""
    pairs = read_table(spark, data_dir, "user_pairs").toDF("pair_id", "src", "dst")
    components = cluster_matching_sets(
        _read_baskets(spark, data_dir), Threshold(common=MEDIUM_EDGE_THRESHOLD)
    )
    return with_connected(pairs, components).select("pair_id", "connected")


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances and shortest-path counts between all connected users in the strict graph."""
    return paths.all_shortest_paths(
        _build_strict_graph(spark, data_dir)
    ).withColumnsRenamed(_USER_COLUMN_RENAMES)


def distances_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from the highest-degree user to every reachable user in the loose graph."""
    distances = paths.shortest_paths_from_hub(
        _read_baskets(spark, data_dir), LOOSE_EDGE_THRESHOLD
    )
    return distances.select("vertex", "source", "distance", "paths").withColumnsRenamed(
        _USER_COLUMN_RENAMES
    )


def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact betweenness of every edge in the strict graph."""
    return jobs.score_links(
        spark, STRICT_EDGE_THRESHOLD, *_get_job_paths(spark, data_dir)
    ).withColumnsRenamed(_USER_COLUMN_RENAMES)


def user_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's betweenness in the strict graph, to find users who bridge communities."""
    scores = betweenness.vertex_betweenness(_build_strict_graph(spark, data_dir))
    return scores.withColumnsRenamed(_USER_COLUMN_RENAMES)


def approx_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the betweenness of every edge in the loose graph."""
    graph = ComponentGraph.of(_edges(spark, data_dir, LOOSE_EDGE_THRESHOLD))
    return betweenness.estimate_edge_betweenness(graph).withColumnsRenamed(
        _USER_COLUMN_RENAMES
    )


def girvan_newman_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the strict graph, maximizing modularity over the remaining edges."""
    membership = jobs.detect_communities(
        spark,
        STRICT_EDGE_THRESHOLD,
        *_get_job_paths(spark, data_dir),
        new_scratch_path(spark, "communities")
    )
    return membership.selectExpr("vertex AS user_id", "community", "size", "line_no")


def communities_by_standard_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the strict graph, maximizing modularity over the original edges."""
    removal_log = RemovalLog.of(_build_strict_graph(spark, data_dir))
    return removal_log.best_communities("original").withColumnsRenamed(
        _USER_COLUMN_RENAMES
    )


def edge_removal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Girvan-Newman edge removal order, with the modularity at each split."""
    return (
        RemovalLog.of(_build_strict_graph(spark, data_dir))
        .entries()
        .withColumnsRenamed(_USER_COLUMN_RENAMES)
    )


def community_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three businesses visited by the most members of each community."""
    membership = RemovalLog.of(_build_strict_graph(spark, data_dir)).best_communities()
    top_businesses = modularity.top_elements_per_community(
        membership, _read_baskets(spark, data_dir), top=3
    )
    return top_businesses.withColumnRenamed("element", "business_id")


def home_state_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of the loose graph when users are grouped by home state."""
    home_states = infer_home_states(
        read_table(spark, data_dir, "interactions"),
        read_table(spark, data_dir, "businesses"),
    ).toDF("vertex", "community")
    scores = modularity.cooccurrence_scores(
        _read_baskets(spark, data_dir), LOOSE_EDGE_THRESHOLD, home_states
    )
    return scores.withColumnsRenamed({"community": "state", "size": "n_users"})


def large_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the loose graph using the Louvain method."""
    return louvain_communities(
        _edges(spark, data_dir, LOOSE_EDGE_THRESHOLD)
    ).withColumnsRenamed(_USER_COLUMN_RENAMES)


def overlapping_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of adjacent triangles in the loose graph, and users who belong to several."""
    return jobs.detect_overlapping_communities(
        spark, LOOSE_EDGE_THRESHOLD, *_get_job_paths(spark, data_dir)
    )


def _get_job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return job_paths(spark, data_dir, "interactions")


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_memberships(
        read_table(spark, data_dir, "interactions"), "user_id", "business_id"
    )


def _edges(spark: SparkSession, data_dir: str, threshold: int) -> DataFrame:
    return structure.cooccurrence_edges(_read_baskets(spark, data_dir), threshold)


def _build_strict_graph(spark: SparkSession, data_dir: str) -> ComponentGraph:
    return ComponentGraph.of(_edges(spark, data_dir, STRICT_EDGE_THRESHOLD))
