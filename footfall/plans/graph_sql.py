"""DuckDB SQL reference queries for the graph plans."""

from footfall.plans.itemsets_sql import DISTINCT_VISITS
from footfall.plans.reviews_sql import BUSINESS_STATES


def _links(threshold: int) -> str:
    return f"""(
        SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, count(*) AS shared
        FROM {DISTINCT_VISITS} a JOIN {DISTINCT_VISITS} b USING (business_id) WHERE a.user_id < b.user_id
        GROUP BY ALL HAVING shared >= {threshold}
    )"""


def _directed_edges_sql(edges: str) -> str:
    return f"(SELECT unnest([a, b]) AS vertex, unnest([b, a]) AS neighbour FROM {edges} e(a, b))"


def components(edges: str) -> str:
    """Build a connected components subquery that returns ``vertex, component, size``.

    The first two columns of ``edges`` are the endpoints of each edge.
    """
    return f"""(
        WITH RECURSIVE arcs AS MATERIALIZED {_directed_edges_sql(edges)},
        marks(vertex, component) USING KEY (vertex) AS (
            SELECT DISTINCT vertex, vertex FROM arcs
            UNION ALL
            SELECT a.neighbour, min(m.component)
            FROM marks m JOIN arcs a USING (vertex)
            JOIN recurring.marks known ON known.vertex = a.neighbour
            WHERE m.component < known.component GROUP BY a.neighbour
        )
        SELECT *, count(*) OVER (PARTITION BY component) AS size FROM marks
    )"""


def _shortest_paths_sql(
    threshold: int, sources: str = "SELECT DISTINCT vertex FROM arcs"
) -> str:
    return f"""(
        WITH RECURSIVE arcs AS MATERIALIZED {_directed_edges_sql(_links(threshold))},
        reached(source_id, user_id, distance, paths) USING KEY (source_id, user_id) AS (
            SELECT vertex, vertex, 0, 1::DOUBLE FROM ({sources})
            UNION ALL
            SELECT r.source_id, a.neighbour, r.distance + 1, sum(r.paths)
            FROM reached r JOIN arcs a ON a.vertex = r.user_id
            ANTI JOIN recurring.reached known
                ON known.source_id = r.source_id AND known.user_id = a.neighbour
            GROUP BY ALL
        )
        SELECT * FROM reached
    )"""


def _graph_summary_sql(threshold: int) -> str:
    return f"""
        SELECT {threshold} AS threshold, coalesce(sum(size), 0)::BIGINT AS n_vertices,
               coalesce(sum(volume) // 2, 0)::BIGINT AS n_edges,
               coalesce(max(top_degree), 0) AS max_degree, count(*) AS n_components,
               coalesce(max(size), 0) AS largest_component,
               1 - sum(volume * volume) / sum(volume) ** 2 AS modularity
        FROM (
            SELECT component, size, sum(degree) AS volume, max(degree) AS top_degree
            FROM {components(_links(threshold))}
            JOIN (SELECT vertex, count(*) AS degree FROM {_directed_edges_sql(_links(threshold))} GROUP BY ALL)
            USING (vertex) GROUP BY ALL
        )
    """


USER_GRAPH_EDGES = f"SELECT * FROM {_links(7)}"

USER_NEIGHBOURS = f"""
    SELECT vertex AS user_id, count(*) AS degree, list_sort(list(neighbour)) AS neighbours
    FROM {_directed_edges_sql(_links(3))} GROUP BY vertex
"""

GRAPH_SUMMARY_BY_THRESHOLD = " UNION ALL ".join(map(_graph_summary_sql, [3, 5, 7, 10]))

CONNECTED_COMPONENTS = f"""
    SELECT DISTINCT user_id, coalesce(component, user_id) AS component, coalesce(size, 1) AS size
    FROM {DISTINCT_VISITS} LEFT JOIN {components(_links(3))} ON vertex = user_id
"""

COMPONENT_REPORT = f"""
    SELECT row_number() OVER (ORDER BY size, component) AS line_no, size,
           string_agg('''' || vertex || '''', ', ' ORDER BY vertex) AS line
    FROM {components(_links(7))} GROUP BY component, size
"""

PAIR_REACHABILITY = f"""
    WITH found AS MATERIALIZED {components(_links(5))}
    SELECT pair_id, coalesce(a.component, user_id_1) = coalesce(b.component, user_id_2) AS connected
    FROM user_pairs
    LEFT JOIN found a ON a.vertex = user_id_1 LEFT JOIN found b ON b.vertex = user_id_2
"""

SHORTEST_PATH_COUNTS = f"SELECT * FROM {_shortest_paths_sql(7)}"

_HUB_VERTEX = (
    "SELECT vertex FROM arcs GROUP BY vertex ORDER BY count(*) DESC, vertex LIMIT 1"
)

DISTANCES_FROM_HUB = f"SELECT user_id, source_id, distance, paths FROM {_shortest_paths_sql(3, _HUB_VERTEX)}"

EDGE_BETWEENNESS = f"""
    WITH p AS MATERIALIZED {_shortest_paths_sql(7)},
    nearer AS MATERIALIZED (
        SELECT user_id_1, user_id_2, a.source_id, a.distance < b.distance AS first_end,
               least(a.distance, b.distance) AS distance,
               if(a.distance < b.distance, a.paths, b.paths) AS paths
        FROM {_links(7)} JOIN p a ON a.user_id = user_id_1
        JOIN p b ON b.user_id = user_id_2 AND b.source_id = a.source_id AND a.distance <> b.distance
    )
    SELECT user_id_1, user_id_2, sum(s.paths * t.paths / p.paths) AS betweenness
    FROM nearer s JOIN nearer t USING (user_id_1, user_id_2)
    JOIN p ON p.source_id = s.source_id AND p.user_id = t.source_id
    WHERE s.first_end AND NOT t.first_end AND p.distance = s.distance + 1 + t.distance
    GROUP BY ALL
"""

USER_BETWEENNESS = f"""
    WITH p AS MATERIALIZED {_shortest_paths_sql(7)},
    through AS (
        SELECT s.source_id AS vertex, sum(s.paths * t.paths / p.paths) AS score
        FROM p s JOIN p t ON t.source_id = s.source_id AND s.user_id < t.user_id
        JOIN p ON p.source_id = s.user_id AND p.user_id = t.user_id
        WHERE s.distance > 0 AND t.distance > 0 AND p.distance = s.distance + t.distance
        GROUP BY ALL
    )
    SELECT vertex AS user_id, count(*) AS degree, coalesce(score, 0) AS betweenness
    FROM {_directed_edges_sql(_links(7))} LEFT JOIN through USING (vertex) GROUP BY ALL
"""

HOME_STATE_MODULARITY = f"""
    WITH arcs AS MATERIALIZED {_directed_edges_sql(_links(3))},
    homes AS (
        SELECT user_id, state FROM {DISTINCT_VISITS} JOIN {BUSINESS_STATES} USING (business_id)
        GROUP BY user_id, state
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, state) = 1
    ), totals AS (
        SELECT a.state, count(DISTINCT vertex) AS n_users,
               count(*) FILTER (a.state = b.state) // 2 AS inner_edges, count(*) AS degree_sum,
               (SELECT count(*) / 2 FROM arcs) AS m
        FROM arcs JOIN homes a ON a.user_id = vertex LEFT JOIN homes b ON b.user_id = neighbour
        GROUP BY a.state
    )
    SELECT * EXCLUDE (m), inner_edges / m - (degree_sum / (2 * m)) ** 2 AS contribution,
           sum(contribution) OVER () AS modularity
    FROM totals
"""
