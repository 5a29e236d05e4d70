"""DuckDB reference queries for the similarity plans."""

from footfall.plans.graph_sql import components
from footfall.plans.itemsets_sql import DISTINCT_VISITS


def _overlaps_sql(id_col: str, element_col: str) -> str:
    """Build SQL for all ordered pairs ``id_1, id_2`` that share an element, including self-pairs."""
    return f"""(
        WITH v AS (SELECT *, count(*) OVER (PARTITION BY {id_col}) AS n FROM {DISTINCT_VISITS})
        SELECT a.{id_col} AS id_1, b.{id_col} AS id_2, least(a.n, b.n) AS smaller, count(*) AS n_both,
               a.n + b.n - n_both AS n_either, n_both / n_either AS similarity
        FROM v a JOIN v b USING ({element_col}) GROUP BY id_1, id_2, a.n, b.n
    )"""


_BUSINESS_OVERLAPS = _overlaps_sql("business_id", "user_id")

_MINHASH_VALUES = f"""(
    WITH primes AS (
        SELECT p, row_number() OVER (ORDER BY p DESC) AS j FROM range(996000, 1000000) t(p)
        WHERE NOT EXISTS (FROM range(2, 1000) d(d) WHERE p % d = 0) QUALIFY j <= 200
    ), coded AS (SELECT business_id, dense_rank() OVER (ORDER BY user_id) - 1 AS x FROM {DISTINCT_VISITS})
    SELECT business_id, j, count(*) AS n_users, min((11 * j * x + 23 * j) % p) AS value
    FROM coded, primes GROUP BY ALL
)"""

_BANDS = f"""(
    SELECT business_id, ((j - 1) // 2)::INTEGER AS band,
           arg_min(value, j) AS hash_1, arg_max(value, j) AS hash_2
    FROM {_MINHASH_VALUES} GROUP BY ALL
)"""

SIMILAR_BUSINESSES = f"""
    SELECT id_1 AS business_id_1, id_2 AS business_id_2, similarity FROM {_BUSINESS_OVERLAPS}
    WHERE id_1 < id_2 AND similarity >= 0.5
"""

SIMILAR_USERS = f"""
    SELECT id_1 AS user_id_1, id_2 AS user_id_2, similarity
    FROM {_overlaps_sql("user_id", "business_id")}
    WHERE id_1 < id_2 AND smaller >= 5 AND similarity >= 0.5
"""

NEAREST_BUSINESSES = f"""
    SELECT id_1 AS business_id,
           row_number() OVER (PARTITION BY id_1 ORDER BY similarity DESC, id_2)::INTEGER AS rank,
           id_2 AS neighbour_id, similarity
    FROM {_BUSINESS_OVERLAPS} WHERE id_1 <> id_2 QUALIFY rank <= 5
"""

SIMILAR_BUSINESS_GROUPS = f"""
    SELECT vertex AS business_id, component AS group_id, size AS group_size
    FROM {components(f"({SIMILAR_BUSINESSES})")}
"""

RECOMMEND_SIMILAR_BUSINESSES = f"""
    SELECT v.user_id, id_2 AS business_id, similarity, id_1 AS because_of
    FROM {DISTINCT_VISITS} v JOIN {_BUSINESS_OVERLAPS} ON id_1 = v.business_id AND similarity >= 0.5
    ANTI JOIN {DISTINCT_VISITS} seen ON seen.user_id = v.user_id AND seen.business_id = id_2
    QUALIFY row_number() OVER (PARTITION BY v.user_id, id_2 ORDER BY similarity DESC, id_1) = 1
"""

REQUESTED_PAIR_JACCARD = f"""
    WITH visitors AS (SELECT business_id, list(user_id) AS users FROM {DISTINCT_VISITS} GROUP BY ALL)
    SELECT pair_id, len(list_intersect(coalesce(a.users, []), coalesce(b.users, []))) AS n_both,
           coalesce(len(a.users), 0) + coalesce(len(b.users), 0) - n_both AS n_either,
           n_both / nullif(n_either, 0) AS similarity
    FROM business_pairs
    LEFT JOIN visitors a ON a.business_id = business_id_1
    LEFT JOIN visitors b ON b.business_id = business_id_2
"""

MINHASH_SIGNATURES = f"""
    SELECT business_id, n_users, list(value ORDER BY j) AS signature FROM {_MINHASH_VALUES} GROUP BY ALL
"""

LSH_BUCKETS = f"""
    SELECT band, hash_1, hash_2, list_sort(list(business_id)) AS business_ids FROM {_BANDS}
    GROUP BY ALL HAVING count(*) > 1
"""

LSH_CANDIDATE_PAIRS = f"""
    WITH bands AS MATERIALIZED {_BANDS}
    SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*)::INT AS n_bands
    FROM bands a JOIN bands b USING (band, hash_1, hash_2)
    WHERE a.business_id < b.business_id GROUP BY ALL
"""

LSH_RECALL_BY_SIMILARITY = f"""
    SELECT (10 * n_both // n_either)::INTEGER AS tenth, count(*) AS n_pairs,
           count(n_bands) AS n_caught, n_caught / n_pairs AS recall
    FROM {_BUSINESS_OVERLAPS}
    LEFT JOIN ({LSH_CANDIDATE_PAIRS}) ON id_1 = business_id_1 AND id_2 = business_id_2
    WHERE id_1 < id_2 GROUP BY tenth
"""
