"""DuckDB SQL reference queries for the itemset plans."""

from footfall.plans.reviews_sql import BUSINESS_STATES

_VALID_INTERACTIONS = (
    "(SELECT * FROM interactions WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"
)
DISTINCT_VISITS = f"(SELECT DISTINCT * FROM {_VALID_INTERACTIONS})"


def _scoped_itemsets_sql(rows: str) -> str:
    """Build a subquery that returns each scope's frequent itemsets as ``scope, itemset, size, support``.

    ``rows`` must select ``scope, basket, item, needed``, where ``needed`` is the minimum support.
    """
    return f"""(
        WITH RECURSIVE held(scope, basket, item, needed) AS MATERIALIZED ({rows}),
        items AS MATERIALIZED (
            SELECT scope, item, needed, list(basket) AS baskets FROM held
            GROUP BY scope, item, needed HAVING count(*) >= needed
        ), pairs AS MATERIALIZED (
            SELECT scope, a.item AS earlier, b.item AS later
            FROM held a JOIN held b USING (scope, basket, needed) WHERE a.item < b.item
            GROUP BY scope, earlier, later, needed HAVING count(*) >= needed
        ), grown AS (
            SELECT scope, [item] AS itemset, baskets FROM items
            UNION ALL
            SELECT g.scope, list_append(g.itemset, i.item), list_intersect(g.baskets, i.baskets)
            FROM grown g
            JOIN pairs p ON p.scope = g.scope AND p.earlier = g.itemset[-1]
            JOIN items i ON i.scope = g.scope AND i.item = p.later
            WHERE len(list_intersect(g.baskets, i.baskets)) >= i.needed
        )
        SELECT scope, itemset, len(itemset)::INTEGER AS size, len(baskets) AS support FROM grown
    )"""


def _frequent_itemsets_sql(
    min_support: int, columns: str = "user_id, business_id", rows: str = DISTINCT_VISITS
) -> str:
    itemsets = _scoped_itemsets_sql(f"SELECT 0, {columns}, {min_support} FROM {rows}")
    return f"SELECT itemset, size, support FROM {itemsets}"


def _baskets_sql(kind: str, item_column: str) -> str:
    return f"""
        SELECT '{kind}' AS kind, {kind}_id AS id, list_sort(list(DISTINCT {item_column})) AS members,
               count(DISTINCT {item_column}) AS size, count(*) AS n_rows
        FROM {_VALID_INTERACTIONS} GROUP BY id
    """


USER_AND_BUSINESS_BASKETS = f"{_baskets_sql('user', 'business_id')} UNION ALL {_baskets_sql('business', 'user_id')}"

ACTIVE_USER_BASKETS = f"""
    SELECT id AS user_id, n_rows, members AS business_ids, size
    FROM ({_baskets_sql("user", "business_id")}) WHERE n_rows > 15
"""

ITEMSETS_BY_USER = _frequent_itemsets_sql(8)

ITEMSETS_BY_BUSINESS = _frequent_itemsets_sql(8, "business_id, user_id")

ITEMSETS_OF_ACTIVE_USERS = _frequent_itemsets_sql(
    6,
    rows=f"(SELECT user_id, unnest(business_ids) AS business_id FROM ({ACTIVE_USER_BASKETS}))",
)

_STATE_BASKETS = f"""
    SELECT DISTINCT state, user_id, business_id, 6
    FROM {_VALID_INTERACTIONS} JOIN {BUSINESS_STATES} USING (business_id)
    QUALIFY count(*) OVER (PARTITION BY state, user_id) > 5
"""

ITEMSETS_PER_STATE = f"SELECT scope AS state, itemset, size, support FROM {_scoped_itemsets_sql(_STATE_BASKETS)}"

FREQUENT_BUSINESS_PAIRS = f"""
    WITH v AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS n FROM {DISTINCT_VISITS})
    SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS support,
           a.n AS support_1, b.n AS support_2
    FROM v a JOIN v b USING (user_id) WHERE a.business_id < b.business_id
    GROUP BY ALL HAVING support >= 8
"""

ITEMSET_EXTENSIONS = f"""
    WITH found AS MATERIALIZED ({ITEMSETS_BY_USER}),
    joined AS (
        SELECT list_append(a.itemset, b.itemset[-1]) AS itemset
        FROM found a JOIN found b ON a.itemset[:-2] = b.itemset[:-2]
        WHERE a.size > 1 AND b.size > 1 AND a.itemset[-1] < b.itemset[-1]
    ), kept AS (
        SELECT j.itemset, j.business_id
        FROM (SELECT itemset, unnest(itemset) AS business_id FROM joined) j
        JOIN found f ON f.itemset = list_filter(j.itemset, lambda x: x <> j.business_id)
        QUALIFY count(*) OVER (PARTITION BY j.itemset) = len(j.itemset)
    ), held AS (
        SELECT itemset, user_id, count(*) AS n FROM kept JOIN {DISTINCT_VISITS} USING (business_id)
        GROUP BY ALL
    )
    SELECT itemset, len(itemset)::INTEGER AS size, count(*) FILTER (n = len(itemset)) AS support,
           support >= 8 AS frequent
    FROM held GROUP BY itemset
"""

_CHUNKED_BASKETS = f"""
    SELECT unicode(user_id) % 2 AS chunk, user_id, business_id,
           10 * count(DISTINCT user_id) OVER (PARTITION BY unicode(user_id) % 2)
              / count(DISTINCT user_id) OVER ()
    FROM {DISTINCT_VISITS}
"""

SON_CANDIDATES = f"""
    SELECT itemset, size, count(*)::INTEGER AS n_chunks FROM {_scoped_itemsets_sql(_CHUNKED_BASKETS)} GROUP BY ALL
"""

ITEMSET_REPORT = f"""
    SELECT section, size, row_number() OVER (PARTITION BY section, size ORDER BY itemset) AS place,
           '(''' || array_to_string(itemset, ''', ''') || ''')' AS entry
    FROM (
        SELECT 'Candidates' AS section, itemset, size FROM ({SON_CANDIDATES})
        UNION ALL SELECT 'Frequent Itemsets', itemset, size FROM ({_frequent_itemsets_sql(10)})
    )
"""

ITEMSET_LEVEL_COUNTS = f"""
    SELECT min_support, size, count(*) AS n_itemsets, max(support) AS max_support
    FROM (SELECT *, unnest([6, 8, 10, 20]) AS min_support FROM ({_frequent_itemsets_sql(6)}))
    WHERE support >= min_support GROUP BY ALL
"""

_ITEMSET_SUBSET_CTES = f"""
    found AS MATERIALIZED ({ITEMSETS_BY_USER}),
    subsets AS (
        SELECT list_filter(itemset, lambda x: x <> item) AS subset, item, support
        FROM (SELECT *, unnest(itemset) AS item FROM found WHERE size > 1)
    )
"""

CLOSED_ITEMSETS = f"""
    WITH {_ITEMSET_SUBSET_CTES}
    SELECT *, NOT EXISTS (FROM subsets s WHERE s.subset = f.itemset) AS maximal FROM found f
    WHERE NOT EXISTS (FROM subsets s WHERE s.subset = f.itemset AND s.support = f.support)
"""

ASSOCIATION_RULES = f"""
    WITH {_ITEMSET_SUBSET_CTES}
    SELECT subset AS antecedent, item AS consequent, s.support, s.support / a.support AS confidence,
           confidence / (c.support / (SELECT count(DISTINCT user_id) FROM {DISTINCT_VISITS})) AS lift
    FROM subsets s JOIN found a ON a.itemset = subset JOIN found c ON c.itemset = [item]
    WHERE 2 * s.support >= a.support
"""

WATCHED_SET_MATCHES = f"""
    WITH wanted AS (
        SELECT set_id, unnest(list_distinct(business_ids)) AS business_id,
               len(list_distinct(business_ids)) AS size
        FROM watched_sets
    ), v AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS basket_size FROM {DISTINCT_VISITS})
    SELECT set_id, user_id, basket_size FROM wanted JOIN v USING (business_id)
    GROUP BY set_id, user_id, basket_size, size HAVING count(*) = size
"""

WATCHED_SET_SUPPORT = f"""
    SELECT set_id, coalesce(len(list_distinct(business_ids)), 0)::INTEGER AS size,
           if(size > 0, coalesce(n, 0), NULL) AS support
    FROM watched_sets
    LEFT JOIN (SELECT set_id, count(*) AS n FROM ({WATCHED_SET_MATCHES}) GROUP BY ALL)
    USING (set_id)
"""
