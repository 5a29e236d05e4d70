"""DuckDB SQL reference queries for the recommendation plans."""

_VALID_RATINGS = "(SELECT * FROM train_ratings WHERE COLUMNS(*) IS NOT NULL)"
_DEDUPLICATED_RATINGS = f"""(
    SELECT user_id, business_id, max(stars) AS stars, count(DISTINCT stars) > 1 AS conflict
    FROM {_VALID_RATINGS} GROUP BY ALL
)"""
_OPPOSITE_KIND = {"user": "business", "business": "user"}


def _pearson_weights_sql(kind: str) -> str:
    """Build a subquery of Pearson weights for all ordered pairs with a co-rating, including self-pairs."""
    return f"""(
        SELECT a.{kind}_id AS id_1, b.{kind}_id AS id_2, count(*) AS n_common,
               avg(a.stars) AS mean_1, avg(b.stars) AS mean_2,
               CASE WHEN min(a.stars) = max(a.stars) OR min(b.stars) = max(b.stars) THEN 0.1
                    WHEN count(*) * sum(a.stars * b.stars) = sum(a.stars) * sum(b.stars) THEN 0
                    ELSE corr(a.stars, b.stars) END AS weight
        FROM {_DEDUPLICATED_RATINGS} a JOIN {_DEDUPLICATED_RATINGS} b USING ({_OPPOSITE_KIND[kind]}_id) GROUP BY id_1, id_2
    )"""


def _unique_pair_weights_sql(kind: str) -> str:
    return f"""
        SELECT id_1 AS {kind}_id_1, id_2 AS {kind}_id_2, n_common, mean_1, mean_2, weight
        FROM {_pearson_weights_sql(kind)} WHERE id_1 < id_2 AND n_common >= 2
    """


def neighbourhood_predictions_sql(kind: str, condition: str = "true") -> str:
    """Build a subquery that adds ``n_neighbours`` and ``prediction`` (null for cold starts) to requests."""
    join_key = f"{_OPPOSITE_KIND[kind]}_id"
    return f"""(
        WITH means AS (
            SELECT {kind}_id AS id, avg(stars) AS mean, count(*) AS n FROM {_DEDUPLICATED_RATINGS} GROUP BY ALL
        ), votes AS (
            SELECT request_id, count(*) AS n,
                   sum(weight * (r.stars - mean_2)) / nullif(sum(abs(weight)), 0) AS shift
            FROM test_ratings t JOIN {_DEDUPLICATED_RATINGS} r USING ({join_key})
            JOIN {_pearson_weights_sql(kind)} ON id_1 = t.{kind}_id AND id_2 = r.{kind}_id
            JOIN means own ON own.id = id_1 JOIN means other ON other.id = id_2
            WHERE {condition} GROUP BY ALL
        )
        SELECT t.*, coalesce(votes.n, 0) AS n_neighbours,
               if(shift IS NULL, mean, least(greatest(mean + shift, 0), 5)) AS prediction
        FROM test_ratings t LEFT JOIN means ON id = {kind}_id LEFT JOIN votes USING (request_id)
    )"""


def _fill_cold_starts_sql(predictions: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(prediction, avg(prediction) OVER ()) AS prediction),
               p.prediction IS NULL AS cold
        FROM {predictions} p
    )"""


def _union_both_kinds(template: str) -> str:
    return " UNION ALL ".join(
        template.format(kind=kind, other=_OPPOSITE_KIND[kind])
        for kind in _OPPOSITE_KIND
    )


_PREDICTION_COLUMNS = "request_id, user_id, business_id, prediction"

PREDICT_USER_BASED = f"SELECT {_PREDICTION_COLUMNS} FROM {_fill_cold_starts_sql(neighbourhood_predictions_sql('user'))}"

PREDICT_ITEM_BASED = f"SELECT {_PREDICTION_COLUMNS} FROM {_fill_cold_starts_sql(neighbourhood_predictions_sql('business'))}"

_BUSINESS_MEANS = f"""(
    SELECT * FROM test_ratings
    LEFT JOIN (SELECT business_id, avg(stars) AS prediction FROM {_DEDUPLICATED_RATINGS} GROUP BY ALL)
    USING (business_id)
)"""

PREDICT_BUSINESS_MEAN = (
    f"SELECT {_PREDICTION_COLUMNS}, cold FROM {_fill_cold_starts_sql(_BUSINESS_MEANS)}"
)

PREDICT_FROM_SIMILAR_BUSINESSES = f"""
    SELECT request_id, n_neighbours, prediction
    FROM {_fill_cold_starts_sql(neighbourhood_predictions_sql("business", "id_1 <> id_2 AND 3 * n_common >= own.n + other.n"))}
"""

NEIGHBOURHOOD_PREDICTION_ERRORS = " UNION ALL ".join(f"""
        SELECT '{method}' AS method, count(prediction - stars) AS n_scored,
               sqrt(avg((prediction - stars) ** 2)) AS rmse, avg(abs(prediction - stars)) AS mae
        FROM {_fill_cold_starts_sql(neighbourhood_predictions_sql(kind))}
    """ for method, kind in [("user", "user"), ("item", "business")])

DENSE_ID_CODES = _union_both_kinds("""
    SELECT '{kind}' AS kind, id, row_number() OVER (ORDER BY id) - 1 AS code,
           bool_or(training) AS in_train, bool_or(NOT training) AS in_test
    FROM (
        SELECT {kind}_id AS id, true AS training FROM train_ratings
        UNION ALL SELECT {kind}_id, false FROM test_ratings
    )
    WHERE id IS NOT NULL GROUP BY id
""")

COLD_START_IDS = _union_both_kinds(f"""
    SELECT '{{kind}}' AS kind, {{kind}}_id AS id, count(*) AS n_requests,
           count(*) FILTER ({{other}}_id IN (SELECT {{other}}_id FROM {_VALID_RATINGS}))
               AS n_partner_known
    FROM test_ratings ANTI JOIN {_VALID_RATINGS} USING ({{kind}}_id)
    WHERE id IS NOT NULL GROUP BY id
""")

RATING_PROFILES = _union_both_kinds(f"""
    SELECT '{{kind}}' AS kind, {{kind}}_id AS id, count(*) AS n_ratings, avg(stars) AS mean_stars,
           count(*) FILTER (conflict) AS n_conflicts
    FROM {_DEDUPLICATED_RATINGS} GROUP BY id
""")

USER_PEARSON_WEIGHTS = _unique_pair_weights_sql("user")

BUSINESS_PEARSON_WEIGHTS = _unique_pair_weights_sql("business")
