"""DuckDB SQL reference queries for the review plans."""

_PROFILE_MEASURES = """
    count(*) AS n_reviews,
    count(*) FILTER (useful > 0) AS n_useful,
    count(*) FILTER (stars = 5) AS n_five_star,
    max(length(text)) AS n_characters
"""

BUSINESS_STATES = (
    "(SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL)"
)


def _top_twenty_sql(column: str) -> str:
    return f"""(
        SELECT coalesce(list({{'id': id, 'n': n}} ORDER BY n DESC, id), [])
        FROM (
            SELECT {column} AS id, count(*) AS n FROM reviews WHERE {column} IS NOT NULL
            GROUP BY id ORDER BY n DESC, id LIMIT 20
        )
    )"""


def state_ranking_sql(reviews: str, businesses: str) -> str:
    """Build a query that ranks states by mean star rating over the given relations."""
    return f"""
        SELECT state, count(*) AS n_reviews, avg(stars) AS stars,
               row_number() OVER (ORDER BY avg(stars) DESC, state)::INTEGER AS rank
        FROM {reviews} r JOIN {businesses} b USING (business_id)
        WHERE r.stars IS NOT NULL AND state IS NOT NULL
        GROUP BY state
    """


REVIEW_PROFILE = f"""
    SELECT count(*) FILTER (useful > 0) AS n_review_useful,
           count(*) FILTER (stars = 5) AS n_review_5_star,
           max(length(text)) AS n_characters,
           count(DISTINCT user_id) AS n_user,
           {_top_twenty_sql("user_id")} AS top20_user,
           count(DISTINCT business_id) AS n_business,
           {_top_twenty_sql("business_id")} AS top20_business
    FROM reviews
"""

STATE_AVERAGES = (
    f"SELECT state, stars, rank FROM ({state_ranking_sql('reviews', 'businesses')})"
)

TOP_STATES = f"SELECT rank, state, stars FROM ({STATE_AVERAGES}) WHERE rank <= 5"

STATE_JOIN_AUDIT = """
    WITH counts AS (
        SELECT business_id, coalesce(r.n, 0) AS n_reviews, coalesce(b.n, 0) AS n_listings
        FROM (SELECT business_id, count(*) AS n FROM reviews GROUP BY ALL) r
        FULL JOIN (SELECT business_id, count(state) AS n FROM businesses GROUP BY ALL) b
        USING (business_id)
    )
    SELECT *,
           CASE WHEN n_reviews = 0 THEN 'unreviewed'
                WHEN n_listings = 0 THEN 'dropped'
                ELSE 'multiplied' END AS problem
    FROM counts
    WHERE business_id IS NOT NULL AND (n_reviews = 0 OR n_listings <> 1)
"""

EXPORT_STATE_RATINGS = """
    SELECT state, user_id, business_id, max(stars) AS stars
    FROM reviews r JOIN businesses USING (business_id)
    WHERE user_id IS NOT NULL AND r.stars IS NOT NULL AND state <> ''
    GROUP BY ALL
"""

REVIEWER_RANKING = """
    SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
           count(*) FILTER (useful > 0) AS n_useful,
           row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
    FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

BUSINESS_REVIEW_TOTALS = """
    SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
           count(*) FILTER (useful > 0) AS n_useful, count(*) FILTER (stars = 5) AS n_five_star,
           sum(stars) AS stars_sum, avg(stars) AS stars_mean, max(length(text)) AS n_characters
    FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""

STATE_REVIEW_PROFILES = f"""
    WITH matched AS (SELECT * FROM reviews JOIN {BUSINESS_STATES} USING (business_id)),
    leaders AS (
        SELECT state, user_id AS top_user FROM matched WHERE user_id IS NOT NULL
        GROUP BY state, user_id
        QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, user_id) = 1
    )
    SELECT state, {_PROFILE_MEASURES}, count(DISTINCT user_id) AS n_users,
           count(DISTINCT business_id) AS n_businesses, top_user
    FROM matched LEFT JOIN leaders USING (state) GROUP BY ALL
"""

TOP_BUSINESSES_PER_STATE = f"""
    SELECT state,
           row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, business_id)::INT AS rank,
           business_id, count(*) AS n_reviews, avg(stars) AS stars
    FROM reviews JOIN {BUSINESS_STATES} USING (business_id)
    GROUP BY state, business_id QUALIFY rank <= 20
"""
