"""DuckDB reference queries for the final results of streaming plans with no batch equivalent."""

from footfall.plans.itemsets_sql import WATCHED_SET_SUPPORT
from footfall.plans.recommend_sql import neighbourhood_predictions_sql
from footfall.plans.reviews_sql import state_ranking_sql

STATE_MEANS = f"SELECT state, n_reviews, stars FROM ({state_ranking_sql('reviews', 'businesses')})"

DAILY_REVIEW_COUNTS = """
    SELECT make_timestamp(epoch_us(posted_at))::DATE AS posted_on, count(*) AS n_reviews,
           count(*) FILTER (useful > 0) AS n_useful, count(*) FILTER (stars = 5) AS n_five_star,
           count(*) FILTER (epoch_us(loaded_at) - epoch_us(posted_at) > 86400e6) AS n_late
    FROM reviews WHERE posted_at IS NOT NULL GROUP BY posted_on
"""

LATEST_REVIEWS = """
    SELECT * FROM reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
"""

SUPPORTED_WATCHED_SETS = (
    f"SELECT set_id, support FROM ({WATCHED_SET_SUPPORT}) WHERE support > 0"
)

UNFILLED_ITEM_BASED_PREDICTIONS = f"""
    SELECT request_id, user_id, business_id, prediction FROM {neighbourhood_predictions_sql("business")}
"""
