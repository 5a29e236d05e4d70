"""DuckDB SQL reference queries for the ingest plans.

DuckDB uses the first occurrence of a duplicate JSON key and accepts some non-standard syntax,
so the JSON queries are only valid for lines that contain neither.
"""

from footfall.plans.reviews_sql import state_ranking_sql

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _json_fields_sql(table: str, **field_types: str) -> str:
    fields = ", ".join(
        f"CASE WHEN json_type(record, '$.{name}') IN ({_JSON_TYPES[sql_type]})"
        f" THEN try_cast(record ->> '$.{name}' AS {sql_type}) END AS {name}"
        for name, sql_type in field_types.items()
    )
    records = (
        f"SELECT line_id, if(json_valid(line), line, 'null') AS record FROM {table}"
    )
    return f"(SELECT line_id, {fields} FROM ({records}))"


_REVIEWS = _json_fields_sql(
    "review_lines",
    user_id="VARCHAR",
    business_id="VARCHAR",
    stars="DOUBLE",
    useful="BIGINT",
    text="VARCHAR",
)

_CSV_FIELDS = """(
    SELECT line_id, file_name,
           split_part(line, ',', 1) AS user_id,
           split_part(line, ',', 2) AS business_id,
           trim(split_part(line, ',', 3), ' ') AS rating,
           EXISTS (
               FROM csv_lines h
               WHERE h.file_name = l.file_name AND h.line_no = 1 AND h.line = l.line
           ) AS header
    FROM csv_lines l
)"""

LOAD_REVIEW_JSON = f"""
    WITH complete AS (SELECT * FROM {_REVIEWS} WHERE COLUMNS(*) IS NOT NULL)
    SELECT line_id, user_id IS NOT NULL AS accepted, user_id, business_id, stars, useful, text
    FROM review_lines LEFT JOIN complete USING (line_id)
"""

LOAD_RATING_CSV = f"""
    WITH judged AS (
        SELECT *,
               CASE WHEN header THEN 'header'
                    WHEN user_id <> '' AND business_id <> ''
                         AND regexp_full_match(rating, '[+-]?[0-9]+([.][0-9]+)?') THEN 'ok'
                    ELSE 'rejected' END AS status
        FROM {_CSV_FIELDS} WHERE starts_with(file_name, 'ratings')
    )
    SELECT line_id, status, if(status = 'ok', user_id, NULL) AS user_id,
           if(status = 'ok', business_id, NULL) AS business_id,
           if(status = 'ok', rating, NULL)::DOUBLE AS stars
    FROM judged
"""

LOAD_INTERACTION_CSV = f"""
    SELECT line_id, file_name, user_id, business_id FROM {_CSV_FIELDS}
    WHERE NOT header AND user_id <> '' AND business_id <> ''
"""

STATE_AVERAGES_FROM_RAW_JSON = state_ranking_sql(
    _json_fields_sql("review_lines", business_id="VARCHAR", stars="DOUBLE"),
    _json_fields_sql("business_lines", business_id="VARCHAR", state="VARCHAR"),
)

MERGE_NEW_RATINGS = """
    WITH stored AS (
        SELECT user_id, business_id, max(stars) AS stars FROM train_ratings
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
    ), batch AS (
        SELECT user_id, business_id, max(stars) AS stars FROM test_ratings
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
    )
    SELECT user_id, business_id, coalesce(b.stars, s.stars) AS stars,
           CASE WHEN s.stars IS NULL THEN 'inserted'
                WHEN b.stars <> s.stars THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM stored s FULL JOIN batch b USING (user_id, business_id)
"""
