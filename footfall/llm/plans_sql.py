"""DuckDB queries for the :mod:`footfall.llm.plans` results that can be expressed in SQL."""

_LOWERCASE_TEXT = """translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

EXACT_DUPLICATES = f"""
WITH folded AS (SELECT doc_id, {_LOWERCASE_TEXT} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW equal AS (PARTITION BY text)
"""

# Covers only the first six columns of plans.document_licenses.
COMMON_LICENSE_PLACES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
),
onward AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS sequel
    FROM placed
),
names(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')
),
found AS (SELECT doc_id, place, label FROM onward JOIN names ON starts_with(sequel, phrase || ' '))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY ALL
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
runs AS (
    SELECT lang, unnest([words[start:start + width - 1]
                         FOR start IN range(1, len(words) - width + 2)]) AS words
    FROM pieces, range(1, 6) widths(width)
),
counts AS MATERIALIZED (SELECT lang, words, count(*) AS f FROM runs GROUP BY ALL HAVING f >= 100),
absorbed AS (
    SELECT lang, words[start:stop] AS words, f
    FROM counts, range(1, 6) starts(start), range(1, 6) stops(stop)
    WHERE start < stop AND stop <= len(words) AND stop - start + 1 < len(words)
),
cuts AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase,
           whole.f AS a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (FROM counts ANTI JOIN absorbed USING (lang, words, f)) whole
    JOIN totals USING (lang)
    JOIN range(1, 5) places(k) ON k < len(whole.words)
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts
QUALIFY rank <= 2000
"""
