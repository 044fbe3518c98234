"""DuckDB reference queries for the ingest plans.

There is no query for typed records because DuckDB reads JSON decimals as doubles.
"""

_PARSED_RESPONSES_CTE = """
opened AS (
    SELECT *, doc IS NOT NULL AND attempt BETWEEN 1 AND 5 AS usable,
           coalesce(CASE WHEN json_type(doc, '$.meta.total_pages') IN ('BIGINT', 'UBIGINT')
                         THEN try_cast(doc ->> '$.meta.total_pages' AS BIGINT) END, 1) AS total_pages
    FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*[{]')
                         THEN body END AS doc
          FROM api_responses)
)"""

VISITED_PAGES = f"""
WITH RECURSIVE {_PARSED_RESPONSES_CTE},
chosen AS MATERIALIZED (
    SELECT run_id, feed_id, page, response_id, total_pages, json_array_length(doc, '$.data') AS record_count
    FROM opened WHERE usable
    QUALIFY row_number() OVER (PARTITION BY run_id, feed_id, page ORDER BY attempt, response_id) = 1
),
walk(run_id, feed_id, page, page_limit) AS (
    SELECT DISTINCT run_id, feed_id, 0, 1::BIGINT FROM api_responses
    UNION ALL
    SELECT w.run_id, w.feed_id, w.page + 1, coalesce(c.total_pages, w.page_limit)
    FROM walk w LEFT JOIN chosen c ON c.run_id = w.run_id AND c.feed_id = w.feed_id AND c.page = w.page + 1
    WHERE w.page < w.page_limit
)
SELECT run_id, feed_id, page, response_id IS NOT NULL AS fetched, response_id, page_limit,
       coalesce(record_count, 0)::BIGINT AS record_count
FROM walk LEFT JOIN chosen USING (run_id, feed_id, page) WHERE page > 0
"""

MISSING_PAGE_RANGES = f"""
WITH {_PARSED_RESPONSES_CTE},
scans AS (
    SELECT run_id, feed_id, greatest(1, max(total_pages) FILTER (usable)) AS expected_pages FROM opened GROUP BY ALL
),
missing AS (
    SELECT *, page - row_number() OVER (PARTITION BY run_id, feed_id ORDER BY page) AS island
    FROM (SELECT *, unnest(generate_series(1, expected_pages)) AS page FROM scans)
    ANTI JOIN (FROM opened WHERE usable) USING (run_id, feed_id, page)
)
SELECT run_id, feed_id, min(page) AS first_page, max(page) AS last_page, expected_pages
FROM missing GROUP BY run_id, feed_id, expected_pages, island
"""

RETRY_REPORT = f"""
WITH {_PARSED_RESPONSES_CTE}
SELECT run_id,
       CASE WHEN doc IS NOT NULL THEN 'ok' WHEN http_status = 200 THEN 'bad_body'
            WHEN http_status = 429 THEN 'throttled' WHEN http_status = 500 THEN 'server_error'
            WHEN http_status = 401 THEN 'unauthorized' WHEN http_status IS NULL THEN 'no_answer'
            ELSE 'other' END AS outcome,
       count(*) AS response_count, count(DISTINCT (feed_id, page)) AS page_count,
       sum(CASE WHEN doc IS NULL AND http_status IS DISTINCT FROM 401 AND attempt BETWEEN 1 AND 4
                THEN 1 << attempt ELSE 0 END)::BIGINT AS wait_seconds
FROM opened GROUP BY ALL
"""

SCHEMA_DRIFT = f"""
WITH {_PARSED_RESPONSES_CTE},
elements AS (SELECT run_id, unnest(json_extract(doc, '$.data[*]')) AS element FROM opened),
members AS (
    SELECT run_id, unnest(json_keys(element)) AS field_name, unnest(json_type(element, '$.*')) AS kind
    FROM elements WHERE json_type(element) = 'OBJECT'
),
counted AS (
    SELECT run_id, field_name, count(*) AS record_count,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type
    FROM members GROUP BY ALL
)
SELECT run_id, field_name, json_type, record_count,
       field_name IN ('transaction_id', 'user_id', 'product_category', 'amount', 'currency',
                      'transaction_date', 'status') AS is_expected,
       run_id = min(run_id) OVER (PARTITION BY field_name, json_type) AS is_new
FROM counted
"""

STAGED_ROWS = "SELECT * FROM staged_transactions"
