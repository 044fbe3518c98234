"""DuckDB SQL for the freshness and validation reports."""

from sluiceway.plans.common_sql import CATEGORY, CURRENCY

_STATUS = "CASE WHEN lag_hours < 2 THEN 'FRESH' WHEN lag_hours < 6 THEN 'STALE' ELSE 'MISSING' END AS status"
_CHECK_TIME = "TIMESTAMP '2026-03-30 04:00:00'"

RUN_FRESHNESS = f"""
SELECT run_id, 'audit.raw_transactions' AS table_name, as_of - INTERVAL 2 HOUR AS expected_arrival_time,
       actual_arrival_time, date_diff('microsecond', actual_arrival_time, as_of) / 3600000000 AS lag_hours,
       {_STATUS}, 120 AS threshold_minutes
FROM (SELECT run_id, as_of, max(ingested_at) FILTER (ingested_at >= as_of - INTERVAL 24 HOUR) AS actual_arrival_time
      FROM load_runs LEFT JOIN staged_transactions USING (run_id) GROUP BY ALL)
"""

HOURLY_FRESHNESS = f"""
SELECT checked_at, 'audit.raw_transactions' AS table_name, checked_at - INTERVAL 2 HOUR AS expected_arrival_time,
       CASE WHEN ingested_at >= checked_at - INTERVAL 24 HOUR THEN ingested_at END AS actual_arrival_time,
       date_diff('microsecond', actual_arrival_time, checked_at) / 3600000000 AS lag_hours,
       {_STATUS}, 120 AS threshold_minutes
FROM generate_series(TIMESTAMP '2026-03-03', TIMESTAMP '2026-04-07', INTERVAL 1 HOUR) AS hours(checked_at)
ASOF LEFT JOIN staged_transactions ON checked_at >= ingested_at
"""

SLICE_FRESHNESS = f"""
SELECT *, date_diff('microsecond', last_arrival, {_CHECK_TIME}) / 3600000000 AS lag_hours, {_STATUS}
FROM (SELECT {CATEGORY} AS product_category, {CURRENCY} AS currency,
             max(ingested_at) FILTER (ingested_at >= {_CHECK_TIME} - INTERVAL 24 HOUR) AS last_arrival
      FROM staged_transactions GROUP BY 1, 2)
"""

INCIDENTS = """
WITH checks AS (
    SELECT table_name, checked_at, bool_or(status != 'FRESH') AS is_bad, bool_or(status = 'MISSING') AS is_missing
    FROM freshness_log GROUP BY ALL
)
SELECT bad.table_name, min(bad.checked_at) AS started_at, max(bad.checked_at) AS last_bad_at,
       good.checked_at AS recovered_at, count(*) AS bad_checks, bool_or(bad.is_missing) AS went_missing
FROM (FROM checks WHERE is_bad) bad
ASOF LEFT JOIN (FROM checks WHERE NOT is_bad) good
    ON good.table_name = bad.table_name AND bad.checked_at < good.checked_at
GROUP BY ALL
"""

WEEKLY_FRESHNESS = """
SELECT table_name, date_trunc('week', checked_at)::DATE AS week_start, count(*) AS check_count,
       100 * count(*) FILTER (status = 'FRESH') / count(*) AS fresh_percent,
       count(*) - count(actual_arrival_time) AS silent_checks,
       list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_lag_hours
FROM (SELECT DISTINCT *, date_diff('microsecond', actual_arrival_time, checked_at) / 3600000000 AS delay
      FROM freshness_log)
GROUP BY ALL
"""

DAILY_TREND = """
SELECT table_name, validation_day, audit_count, blocked_count,
       coalesce(100 * passed / nullif(checks, 0), 0) AS pass_percent,
       coalesce(100 * sum(passed) OVER seven_days / nullif(sum(checks) OVER seven_days, 0), 0) AS pass_percent_7d
FROM (SELECT table_name, validated_at::DATE AS validation_day, count(*) AS audit_count,
             count(*) FILTER (blocking_triggered) AS blocked_count,
             sum(total_records) AS checks, sum(total_records - failed_records) AS passed
      FROM (SELECT DISTINCT * FROM validation_log) GROUP BY ALL)
WINDOW seven_days AS (PARTITION BY table_name ORDER BY validation_day RANGE INTERVAL 6 DAY PRECEDING)
"""

FAILURE_CAUSES = r"""
SELECT CASE WHEN parts.n != '' THEN parts.severity END AS severity,
       CASE WHEN parts.n != '' THEN parts.description ELSE message END AS description,
       count(*) AS failure_count, count(*) FILTER (blocking_triggered) AS blocking_count,
       count(DISTINCT table_name) AS table_count,
       coalesce(sum(try_cast(parts.n AS BIGINT)), 0)::BIGINT AS unexpected_rows
FROM (SELECT *, regexp_extract(message, '(?s)^\[([^\]]*)\] (.*): ([0-9]{1,12}) registros$',
                               ['severity', 'description', 'n']) AS parts
      FROM (SELECT *, unnest(critical_failures) AS message FROM (SELECT DISTINCT * FROM validation_log)))
WHERE message IS NOT NULL GROUP BY 1, 2
"""

AUDITS_WITH_FRESHNESS = """
WITH audits AS (
    SELECT table_name, validated_at, coalesce(bool_or(blocking_triggered), false) AS blocked
    FROM validation_log GROUP BY ALL
),
checks AS (SELECT table_name, checked_at, max(status) AS status FROM freshness_log GROUP BY ALL),
recent AS (
    SELECT a.table_name, validated_at, checked_at, status
    FROM audits a ASOF JOIN checks c ON c.table_name = a.table_name AND validated_at >= checked_at
    WHERE checked_at >= validated_at - INTERVAL 24 HOUR
)
SELECT table_name, validated_at, blocked, checked_at, status AS freshness,
       coalesce(NOT blocked AND status IN ('STALE', 'MISSING'), false) AS passed_on_stale
FROM audits LEFT JOIN recent USING (table_name, validated_at)
"""
