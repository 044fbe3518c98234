"""DuckDB reference queries for the audit plans, covering suites built from the ten basic check types.

SQL can't reference columns dynamically, so the staged rows are unpivoted and joined to the checks.
"""

_ROW_CHECK_TYPES = "('not_null', 'between', 'in_set', 'matches', 'length_between')"

_CHECK_CTES = f"""
staged_columns AS (
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS actual_type
    FROM (DESCRIBE staged_transactions)
),
declared AS (
    SELECT suite_name, check_index::INT AS check_index, entry ->> 'expectation_type' AS check_type,
           coalesce(entry ->> '$.meta.severity', '?') AS severity,
           coalesce(entry ->> '$.meta.description', entry ->> 'expectation_type') AS description,
           entry ->> '$.kwargs.column' AS column_name, entry ->> '$.kwargs.min' AS low,
           entry ->> '$.kwargs.max' AS high, entry ->> '$.kwargs.regex' AS regex,
           entry ->> '$.kwargs.stat' AS stat, entry ->> '$.kwargs.type' AS wanted_type,
           try_cast(entry -> '$.kwargs.values' AS VARCHAR[]) AS allowed
    FROM (SELECT suite_name, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS check_index
          FROM (SELECT suite_name, json_extract(body, '$.expectations[*]') AS entries FROM check_suites))
),
checks AS MATERIALIZED (
    SELECT *, NOT coalesce(CASE
        WHEN check_type IN ('not_null', 'between', 'unique') THEN actual_type IS NOT NULL
        WHEN check_type = 'in_set' THEN actual_type IS NOT NULL AND allowed IS NOT NULL
        WHEN check_type = 'matches' THEN actual_type = 'string' AND try(regexp_matches('', regex)) IS NOT NULL
        WHEN check_type = 'length_between' THEN actual_type = 'string'
        WHEN check_type = 'row_count_between' THEN true
        WHEN check_type = 'stat_between'
            THEN actual_type IN ('bigint', 'decimal(18,2)') AND stat IN ('min', 'max', 'mean', 'sum')
        WHEN check_type = 'column_exists' THEN column_name IS NOT NULL
        WHEN check_type = 'column_type' THEN column_name IS NOT NULL AND wanted_type IS NOT NULL
    END, false) AS is_error
    FROM declared LEFT JOIN staged_columns USING (column_name)
),
cells AS (
    FROM (SELECT src_seq AS row_key, run_id AS row_run, COLUMNS(*)::VARCHAR FROM staged_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key, row_run))))
),
row_failures AS (
    SELECT suite_name, check_index, row_key AS src_seq, row_run AS run_id
    FROM checks JOIN cells USING (column_name)
    WHERE check_type IN {_ROW_CHECK_TYPES} AND CASE
        WHEN is_error THEN false
        WHEN check_type = 'not_null' THEN cell IS NULL
        WHEN check_type = 'in_set' THEN NOT list_contains(allowed, cell)
        WHEN check_type = 'matches' THEN NOT regexp_matches(cell, regex)
        WHEN check_type = 'length_between' THEN length(cell) < low::DOUBLE OR length(cell) > high::DOUBLE
        WHEN actual_type = 'string' THEN cell < low OR cell > high
        WHEN actual_type = 'timestamp_ntz'
            THEN cell::TIMESTAMP < low::TIMESTAMP OR cell::TIMESTAMP > high::TIMESTAMP
        ELSE cell::DECIMAL(38, 9) < low::DECIMAL(38, 9) OR cell::DECIMAL(38, 9) > high::DECIMAL(38, 9)
    END
),
batches AS (
    SELECT run_id, count(src_seq) AS row_count, count(src_seq) - count(user_id) AS null_users,
           count(src_seq) - count(transaction_id) AS null_ids
    FROM load_runs LEFT JOIN staged_transactions USING (run_id) GROUP BY run_id
),
column_stats AS (
    SELECT row_run AS run_id, column_name, min(number) AS lowest, max(number) AS highest,
           sum(number) AS total, count(number) AS value_count
    FROM (SELECT *, try_cast(cell AS DECIMAL(38, 9)) AS number
          FROM cells SEMI JOIN (FROM checks WHERE check_type = 'stat_between') USING (column_name))
    GROUP BY ALL
),
aggregate_results AS (
    SELECT run_id, suite_name, check_index, dividend::DOUBLE / divisor AS observed,
           dividend IS NOT NULL AND coalesce(dividend >= try_cast(low AS DECIMAL(38, 9)) * divisor, true)
                                AND coalesce(dividend <= try_cast(high AS DECIMAL(38, 9)) * divisor, true) AS success,
           is_error
    FROM (SELECT *, CASE WHEN stat = 'mean' THEN value_count ELSE 1 END AS divisor,
                 CASE WHEN is_error THEN NULL WHEN check_type = 'row_count_between' THEN row_count
                      WHEN stat = 'min' THEN lowest WHEN stat = 'max' THEN highest ELSE total END AS dividend
          FROM batches JOIN checks ON check_type IN ('row_count_between', 'stat_between')
          LEFT JOIN column_stats USING (run_id, column_name))
),
schema_results AS (
    SELECT suite_name, check_index, column_name, actual_type,
           NOT is_error AND actual_type IS NOT NULL
               AND (check_type = 'column_exists' OR actual_type = wanted_type) AS success,
           is_error
    FROM checks WHERE check_type IN ('column_exists', 'column_type')
),
roles AS (
    SELECT run_id, 'critical' AS suite_role, critical_suite AS suite_name FROM load_runs
    UNION ALL SELECT run_id, 'warning', warning_suite FROM load_runs
)"""

GATE_CTES = f"""{_CHECK_CTES},
unexpected AS (
    SELECT run_id, suite_name, check_index, count(*) AS bad_rows FROM row_failures GROUP BY ALL
    UNION ALL
    SELECT row_run, suite_name, check_index, sum(copies)
    FROM (SELECT row_run, suite_name, check_index, cell, count(cell) AS copies
          FROM checks JOIN cells USING (column_name) WHERE check_type = 'unique' GROUP BY ALL)
    WHERE copies > 1 GROUP BY ALL
),
results AS (
    SELECT run_id, suite_role, check_index, check_type, severity, description,
           NOT c.is_error AND coalesce(a.success, s.success, bad_rows IS NULL) AS success,
           CASE WHEN NOT c.is_error THEN coalesce(bad_rows, 0)::BIGINT END AS unexpected_count, c.is_error
    FROM roles JOIN batches USING (run_id) JOIN checks c USING (suite_name)
    LEFT JOIN unexpected USING (run_id, suite_name, check_index)
    LEFT JOIN aggregate_results a USING (run_id, suite_name, check_index)
    LEFT JOIN schema_results s USING (suite_name, check_index)
    WHERE row_count > 0
),
summaries AS MATERIALIZED (
    SELECT run_id, suite_role, suite_name,
           body IS NOT NULL AND row_count > 0 AND messages IS NULL AS success,
           coalesce(check_count, 0) AS total_expectations, coalesce(passed, 0) AS passed_count,
           total_expectations - passed_count AS failed_count,
           coalesce(100 * passed_count / nullif(total_expectations, 0), 0) AS success_rate,
           CASE WHEN body IS NULL THEN 'Suite no encontrado: ' || suite_name WHEN row_count = 0 THEN 'Sin datos'
                ELSE coalesce(messages, '') END AS failed_expectations
    FROM roles JOIN batches USING (run_id) LEFT JOIN check_suites USING (suite_name)
    LEFT JOIN (SELECT suite_name, count(*) AS check_count FROM checks GROUP BY ALL) USING (suite_name)
    LEFT JOIN (SELECT run_id, suite_role, count(*) FILTER (success) AS passed,
                      string_agg(CASE WHEN is_error THEN check_type || ' (error)'
                                      ELSE format('[{{}}] {{}}: {{}} registros',
                                                  severity, description, unexpected_count)
                                 END, chr(10) ORDER BY check_index) FILTER (NOT success) AS messages
               FROM results GROUP BY ALL) USING (run_id, suite_role)
),
gate AS MATERIALIZED (
    SELECT *, coalesce(100 * (checks_run - checks_failed) / nullif(checks_run, 0), 0) AS success_rate
    FROM (SELECT b.run_id, c.suite_name, c.success AS critical_success, w.success AS warning_success,
                 CASE WHEN null_users > 0 THEN 'null_users' WHEN null_ids > 0 THEN 'null_ids'
                      WHEN NOT c.success THEN 'critical_suite' END AS blocked_by,
                 coalesce(c.total_expectations, 0) + coalesce(w.total_expectations, 0) AS checks_run,
                 coalesce(c.failed_count, 0) + coalesce(w.failed_count, 0) AS checks_failed,
                 coalesce(w.failed_expectations, c.failed_expectations) AS messages
          FROM batches b
          LEFT JOIN summaries c ON c.run_id = b.run_id AND c.suite_role = 'critical' AND null_users + null_ids = 0
          LEFT JOIN summaries w ON w.run_id = b.run_id AND w.suite_role = 'warning' AND c.success)
)"""

AUDIT_RESULTS = f"""
WITH {GATE_CTES}
SELECT run_id, blocked_by IS NULL AS audit_passed, blocked_by, critical_success AS critical_suite_success,
       warning_success AS warning_suite_success, checks_run AS total_expectations,
       checks_failed AS total_failed, success_rate
FROM gate
"""

VALIDATION_LOG_ROWS = f"""
WITH {GATE_CTES}
SELECT run_id, 'audit.raw_transactions' AS table_name,
       CASE WHEN critical_success THEN 'COMBINED_SUITES' ELSE suite_name END AS expectation_suite_name,
       checks_run AS total_records, checks_failed AS failed_records, success_rate,
       messages AS critical_failures, NOT critical_success AS blocking_triggered
FROM gate WHERE critical_success IS NOT NULL
"""

SUITE_RESULTS = f"WITH {GATE_CTES} FROM results"
SUITE_SUMMARIES = f"WITH {GATE_CTES} FROM summaries"
NULL_COUNTS = f"WITH {_CHECK_CTES} FROM batches"
AGGREGATE_RESULTS = f"WITH {_CHECK_CTES} FROM aggregate_results"
SCHEMA_RESULTS = f"WITH {_CHECK_CTES} FROM schema_results"

ROW_CHECK_RESULTS = f"""
WITH {_CHECK_CTES}
SELECT suite_name, check_index, check_type, NOT is_error AND count(src_seq) = 0 AS success,
       CASE WHEN NOT is_error THEN count(src_seq) END AS unexpected_count, is_error
FROM checks LEFT JOIN row_failures USING (suite_name, check_index)
WHERE check_type IN {_ROW_CHECK_TYPES} GROUP BY suite_name, check_index, check_type, is_error
"""

UNIQUE_RESULTS = f"""
WITH {_CHECK_CTES},
repeated AS (SELECT column_name, cell, count(cell) AS copies FROM cells GROUP BY ALL HAVING copies > 1)
SELECT suite_name, check_index, NOT is_error AND count(copies) = 0 AS success,
       CASE WHEN NOT is_error THEN coalesce(sum(copies), 0)::BIGINT END AS unexpected_count,
       CASE WHEN NOT is_error THEN count(copies) END AS repeated_values, is_error
FROM checks LEFT JOIN repeated USING (column_name)
WHERE check_type = 'unique' GROUP BY suite_name, check_index, is_error
"""

QUARANTINED_ROWS = f"""
WITH {_CHECK_CTES}
SELECT src_seq, run_id, transaction_id,
       coalesce(string_agg(check_index, ',' ORDER BY check_index) FILTER (suite_role = 'critical'), '')
           AS critical_checks,
       coalesce(string_agg(check_index, ',' ORDER BY check_index) FILTER (suite_role = 'warning'), '')
           AS warning_checks
FROM row_failures JOIN roles USING (run_id, suite_name) JOIN staged_transactions USING (src_seq, run_id)
GROUP BY ALL
"""

ROW_SCORES = f"""
WITH {_CHECK_CTES},
scored AS (
    SELECT src_seq, count(check_index) AS failed_checks,
           (SELECT greatest(count(*), 1) FROM checks WHERE suite_name = 'transactions_warning_suite'
                AND check_type IN {_ROW_CHECK_TYPES} AND NOT is_error) AS check_count
    FROM staged_transactions
    LEFT JOIN (FROM row_failures WHERE suite_name = 'transactions_warning_suite') USING (src_seq)
    GROUP BY src_seq
)
SELECT src_seq, failed_checks, (check_count - failed_checks) / check_count AS data_quality_score,
       10 * (check_count - failed_checks) >= 7 * check_count AS meets_threshold
FROM scored
"""
