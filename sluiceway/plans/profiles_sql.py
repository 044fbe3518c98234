"""DuckDB SQL for the exact profiles. Approximate profiles are tested against their error bounds instead."""

from sluiceway.plans.common_sql import CATEGORY, CURRENCY
from sluiceway.schemas import STRING, TRANSACTION

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT run_id, '{field.name}' AS column_name, sum(copies)::BIGINT AS row_count,
           coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
           coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count,
           {"max(length(cell))" if field.dataType == STRING else "NULL"}::BIGINT AS max_length
    FROM (SELECT run_id, {field.name} AS cell, count(*) AS copies FROM staged_transactions GROUP BY ALL)
    GROUP BY run_id
    """ for field in TRANSACTION)

DISTRIBUTION_DRIFT = f"""
WITH payments AS (FROM staged_transactions WHERE status = 'COMPLETED' AND amount > 0),
sizes AS (SELECT run_id, count(*) AS batch_rows FROM payments GROUP BY run_id),
weighted AS (
    SELECT run_id, product_category, currency, amount, 1 / batch_rows AS weight
    FROM payments JOIN sizes USING (run_id)
    UNION ALL
    SELECT unnest((SELECT list(run_id) FROM sizes)), product_category, currency, amount,
           -1 / (SELECT count(*) FROM prod_transactions)
    FROM prod_transactions
),
distances AS (
    SELECT run_id, 'product_category' AS column_name, sum(abs(gap)) / 2 AS distance
    FROM (SELECT run_id, sum(weight) AS gap FROM weighted GROUP BY run_id, {CATEGORY}) GROUP BY run_id
    UNION ALL
    SELECT run_id, 'currency', sum(abs(gap)) / 2
    FROM (SELECT run_id, sum(weight) AS gap FROM weighted GROUP BY run_id, {CURRENCY}) GROUP BY run_id
    UNION ALL
    SELECT run_id, 'amount', max(abs(gap))
    FROM (SELECT run_id, sum(weight) OVER (PARTITION BY run_id ORDER BY amount) AS gap FROM weighted) GROUP BY run_id
)
SELECT run_id, column_name, batch_rows, CASE WHEN EXISTS (FROM prod_transactions) THEN distance END AS distance
FROM distances JOIN sizes USING (run_id)
"""

VOLUME_ANOMALIES = """
SELECT *, CASE WHEN row_count < 0.5 * baseline THEN 'low' WHEN row_count > 1.5 * baseline THEN 'high'
               WHEN baseline IS NOT NULL THEN 'usual' END AS verdict
FROM (SELECT run_id, count(src_seq) AS row_count,
             median(count(src_seq)) OVER (ORDER BY run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
      FROM load_runs LEFT JOIN staged_transactions USING (run_id) GROUP BY run_id)
"""

LATENESS_PROFILE = """
SELECT run_id,
       CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'future' WHEN delay < 2 THEN 'on_time'
            WHEN delay < 8 THEN 'late' ELSE 'very_late' END AS lateness,
       count(*) AS row_count, count(DISTINCT transaction_date::DATE) AS days_touched, max(delay) AS max_delay_days
FROM (SELECT *, ingested_at::DATE - transaction_date::DATE AS delay FROM staged_transactions) GROUP BY ALL
"""

STRATIFIED_SAMPLE = """
SELECT src_seq, run_id, status, transaction_id, amount, greatest(count(*) OVER stratum / 20, 1) AS weight
FROM staged_transactions WINDOW stratum AS (PARTITION BY run_id, status)
QUALIFY row_number() OVER (stratum ORDER BY sha256(src_seq::VARCHAR)) <= 20
"""
