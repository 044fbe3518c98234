"""DuckDB SQL reference queries that compute the streaming jobs' expected final output from the full table."""

from sluiceway.plans.common_sql import CURRENCY, IS_ELIGIBLE

AUDIT_COUNTERS = f"""
SELECT run_id, count(*) AS row_count, count(*) - count(user_id) AS null_users,
       count(*) - count(transaction_id) AS null_ids, count(*) FILTER {IS_ELIGIBLE} AS eligible_rows,
       CASE WHEN null_users > 0 THEN 'null_users' WHEN null_ids > 0 THEN 'null_ids' END AS blocked_by,
       max(ingested_at) AS last_arrival
FROM staged_transactions GROUP BY run_id
"""

HOURLY_TOTALS = f"""
SELECT date_trunc('hour', transaction_date) AS hour_start, currency, count(*) AS txn_count,
       sum(amount) AS total_amount
FROM (SELECT DISTINCT transaction_id, amount, {CURRENCY} AS currency, transaction_date
      FROM staged_transactions WHERE {IS_ELIGIBLE} AND transaction_date IS NOT NULL)
GROUP BY ALL
"""

ARRIVAL_BURSTS = """
WITH gaps AS (
    SELECT run_id, ingested_at,
           date_diff('microsecond', lag(ingested_at) OVER (PARTITION BY run_id ORDER BY ingested_at), ingested_at)
               / 3600000000 AS gap
    FROM staged_transactions
)
SELECT run_id, min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival, count(*) AS row_count,
       max(gap) FILTER (gap >= 2) AS stall_hours
FROM (SELECT *, count(*) FILTER (gap >= 2) OVER (PARTITION BY run_id ORDER BY ingested_at) AS burst FROM gaps)
GROUP BY run_id, burst
"""

PENDING_SETTLEMENTS = """
WITH settlements AS (
    SELECT transaction_id, ingested_at, arg_min(status, src_seq) AS status
    FROM staged_transactions WHERE status IN ('COMPLETED', 'FAILED') GROUP BY ALL
)
SELECT p.src_seq, p.transaction_id, p.ingested_at AS pending_at,
       CASE WHEN s.ingested_at <= p.ingested_at + INTERVAL 72 HOUR THEN s.status ELSE 'UNSETTLED' END AS outcome,
       CASE WHEN outcome != 'UNSETTLED' THEN s.ingested_at END AS settled_at
FROM (FROM staged_transactions WHERE status = 'PENDING' AND transaction_id IS NOT NULL) p
ASOF LEFT JOIN settlements s ON s.transaction_id = p.transaction_id AND p.ingested_at <= s.ingested_at
"""
