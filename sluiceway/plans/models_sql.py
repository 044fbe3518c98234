"""DuckDB SQL for the analytical models and their reports."""

from sluiceway.plans.common_sql import CATEGORY, CURRENCY, IS_FACT

_IS_BEFORE_INCREMENT = "processed_at < TIMESTAMP '2026-02-01 00:00:00'"

STANDARDISED_ROWS = f"""
SELECT * REPLACE ({CATEGORY} AS product_category, {CURRENCY} AS currency, upper(trim(status, ' ')) AS status),
       transaction_date::DATE AS transaction_day
FROM prod_transactions
"""


def _user_history_sql(condition: str = "true") -> str:
    return f"""(
        SELECT *, row_number() OVER own AS user_txn_seq, sum(amount) OVER own AS user_running_amount,
               lag(amount) OVER own AS prev_amount, transaction_day - lag(transaction_day) OVER own AS days_since_prev
        FROM ({STANDARDISED_ROWS}) WHERE {condition}
        WINDOW own AS (PARTITION BY user_id ORDER BY transaction_date NULLS LAST, transaction_id)
    )"""


_HISTORY_COLUMNS = "user_txn_seq, user_running_amount, prev_amount, days_since_prev"

USER_HISTORY = f"SELECT transaction_id, user_id, transaction_day, amount, {_HISTORY_COLUMNS} FROM {_user_history_sql()}"

FACT_ROWS = f"""
SELECT transaction_id, user_id, product_category, currency, transaction_day, amount, data_quality_score,
       {_HISTORY_COLUMNS}
FROM {_user_history_sql()} WHERE {IS_FACT}
"""

USER_DIMENSION = f"""
SELECT user_id, count(*) AS txn_count, sum(amount) AS total_amount, sum(amount)::DOUBLE / count(*) AS avg_amount,
       min(transaction_day) AS first_day, max(transaction_day) AS last_day,
       count(DISTINCT product_category) AS n_categories
FROM ({STANDARDISED_ROWS}) GROUP BY user_id
"""

_TOTALS = "count(*) AS row_count, count(DISTINCT user_id) AS user_count, coalesce(sum(amount), 0) AS total_amount"

MODEL_TOTALS = f"""
SELECT 'stg_raw_transactions' AS model_name, {_TOTALS} FROM prod_transactions
UNION ALL SELECT 'int_transactions_enriched', {_TOTALS} FROM ({USER_HISTORY})
UNION ALL SELECT 'fct_transactions', {_TOTALS} FROM ({FACT_ROWS})
UNION ALL SELECT 'dim_users', {_TOTALS} FROM (SELECT user_id, total_amount AS amount FROM ({USER_DIMENSION}))
"""

MERGED_USER_DIMENSION = f"""
SELECT * FROM ({USER_DIMENSION})
JOIN (SELECT user_id, CASE WHEN bool_and({_IS_BEFORE_INCREMENT}) THEN 'kept' WHEN bool_or({_IS_BEFORE_INCREMENT}) THEN 'updated'
                           ELSE 'inserted' END AS merge_action
      FROM prod_transactions GROUP BY user_id) USING (user_id)
"""

MERGED_USER_HISTORY = f"""
WITH earlier AS (SELECT transaction_id, ({_HISTORY_COLUMNS}) AS stored FROM {_user_history_sql(_IS_BEFORE_INCREMENT)})
SELECT transaction_id, user_id, {_HISTORY_COLUMNS},
       CASE WHEN NOT {_IS_BEFORE_INCREMENT} THEN 'inserted' WHEN stored IS DISTINCT FROM ({_HISTORY_COLUMNS}) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM {_user_history_sql()} LEFT JOIN earlier USING (transaction_id)
"""

DIM_FACT_MISMATCHES = f"""
SELECT user_id, count(*) AS dim_count, sum(amount) AS dim_amount, count(*) FILTER ({IS_FACT}) AS fact_count,
       coalesce(sum(amount) FILTER ({IS_FACT}), 0) AS fact_amount,
       count(*) - count(data_quality_score) AS unscored_count
FROM prod_transactions GROUP BY user_id HAVING fact_count < dim_count
"""

_REVENUE_AGGREGATES = "count(*) AS txn_count, count(DISTINCT user_id) AS user_count, sum(amount) AS total_amount"

REVENUE_ROLLUP = f"""
WITH facts AS (SELECT *, date_trunc('month', transaction_day)::DATE AS transaction_month FROM ({FACT_ROWS}))
SELECT 'category' AS grain, currency, transaction_month, product_category, {_REVENUE_AGGREGATES} FROM facts GROUP BY 2, 3, 4
UNION ALL SELECT 'month', currency, transaction_month, NULL, {_REVENUE_AGGREGATES} FROM facts GROUP BY 2, 3
UNION ALL SELECT 'currency', currency, NULL, NULL, {_REVENUE_AGGREGATES} FROM facts GROUP BY 2
"""

COHORT_RETENTION = f"""
WITH dated AS (FROM prod_transactions WHERE transaction_date IS NOT NULL),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT user_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month FROM dated GROUP BY user_id)
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM dated JOIN cohorts USING (user_id) WHERE {IS_FACT} GROUP BY 1, 2, 3
"""
