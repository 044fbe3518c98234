"""DuckDB SQL reference queries for the publish plans."""

from sluiceway.plans.audit_sql import GATE_CTES
from sluiceway.plans.common_sql import (
    CURRENCY,
    IS_ELIGIBLE,
    MASKED_ID,
    TRUNCATED_DATE,
    NOW,
)

_IS_ALREADY_PUBLISHED = f"{MASKED_ID} IN (SELECT transaction_id FROM prod_transactions)"

ELIGIBLE_ROWS = f"SELECT * FROM staged_transactions WHERE {IS_ELIGIBLE}"

ENRICHED_ROWS = f"SELECT *, 1.0::DOUBLE AS data_quality_score, {NOW} AS processed_at FROM ({ELIGIBLE_ROWS})"

NEW_ROWS = f"""
SELECT {MASKED_ID} AS transaction_id, user_id, product_category, amount, currency,
       {TRUNCATED_DATE} AS transaction_date, status, ingested_at, data_quality_score, processed_at, run_id, src_seq
FROM ({ENRICHED_ROWS} QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_seq) = 1)
WHERE NOT {_IS_ALREADY_PUBLISHED}
"""

APPENDED_ROWS = f"SELECT * EXCLUDE (run_id, src_seq) FROM ({NEW_ROWS})"

PRODUCTION_AFTER_PUBLISH = f"SELECT * FROM prod_transactions UNION ALL {APPENDED_ROWS}"

# Compute the rate in basis points, using integer arithmetic for half-even rounding.
_APPROVAL_BASIS_POINTS = "(10000 * records_published // records_staged)"
_APPROVAL_RATE = f"""
CASE WHEN records_staged = 0 THEN 0 ELSE
    ({_APPROVAL_BASIS_POINTS} + (2 * (10000 * records_published % records_staged) + {_APPROVAL_BASIS_POINTS} % 2 > records_staged)::INT) / 100
END"""

PUBLISH_METRICS = f"""
SELECT records_staged, records_published, records_staged - records_published AS records_filtered,
       eligible_ids - records_published AS duplicate_records, {_APPROVAL_RATE} AS approval_rate
FROM (SELECT count(*) AS records_staged, count(DISTINCT transaction_id) FILTER {IS_ELIGIBLE} AS eligible_ids,
             (SELECT count(*) FROM ({NEW_ROWS})) AS records_published
      FROM staged_transactions)
"""

PUBLISH_RETRY_REPORT = f"""
WITH production AS ({PRODUCTION_AFTER_PUBLISH})
SELECT unnest([1, 2]) AS publish_no, unnest([m.records_published, 0]) AS records_published,
       unnest([m.duplicate_records, m.duplicate_records + m.records_published]) AS duplicate_records,
       unnest([m.records_filtered, m.records_staged]) AS records_filtered,
       (SELECT count(*) FROM production) AS production_rows,
       (SELECT coalesce(sum(amount), 0) FROM production) AS production_amount
FROM ({PUBLISH_METRICS}) m
"""

OUTCOME_CTES = f"""{GATE_CTES},
screened AS (
    SELECT s.*, CASE WHEN g.run_id IS NULL THEN 'audit_result_missing'
                     WHEN blocked_by IS NOT NULL THEN 'audit_failed'
                     WHEN status IS DISTINCT FROM 'COMPLETED' THEN 'not_completed'
                     WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
                     WHEN {_IS_ALREADY_PUBLISHED} THEN 'in_production' END AS dropped
    FROM staged_transactions s LEFT JOIN gate g ON g.run_id = s.run_id
),
outcomes AS (
    SELECT *, CASE WHEN dropped IS NOT NULL THEN dropped WHEN row_number() OVER rivals = 1 THEN 'published'
                   WHEN run_id = first_value(run_id) OVER rivals THEN 'repeat_in_batch'
                   ELSE 'published_earlier' END AS outcome
    FROM screened WINDOW rivals AS (PARTITION BY transaction_id, dropped ORDER BY run_id, src_seq)
)"""

ROW_OUTCOMES = (
    f"WITH {OUTCOME_CTES} SELECT src_seq, run_id, transaction_id, outcome FROM outcomes"
)

RUN_METRICS = f"""
WITH {OUTCOME_CTES}
SELECT run_id, CASE WHEN NOT passed THEN 'audit_failed' END AS reason, records_staged, records_published,
       CASE WHEN passed THEN records_staged - records_published END AS records_filtered,
       CASE WHEN passed THEN eligible_ids - records_published END AS duplicate_records,
       CASE WHEN passed THEN {_APPROVAL_RATE} END AS approval_rate
FROM (SELECT run_id, blocked_by IS NULL AS passed, count(src_seq) AS records_staged,
             count(*) FILTER (outcome = 'published') AS records_published,
             count(DISTINCT transaction_id) FILTER {IS_ELIGIBLE} AS eligible_ids
      FROM gate LEFT JOIN outcomes USING (run_id) GROUP BY ALL)
"""

BLOCKED_PAYMENTS = f"""
WITH {OUTCOME_CTES}
SELECT run_id, {CURRENCY} AS currency, count(*) AS held_rows, sum(amount) AS held_amount
FROM (FROM outcomes ANTI JOIN (FROM outcomes WHERE outcome = 'published') USING (transaction_id)
      WHERE outcome = 'audit_failed' AND {IS_ELIGIBLE} AND NOT {_IS_ALREADY_PUBLISHED}
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_id, src_seq) = 1)
GROUP BY 1, 2
"""

DOUBLE_CHARGES = f"""
SELECT transaction_id, user_id, amount, {CURRENCY} AS currency, transaction_date,
       lag(transaction_id) OVER equal AS earlier_id, lag(transaction_date) OVER equal AS earlier_date
FROM ({ELIGIBLE_ROWS} QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_seq) = 1)
WINDOW equal AS (PARTITION BY user_id, amount, {CURRENCY} ORDER BY transaction_date, transaction_id)
QUALIFY transaction_date <= earlier_date + INTERVAL 30 MINUTE
"""

CHECKOUT_DOUBLE_CHARGES = DOUBLE_CHARGES.replace(
    "staged_transactions", "staged_checkouts"
)

PRODUCTION_AFTER_CORRECTIONS = f"""
WITH incoming AS (
    SELECT {MASKED_ID} AS transaction_id, user_id, product_category, amount, currency, {TRUNCATED_DATE} AS transaction_date
    FROM ({ELIGIBLE_ROWS} QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_seq DESC) = 1)
),
stored AS (
    SELECT transaction_id, user_id, product_category, amount, currency, transaction_date, processed_at
    FROM prod_transactions
),
changed AS (FROM incoming EXCEPT SELECT * EXCLUDE (processed_at) FROM stored)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN changed USING (transaction_id)
UNION ALL SELECT *, {NOW}, 'updated' FROM changed SEMI JOIN stored USING (transaction_id)
UNION ALL SELECT *, {NOW}, 'inserted' FROM changed ANTI JOIN stored USING (transaction_id)
"""

DUPLICATE_REPORT = f"""
SELECT {MASKED_ID} AS masked_id, min(src_seq) AS src_seq, arg_min(user_id, src_seq) AS user_id,
       arg_min(amount, src_seq) AS amount, count(*) AS copy_count, count(DISTINCT run_id) AS run_count,
       count(DISTINCT (user_id, product_category, amount, currency, transaction_date)) AS version_count
FROM ({ELIGIBLE_ROWS}) GROUP BY transaction_id
"""

IGNORED_CHANGES = f"""
SELECT src_seq, masked_id,
       concat_ws(',',
           CASE WHEN s.user_id IS DISTINCT FROM p.user_id THEN 'user_id' END,
           CASE WHEN s.product_category IS DISTINCT FROM p.product_category THEN 'product_category' END,
           CASE WHEN s.amount IS DISTINCT FROM p.amount THEN 'amount' END,
           CASE WHEN s.currency IS DISTINCT FROM p.currency THEN 'currency' END,
           CASE WHEN s.transaction_date::DATE IS DISTINCT FROM p.transaction_date::DATE THEN 'transaction_date' END,
           CASE WHEN s.status IS DISTINCT FROM p.status THEN 'status' END) AS changed_fields,
       s.amount AS staged_amount, p.amount AS published_amount
FROM (SELECT *, {MASKED_ID} AS masked_id FROM staged_transactions) s
JOIN prod_transactions p ON p.transaction_id = masked_id
WHERE changed_fields != ''
"""

CONTROL_TOTALS = f"""
SELECT run_id, {CURRENCY} AS currency, count(*) AS staged_rows, count(*) FILTER (kind = 'new') AS new_rows,
       coalesce(sum(amount), 0) AS staged_amount,
       coalesce(sum(amount) FILTER (kind = 'ineligible'), 0) AS ineligible_amount,
       coalesce(sum(amount) FILTER (kind = 'known'), 0) AS known_amount,
       coalesce(sum(amount) FILTER (kind = 'repeated'), 0) AS repeated_amount,
       coalesce(sum(amount) FILTER (kind = 'new'), 0) AS new_amount
FROM (SELECT *, CASE WHEN {IS_ELIGIBLE} IS NOT TRUE THEN 'ineligible' WHEN {_IS_ALREADY_PUBLISHED} THEN 'known'
                     WHEN src_seq = min(src_seq) OVER (PARTITION BY transaction_id, {IS_ELIGIBLE}) THEN 'new'
                     ELSE 'repeated' END AS kind
      FROM staged_transactions)
GROUP BY 1, 2
"""

STATUS_HISTORY = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, src_seq) AS place,
           place - row_number() OVER (PARTITION BY transaction_id, status ORDER BY ingested_at, src_seq) AS island
    FROM staged_transactions WHERE transaction_id IS NOT NULL AND status IS NOT NULL
)
SELECT transaction_id, row_number() OVER versions AS version_no, status, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER versions AS valid_to, count(*) AS delivery_count
FROM islands GROUP BY transaction_id, status, island
WINDOW versions AS (PARTITION BY transaction_id ORDER BY min(place))
"""
