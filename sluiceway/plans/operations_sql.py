"""DuckDB SQL for the results of batch repair and rollback."""

import re

from sluiceway.plans.audit_sql import GATE_CTES
from sluiceway.plans.common_sql import IS_ELIGIBLE, MASKED_ID, TRUNCATED_DATE
from sluiceway.plans.publish_sql import OUTCOME_CTES

_REMAINING_ROWS_GATE_CTES = re.sub(
    "(FROM|JOIN) staged_transactions", r"\1 remainders", GATE_CTES
)

REPAIRED_BATCHES = f"""
WITH {OUTCOME_CTES},
blocked AS (FROM gate WHERE blocked_by IS NOT NULL),
remainders AS MATERIALIZED (
    FROM staged_transactions SEMI JOIN blocked USING (run_id)
    ANTI JOIN (FROM row_failures SEMI JOIN blocked USING (run_id, suite_name)) USING (src_seq)
    WHERE user_id IS NOT NULL AND transaction_id IS NOT NULL
),
second_audits AS MATERIALIZED (
    WITH {_REMAINING_ROWS_GATE_CTES}
    SELECT run_id, row_count AS remaining_rows, blocked_by AS still_blocked_by FROM gate JOIN batches USING (run_id)
),
released AS (
    FROM remainders SEMI JOIN (FROM second_audits WHERE still_blocked_by IS NULL) USING (run_id)
    ANTI JOIN (FROM outcomes WHERE outcome = 'published') USING (transaction_id)
    WHERE {IS_ELIGIBLE} AND {MASKED_ID} NOT IN (SELECT transaction_id FROM prod_transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_id, src_seq) = 1
)
SELECT run_id, blocked_by, row_count - remaining_rows AS quarantined_rows, remaining_rows, still_blocked_by,
       count(src_seq) AS records_published, coalesce(sum(amount), 0) AS published_amount
FROM blocked JOIN batches USING (run_id) JOIN second_audits USING (run_id) LEFT JOIN released USING (run_id)
GROUP BY ALL
"""

IDS_AFTER_ROLLBACK = f"""
WITH {OUTCOME_CTES},
without_the_run AS (
    FROM screened JOIN load_runs USING (run_id) WHERE dropped IS NULL AND run_id != 1205
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_id, src_seq) = 1
)
SELECT transaction_id, 'kept' AS rollback_action, user_id, amount, currency, transaction_date, processed_at
FROM prod_transactions
UNION ALL
SELECT {MASKED_ID}, CASE WHEN first_run != 1205 THEN 'kept' WHEN run_id IS NULL THEN 'removed' ELSE 'replaced' END,
       user_id, amount, currency, {TRUNCATED_DATE}, as_of
FROM (SELECT transaction_id, run_id AS first_run FROM outcomes WHERE outcome = 'published')
LEFT JOIN without_the_run USING (transaction_id)
"""
