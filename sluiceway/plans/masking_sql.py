"""DuckDB SQL for the masking queries."""

from sluiceway.plans.common_sql import (
    CATEGORY,
    CURRENCY,
    IS_HASHED,
    MASKED_ID,
    TRUNCATED_DATE,
)

MASKED_IDS = f"SELECT src_seq, {MASKED_ID} AS masked_id FROM staged_transactions"

MASKED_DATES = f"""
SELECT src_seq, {TRUNCATED_DATE} AS masked_to_day,
       date_trunc('month', transaction_date)::TIMESTAMP AS masked_to_month,
       date_trunc('year', transaction_date)::TIMESTAMP AS masked_to_year
FROM staged_transactions
"""


def _hash_per_rule_sql(column: str) -> str:
    reduce_input = f"list_prepend({column}, list_filter(targets, lambda target: target = '{column}'))"
    return f"list_reduce({reduce_input}, lambda value, step: sha256('fixture-salt' || value)) AS {column}"


ROWS_MASKED_BY_RULES = f"""
WITH rules AS (
    SELECT rule_set, rule, rule ->> 'column' AS target, rule ->> 'method' AS method,
           coalesce(rule ->> '$.options.unit', 'day') AS unit
    FROM (SELECT rule_set, unnest(try(json_extract(body, '$[*]'))) AS rule FROM masking_rules)
),
rule_sets AS (
    SELECT rule_set, list(target) AS targets, max(unit) FILTER (target = 'transaction_date') AS coarsest_unit,
           count(unit) = count(*) FILTER (
               method = 'hash' AND target IN ('transaction_id', 'product_category', 'currency', 'status')
               OR method = 'truncate' AND target IN ('transaction_date', 'ingested_at')
                  AND unit IN ('day', 'month', 'year')) AS is_valid
    FROM masking_rules LEFT JOIN rules USING (rule_set) WHERE try(json_type(body)) = 'ARRAY' GROUP BY rule_set
)
SELECT rule_set, src_seq, {_hash_per_rule_sql("transaction_id")}, user_id, {_hash_per_rule_sql("product_category")},
       amount, {_hash_per_rule_sql("currency")},
       CASE coarsest_unit WHEN 'day' THEN {TRUNCATED_DATE} WHEN 'month' THEN date_trunc('month', transaction_date)
            WHEN 'year' THEN date_trunc('year', transaction_date) ELSE transaction_date END AS transaction_date,
       {_hash_per_rule_sql("status")}
FROM staged_transactions JOIN rule_sets ON is_valid
"""

LEAK_REPORT = f"""
SELECT processed_at::DATE AS processed_day, count(*) AS row_count,
       count(*) FILTER (NOT {IS_HASHED}) AS unmasked_ids,
       count(*) FILTER (transaction_date != {TRUNCATED_DATE}) AS unmasked_dates,
       count(DISTINCT user_id) FILTER (NOT {IS_HASHED} OR transaction_date != {TRUNCATED_DATE}) AS exposed_users
FROM prod_transactions GROUP BY ALL
"""

REIDENTIFICATION_RISK = " UNION ALL ".join(f"""
    SELECT '{unit}' AS date_unit, count(*) AS row_count, count(*) FILTER (alike = 1) AS unique_rows,
           count(*) FILTER (alike < 5) AS exposed_rows
    FROM (SELECT count(*) OVER (PARTITION BY date_trunc('{unit}', transaction_date), amount, {CURRENCY}, {CATEGORY})
              AS alike
          FROM prod_transactions)
    HAVING row_count > 0
    """ for unit in ("day", "month", "year"))

REPAIRED_PRODUCTION = f"""
SELECT * EXCLUDE (was_masked)
FROM (SELECT * REPLACE (CASE WHEN was_masked THEN transaction_id ELSE {MASKED_ID} END AS transaction_id,
                        {TRUNCATED_DATE} AS transaction_date)
      FROM (SELECT *, {IS_HASHED} AS was_masked FROM prod_transactions))
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY processed_at, was_masked) = 1
"""
