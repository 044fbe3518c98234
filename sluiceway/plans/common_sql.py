"""DuckDB SQL fragments shared by the reference queries."""

CATEGORY = "lower(trim(product_category, ' '))"
CURRENCY = "upper(trim(currency, ' '))"
MASKED_ID = "sha256('fixture-salt' || transaction_id)"
TRUNCATED_DATE = "transaction_date::DATE::TIMESTAMP"
NOW = "TIMESTAMP '2026-04-07 00:00:00'"
IS_ELIGIBLE = "(status = 'COMPLETED' AND amount > 0 AND user_id IS NOT NULL AND transaction_id IS NOT NULL)"
IS_FACT = "coalesce(data_quality_score >= 0.7 AND NOT isnan(data_quality_score), false)"
IS_HASHED = "regexp_full_match(transaction_id, '[0-9a-f]{64}')"
