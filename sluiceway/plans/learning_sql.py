"""DuckDB reference queries for models with a closed-form solution. The others are tested on held-out rows."""

from sluiceway.plans.common_sql import CATEGORY, CURRENCY


def _standardize_sql(table: str) -> str:
    return f"(SELECT * REPLACE ({CATEGORY} AS product_category, {CURRENCY} AS currency) FROM {table})"


CHECKED_BOUNDS = f"""
WITH bounds AS (
    SELECT product_category, currency,
           list(amount ORDER BY amount)[(count(*) + 99) // 100] AS min_amount,
           list(amount ORDER BY amount)[(99 * count(*) + 99) // 100] AS max_amount
    FROM {_standardize_sql("prod_transactions")} GROUP BY ALL HAVING count(*) >= 30
)
SELECT run_id, product_category, currency, min_amount, max_amount, count(*) AS checked_rows,
       count(*) FILTER (amount < min_amount) AS below_rows, count(*) FILTER (amount > max_amount) AS above_rows
FROM {_standardize_sql("staged_transactions")} JOIN bounds USING (product_category, currency)
WHERE amount IS NOT NULL GROUP BY ALL
"""

AMOUNT_SCORES = f"""
WITH profiles AS (
    SELECT user_id, currency, count(*) AS history_rows, avg(ln(amount)) AS mean, stddev_samp(ln(amount)) AS deviation
    FROM {_standardize_sql("prod_transactions")} WHERE amount > 0
    GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT amount) >= 2
)
SELECT src_seq, user_id, history_rows, (ln(amount) - mean) / deviation AS score, abs(score) > 3 AS is_anomaly
FROM {_standardize_sql("staged_transactions")} JOIN profiles USING (user_id, currency) WHERE amount > 0
"""

VOLUME_FORECAST = f"""
WITH published AS (
    SELECT product_category, processed_at::DATE AS day, min(processed_at::DATE) OVER () AS first_day,
           max(processed_at::DATE) OVER () - first_day + 1 AS days
    FROM {_standardize_sql("prod_transactions")}
),
calendar AS (
    SELECT *, unnest(range(days + 14))::INT AS t
    FROM (SELECT product_category, first_day, days FROM published WHERE product_category IS NOT NULL AND days >= 14
          GROUP BY ALL HAVING count(*) >= 30)
),
series AS (
    SELECT c.*, count(day) AS y
    FROM calendar c LEFT JOIN published p ON p.product_category = c.product_category AND day = c.first_day + t
    GROUP BY ALL
),
centred AS (
    SELECT *, t - avg(t) FILTER (t < days) OVER same_weekday AS x, avg(y) FILTER (t < days) OVER same_weekday AS level
    FROM series WINDOW same_weekday AS (PARTITION BY product_category, t % 7)
)
SELECT product_category, first_day + t AS forecast_day,
       level + x * regr_slope(y - level, x) FILTER (t < days) OVER (PARTITION BY product_category) AS expected_rows
FROM centred QUALIFY t >= days
"""
