WITH days AS (
    SELECT DISTINCT creator_id AS user_id, created_at::DATE AS date FROM app_todos
)
SELECT user_id, date AS return_date, (date - lag(date) OVER (PARTITION BY user_id ORDER BY date))::INTEGER AS gap_days
FROM days
QUALIFY gap_days > 30 AND DATE '2024-03-01' - date BETWEEN 1 AND 30
