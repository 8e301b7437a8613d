WITH days AS (
    SELECT DISTINCT creator_id AS user_id, created_at::DATE AS date FROM app_todos WHERE created_at < DATE '2024-03-01'
), neighbours AS (
    SELECT *, lag(date) OVER w AS earlier, lead(date) OVER w AS later
    FROM days WINDOW w AS (PARTITION BY user_id ORDER BY date)
)
SELECT user_id, date, 'started' AS event FROM neighbours WHERE earlier IS NULL
UNION ALL
SELECT user_id, date, 'returned' FROM neighbours WHERE date - earlier > 30
UNION ALL
SELECT user_id, date + 31, 'churned' FROM neighbours WHERE coalesce(later, DATE '2024-03-01') - date > 30
