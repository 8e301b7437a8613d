WITH users AS (
    SELECT (SELECT count(*) FROM app_lists WHERE creator_id = u.id AND created_at < DATE '2024-03-01') AS lists,
           (SELECT count(*) FROM app_todos WHERE creator_id = u.id AND created_at < DATE '2024-03-01') AS todos,
           (SELECT count(DISTINCT created_at::DATE) FROM app_todos
            WHERE creator_id = u.id AND DATE '2024-03-01' - created_at::DATE BETWEEN 1 AND 30) AS active_days
    FROM app_users u WHERE registration_dt < DATE '2024-03-01'
)
SELECT measure, amount, count(*) AS users,
       sum(count(*)) OVER (PARTITION BY measure ORDER BY amount) / (SELECT count(*) FROM users) AS cumulative_share
FROM users UNPIVOT (amount FOR measure IN (lists, todos, active_days))
GROUP BY measure, amount
