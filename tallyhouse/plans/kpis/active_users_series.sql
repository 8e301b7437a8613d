SELECT DATE '2024-03-01' - age::INTEGER AS date, count(DISTINCT creator_id) AS active_users
FROM generate_series(1, 30) AS g(age) LEFT JOIN app_todos ON DATE '2024-03-01' - created_at::DATE = age
GROUP BY age
