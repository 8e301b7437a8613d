SELECT creator_id AS user_id, max(created_at)::DATE AS last_active_date
FROM app_todos WHERE created_at < DATE '2024-03-01'
GROUP BY creator_id HAVING last_active_date < DATE '2024-03-01' - 30
