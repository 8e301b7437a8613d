SELECT DATE '2024-03-01' - 1 AS date, count(DISTINCT creator_id) AS dau
FROM app_todos WHERE created_at::DATE = DATE '2024-03-01' - 1
