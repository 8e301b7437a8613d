SELECT DATE '2024-03-01' - 30 AS first_date, DATE '2024-03-01' - 1 AS last_date, count(DISTINCT creator_id) AS mau
FROM app_todos WHERE DATE '2024-03-01' - created_at::DATE BETWEEN 1 AND 30
