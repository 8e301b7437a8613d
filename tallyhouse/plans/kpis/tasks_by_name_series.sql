SELECT created_at::DATE AS date, description, count(*) AS tasks
FROM app_todos WHERE DATE '2024-03-01' - created_at::DATE BETWEEN 1 AND 30
GROUP BY ALL
