SELECT count(DISTINCT creator_id) FILTER (created_at::DATE = DATE '2024-03-01' - 1) AS dau,
       count(DISTINCT creator_id) AS mau, dau / nullif(mau, 0) AS stickiness
FROM app_todos WHERE DATE '2024-03-01' - created_at::DATE BETWEEN 1 AND 30
