WITH days AS (
    SELECT DISTINCT creator_id AS user_id, created_at::DATE AS date FROM app_todos
)
SELECT c.date, count(*) FILTER (d.date = c.date) AS dau, count(DISTINCT d.user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT date FROM days) c JOIN days d ON d.date BETWEEN c.date - 29 AND c.date
GROUP BY c.date
