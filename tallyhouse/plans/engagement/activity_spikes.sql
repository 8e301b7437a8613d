WITH days AS (
    SELECT creator_id AS user_id, created_at::DATE AS date, count(*) AS todo_count FROM app_todos GROUP BY ALL
)
SELECT d.user_id, d.date, d.todo_count, count(*) AS baseline_days, avg(b.todo_count) AS baseline_mean
FROM days d JOIN days b ON b.user_id = d.user_id AND b.date BETWEEN d.date - 30 AND d.date - 1
GROUP BY d.user_id, d.date, d.todo_count
HAVING count(*) >= 5 AND d.todo_count * count(*) > 3 * sum(b.todo_count)
