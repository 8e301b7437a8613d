WITH names AS (
    SELECT date_trunc('month', created_at)::DATE AS month,
           translate(trim(description, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS task_name,
           count(DISTINCT creator_id) AS users, count(*) AS todos
    FROM app_todos WHERE trim(description, ' ') <> ''
    GROUP BY ALL
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY users DESC, todos DESC, task_name))::INTEGER AS position,
       task_name, users, todos
FROM names QUALIFY position <= 10
