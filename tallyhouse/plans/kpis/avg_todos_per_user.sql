SELECT users, todos, todos / nullif(users, 0) AS avg_todos
FROM (
    SELECT (SELECT count(*) FROM app_users WHERE registration_dt < DATE '2024-03-01') AS users,
           (SELECT count(*) FROM app_todos WHERE created_at < DATE '2024-03-01') AS todos
)
