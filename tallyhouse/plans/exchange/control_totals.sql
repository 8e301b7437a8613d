WITH records(table_name, id, time) AS (
    SELECT 'app_users', id, registration_dt FROM app_users
    UNION ALL SELECT 'app_lists', id, created_at FROM app_lists
    UNION ALL SELECT 'app_todos', id, created_at FROM app_todos
)
SELECT table_name, time::DATE AS date, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id, max(time) AS last_at
FROM records GROUP BY table_name, date
