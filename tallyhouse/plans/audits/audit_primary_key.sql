WITH ids AS (
    SELECT 'user' AS entity, id, false AS staged FROM app_users
    UNION ALL SELECT 'list', id, false FROM app_lists
    UNION ALL SELECT 'todo', id, false FROM app_todos
    UNION ALL SELECT 'user', id, true FROM staged_users
    UNION ALL SELECT 'list', id, true FROM staged_lists
    UNION ALL SELECT 'todo', id, true FROM staged_todos
)
SELECT entity, id, count(*) FILTER (NOT staged) AS stored_rows, count(*) FILTER (staged) AS staged_rows
FROM ids GROUP BY entity, id HAVING count(*) > 1 OR id IS NULL
