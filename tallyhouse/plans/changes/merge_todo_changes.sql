WITH latest AS (
    SELECT * FROM todo_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
), current_todos AS (
    SELECT id, description, created_at, finished_at, is_finished, creator_id, list_id
    FROM app_todos WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL
    SELECT id, description, created_at, finished_at, is_finished, creator_id, list_id
    FROM latest WHERE op <> 'delete'
)
SELECT * FROM current_todos
