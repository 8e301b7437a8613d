WITH latest AS (
    SELECT * FROM todo_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
), current_todos AS (
    SELECT id, description, created_at, finished_at, is_finished, creator_id, list_id
    FROM app_todos WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL
    SELECT id, description, created_at, finished_at, is_finished, creator_id, list_id
    FROM latest WHERE op <> 'delete'
)
SELECT t.creator_id AS user_id, u.registration_dt, coalesce(t.created_at, u.registration_dt)::DATE AS date,
       count(*) AS todo_count, count(DISTINCT t.list_id) AS list_count,
       count(*) FILTER (t.is_finished) AS finished_count
FROM current_todos t LEFT JOIN app_users u ON u.id = t.creator_id
GROUP BY ALL
