WITH latest AS (
    SELECT * FROM todo_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
), todos AS (
    SELECT -1 AS side, creator_id, created_at, list_id, is_finished FROM app_todos
    UNION ALL SELECT 1, creator_id, created_at, list_id, is_finished FROM app_todos ANTI JOIN latest USING (id)
    UNION ALL SELECT 1, creator_id, created_at, list_id, is_finished FROM latest WHERE op <> 'delete'
), days AS (
    SELECT side, creator_id AS user_id, CAST(coalesce(created_at, registration_dt) AS DATE) AS date,
        count(*) AS todos, count(DISTINCT list_id) AS lists, count(*) FILTER (is_finished) AS finished
    FROM todos LEFT JOIN app_users ON id = creator_id GROUP BY 1, 2, 3
)
SELECT user_id, date, CASE sum(side) WHEN 1 THEN 'missing' WHEN -1 THEN 'surplus' ELSE 'stale' END AS problem,
    CAST(sum(side * todos) AS BIGINT) AS todo_diff, CAST(sum(side * lists) AS BIGINT) AS list_diff,
    CAST(sum(side * finished) AS BIGINT) AS finished_diff
FROM days GROUP BY 1, 2 HAVING todo_diff <> 0 OR list_diff <> 0 OR finished_diff <> 0
