WITH users AS (
    SELECT *, CASE
        WHEN id IS NULL OR user_name IS NULL OR email IS NULL OR password_hash IS NULL
          OR registration_dt IS NULL OR last_login_dt IS NULL OR is_admin IS NULL THEN 'null_value'
        WHEN length(user_name) > 64 OR length(email) > 64 OR length(password_hash) > 128 THEN 'too_long'
        WHEN id IN (SELECT id FROM app_users) OR row_no > min(row_no) OVER (PARTITION BY id)
          OR user_name IN (SELECT user_name FROM app_users) OR row_no > min(row_no) OVER (PARTITION BY user_name)
          OR email IN (SELECT email FROM app_users) OR row_no > min(row_no) OVER (PARTITION BY email) THEN 'duplicate'
    END AS fault
    FROM staged_users
), lists AS (
    SELECT *, CASE
        WHEN id IS NULL OR title IS NULL OR created_at IS NULL OR creator_id IS NULL THEN 'null_value'
        WHEN length(title) > 64 THEN 'too_long'
        WHEN id IN (SELECT id FROM app_lists) OR row_no > min(row_no) OVER (PARTITION BY id) THEN 'duplicate'
    END AS fault
    FROM staged_lists
), todos AS (
    SELECT *, CASE
        WHEN id IS NULL OR description IS NULL OR created_at IS NULL OR is_finished IS NULL
          OR creator_id IS NULL OR list_id IS NULL THEN 'null_value'
        WHEN length(description) > 255 THEN 'too_long'
        WHEN id IN (SELECT id FROM app_todos) OR row_no > min(row_no) OVER (PARTITION BY id) THEN 'duplicate'
    END AS fault
    FROM staged_todos
), verdicts AS (
    SELECT batch_id, 'user' AS entity, fault IS NULL AS good FROM users
    UNION ALL
    SELECT batch_id, 'list', fault IS NULL
       AND (creator_id IN (SELECT id FROM app_users)
            OR EXISTS (SELECT 1 FROM staged_users p WHERE p.id = c.creator_id AND p.batch_id = c.batch_id))
    FROM lists c
    UNION ALL
    SELECT batch_id, 'todo', fault IS NULL
       AND (creator_id IN (SELECT id FROM app_users)
            OR EXISTS (SELECT 1 FROM staged_users p WHERE p.id = c.creator_id AND p.batch_id = c.batch_id))
       AND (list_id IN (SELECT id FROM app_lists)
            OR EXISTS (SELECT 1 FROM staged_lists p WHERE p.id = c.list_id AND p.batch_id = c.batch_id))
    FROM todos c
)
SELECT batch_id, count(*) FILTER (entity = 'user') AS user_rows, count(*) FILTER (entity = 'list') AS list_rows,
       count(*) FILTER (entity = 'todo') AS todo_rows, count(*) FILTER (NOT good) AS bad_rows, bool_and(good) AS loaded
FROM verdicts GROUP BY batch_id
