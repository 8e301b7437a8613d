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
), known_users AS (
    SELECT id FROM app_users UNION SELECT id FROM users WHERE fault IS NULL
), list_outcomes AS (
    SELECT row_no, id,
           coalesce(fault, if(creator_id IN (SELECT id FROM known_users), 'loaded', 'no_parent')) AS outcome
    FROM lists
), known_lists AS (
    SELECT id FROM app_lists UNION SELECT id FROM list_outcomes WHERE outcome = 'loaded'
)
SELECT 'staged_users' AS table_name, row_no, coalesce(fault, 'loaded') AS outcome FROM users
UNION ALL
SELECT 'staged_lists', row_no, outcome FROM list_outcomes
UNION ALL
SELECT 'staged_todos', row_no, coalesce(fault, if(
    creator_id IN (SELECT id FROM known_users) AND list_id IN (SELECT id FROM known_lists), 'loaded', 'no_parent'
))
FROM todos
