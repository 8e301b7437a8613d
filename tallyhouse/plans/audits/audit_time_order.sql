WITH lists AS (
    SELECT l.*, u.registration_dt, u.last_login_dt FROM app_lists l JOIN app_users u ON u.id = l.creator_id
), todos AS (
    SELECT t.*, l.created_at AS list_created_at, u.last_login_dt
    FROM app_todos t LEFT JOIN app_lists l ON l.id = t.list_id LEFT JOIN app_users u ON u.id = t.creator_id
)
SELECT 'user_login_before_registration' AS rule, id FROM app_users WHERE last_login_dt < registration_dt
UNION ALL SELECT 'user_login_after_today', id FROM app_users WHERE last_login_dt::DATE > DATE '2024-03-01'
UNION ALL SELECT 'list_before_registration', id FROM lists WHERE created_at < registration_dt
UNION ALL SELECT 'list_after_login', id FROM lists WHERE created_at > last_login_dt
UNION ALL SELECT 'todo_before_list', id FROM todos WHERE created_at < list_created_at
UNION ALL SELECT 'todo_after_login', id FROM todos WHERE created_at > last_login_dt
UNION ALL SELECT 'finish_before_creation', id FROM todos WHERE finished_at < created_at
UNION ALL SELECT 'finish_after_login', id FROM todos WHERE finished_at > last_login_dt
