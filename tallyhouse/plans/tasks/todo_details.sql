SELECT t.id AS todo_id, t.created_at, t.is_finished, t.creator_id, t.list_id,
       l.title AS list_title, l.created_at AS list_created_at, l.creator_id AS owner_id,
       u.registration_dt, u.last_login_dt, l.creator_id = t.creator_id AS on_own_list
FROM app_todos t LEFT JOIN app_lists l ON l.id = t.list_id LEFT JOIN app_users u ON u.id = t.creator_id
