WITH any_user AS (
    SELECT id FROM app_users UNION SELECT id FROM staged_users
), any_list AS (
    SELECT id FROM app_lists UNION SELECT id FROM staged_lists
), broken(table_name, row_key, column_name, missing_id) AS (
    SELECT 'app_lists', c.id, 'creator_id', creator_id FROM app_lists c ANTI JOIN app_users p ON p.id = c.creator_id
    UNION ALL
    SELECT 'app_todos', c.id, 'creator_id', creator_id FROM app_todos c ANTI JOIN app_users p ON p.id = c.creator_id
    UNION ALL
    SELECT 'app_todos', c.id, 'list_id', list_id FROM app_todos c ANTI JOIN app_lists p ON p.id = c.list_id
    UNION ALL
    SELECT 'staged_lists', row_no, 'creator_id', creator_id FROM staged_lists ANTI JOIN any_user p ON p.id = creator_id
    UNION ALL
    SELECT 'staged_todos', row_no, 'creator_id', creator_id FROM staged_todos ANTI JOIN any_user p ON p.id = creator_id
    UNION ALL
    SELECT 'staged_todos', row_no, 'list_id', list_id FROM staged_todos ANTI JOIN any_list p ON p.id = list_id
)
SELECT * FROM broken WHERE missing_id IS NOT NULL
