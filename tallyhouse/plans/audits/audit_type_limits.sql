WITH texts(table_name, row_no, column_name, found, most) AS (
    SELECT 'staged_users', row_no, 'user_name', length(user_name), 64 FROM staged_users
    UNION ALL SELECT 'staged_users', row_no, 'email', length(email), 64 FROM staged_users
    UNION ALL SELECT 'staged_users', row_no, 'password_hash', length(password_hash), 128 FROM staged_users
    UNION ALL SELECT 'staged_lists', row_no, 'title', length(title), 64 FROM staged_lists
    UNION ALL SELECT 'staged_todos', row_no, 'description', length(description), 255 FROM staged_todos
), ids(table_name, row_no, column_name, found) AS (
    SELECT 'staged_users', row_no, 'id', id FROM staged_users
    UNION ALL SELECT 'staged_lists', row_no, 'id', id FROM staged_lists
    UNION ALL SELECT 'staged_lists', row_no, 'creator_id', creator_id FROM staged_lists
    UNION ALL SELECT 'staged_todos', row_no, 'id', id FROM staged_todos
    UNION ALL SELECT 'staged_todos', row_no, 'creator_id', creator_id FROM staged_todos
    UNION ALL SELECT 'staged_todos', row_no, 'list_id', list_id FROM staged_todos
)
SELECT * EXCLUDE (most) FROM texts WHERE found > most
UNION ALL
SELECT * FROM ids WHERE found NOT BETWEEN -2147483648 AND 2147483647
