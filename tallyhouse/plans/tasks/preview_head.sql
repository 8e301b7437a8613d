SELECT 'user' AS entity, (row_number() OVER (ORDER BY id))::INTEGER AS position, id,
       user_name AS label, registration_dt AS created_at
FROM app_users QUALIFY position <= 5
UNION ALL
SELECT 'list', (row_number() OVER (ORDER BY id))::INTEGER AS position, id, title, created_at
FROM app_lists QUALIFY position <= 20
UNION ALL
SELECT 'todo', (row_number() OVER (ORDER BY id))::INTEGER AS position, id, description, created_at
FROM app_todos QUALIFY position <= 50
