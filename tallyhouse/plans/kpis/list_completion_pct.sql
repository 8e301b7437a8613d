SELECT l.id AS list_id, count(t.id) AS todos, count(*) FILTER (t.is_finished) AS finished,
       100 * finished / nullif(todos, 0) AS pct
FROM app_lists l LEFT JOIN app_todos t ON t.list_id = l.id AND t.created_at < DATE '2024-03-01'
WHERE l.created_at < DATE '2024-03-01'
GROUP BY l.id
