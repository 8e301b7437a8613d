SELECT created_at::DATE AS date, description, count(DISTINCT change_id) AS tasks
FROM todo_changes
WHERE op = 'insert' AND description IS NOT NULL
  AND arrived_at < created_at::DATE + 2
  AND created_at::DATE + 2 <= (SELECT max(arrived_at) FROM todo_changes)
GROUP BY ALL
