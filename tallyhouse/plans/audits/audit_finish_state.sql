SELECT id, creator_id, finished_at, 'finished_without_time' AS problem
FROM app_todos WHERE is_finished AND finished_at IS NULL
UNION ALL
SELECT id, creator_id, finished_at, 'time_without_finish'
FROM app_todos WHERE NOT is_finished AND finished_at IS NOT NULL
