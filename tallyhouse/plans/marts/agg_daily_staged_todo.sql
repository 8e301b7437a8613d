SELECT t.creator_id AS user_id, u.registration_dt, coalesce(t.created_at, u.registration_dt)::DATE AS date,
       count(*) AS todo_count, count(DISTINCT t.list_id) AS list_count,
       count(*) AS finished_count
FROM staged_todos t LEFT JOIN app_users u ON u.id = t.creator_id
GROUP BY ALL
